"""The daily chain for one date: ingest, forecast, procurement, rebalancing and metrics.

Every step writes only into partitions or snapshots keyed by the run date, so a
step that is repeated replaces its own output.  A step that finishes leaves a
marker; a chain restarted after a stop skips the steps already marked and so
produces no duplicate output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..functions.columns import as_date
from ..sources.sinks import run_folder
from . import forecasting, inventory, loading, purchasing, rebalancing

AS_OF = "2026-07-01"
STEPS = ("ingest", "forecast", "procurement", "rebalance", "metrics")


def _finished(spark: SparkSession, marker: str) -> bool:
    try:
        spark.read.parquet(marker).limit(1).collect()
        return True
    except AnalysisException:
        return False


def _mark(spark: SparkSession, marker: str, step: str, day: dt.date) -> None:
    spark.createDataFrame([(step, day)], "step string, run_date date").write.mode("overwrite").parquet(marker)


def nightly_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_date=AS_OF) -> DataFrame:
    """Run the chain for ``run_date`` over the raw tables in ``data_dir``.

    Returns one row per step: ``step, run_date, ran_now`` (False when a
    previous run had already finished that step).
    """
    out = run_folder(spark, data_dir, out_dir)
    day = as_date(run_date)
    clean = f"{out}/clean"
    actions = {
        "ingest": lambda: loading.ingest_tables(spark, data_dir, clean),
        "forecast": lambda: forecasting.daily_forecast_run(spark, clean, out, day),
        "procurement": lambda: purchasing.procurement_run(spark, clean, out, day),
        "rebalance": lambda: rebalancing.rebalance_run(spark, clean, out, day),
        "metrics": lambda: inventory.metrics_run(spark, clean, out, day),
    }
    report = []
    for step in STEPS:
        marker = f"{out}/_chain/run_date={day}/{step}"
        if _finished(spark, marker):
            report.append((step, day, False))
            continue
        result = actions[step]()
        if step == "ingest" and (failed := [r["table"] for r in result.where("status = 'failed'").collect()]):
            raise RuntimeError(f"tables that could not be loaded: {', '.join(failed)}; run again once they are repaired")
        _mark(spark, marker, step, day)
        report.append((step, day, True))
    return spark.createDataFrame(report, "step string, run_date date, ran_now boolean")
