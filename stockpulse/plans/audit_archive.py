"""The audit archive: every event once, stored by day, with a small summary of each day for reports over long periods.

Nothing is ever removed, so the archive holds as many years as it is kept for; a day that has outlived its retention is one
folder to delete.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import as_date
from ..operators import audit as au
from ..sources.sinks import run_folder
from ..sources.tables import SCHEMAS, Tables

#: Size of the sketches of a day's entities (log2 of their buckets): estimates are within 5% at more than five deviations.
SKETCH_SIZE = 14
PERIODS = ("month", "quarter", "year")
SUMMARY = "day date, events bigint, entities binary, month date"


def _events(spark: SparkSession, path: str) -> DataFrame:
    """All archived events with their ``day``; none if nothing was archived yet."""
    schema = SCHEMAS["audit_log"] + ", day date"
    try:
        return spark.read.schema(schema).parquet(f"{path}/events")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def archive_events(log: DataFrame, path: str) -> None:
    """Add the events of ``log`` that the archive under ``path`` doesn't hold yet, each to the day of its own timestamp.

    Only new events are written, however many are there, so a repeated or resumed load adds nothing twice. The summaries of
    the months that ``log`` touches are then made anew from the archive.
    """
    spark = log.sparkSession
    events = log.distinct().withColumn("day", F.to_date("timestamp"))
    first, last = events.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return
    stored = _events(spark, path).filter(F.col("day").between(F.lit(first), F.lit(last))).select("day", "event_id")
    new = events.join(stored, ["day", "event_id"], "left_anti").select(*log.columns, "day")
    # Busy days are split over several files and quiet ones share a task.
    new.hint("rebalance", F.col("day")).sortWithinPartitions("day", "timestamp").write.mode("append").partitionBy("day").parquet(f"{path}/events")

    touched = F.col("day").between(F.trunc(F.lit(first), "month"), F.last_day(F.lit(last)))
    days = _events(spark, path).filter(touched).groupBy("day").agg(
        F.count("*").alias("events"), F.hll_sketch_agg("entity_id", SKETCH_SIZE).alias("entities")
    )
    months = days.withColumn("month", F.trunc("day", "month")).repartition("month")
    months.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{path}/days")


def search_archive(spark: SparkSession, path: str, start, end, **filters) -> DataFrame:
    """Archived events from ``start`` to ``end``, filtered as by the audit search. Only the files of these days are read."""
    days = _events(spark, path).filter(F.col("day").between(F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end)))))
    return au.audit_search(days, start, end, **filters).drop("day")


def period_report(spark: SparkSession, path: str, since=None) -> DataFrame:
    """Events and estimated distinct entities of every month, quarter and year (from ``since``), from the days' summaries alone."""
    days = spark.read.schema(SUMMARY).parquet(f"{path}/days")
    if since is not None:
        days = days.filter(F.col("day") >= F.lit(as_date(since)))
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("start")) for p in PERIODS])
    return days.select("events", "entities", F.inline(periods)).groupBy("period", "start").agg(
        F.sum("events").alias("events"), F.hll_sketch_estimate(F.hll_union_agg("entities")).alias("entities")
    )


def audit_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive the audit log and report on all periods that the archive covers."""
    path = f"{run_folder(spark, data_dir, out_dir)}/audit_archive"
    archive_events(Tables(spark, data_dir).audit_log, path)
    return period_report(spark, path)
