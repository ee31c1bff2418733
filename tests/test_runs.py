"""Jobs that write: reruns replace their own output, and the chain resumes by step."""

import os
from datetime import date, timedelta

from pyspark.sql import functions as F

from stockpulse.plans import forecasting, governance, nightly, rebalancing
from stockpulse.plans.execution import current_stock
from stockpulse.sources.tables import Tables


def test_forecast_run_is_idempotent(spark, tiny, scratch_dir):
    first = forecasting.daily_forecast_run(spark, tiny, scratch_dir, "2026-07-01")
    ids = sorted(r.forecast_id for r in first.select("forecast_id").collect())
    again = forecasting.daily_forecast_run(spark, tiny, scratch_dir, "2026-07-01")
    assert sorted(r.forecast_id for r in again.select("forecast_id").collect()) == ids
    assert len(ids) == len(set(ids)) > 0
    stored = spark.read.parquet(os.path.join(scratch_dir, "demand_forecast"))
    assert stored.count() == len(ids)
    assert set(r.forecast_horizon_days for r in stored.select("forecast_horizon_days").distinct().collect()) == {7, 30}
    bad = stored.filter((F.col("confidence_interval_lower") > F.col("predicted_demand")) | (F.col("confidence_95_lower") > F.col("confidence_interval_lower")))
    assert bad.count() == 0


def test_rebalance_run_conserves_units(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.1")
    recs = rebalancing.rebalance_run(spark, data, scratch_dir, "2026-07-01")
    n = recs.count()
    assert n > 0
    before = Tables(spark, data).unique("inventory")
    after = current_stock(spark, data, scratch_dir)
    total = _total_units
    assert total(after) == total(before)
    report = rebalancing.rebalance_report(spark, scratch_dir, "2026-07-01").first()
    assert report.executed + report.pending == n and report.failed == 0
    again = rebalancing.rebalance_run(spark, data, scratch_dir, "2026-07-01")
    assert again.count() == n
    assert spark.read.parquet(os.path.join(scratch_dir, "agent_decision")).count() == n


def test_execute_approved_twice_changes_nothing_more(spark, tiny, scratch_dir):
    deltas = governance.execute_approved_run(spark, tiny, scratch_dir, "2026-07-01")
    assert deltas.groupBy("product_id").agg(F.sum("delta").alias("s")).filter("s != 0").count() == 0
    n = deltas.count()
    snap = sorted(current_stock(spark, tiny, scratch_dir).collect())
    again = governance.execute_approved_run(spark, tiny, scratch_dir, "2026-07-01")
    snap2 = sorted(current_stock(spark, tiny, scratch_dir).collect())
    assert snap == snap2 and again.count() == n


def test_nightly_chain_resumes(spark, tiny, scratch_dir):
    first = {r.step: r.ran_now for r in nightly.nightly_run(spark, tiny, scratch_dir, "2026-07-01").collect()}
    assert first == {s: True for s in nightly.STEPS}
    second = {r.step: r.ran_now for r in nightly.nightly_run(spark, tiny, scratch_dir, "2026-07-01").collect()}
    assert second == {s: False for s in nightly.STEPS}


def _total_units(df):
    return df.agg(F.sum("quantity_on_hand")).first()[0]


def _rows(spark, path):
    """Rows stored under ``path``; a job that wrote no rows leaves no data files."""
    files = [f for _, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    return spark.read.parquet(path).count() if files else 0


def test_forecast_records_match_direct_forecasts(spark, tiny, scratch_dir):
    import datetime as dt

    records = forecasting.daily_forecast_run(spark, tiny, scratch_dir, "2026-07-01")
    for h in (7, 30):
        direct = forecasting.product_demand_forecast(spark, tiny, dt.date(2026, 6, 30), 12, h).select(
            "product_id", "forecast_date", F.col("forecast").cast("int").alias("p"), F.col("upper_95").cast("int").alias("u")
        )
        stored = records.filter(F.col("warehouse_id").isNull() & (F.col("forecast_horizon_days") == h)).select(
            "product_id", "forecast_date", F.col("predicted_demand").alias("p"), F.col("confidence_95_upper").alias("u")
        )
        assert stored.count() == direct.count() > 0
        assert stored.exceptAll(direct).count() == 0


def test_forecast_window_rows_are_inside_the_window(spark, sf001):
    rows = forecasting.forecast_window(spark, sf001, "2026-07-01", 7)
    bad = rows.filter((F.col("forecast_date") < F.lit("2026-07-01").cast("date")) | (F.col("forecast_date") >= F.lit("2026-07-08").cast("date")))
    assert rows.count() > 0 and bad.count() == 0
    summary = {r.product_id: r.points for r in forecasting.forecast_window_summary(spark, sf001, "2026-07-01", 7).collect()}
    per = {r.product_id: r["count"] for r in rows.groupBy("product_id").count().collect()}
    # Products sold but missing from the catalogue have forecasts but no summary row.
    assert all(summary[k] == v for k, v in per.items() if k in summary)
    assert sum(1 for k in per if k in summary) > 0


def test_review_run_records_each_applied_action(spark, odd, scratch_dir):
    import datetime as dt

    queue = Tables(spark, odd).approval_queue
    pending = [r.approval_id for r in queue.filter(F.lower(F.trim("status")) == "pending").orderBy("approval_id").collect()]
    at = dt.datetime(2026, 7, 1, 9, 0)
    # Made-up reviewer actions: approve the first two pending entries, reject the third.
    acts = [(pending[0], "approve", "rev", None, at), (pending[1], "approve", "rev", None, at), (pending[2], "reject", "rev", "no budget", at)]
    actions = spark.createDataFrame(acts, "approval_id string, action string, reviewer string, reason string, acted_at timestamp_ntz")
    new = governance.review_run(spark, odd, scratch_dir, actions, "2026-07-01")
    changed = {r.approval_id: r.status for r in new.join(actions.select("approval_id"), "approval_id", "left_semi").collect()}
    assert changed == {pending[0]: "approved", pending[1]: "approved", pending[2]: "rejected"}
    events = spark.read.parquet(os.path.join(scratch_dir, "audit_log"))
    assert events.count() == 3
    assert {r.action_type for r in events.collect()} == {"DECISION_APPROVED", "DECISION_REJECTED"}
    decisions = spark.read.parquet(os.path.join(scratch_dir, "agent_decision_snapshots", "as_of=2026-07-01"))
    assert decisions.count() == Tables(spark, odd).agent_decision.count()


def test_nightly_chain_resumes_after_a_stop(spark, tiny, scratch_dir):
    import datetime as dt

    from stockpulse.plans import loading

    # A first attempt finished the ingest step and then stopped.
    loading.ingest_tables(spark, tiny, os.path.join(scratch_dir, "clean"))
    nightly._mark(spark, os.path.join(scratch_dir, "_chain", "run_date=2026-07-01", "ingest"), "ingest", dt.date(2026, 7, 1))
    report = {r.step: r.ran_now for r in nightly.nightly_run(spark, tiny, scratch_dir, "2026-07-01").collect()}
    assert report == {"ingest": False, "forecast": True, "procurement": True, "rebalance": True, "metrics": True}
