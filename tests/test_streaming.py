import os

from pyspark.sql import functions as F

from stockpulse.operators import forecast as fc
from stockpulse.sources.tables import read_table
from stockpulse.streaming import running_totals as rt


def test_stream_totals_equal_batch_totals(spark, odd, scratch_dir):
    got = rt.sales_stream_daily_demand(spark, odd, scratch_dir)
    want = fc.daily_sales(read_table(spark, odd, "sales_order_header"), read_table(spark, odd, "sales_order_line"), None, None)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    # A restart from the checkpoint finds nothing new and changes nothing.
    again = rt.sales_stream_daily_demand(spark, odd, scratch_dir)
    assert again.exceptAll(got).count() == 0 and again.count() == got.count()


def test_stream_counts_late_and_repeated_rows_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    out = os.path.join(scratch_dir, "out")
    base = spark.createDataFrame(
        [("E1", "2026-06-01 10:15:00", "A"), ("E2", "2026-06-01 10:45:00", None), ("E3", "2026-06-01 11:05:00", "A")],
        "event_id string, ts string, action_type string",
    )

    def audit_rows(df):
        return df.select(
            "event_id", F.to_timestamp_ntz("ts").alias("timestamp"), F.lit(None).cast("string").alias("agent_name"),
            F.lit(None).cast("string").alias("user_name"), "action_type", F.lit("product").alias("entity_type"),
            F.lit(None).cast("string").alias("entity_id"), F.lit(None).cast("string").alias("rationale"),
            F.lit(None).cast("decimal(3,2)").alias("confidence_score"), F.lit(None).cast("string").alias("before_state"),
            F.lit(None).cast("string").alias("after_state"), F.lit(None).cast("string").alias("metadata"),
        )

    audit_rows(base).write.parquet(os.path.join(src, "audit_log.parquet"))
    first = {(str(r.hour), r.action_type): r.events for r in rt.audit_stream_counts(spark, src, out).collect()}
    assert first == {("2026-06-01 10:00:00", "A"): 1, ("2026-06-01 10:00:00", None): 1, ("2026-06-01 11:00:00", "A"): 1}
    # A retry repeats E1 and a late event arrives for the first hour.
    late = spark.createDataFrame([("E1", "2026-06-01 10:15:00", "A"), ("E4", "2026-06-01 10:59:00", "A")], "event_id string, ts string, action_type string")
    audit_rows(late).write.mode("append").parquet(os.path.join(src, "audit_log.parquet"))
    second = {(str(r.hour), r.action_type): r.events for r in rt.audit_stream_counts(spark, src, out).collect()}
    assert second[("2026-06-01 10:00:00", "A")] == 2 and second[("2026-06-01 11:00:00", "A")] == 1
