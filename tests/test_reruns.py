"""Jobs that run again: outputs are replaced, damaged inputs are reported, and nothing is executed twice."""

import datetime as dt
import os

from pyspark.sql import functions as F

from stockpulse.functions.columns import payload_fields
from stockpulse.operators import rebalance as rb
from stockpulse.plans import governance, loading
from stockpulse.plans.execution import current_stock
from stockpulse.sources.sinks import write_and_reread
from stockpulse.streaming.running_totals import hourly_action_counts


def test_an_empty_rerun_leaves_no_old_rows(spark, scratch_dir):
    rows = spark.range(3).withColumn("run_date", F.lit(dt.date(2026, 7, 1)))
    other = spark.range(2).withColumn("run_date", F.lit(dt.date(2026, 7, 2)))
    write_and_reread(other, f"{scratch_dir}/t", "run_date", dt.date(2026, 7, 2))
    assert write_and_reread(rows, f"{scratch_dir}/t", "run_date", dt.date(2026, 7, 1)).count() == 3
    assert write_and_reread(rows.where("false"), f"{scratch_dir}/t", "run_date", dt.date(2026, 7, 1)).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 2


def test_the_next_day_executes_nothing_again(spark, tiny, scratch_dir):
    governance.execute_approved_run(spark, tiny, scratch_dir, "2026-07-01").count()
    before = sorted(current_stock(spark, tiny, scratch_dir).collect(), key=str)
    assert governance.execute_approved_run(spark, tiny, scratch_dir, "2026-07-02").count() == 0
    orders = spark.read.parquet(f"{scratch_dir}/purchase_order_header/job=execution")
    assert orders.count() == orders.select("po_id").distinct().count() > 0
    assert sorted(current_stock(spark, tiny, scratch_dir).collect(), key=str) == before


def test_stock_leaves_all_rows_of_a_pair(spark):
    stock = [("a", "p", "s", 5), ("b", "p", "s", 200), ("c", "p", "t", None), ("d", None, "s", 1), ("e", "q", "s", 3)]
    inventory = spark.createDataFrame(stock, "inventory_id string, product_id string, warehouse_id string, quantity_on_hand int")
    inventory = inventory.withColumn("last_updated", F.lit(dt.datetime(2026, 1, 1)))
    moves = [("p", "s", -100), ("p", "t", 100), ("q", "s", -4), ("q", "t", 4)]
    deltas = spark.createDataFrame(moves, "product_id string, warehouse_id string, delta long")
    found = rb.apply_deltas(inventory, deltas, F.lit(dt.datetime(2026, 7, 1))).collect()
    held = {r.inventory_id: r.quantity_on_hand for r in found if len(r.inventory_id) == 1}
    assert held == {"a": 0, "b": 105, "c": 100, "d": 1, "e": -1} and len(found) == 6


def test_a_damaged_file_fails_alone(spark, tiny, scratch_dir):
    for name in ("product", "warehouse"):
        with open(os.path.join(tiny, f"{name}.parquet"), "rb") as source, open(f"{scratch_dir}/{name}.parquet", "wb") as copy:
            data = source.read()
            copy.write(data if name == "warehouse" else data[: len(data) // 2])
    status = loading.ingest_tables(spark, scratch_dir, f"{scratch_dir}/clean", ("product", "warehouse"))
    assert {r["table"]: r.status for r in status.collect()} == {"product": "failed", "warehouse": "loaded"}
    assert spark.read.parquet(f"{scratch_dir}/clean/ingest_totals.parquet").first().failed == 1


def test_factor_names_that_read_alike(spark):
    # The payload is made up for the test.
    text = '{"product_id": "p", "factors": {"source_inventory": 5, "Source inventory": 7, "other": "x"}}'
    found = spark.createDataFrame([(text,)], "data string").select(payload_fields("data")["factors"].alias("f")).first().f
    assert len(found) == 2 and 5.0 in found.values()


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        events = spark.sql("select 'e' event_id, timestamp_ntz'2026-03-08 02:30:00' timestamp, 'a' action_type")
        assert hourly_action_counts(events).first().hour == dt.datetime(2026, 3, 8, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
