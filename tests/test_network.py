"""Transfers planned for the whole network. Unless a folder is named, all rows are built here."""

import random

from pyspark.sql import functions as F

from stockpulse.operators import network as nw
from stockpulse.plans import network

STOCK = "inventory_id string, product_id string, warehouse_id string, quantity_on_hand int"
DEMAND = "product_id string, warehouse_id string, demand bigint"


def balance(spark, stock, demand):
    stock = spark.createDataFrame([(str(n), *r) for n, r in enumerate(stock)], STOCK)
    products = stock.select("product_id").distinct().filter("product_id <> 'unknown'")
    sites = spark.createDataFrame([(s,) for s in "abcd"], "warehouse_id string")
    return nw.site_balance(stock, spark.createDataFrame(demand, DEMAND), products, sites)


def test_urgent_needs_come_first(spark):
    rows = balance(
        spark,
        [("p", "a", 50), ("p", "b", 2), ("p", "c", 9), ("p", "d", None), ("q", "a", 10), ("q", "b", -5), ("unknown", "a", 9), ("q", "nowhere", 99)],
        [("p", "a", 20), ("p", "b", 20), ("p", "c", 18), ("p", "d", 4), ("q", "b", 4), ("unknown", "b", 9)],
    )
    planned = {(r.product_id, r.warehouse_id): (r.stock, r.need, r.planned) for r in nw.planned_needs(rows).collect()}
    # Site a can give 30 units of p: d has nothing, b a tenth and c half of what they need.
    assert planned == {("p", "d"): (0, 4, 4), ("p", "b"): (2, 18, 18), ("p", "c"): (9, 9, 8), ("q", "b"): (0, 4, 4)}
    space = spark.createDataFrame([("b", 20), ("c", 100)], "warehouse_id string, space bigint")
    plan = nw.accepted(nw.planned_needs(rows), space, lambda ranges: ranges.cache())
    assert {(r.product_id, r.warehouse_id): r.quantity for r in plan.collect()} == {("p", "d"): 0, ("p", "b"): 16, ("p", "c"): 8, ("q", "b"): 4}
    moves = sorted(map(tuple, nw.transfers(plan, rows).collect()))
    assert moves == [("p", "a", "b", 16), ("p", "a", "c", 8), ("q", "a", "b", 4)]


def test_ranges_do_not_change_what_a_site_accepts(spark):
    rng = random.Random(4)
    rows = [(f"p{n:03}", rng.choice("ab"), 9, n, rng.choice([0.0, 0.5, rng.random()]), rng.randint(0, 9)) for n in range(500)]
    planned = spark.createDataFrame(rows, "product_id string, warehouse_id string, stock bigint, need bigint, cover double, planned bigint")
    space = spark.createDataFrame([("a", 400), ("b", 700)], "warehouse_id string, space bigint")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plan = nw.accepted(planned, space, lambda ranges: ranges.cache()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want, left = {}, {"a": 400, "b": 700}
    for product, site, _, _, _, units in sorted(rows, key=lambda r: (r[4], r[1], r[0])):
        want[product] = min(units, left[site])
        left[site] -= want[product]
    assert {r.product_id: r.quantity for r in plan} == want and left == {"a": 0, "b": 0}


def test_plan_obeys_its_limits_and_reruns(spark, tiny, scratch_dir):
    plan = network.network_transfer_plan(spark, tiny, scratch_dir, intake_share=0.5)
    assert plan.agg(F.sum("quantity")).first()[0] > 0
    assert plan.filter("quantity > planned or planned > need or need <= 0").count() == 0
    decisions = spark.read.parquet(f"{scratch_dir}/agent_decision/job=network_plan")
    moved = decisions.select(F.from_json("decision_data", "product_id string, source_warehouse_id string, quantity long").alias("d")).select("d.*")
    given = moved.groupBy("product_id", F.col("source_warehouse_id").alias("warehouse_id")).agg(F.sum("quantity").alias("given"))
    surplus = spark.read.parquet(f"{scratch_dir}/network_plan/balance")
    assert given.join(surplus, ["product_id", "warehouse_id"], "left").filter("surplus is null or given > surplus").count() == 0
    assert moved.agg(F.sum("quantity")).first() == plan.agg(F.sum("quantity")).first()
    written = sorted(r.event_id for r in spark.read.parquet(f"{scratch_dir}/audit_log/job=network_plan").collect())
    network.network_transfer_plan(spark, tiny, scratch_dir, intake_share=0.5)
    assert sorted(r.event_id for r in spark.read.parquet(f"{scratch_dir}/audit_log/job=network_plan").collect()) == written
    assert len(set(written)) == len(written)
