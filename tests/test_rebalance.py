import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import rebalance as rb

TS = dt.datetime(2026, 6, 1)


@pytest.fixture(scope="module")
def site_rows(spark):
    # Made-up stock at three sites for three products.
    products = spark.createDataFrame([("P1",), ("P2",), ("P3",)], "product_id string")
    warehouses = spark.createDataFrame(
        [("WH-01", "A", 1000), ("WH-02", "B", 1000), ("WH-03", "C", None)], "warehouse_id string, warehouse_name string, capacity int"
    )
    inventory = spark.createDataFrame(
        [
            ("I1", "P1", "WH-01", 500, TS), ("I2", "P1", "WH-02", 10, TS),
            ("I3", "P2", "WH-01", 40, TS), ("I4", "P2", "WH-03", 2, TS),
            ("I5", "P3", "WH-01", 100, TS), ("I6", "P3", "WH-02", 0, TS),
        ],
        "inventory_id string, product_id string, warehouse_id string, quantity_on_hand int, last_updated timestamp_ntz",
    )
    demand = spark.createDataFrame(
        [("P1", "WH-01", 100), ("P1", "WH-02", 300), ("P2", "WH-03", 50)], "product_id string, warehouse_id string, demand bigint"
    )
    return inventory, products, warehouses, demand


def test_positions_and_cover(site_rows):
    inventory, products, warehouses, demand = site_rows
    pos = rb.site_positions(inventory, products, warehouses, demand)
    got = {(r.product_id, r.warehouse_id): (r.stock, r.demand, r.ratio, r.cover_class) for r in rb.cover_class(pos).collect()}
    assert got[("P1", "WH-01")] == (500, 100, 5.0, "excess")
    assert got[("P1", "WH-02")] == (10, 300, 10 / 300, "shortage")
    assert got[("P2", "WH-01")] == (40, 0, 40.0, "excess")
    assert ("P3", "WH-02") not in got


def test_transfer_quantity_and_routing(site_rows):
    inventory, products, warehouses, demand = site_rows
    out = {r.product_id: r for r in rb.transfers(rb.site_positions(inventory, products, warehouses, demand)).collect()}
    # P2's destination has no capacity: no transfer.  P3 is stocked at one site only.
    assert set(out) == {"P1"}
    t = out["P1"]
    assert (t.source_warehouse_id, t.destination_warehouse_id) == ("WH-01", "WH-02")
    assert t.quantity == 145  # floor(0.5 * min(400, 290, 990))
    assert t.imbalance_score == 1.0 and t.confidence == 0.9
    assert t.requires_approval is True


def test_ties_go_to_lowest_source_and_highest_destination(spark):
    pos = spark.createDataFrame(
        [
            ("P", "WH-01", "a", 100, 0, 1000, 100.0), ("P", "WH-02", "b", 100, 0, 1000, 100.0),
            ("P", "WH-03", "c", 10, 100, 1000, 0.1), ("P", "WH-04", "d", 10, 100, 1000, 0.1),
        ],
        "product_id string, warehouse_id string, warehouse_name string, stock bigint, demand bigint, capacity int, ratio double",
    )
    t = rb.transfers(pos).first()
    assert (t.source_warehouse_id, t.destination_warehouse_id) == ("WH-01", "WH-04")


def test_deltas_conserve_units_and_apply(spark):
    moves = spark.createDataFrame(
        [("D1", "P1", "WH-01", "WH-02", 30), ("D2", "P1", "WH-02", "WH-03", 5)],
        "decision_id string, product_id string, source_warehouse_id string, destination_warehouse_id string, quantity bigint",
    )
    deltas = rb.stock_deltas(moves)
    got = {r.warehouse_id: (r.delta, r.transfers) for r in deltas.collect()}
    assert got == {"WH-01": (-30, 1), "WH-02": (25, 2), "WH-03": (5, 1)}
    assert deltas.agg(F.sum("delta")).first()[0] == 0
    inventory = spark.createDataFrame(
        [("I1", "P1", "WH-01", 100, TS), ("I2", "P1", "WH-02", 7, TS), ("I0", "P1", "WH-02", 1, TS)],
        "inventory_id string, product_id string, warehouse_id string, quantity_on_hand int, last_updated timestamp_ntz",
    )
    run_ts = F.to_timestamp_ntz(F.lit("2026-07-01 03:00:00"))
    snap = {r.inventory_id: r.quantity_on_hand for r in rb.apply_deltas(inventory, deltas, run_ts).collect()}
    assert snap["I1"] == 70 and snap["I0"] == 26 and snap["I2"] == 7
    assert sum(snap.values()) == 108
    assert len(snap) == 4


def test_approved_transfers_need_queue_approval(spark):
    # Made-up decisions and reviews.
    payload = '{"product_id": "P1", "source_warehouse_id": "WH-01", "destination_warehouse_id": "WH-02", "quantity": 12}'
    decisions = spark.createDataFrame(
        [
            ("D1", "TRANSFER_INVENTORY", payload, "APPROVED"),
            ("D2", "TRANSFER_INVENTORY", payload, "EXECUTED"),
            ("D3", "TRANSFER_INVENTORY", payload, "PENDING_APPROVAL"),
            ("D4", "TRANSFER_INVENTORY", payload[:40], "APPROVED"),
        ],
        "decision_id string, decision_type string, decision_data string, status string",
    )
    queue = spark.createDataFrame(
        [("A1", "D1", " Approved"), ("A2", "D1", "approved"), ("A3", "D2", "approved"), ("A4", "D3", "rejected"), ("A5", "D4", "approved")],
        "approval_id string, decision_id string, status string",
    )
    got = [r.decision_id for r in rb.approved_transfers(decisions, queue).collect()]
    assert got == ["D1"]


def test_stored_site_demand_newest_run_wins(spark):
    records = spark.createDataFrame(
        [
            ("F1", "P1", "WH-01", dt.date(2026, 7, 1), 7, 10, dt.datetime(2026, 6, 30, 1)),
            ("F2", "P1", "WH-01", dt.date(2026, 7, 1), 7, 12, dt.datetime(2026, 7, 1, 1)),
            ("F3", "P1", "WH-01", dt.date(2026, 7, 1), 30, 99, dt.datetime(2026, 7, 1, 1)),
            ("F4", "P1", None, dt.date(2026, 7, 1), 7, 50, dt.datetime(2026, 7, 1, 1)),
            ("F5", "P1", "WH-02", dt.date(2026, 7, 2), 7, 5, dt.datetime(2026, 7, 1, 1)),
        ],
        "forecast_id string, product_id string, warehouse_id string, forecast_date date, forecast_horizon_days int, "
        "predicted_demand int, created_at timestamp_ntz",
    )
    got = [(r.product_id, r.warehouse_id, r.demand) for r in rb.stored_site_demand(records, "2026-07-01").collect()]
    assert got == [("P1", "WH-01", 12)]
