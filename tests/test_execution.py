"""Decisions that several jobs can carry out. All decisions, reviews and stock rows are made up for the test."""

import datetime as dt

import pytest

from stockpulse.plans import execution, governance, reviews
from stockpulse.sources.current import touched_buckets

BUY = '{"product_id": "p", "supplier_id": "s", "quantity": 10, "unit_price": 2.5}'
MOVE = '{"product_id": "p", "source_warehouse_id": "a", "destination_warehouse_id": "b", "quantity": 7}'
AT = dt.datetime(2026, 7, 1, 9)


@pytest.mark.parametrize("jobs", [(0, 1, 0), (1, 0, 1)], ids=["execution first", "reviews first"])
def test_a_decision_is_carried_out_once(spark, made_up, jobs):
    """Both decisions have an approved queue entry, which one job executes, and a waiting one, which the other reviews."""
    entries = [(f"q{d}{s}", f"d{d}", s) for d in (1, 2) for s in ("approved", "pending")]
    folder = made_up(
        agent_decision=[
            "decision_id decision_type decision_data status",
            ("d1", "TRANSFER_INVENTORY", MOVE, "PENDING_APPROVAL"), ("d2", "PURCHASE_ORDER", BUY, "PENDING_APPROVAL"),
        ],
        approval_queue=["approval_id decision_id status", *entries],
        review_action=["action_id approval_id action acted_at", ("r1", "q1pending", "approve", AT), ("r2", "q2pending", "approve", AT)],
        supplier_master=["supplier_id", ("s",)],
        inventory=["inventory_id product_id warehouse_id quantity_on_hand", ("i", "p", "a", 20), ("j", "q", "a", 5), ("k", "r", "a", 5)],
    )
    out = f"{folder}/out"
    for job in jobs:
        (governance.execute_approved_run, reviews.carry_out_reviews)[job](spark, folder, out, "2026-07-01")
        stock = execution.current_stock(spark, folder, out)
        assert sorted((r.product_id, r.warehouse_id, r.quantity_on_hand) for r in stock.collect()) == [
            ("p", "a", 13), ("p", "b", 7), ("q", "a", 5), ("r", "a", 5),
        ]
        assert {r.status for r in execution.current_decisions(spark, folder, out).collect()} == {"EXECUTED"}
    orders = spark.read.option("basePath", f"{out}/purchase_order_line").parquet(f"{out}/purchase_order_line/job=*")
    assert [r.quantity for r in orders.collect()] == [10]
    # Only the bucket of the moved product was written.
    written = spark.read.parquet(f"{out}/current/inventory").select("bucket").distinct().collect()
    assert [r.bucket for r in written] == touched_buckets(spark.createDataFrame([("p",)], "product_id string"), "product_id")
