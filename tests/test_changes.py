"""Changes between two versions of a table. All rows are built here."""

import json
from datetime import date
from decimal import Decimal

from stockpulse.operators import changes as ch
from stockpulse.plans import changes

ROW = "id string, a string, b string, amount decimal(5,2)"


def test_changed_values(spark):
    old = [("same", "x", None, None), ("swap", "x", None, None), ("price", "x", "y", Decimal("0.90")), ("price", "x", "y", Decimal("0.90")), ("gone", "x", None, None)]
    new = [("same", "x", None, None), ("swap", None, "x", None), ("price", "x", "y", Decimal("1.00")), ("added", None, "z", None)]
    changed = ch.changed_rows(spark.createDataFrame(old, ROW), spark.createDataFrame(new, ROW), "id")
    assert sorted(map(tuple, ch.changed_values(changed).collect()), key=str) == [
        ("added", "b", None, "z"),
        ("added", "id", None, "added"),
        ("gone", "a", "x", None),
        ("gone", "id", "gone", None),
        ("price", "amount", "0.90", "1.00"),
        ("swap", "a", "x", None),
        ("swap", "b", None, "x"),
    ]


def test_a_days_changes_are_audited_once(spark, made_up):
    transfer = json.dumps({"product_id": "p", "quantity": 5, "source_warehouse_id": "w", "destination_warehouse_id": "v"})
    folder = made_up(
        supplier_master=["supplier_id reliability_score avg_lead_time_days defect_rate", ("s", Decimal("0.50"), 9, None), ("t", Decimal("0.00"), 0, None)],
        purchase_order_header=["po_id supplier_id order_date expected_delivery_date status", *[
            (f"o{n}", "s", date(2026, 6, 1), date(2026, 6, 4 + n), "completed" if n else "pending") for n in range(2)
        ]],
        inventory=["inventory_id product_id warehouse_id quantity_on_hand", ("i", "p", "w", 7), ("i", "p", "w", 7), ("j", "p", "v", 1), ("k", "q", "v", 2)],
        inventory_history=["snapshot_id inventory_id quantity_on_hand as_of", ("1", "i", 9, date(2026, 7, 1)), ("2", "i", 8, date(2026, 7, 1)), ("3", "k", None, date(2026, 7, 1)), ("4", "j", 5, date(2026, 6, 1))],
        agent_decision=["decision_id decision_type decision_data status", ("d", "TRANSFER_INVENTORY", transfer, "APPROVED"), ("e", "TRANSFER_INVENTORY", transfer, "PENDING_APPROVAL")],
        approval_queue=["approval_id decision_id status", ("a", "d", "approved"), ("b", "e", "pending")],
    )
    for _ in range(2):
        found = changes.data_change_audit(spark, folder, f"{folder}/out").collect()
        assert sorted(map(tuple, found)) == [
            ("agent_decision", "d", "status", "APPROVED", "EXECUTED"),
            ("inventory", "i", "quantity_on_hand", "7", "8"),
            ("supplier_master", "s", "avg_lead_time_days", "9", "4"),
        ]
    events = {r.entity_id: r for r in spark.read.parquet(f"{folder}/out/audit_log").collect()}
    assert sorted(events) == ["d", "i", "s"] and spark.read.parquet(f"{folder}/out/audit_log").count() == 3
    assert json.loads(events["i"].before_state)["quantity_on_hand"] == 7 and json.loads(events["i"].after_state)["quantity_on_hand"] == 8
