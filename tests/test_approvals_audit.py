import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import approvals as ap

QUEUE_SCHEMA = (
    "approval_id string, decision_id string, assigned_role string, status string, approved_by string, "
    "approved_at timestamp_ntz, rejection_reason string, created_at timestamp_ntz"
)
T0 = dt.datetime(2026, 6, 1, 8, 0)


@pytest.fixture(scope="module")
def queue(spark):
    return spark.createDataFrame(
        [
            ("A1", "D1", "Inventory_Manager", "pending", None, None, None, T0),
            ("A2", "D2", "Inventory_Manager", " Pending ", None, None, None, T0),
            ("A3", "D3", "Procurement_Manager", "approved", "r1", T0 + dt.timedelta(hours=5), None, T0),
            ("A4", "D4", None, "pending", None, None, None, T0),
            ("A5", "D5", "Procurement_Manager", "rejected", "r2", T0 + dt.timedelta(hours=30), "no", T0),
        ],
        QUEUE_SCHEMA,
    )


@pytest.fixture(scope="module")
def actions(spark):
    at = dt.datetime(2026, 7, 1, 9, 0)
    return spark.createDataFrame(
        [
            ("A1", "approve", "rev", None, at),
            ("A2", "reject", "rev", "too big", at),
            ("A2", "approve", "rev", None, at + dt.timedelta(hours=1)),
            ("A3", "reject", "rev", "late", at),
        ],
        "approval_id string, action string, reviewer string, reason string, acted_at timestamp_ntz",
    )


def test_review_changes_only_pending_and_is_idempotent(queue, actions):
    new = ap.review_decisions(queue, actions)
    got = {r.approval_id: (r.status, r.approved_by, r.rejection_reason) for r in new.collect()}
    assert got["A1"] == ("approved", "rev", None)
    assert got["A2"] == ("rejected", "rev", "too big")
    assert got["A3"] == ("approved", "r1", None)
    assert new.count() == queue.count()
    again = ap.review_decisions(new, actions)
    assert sorted(again.collect()) == sorted(new.collect())


def test_change_audit_lists_changed_columns(queue, actions):
    changes = {r.approval_id: r for r in ap.change_audit(queue, ap.review_decisions(queue, actions)).collect()}
    assert set(changes) == {"A1", "A2"}
    assert changes["A2"].changed_columns == ["status", "approved_by", "approved_at", "rejection_reason"]
    before, after = json.loads(changes["A1"].before_state), json.loads(changes["A1"].after_state)
    assert before["status"] == "pending" and before["approved_by"] is None
    assert after["status"] == "approved" and after["approved_at"].startswith("2026-07-01T09:00:00")


def test_change_audit_one_sided_rows(spark, queue):
    new = queue.filter(F.col("approval_id") != "A5")
    changes = {r.approval_id: r for r in ap.change_audit(queue, new).collect()}
    assert set(changes) == {"A5"} and changes["A5"].after_state is None


def test_approval_kpis(spark, queue):
    decisions = spark.createDataFrame([("D1", 0.5), ("D3", 0.9), ("D5", None)], "decision_id string, confidence_score double")
    got = {r.assigned_role: r for r in ap.approval_kpis(queue, decisions).collect()}
    assert set(got) == {"Inventory_Manager", "Procurement_Manager"}
    p = got["Procurement_Manager"]
    assert (p.entries, p.approved, p.rejected, p.pending) == (2, 1, 1, 0)
    assert p.approval_rate == 0.5 and p.mean_review_hours == pytest.approx(17.5) and p.within_24h == 0.5
    assert p.mean_confidence == pytest.approx(0.9)
    i = got["Inventory_Manager"]
    assert i.pending == 2 and i.approval_rate is None and i.backlog_alert is False


def test_payload_fields(spark):
    # Made-up payloads: complete, truncated, NULL and non-object JSON.
    decisions = spark.createDataFrame(
        [
            ("D1", "TRANSFER_INVENTORY", '{"product_id": "P1", "quantity": 7, "source_warehouse": " A ", "factors": {"source_inventory": 5, "imbalance_score": 0.5}}'),
            ("D2", "PURCHASE_ORDER", '{"product_id": "P2", "total_value": 10.5, "supplier_id": "S'),
            ("D3", "PURCHASE_ORDER", None),
            ("D4", "PURCHASE_ORDER", "[1, 2]"),
        ],
        "decision_id string, decision_type string, decision_data string",
    )
    got = {r.decision_id: r for r in ap.decision_payloads(decisions).collect()}
    d1 = got["D1"]
    assert d1.parsed and d1.quantity == 7 and d1.source_warehouse == " A " and d1.destination_warehouse == "N/A"
    assert d1.factors == {"Source Inventory": 5.0, "Imbalance Score": 0.5}
    for k in ("D2", "D3", "D4"):
        r = got[k]
        assert r.parsed is False and r.product_id == "N/A" and r.quantity == 0 and r.total_value == 0.0 and r.factors == {}


@pytest.fixture(scope="module")
def audit(spark):
    rows = [
        ("E1", dt.datetime(2026, 6, 1, 0, 0), "agent_a", None, "X", "product", "P1"),
        ("E1", dt.datetime(2026, 6, 1, 0, 0), "agent_a", None, "X", "product", "P1"),
        ("E2", dt.datetime(2026, 6, 30, 23, 59, 59, 999999), None, "u1", "Y", "product", None),
        ("E3", dt.datetime(2026, 7, 1, 0, 0), "agent_b", None, "Y", "product", "P2"),
        ("E4", dt.datetime(2026, 6, 15, 12, 0), "agent_b", "u2", None, "product", "P2"),
        ("E0", dt.datetime(2026, 6, 15, 12, 0), "agent_b", None, "Z", "product", "P3"),
    ]
    return spark.createDataFrame(
        rows, "event_id string, timestamp timestamp_ntz, agent_name string, user_name string, action_type string, entity_type string, entity_id string"
    )


def test_payload_fields_of_unexpected_types(spark):
    # Made-up payloads whose fields carry unexpected JSON types.
    decisions = spark.createDataFrame(
        [
            ("D1", "TRANSFER_INVENTORY", '{"product_id": "P1", "quantity": 5, "factors": {"a_b": "x", "c": 2}}'),
            ("D2", "PURCHASE_ORDER", '{"product_id": "P2", "quantity": "7", "total_value": "12.5"}'),
            ("D3", "PURCHASE_ORDER", '{"product_id": "P3", "quantity": 2.9, "total_value": true}'),
        ],
        "decision_id string, decision_type string, decision_data string",
    )
    got = {r.decision_id: r for r in ap.decision_payloads(decisions).collect()}
    assert got["D1"].product_id == "P1" and got["D1"].factors == {"A B": None, "C": 2.0}
    assert got["D2"].quantity == 7 and got["D2"].total_value == 12.5
    assert got["D3"].quantity == 2 and got["D3"].total_value == 0.0
