"""Reviews and orders against the audit log. All rows are made up for the test."""

from stockpulse.plans.reconciliation import audit_reconciliation


def test_missing_contradicting_and_unknown_events(spark, made_up):
    queue = [("q1", "approved"), ("q2", "rejected"), ("q3", "pending"), ("q4", "pending"), ("q5", "approved")]
    yes, no = "DECISION_APPROVED", "DECISION_REJECTED"
    events = [
        ("e1", "approval", "q1", yes), ("e2", "approval", "q2", yes), ("e2", "approval", "q2", yes), ("e3", "approval", "q2", yes),
        ("e4", "approval", "q3", no), ("e5", "approval", "q9", no), ("e6", "approval", None, no), ("e7", "approval", "q5", "VIEWED"),
        ("e8", "purchase_order", "p1", "CREATED"), ("e9", "purchase_order", None, "CREATED"), ("e10", "order", "p2", "CREATED"),
    ]
    folder = made_up(
        approval_queue=["approval_id status", *queue],
        audit_log=["event_id entity_type entity_id action_type", *events],
        purchase_order_header=["po_id", ("p1",), ("p2",)],
    )
    assert sorted(map(tuple, audit_reconciliation(spark, folder).collect())) == [
        ("order_missing", "p2", 0),
        ("review_contradicted", "q2", 2),
        ("review_contradicted", "q3", 1),
        ("review_missing", "q2", 0),
        ("review_missing", "q5", 0),
        ("review_unknown", "q9", 1),
    ]
