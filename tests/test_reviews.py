"""Reviews of waiting decisions, carried out. All actions and decisions are made up for the tests."""

import datetime as dt

from stockpulse.plans import execution, governance, reviews

BUY = '{"product_id": "p", "supplier_id": "s1", "quantity": 10, "unit_price": 2.5}'
MOVE = '{"product_id": "p", "source_warehouse_id": "a", "destination_warehouse_id": "b", "quantity": 7}'


def test_first_review_counts_with_its_changes(spark):
    at = dt.datetime(2026, 7, 1, 9)
    actions = [
        ("a1", "q1", " Modify", 4, "s2", at), ("a2", "q1", "reject", None, None, at + dt.timedelta(hours=1)),
        ("a3", "q2", "modify", None, "s2", at), ("a4", "q3", "approve", None, None, at), ("a5", "q4", "REJECT", None, None, at),
        ("a6", "q5", "modify", 0, None, at), ("a7", "q6", "modify", None, "unknown", at), ("a8", "q7", "postpone", None, None, at),
    ]
    schema = "action_id string, approval_id string, action string, new_quantity int, new_supplier_id string, acted_at timestamp_ntz"
    actions = spark.createDataFrame(actions, schema).selectExpr("*", "'ann' user_name", "cast(null as string) reason")
    queue = [(f"q{i}", f"d{i}", "approved" if i == 3 else "Pending ") for i in range(1, 8)]
    data = [BUY, MOVE, BUY, BUY[:20], BUY, BUY, BUY]
    kinds = ["TRANSFER_INVENTORY" if d is MOVE else "PURCHASE_ORDER" for d in data]
    decisions = [(f"d{i}", k, d, "PENDING_APPROVAL") for i, (k, d) in enumerate(zip(kinds, data), 1)]
    found = reviews.reviewed_decisions(
        actions,
        spark.createDataFrame(queue, "approval_id string, decision_id string, status string"),
        spark.createDataFrame(decisions, "decision_id string, decision_type string, decision_data string, status string"),
        spark.createDataFrame([("s1",), ("s2",), ("s2",)], "supplier_id string"),
    )
    rows = {r.decision_id: (r.action, r.old_quantity, r.quantity, r.supplier_id, r.result) for r in found.collect()}
    assert rows == {
        "d1": ("modify", 10, 4, "s2", "executed"),
        "d2": ("modify", 7, 7, "N/A", "executed"),
        "d4": ("reject", 0, 0, "N/A", "rejected"),
        "d5": ("modify", 10, 0, "s1", "invalid"),
        "d6": ("modify", 10, 10, "unknown", "invalid"),
    }


def test_the_next_day_carries_out_nothing_again(spark, sf001, scratch_dir):
    def state():
        queue = spark.read.parquet(f"{scratch_dir}/current/approval_queue")
        tables = (execution.current_stock(spark, sf001, scratch_dir), execution.current_decisions(spark, sf001, scratch_dir), queue)
        return [sorted(map(str, table.collect())) for table in tables]

    first = reviews.carry_out_reviews(spark, sf001, scratch_dir, "2026-07-01")
    counts = {r.result: r["count"] for r in first.groupBy("result").count().collect()}
    assert counts["executed"] > 0
    before = state()
    assert reviews.carry_out_reviews(spark, sf001, scratch_dir, "2026-07-02").count() == 0
    orders = spark.read.parquet(f"{scratch_dir}/purchase_order_header/job=reviews")
    buys = first.filter("result = 'executed' and decision_type = 'PURCHASE_ORDER'").count()
    assert orders.count() == orders.select("po_id").distinct().count() == buys
    assert state() == before
    decisions = execution.current_decisions(spark, sf001, scratch_dir)
    assert decisions.filter("status = 'EXECUTED'").join(first, "decision_id").count() == counts["executed"]


def test_newest_measurement_and_bands_of_confidence(spark, scratch_dir):
    decisions = [("d1", "0.70", "EXECUTED"), ("d2", "1.00", "APPROVED"), ("d3", None, "EXECUTED"), ("d4", "0.95", "REJECTED"), ("d5", "0.69", "EXECUTED")]
    rows = spark.createDataFrame(decisions, "decision_id string, c string, status string")
    rows.selectExpr(
        "decision_id", "'x' agent_name", "'PURCHASE_ORDER' decision_type", f"'{BUY}' decision_data", "'' rationale",
        "cast(c as decimal(3,2)) confidence_score", "status", "true requires_approval", "timestamp_ntz'2026-05-01 00:00:00' created_at",
    ).write.parquet(f"{scratch_dir}/agent_decision.parquet")
    measured = [("d1", 1, 1), ("d1", 8, 2), ("d1", None, 3), ("d2", 50, 1), ("d3", 10, 1), ("d4", 10, 1)]
    spark.createDataFrame(measured, "decision_id string, v int, d int").selectExpr(
        "decision_id", "cast(v as decimal(12,2)) actual_value", "cast(make_date(2026, 6, d) as timestamp_ntz) measured_at"
    ).write.parquet(f"{scratch_dir}/decision_outcome.parquet")
    scores = {r.decision_id: r.accuracy_score for r in governance.decision_accuracy(spark, scratch_dir).collect()}
    assert scores == {"d1": 0.8, "d2": -3.0, "d3": 1.0}
    bands = {str(r.band): (r.decisions, r.mean_accuracy, round(r.gap, 9)) for r in governance.confidence_calibration(spark, scratch_dir).collect()}
    assert bands == {"0.7": (1, 0.8, -0.1), "0.9": (1, 0.0, 1.0)}
