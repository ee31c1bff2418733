import datetime as dt

from pyspark.sql import functions as F

from stockpulse.plans.decision_cycle import decision_cycle
from stockpulse.plans.execution import current_stock

DAY, NEXT = dt.date(2026, 7, 1), dt.date(2026, 7, 2)


def reviews(entries):
    """Reviews made up for the test: products with an even last digit are rejected."""
    reject = F.col("product_id").rlike("[02468]$")
    return entries.select(
        "approval_id", F.when(reject, "reject").otherwise("approve").alias("action"), F.lit("tester").alias("reviewer"),
        F.when(reject, "not needed").alias("reason"), F.to_timestamp_ntz(F.lit("2026-07-02 08:00:00")).alias("acted_at"),
    )


def test_each_recommendation_is_carried_out_once_or_rejected(spark, sf001, scratch_dir):
    first = decision_cycle(spark, sf001, reviews, scratch_dir).collect()
    assert {r.decision_type for r in first} >= {"PURCHASE_ORDER"}
    for r in first:
        if r.queued and r.product_id[-1] in "02468":
            assert (r.state, r.executed_on, r.executions) == ("rejected", None, 0)
        else:
            assert (r.state, r.executed_on, r.executions) == ("executed", NEXT if r.queued else DAY, 1)

    # Transfers move stock, they do not make or lose any.
    def stock(rows):
        rows = rows.distinct().groupBy("product_id").agg(F.sum("quantity_on_hand").alias("n"))
        return {r.product_id: r.n for r in rows.collect()}

    before = spark.read.parquet(f"{sf001}/inventory.parquet")
    assert stock(current_stock(spark, sf001, f"{scratch_dir}/decision_cycle")) == stock(before)

    # One event per review, and none for the execution that found nothing to do.
    log = f"{scratch_dir}/decision_cycle/audit_log"
    assert spark.read.parquet(f"{log}/job=review").count() == sum(r.queued for r in first)
    assert spark.read.parquet(f"{log}/job=execution/run_date=2026-07-03").count() == 0
    # A rerun ends the same.
    assert sorted(decision_cycle(spark, sf001, reviews, scratch_dir).collect()) == sorted(first)
