"""Sketch-based summaries against exact answers computed from the same rows."""

import math

import pytest
from pyspark.sql import functions as F

from stockpulse.plans import forecasting, governance, insights
from stockpulse.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_entities_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {r.day: r.entities for r in governance.approx_distinct_entities(spark, d).collect()}
    audit = read_table(spark, d, "audit_log")
    exact = {r.day: r.n for r in audit.groupBy(F.to_date("timestamp").alias("day")).agg(F.countDistinct("entity_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_quantiles_within_rank_bounds(spark, sf001):
    got = {r.product_id: r for r in insights.approx_demand_quantiles(spark, sf001).collect()}
    series = {}
    for r in forecasting.daily_sales(spark, sf001).collect():
        series.setdefault(r.product_id, []).append(r.units)
    assert got.keys() == series.keys()
    for pid, values in series.items():
        values.sort()
        n = len(values)
        assert got[pid].days == n
        for q, v in ((0.5, got[pid].p50), (0.9, got[pid].p90), (0.99, got[pid].p99)):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and ranks[0] <= max(hi, 1) and ranks[-1] >= lo, (pid, q, v)


def test_top_sellers_are_exact(spark, odd):
    got = {r.product_id: (r.units, r.share) for r in insights.approx_top_selling_products(spark, odd).collect()}
    lines = read_table(spark, odd, "sales_order_line").filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    per = {r.product_id: r.u for r in lines.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(per.values())
    assert {k for k, u in per.items() if u >= 0.01 * total} == set(got)
    for k, (u, share) in got.items():
        assert u == per[k] and share == pytest.approx(u / total)


def test_review_model_scores_pending_and_beats_chance(spark, sf001):
    from stockpulse.sources.tables import Tables

    scores, auc = insights.approval_outcome(spark, sf001)
    t = Tables(spark, sf001)
    pending = t.approval_queue.filter(F.lower(F.trim("status")) == "pending").join(
        t.agent_decision.select("decision_id"), "decision_id", "left_semi"
    )
    assert scores.count() == pending.count() > 0
    assert scores.filter((F.col("p_approve") < 0) | (F.col("p_approve") > 1) | F.col("p_approve").isNull()).count() == 0
    assert auc is not None and auc >= 0.65
