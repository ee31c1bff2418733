"""Large-table summaries and the review outcome model over one folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx as ax
from ..operators import forecast as fc
from ..operators import model as ml
from ..sources.tables import Tables

AS_OF = "2026-07-01"


def approx_demand_quantiles(spark: SparkSession, data_dir: str, as_of=AS_OF, months_back: int = 12) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of each product's daily units, for safety stock."""
    t = Tables(spark, data_dir)
    return ax.demand_quantiles(fc.daily_sales(t.sales_order_header, t.sales_order_line, as_of, months_back))


def approx_top_selling_products(spark: SparkSession, data_dir: str, share: float = ax.HEAVY_SHARE) -> DataFrame:
    """Products that each carry at least ``share`` of all units sold (lines as stored)."""
    return ax.top_selling_products(Tables(spark, data_dir).sales_order_line, share)


def approval_outcome(spark: SparkSession, data_dir: str, holdout=None) -> tuple[DataFrame, float | None]:
    """Train on reviewed entries outside the hold-out and score pending entries.

    Returns ``(scores, auc)``: ``scores`` has ``approval_id, p_approve`` for each
    pending entry with a known decision; ``auc`` is the held-out area under the
    ROC curve (None unless the hold-out holds both outcomes).
    """
    t = Tables(spark, data_dir)
    feats = ml.review_features(t.approval_queue, t.agent_decision)
    hold = ml.default_holdout() if holdout is None else holdout
    lab = ml.labelled(feats).withColumn("_held", hold)
    model = ml.fit_outcome_model(lab.filter(~F.col("_held")))
    auc = ml.holdout_auc(model, lab.filter(F.col("_held")))
    pending = feats.filter(F.lower(F.trim(F.col("status"))) == "pending")
    return ml.approval_probability(model, pending), auc


def approval_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return approval_outcome(spark, data_dir)[0]


def approval_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the review outcome model's held-out ROC AUC and the hold-out size."""
    t = Tables(spark, data_dir)
    held = ml.labelled(ml.review_features(t.approval_queue, t.agent_decision)).filter(ml.default_holdout())
    _, auc = approval_outcome(spark, data_dir)
    return held.agg(F.count(F.lit(1)).alias("held_out_rows")).select(
        F.lit(auc).cast("double").alias("auc"), "held_out_rows"
    )


# DuckDB SQL (tables as views by name) stating what the exact summaries return.
TOP_SELLING_PRODUCTS_SQL = """
with per as (select product_id, sum(quantity)::bigint as units from sales_order_line
             where product_id is not null and quantity > 0 group by product_id),
total as (select sum(units)::double as u from per)
select product_id, units, units / u as share from per, total where units >= 0.01 * u
"""

# The daily series hold far fewer values than the quantile summary's accuracy,
# so the summary keeps every value and returns the value of rank ceil(q * n).
DEMAND_QUANTILES_SQL = """
with h as (select distinct so_id, order_date from sales_order_header
           where order_date between date '2025-07-01' and date '2026-07-01'),
l as (select distinct so_line_id, so_id, product_id, quantity from sales_order_line
      where product_id is not null and quantity is not null),
d as (select l.product_id, h.order_date, sum(l.quantity)::bigint as units from l join h using (so_id) group by all),
s as (select product_id, count(*) as days, list_sort(list(units)) as v from d group by product_id)
select product_id, days, v[greatest(1, ceil(0.5 * days)::int)] as p50, v[greatest(1, ceil(0.9 * days)::int)] as p90,
       v[greatest(1, ceil(0.99 * days)::int)] as p99
from s
"""
