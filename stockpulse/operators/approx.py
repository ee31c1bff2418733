"""Sketch-based summaries for large tables: demand quantiles and top sellers.

Both are single grouped passes whose per-group state is bounded (a quantile
summary per product; one running sum per product), merged map-side before the
shuffle, so a product holding a third of all lines costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)
# Relative rank error of the quantile summaries is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Products carrying at least this share of all units are reported.
HEAVY_SHARE = 0.01


def demand_quantiles(daily: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each product's daily units."""
    q = F.percentile_approx("units", list(QUANTILES), QUANTILE_ACCURACY)
    return daily.groupBy("product_id").agg(F.count(F.lit(1)).alias("days"), q.alias("q")).select(
        "product_id",
        "days",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def top_selling_products(lines: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products whose units are at least ``share`` of all units sold, with their share.

    Units per product come from one partially aggregated pass over the lines;
    the grand total is a scalar subquery over those per-product sums, so no
    row of the line table is read twice and nothing is joined to a constant.
    """
    sold = lines.filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    per = sold.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    total = per.agg(F.sum("units").cast("double")).scalar()
    return per.filter(F.col("units") >= F.lit(share) * total).select(
        "product_id", "units", (F.col("units") / total).alias("share")
    )
