"""Data quality checks and table profiles.

Each check is one aggregate over the table it checks; the few result rows are
put together with ``unionByName``.  Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_date, date_lit, status_is

# Minimum row counts of a plausible load.
MIN_ROWS = {
    "product": 2000,
    "warehouse": 3,
    "supplier_master": 500,
    "inventory": 6000,
    "purchase_order_header": 100,
    "sales_order_header": 10000,
}
WINTER_MONTHS = (11, 12, 1, 2)
SEASONALITY_FACTOR = 1.2
RELIABILITY_RANGE = (0.7, 0.99)
# Child column -> (parent table, parent key) checked for orphans after a load.
ORPHAN_LINKS = (
    ("inventory", "product_id", "product", "product_id"),
    ("inventory", "warehouse_id", "warehouse", "warehouse_id"),
    ("purchase_order_header", "supplier_id", "supplier_master", "supplier_id"),
    ("purchase_order_line", "po_id", "purchase_order_header", "po_id"),
    ("sales_order_line", "so_id", "sales_order_header", "so_id"),
)


def _check(df: DataFrame, name: str, value: Column, passed) -> DataFrame:
    return df.select(F.lit(name).alias("check"), value.cast("double").alias("value"), passed.alias("passed"))


def row_count_check(name: str, df: DataFrame, minimum: int) -> DataFrame:
    counted = df.agg(F.count(F.lit(1)).alias("n"))
    return _check(counted, f"rows:{name}", F.col("n"), F.col("n") >= minimum)


def below_reorder_check(inventory: DataFrame, product: DataFrame) -> DataFrame:
    j = inventory.select("product_id", "quantity_on_hand").join(product.select("product_id", "reorder_point"), "product_id")
    counted = j.agg(F.count_if(F.col("quantity_on_hand") < F.col("reorder_point")).alias("n"))
    return _check(counted, "below_reorder", F.col("n"), F.col("n") > 0)


def monthly_order_counts(headers: DataFrame, distinct_orders: bool = True) -> DataFrame:
    """Orders per calendar month (years pooled); ``distinct_orders`` counts each so_id once."""
    h = headers.filter(F.col("order_date").isNotNull())
    n = F.countDistinct("so_id") if distinct_orders else F.count(F.lit(1))
    return h.groupBy(F.month("order_date").cast("int").alias("month")).agg(n.alias("orders"))


def seasonality_check(monthly: DataFrame) -> DataFrame:
    winter = F.col("month").isin(*WINTER_MONTHS)
    ratio = monthly.agg(
        F.try_divide(F.avg(F.when(winter, F.col("orders"))), F.avg(F.when(~winter, F.col("orders")))).alias("v")
    )
    return _check(ratio, "seasonality", F.col("v"), F.when(F.col("v").isNotNull(), F.col("v") > SEASONALITY_FACTOR))


def orphan_check(child_name: str, child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    keys = parent.select(F.col(parent_key).alias(column)).filter(F.col(column).isNotNull()).distinct()
    orphans = child.select(column).join(keys, column, "left_anti").agg(F.count(F.lit(1)).alias("n"))
    return _check(orphans, f"orphans:{child_name}.{column}", F.col("n"), F.col("n") == 0)


def reliability_check(suppliers: DataFrame) -> DataFrame:
    lo, hi = RELIABILITY_RANGE
    mean = suppliers.agg(F.avg(F.col("reliability_score").cast("double")).alias("v"))
    return _check(mean, "supplier_reliability", F.col("v"), F.col("v").between(lo, hi))


def null_key_counts(table_name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """NULL count of each column and the table's row count, in one pass."""
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns])
    return agg.select(F.lit(table_name).alias("table_name"), F.inline(pairs), "total_rows").select(
        "table_name", "column_name", "null_count", "total_rows"
    )


def product_profile(product: DataFrame) -> DataFrame:
    return product.agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("sku").alias("distinct_skus"),
        F.countDistinct("category").alias("distinct_categories"),
        F.min("unit_cost").alias("min_cost"),
        F.max("unit_cost").alias("max_cost"),
        F.avg(F.col("unit_cost").cast("double")).alias("mean_cost"),
        F.min("reorder_point").alias("min_reorder_point"),
        F.max("reorder_point").alias("max_reorder_point"),
    )


def supplier_profile(suppliers: DataFrame) -> DataFrame:
    """Profile of supplier rows (one row per supplier_id expected)."""
    return suppliers.agg(
        F.countDistinct("supplier_id").alias("suppliers"),
        F.min("reliability_score").alias("min_reliability"),
        F.max("reliability_score").alias("max_reliability"),
        F.avg(F.col("reliability_score").cast("double")).alias("mean_reliability"),
        F.min("avg_lead_time_days").alias("min_lead_time"),
        F.max("avg_lead_time_days").alias("max_lead_time"),
        F.avg(F.col("avg_lead_time_days").cast("double")).alias("mean_lead_time"),
        F.min("defect_rate").alias("min_defect_rate"),
        F.max("defect_rate").alias("max_defect_rate"),
    )


def sales_order_profile(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Date range, orders, sites used and mean distinct lines per order with lines.

    Lines are counted per order first, so the line table is reduced to one row
    per order before it meets the (one row per so_id) headers.
    """
    per_order = lines.groupBy("so_id").agg(F.countDistinct("so_line_id").alias("n_lines"))
    h = headers.select("so_id", "order_date", "warehouse_id").distinct()
    return h.join(per_order, "so_id", "left").agg(
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.count("so_id").alias("orders"),
        F.countDistinct("warehouse_id").alias("warehouses"),
        F.avg(F.col("n_lines").cast("double")).alias("mean_lines"),
    )


def daily_activity(po_headers: DataFrame, audit: DataFrame, queue: DataFrame, day) -> DataFrame:
    d = date_lit(day)
    pos = po_headers.filter(F.col("order_date") == d).agg(F.countDistinct("po_id").alias("value"))
    start = F.to_timestamp_ntz(F.lit(f"{as_date(day).isoformat()} 00:00:00"))
    end = F.to_timestamp_ntz(F.lit(f"{(as_date(day) + dt.timedelta(days=1)).isoformat()} 00:00:00"))
    events = audit.filter((F.col("timestamp") >= start) & (F.col("timestamp") < end)).agg(F.count(F.lit(1)).alias("value"))
    pending = queue.filter(status_is("status", "pending")).agg(F.count(F.lit(1)).alias("value"))
    return (
        pos.select(F.lit("purchase_orders").alias("metric"), "value")
        .unionByName(events.select(F.lit("audit_events").alias("metric"), "value"))
        .unionByName(pending.select(F.lit("pending_approvals").alias("metric"), "value"))
    )
