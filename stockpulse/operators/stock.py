"""Stock position reports: status labels, headline figures, matrices and low-stock lists.

All functions take DataFrames with one row per record key (see
``sources.tables.unique_rows`` / ``unique_products``) and return DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date, safe_ratio

CRITICAL_FRACTION = 0.5


def stock_label(qty: Column, reorder_point: Column) -> Column:
    """``Critical`` below half the reorder point, ``Low`` below it, else ``Normal`` (NULLs: Normal)."""
    return (
        F.when(qty < CRITICAL_FRACTION * reorder_point, "Critical")
        .when(qty < reorder_point, "Low")
        .otherwise("Normal")
    )


def stock_rows(inventory: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stock rows joined to their product and site (exact keys; unmatched rows dropped)."""
    p = products.select("product_id", "sku", "product_name", "category", "unit_cost", "reorder_point", "reorder_quantity")
    w = warehouses.select("warehouse_id", "warehouse_name", "capacity")
    return inventory.join(p, "product_id").join(w, "warehouse_id")


def stock_status(
    inventory: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    warehouse_ids: list[str] | None = None,
    categories: list[str] | None = None,
    statuses: list[str] | None = None,
) -> DataFrame:
    rows = stock_rows(inventory, products, warehouses).withColumn(
        "stock_status", stock_label(F.col("quantity_on_hand"), F.col("reorder_point"))
    )
    if warehouse_ids:
        rows = rows.filter(F.col("warehouse_id").isin(*warehouse_ids))
    if categories:
        rows = rows.filter(F.col("category").isin(*categories))
    if statuses:
        rows = rows.filter(F.col("stock_status").isin(*statuses))
    return rows.select(
        "inventory_id", "product_id", "sku", "product_name", "category", "warehouse_id", "warehouse_name",
        "quantity_on_hand", "reorder_point", "stock_status",
    )


def stock_kpis(status: DataFrame) -> DataFrame:
    return status.agg(
        F.count(F.lit(1)).alias("stock_rows"),
        F.count_if(F.col("stock_status") == "Critical").alias("critical"),
        F.count_if(F.col("stock_status") == "Low").alias("low"),
        F.coalesce(F.sum("quantity_on_hand"), F.lit(0)).cast("bigint").alias("total_units"),
    )


def stock_matrix(status: DataFrame) -> DataFrame:
    """Units per (category, site) cell; absent pairs are empty cells."""
    return status.groupBy("category", "warehouse_name").agg(F.sum("quantity_on_hand").cast("bigint").alias("units"))


def below_reorder(qty: Column, reorder_point: Column) -> Column:
    return qty.isNotNull() & reorder_point.isNotNull() & (qty < reorder_point)


def low_stock_products(inventory: DataFrame, products: DataFrame) -> DataFrame:
    j = inventory.select("product_id", "quantity_on_hand").join(products.select("product_id", "reorder_point"), "product_id")
    flagged = j.groupBy("product_id").agg(
        F.max(below_reorder(F.col("quantity_on_hand"), F.col("reorder_point")).cast("int")).alias("below")
    )
    return flagged.agg(
        F.coalesce(F.sum("below"), F.lit(0)).cast("bigint").alias("products_below"),
        F.count(F.lit(1)).alias("products"),
    )


def lowest_stock(status_with_reorder: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows below reorder point with the least stock (a top-k report)."""
    return (
        status_with_reorder.filter(below_reorder(F.col("quantity_on_hand"), F.col("reorder_point")))
        .orderBy(F.col("quantity_on_hand").asc(), F.col("inventory_id").asc())
        .limit(n)
        .select("inventory_id", "product_id", "sku", "product_name", "warehouse_name", "quantity_on_hand", "reorder_point")
    )


def reorder_candidates(
    inventory: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    warehouse_id: str | None = None,
    below_only: bool = True,
) -> DataFrame:
    rows = stock_rows(inventory, products, warehouses)
    if warehouse_id is not None:
        rows = rows.filter(F.col("warehouse_id") == warehouse_id)
    if below_only:
        rows = rows.filter(below_reorder(F.col("quantity_on_hand"), F.col("reorder_point")))
    return rows.select(
        "inventory_id", "product_id", "sku", "product_name", "warehouse_id", "warehouse_name",
        "quantity_on_hand", "reorder_point", "reorder_quantity",
        (F.col("quantity_on_hand") - F.col("reorder_point")).alias("quantity_above_reorder"),
    )


def stockout_rate(inventory: DataFrame, as_of: str | dt.date, period_days: int = 90) -> DataFrame:
    """Share of each product's recently updated stock rows that hold zero units."""
    since = F.to_timestamp_ntz(F.lit((as_date(as_of) - dt.timedelta(days=period_days)).isoformat()))
    recent = F.col("last_updated") >= since
    return (
        inventory.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_if(recent).alias("recent_rows"),
            F.count_if(recent & (F.col("quantity_on_hand") == 0)).alias("zero_rows"),
        )
        .withColumn("stockout_rate", safe_ratio("zero_rows", "recent_rows"))
    )


def warehouse_stock_profile(warehouses: DataFrame, inventory: DataFrame) -> DataFrame:
    per_site = inventory.groupBy("warehouse_id").agg(
        F.countDistinct("product_id").alias("products"),
        F.sum("quantity_on_hand").cast("bigint").alias("total_units"),
        F.avg("quantity_on_hand").alias("mean_units"),
    )
    return warehouses.join(per_site, "warehouse_id", "left").select(
        "warehouse_id", "warehouse_name", "location", "capacity",
        F.coalesce("products", F.lit(0).cast("bigint")).alias("products"),
        F.coalesce("total_units", F.lit(0).cast("bigint")).alias("total_units"),
        "mean_units",
    )


def site_health(status: DataFrame, warehouses: DataFrame, turnover: DataFrame) -> DataFrame:
    """Per site: status counts, units, empty rows and turnover (zero counts for empty sites)."""
    per_site = status.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("stock_rows"),
        F.count_if(F.col("stock_status") == "Critical").alias("critical_rows"),
        F.count_if(F.col("stock_status") == "Low").alias("low_rows"),
        F.sum("quantity_on_hand").cast("bigint").alias("total_units"),
        F.count_if(F.col("quantity_on_hand") == 0).alias("empty_rows"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        warehouses.select("warehouse_id", "warehouse_name")
        .join(per_site, "warehouse_id", "left")
        .join(turnover.select("warehouse_id", "turnover"), "warehouse_id", "left")
        .select(
            "warehouse_id", "warehouse_name",
            *[F.coalesce(c, zero).alias(c) for c in ("stock_rows", "critical_rows", "low_rows", "total_units", "empty_rows")],
            "turnover",
        )
    )


def stock_matrix_wide(status: DataFrame, sites: list[str] | None = None) -> DataFrame:
    """The category-by-site matrix in wide form: one column per site name.

    Pass ``sites`` to fix the columns; otherwise Spark first finds the distinct
    site names (a small set) to name them.  Empty cells are NULL.
    """
    grouped = status.groupBy("category")
    pivoted = grouped.pivot("warehouse_name", sites) if sites is not None else grouped.pivot("warehouse_name")
    return pivoted.agg(F.sum("quantity_on_hand").cast("bigint"))


def stock_in_force(history: DataFrame, days: list[dt.date]) -> DataFrame:
    """Units per stock row on each of ``days``, by its newest snapshot up to that day: (inventory_id, day, quantity_on_hand).

    ``history`` holds dated snapshots. Each one is in force until the next of its row, so the days are matched within a
    row's own snapshots and no join is needed. Uncounted (NULL) snapshots leave the one before in force, and of two on one
    date the higher snapshot_id counts. A row has no stock before its first snapshot.
    """
    counted = history.filter("quantity_on_hand is not null").groupBy("inventory_id", "as_of")
    counted = counted.agg(F.max_by("quantity_on_hand", "snapshot_id").alias("quantity_on_hand"))
    until = F.lead("as_of").over(Window.partitionBy("inventory_id").orderBy("as_of"))
    in_force = lambda day: (day >= F.col("as_of")) & (F.col("until").isNull() | (day < F.col("until")))
    held = F.explode(F.filter(F.array(*[F.lit(d) for d in days]), in_force))
    return counted.withColumn("until", until).select("inventory_id", held.alias("day"), "quantity_on_hand")
