"""Warehouse and supplier metrics: turnover, slow movers, reliability, lead time, defects.

Every metric is computed for all warehouses or suppliers in one grouped job;
inputs are pre-aggregated per key before any join, so a large fact table is
reduced to one row per key before it meets a dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_date, safe_ratio, status_is
from .forecast import lines_with_orders


def in_window(date_col: str, as_of, days: int) -> F.Column:
    end = as_date(as_of)
    return F.col(date_col).between(F.lit(end - dt.timedelta(days=days)), F.lit(end))


def dated_sales_lines(headers: DataFrame, lines: DataFrame, as_of, days: int) -> DataFrame:
    """Sales lines (one per line ID) of orders dated in ``[as_of - days, as_of]``,
    with the order's date and site."""
    h = headers.filter(in_window("order_date", as_of, days)).select("so_id", "order_date", "warehouse_id").distinct()
    ln = lines.select("so_line_id", "so_id", "product_id", "quantity")
    return lines_with_orders(ln, h)


def inventory_turnover(
    warehouses: DataFrame, inventory: DataFrame, products: DataFrame, recent_lines: DataFrame
) -> DataFrame:
    """Per site: cost of units sold in the period over the mean value of one stock row.

    The denominator is the mean value of the site's stock rows, as the stored
    metric has always been defined; a site without a positive mean gets 0.
    """
    cost = products.select("product_id", "unit_cost")
    # Units are summed per (site, product) before the cost is attached, so a
    # best seller's many lines become one row per site ahead of the join.
    units = recent_lines.groupBy("warehouse_id", "product_id").agg(F.sum("quantity").alias("units"))
    sold = (
        units.join(cost, "product_id")
        .groupBy("warehouse_id")
        .agg(F.sum(F.col("units") * F.col("unit_cost")).alias("cogs"))
    )
    value = (
        inventory.join(cost, "product_id", "left")
        .withColumn("v", F.col("quantity_on_hand") * F.col("unit_cost"))
        .groupBy("warehouse_id")
        .agg(F.sum("v").alias("v_sum"), F.count("v").alias("v_n"))
    )
    mean_value = F.col("v_sum").cast("double") / F.col("v_n")
    return (
        warehouses.select("warehouse_id")
        .join(sold, "warehouse_id", "left")
        .join(value, "warehouse_id", "left")
        .select(
            "warehouse_id",
            F.when(
                F.col("v_n") > 0,
                F.when(mean_value > 0, F.coalesce(F.col("cogs").cast("double"), F.lit(0.0)) / mean_value).otherwise(0.0),
            )
            .otherwise(0.0)
            .alias("turnover"),
        )
    )


def supplier_delivery(suppliers: DataFrame, po_headers: DataFrame, as_of, days: int = 180, completed=("completed",)) -> DataFrame:
    """Per supplier: share of the period's orders completed, and mean promised lead time in days."""
    po = po_headers.filter(in_window("order_date", as_of, days))
    per = po.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(status_is("status", *completed)).alias("completed"),
        F.avg(F.datediff("expected_delivery_date", "order_date")).alias("lead"),
    )
    return (
        suppliers.select("supplier_id")
        .filter(F.col("supplier_id").isNotNull())
        .distinct()
        .join(per, "supplier_id", "left")
        .select(
            "supplier_id",
            safe_ratio("completed", "orders").alias("reliability"),
            F.coalesce(F.col("lead").cast("double"), F.lit(0.0)).alias("lead_time_days"),
        )
    )


def slow_moving_skus(
    products: DataFrame, inventory: DataFrame, recent_lines: DataFrame, threshold: float = 2.0
) -> DataFrame:
    """Products whose period sales are small relative to stock.

    ratio = k * units / mean_on_hand, where k is the product's number of stock
    rows: the multiplier reproduces the stored metric's join of sales to every
    stock row.  Products not sold in the period are not listed.
    """
    sold = (
        recent_lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units_sold"), F.count(F.lit(1)).alias("lines"))
    )
    stock = inventory.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("stock_rows"), F.avg("quantity_on_hand").alias("mean_on_hand")
    )
    j = products.select("product_id").distinct().join(sold, "product_id").join(stock, "product_id")
    ratio = F.try_divide(F.col("stock_rows") * F.col("units_sold").cast("double"), F.col("mean_on_hand"))
    return (
        j.filter((F.col("lines") > 0) & (F.col("stock_rows") >= 1) & (F.col("mean_on_hand") > 0))
        .withColumn("ratio", ratio)
        .filter(F.col("ratio") < threshold)
        .select("product_id", "units_sold", "stock_rows", "mean_on_hand", "ratio")
    )


def supplier_defect_rate(po_headers: DataFrame, po_lines: DataFrame, as_of, days: int = 180) -> DataFrame:
    """Defective over inspected units per supplier for orders in the period."""
    h = (
        po_headers.filter(F.col("supplier_id").isNotNull() & in_window("order_date", as_of, days))
        .select("po_id", "supplier_id")
        .distinct()
    )
    ln = (
        po_lines.filter(F.col("quantity").isNotNull() & F.col("defective_quantity").isNotNull())
        .select("po_line_id", "po_id", "quantity", "defective_quantity")
    )
    j = ln.join(h, "po_id").distinct()
    return (
        j.groupBy("supplier_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("inspected_units"),
            F.sum("defective_quantity").cast("bigint").alias("defective_units"),
        )
        .withColumn(
            "defect_rate",
            F.when(F.col("inspected_units") > 0, F.col("defective_units") / F.col("inspected_units")),
        )
    )


def metric_rows(turnover: DataFrame, delivery: DataFrame, as_of) -> DataFrame:
    """Long metric rows: (entity_type, entity_id, metric_name, metric_value, calculation_date)."""
    day = F.lit(as_date(as_of))
    wh = turnover.select(
        F.lit("warehouse").alias("entity_type"),
        F.col("warehouse_id").alias("entity_id"),
        F.lit("inventory_turnover").alias("metric_name"),
        F.col("turnover").alias("metric_value"),
    )
    pairs = F.array(
        F.struct(F.lit("reliability").alias("metric_name"), F.col("reliability").alias("metric_value")),
        F.struct(F.lit("lead_time_days").alias("metric_name"), F.col("lead_time_days").alias("metric_value")),
    )
    sup = delivery.select(
        F.lit("supplier").alias("entity_type"), F.col("supplier_id").alias("entity_id"), F.inline(pairs)
    )
    return wh.unionByName(sup).withColumn("calculation_date", day)


def refreshed_suppliers(suppliers: DataFrame, delivery: DataFrame) -> DataFrame:
    """New supplier snapshot: measured reliability and lead time (whole days) replace the
    stored scores; the defect rate is kept."""
    d = delivery.select(
        "supplier_id",
        F.col("reliability").alias("_rel"),
        F.round("lead_time_days").cast("int").alias("_lead"),
    )
    return suppliers.join(d, "supplier_id", "left").select(
        "supplier_id",
        "supplier_name",
        "contact_email",
        F.coalesce(F.col("_rel").cast("decimal(3,2)"), F.col("reliability_score")).alias("reliability_score"),
        F.coalesce("_lead", "avg_lead_time_days").alias("avg_lead_time_days"),
        "defect_rate",
        "created_at",
    )


def decision_accuracy(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Score each decision by ``1 - |actual - predicted| / predicted`` (0 unless predicted > 0).

    ``predictions`` holds ``decision_id, predicted_value``; ``outcomes`` holds
    ``decision_id, actual_value`` (a missing outcome counts as 0).  The score is
    not clamped: a large miss gives a negative score.
    """
    j = predictions.join(outcomes, "decision_id", "left").withColumn(
        "actual_value", F.coalesce(F.col("actual_value"), F.lit(0)).cast("double")
    )
    p = F.col("predicted_value").cast("double")
    score = F.when(p > 0, 1 - F.abs(F.col("actual_value") - p) / p).otherwise(F.lit(0.0))
    return j.withColumn("accuracy_score", score)
