"""When each product's stock runs out, by its demand forecast and the orders on their way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date, round2, status_is
from ..sources.tables import Tables
from .forecasting import ensemble_cte, product_demand_forecast

AS_OF = "2026-07-01"
DAYS = 30


def expected_deliveries(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """(product_id, day, arriving): the units of pending and approved orders by their expected delivery date."""
    coming = headers.filter(status_is("status", "pending", "approved"))
    coming = coming.select("po_id", F.col("expected_delivery_date").alias("day")).filter("day is not null")
    units = lines.filter("quantity is not null").select("po_id", "product_id", "quantity")
    return units.join(coming, "po_id").groupBy("product_id", "day").agg(F.sum("quantity").alias("arriving"))


def stock_levels(demand: DataFrame, stock: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The expected stock of each product at the end of each day of ``demand`` (product_id, day, forecast).

    ``stock`` has (product_id, stock). The running totals of a product span the forecast days only.
    """
    so_far = Window.partitionBy("product_id").orderBy("day")
    rows = demand.join(deliveries, ["product_id", "day"], "left").join(stock, "product_id", "left")
    rows = rows.withColumns({"arriving": F.coalesce("arriving", F.lit(0)), "stock": F.coalesce("stock", F.lit(0))})
    level = F.col("stock") + F.sum("arriving").over(so_far) - F.sum("forecast").over(so_far)
    return rows.withColumn("level", round2(level))


def stockout_outlook(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Per forecast product: stock, deliveries and demand of the next 30 days, the lowest level and the day it runs out."""
    t = Tables(spark, data_dir)
    day = as_date(as_of)
    first, last = F.date_add(F.lit(day), 1), F.date_add(F.lit(day), DAYS)
    demand = product_demand_forecast(spark, data_dir, day, horizon=DAYS)
    demand = demand.select("product_id", F.date_add(first, F.col("step")).alias("day"), "forecast")
    stock = t.unique("inventory").groupBy("product_id").agg(F.sum("quantity_on_hand").alias("stock"))
    headers = t.purchase_order_header.filter(F.col("expected_delivery_date").between(first, last))
    levels = stock_levels(demand, stock, expected_deliveries(headers, t.purchase_order_line))
    return levels.groupBy("product_id").agg(
        F.first("stock").alias("stock"),
        F.sum("arriving").alias("incoming"),
        F.sum("forecast").alias("demand"),
        F.min("level").alias("lowest_level"),
        F.min(F.when(F.col("level") < 0, F.col("day"))).alias("runs_out_on"),
    )


# DuckDB SQL (tables as views by name) stating the outlook.
STOCKOUT_OUTLOOK_SQL = f"""
with recursive {ensemble_cte('2025-07-01', '2026-07-01', DAYS)},
held as (select product_id, sum(quantity_on_hand) as stock from (select distinct * from inventory) group by 1),
coming as (select l.product_id, h.expected_delivery_date as day, sum(l.quantity) as arriving
      from purchase_order_line l join purchase_order_header h using (po_id)
      where lower(trim(h.status)) in ('pending', 'approved') group by all),
ahead as (select product_id, date '2026-07-02' + step::int as day, forecast from ens),
levels as (select product_id, day, coalesce(stock, 0) as stock, coalesce(arriving, 0) as arriving, forecast,
             round(coalesce(stock, 0) + sum(coalesce(arriving, 0)) over w - sum(forecast) over w, 2) as level
      from ahead left join coming using (product_id, day) left join held using (product_id)
      window w as (partition by product_id order by day))
select product_id, any_value(stock)::bigint as stock, sum(arriving)::bigint as incoming, sum(forecast) as demand, min(level) as lowest_level,
       min(day) filter (where level < 0) as runs_out_on
from levels group by product_id
"""
