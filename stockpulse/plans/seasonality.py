"""Season lengths of demand: a check of the seven days that the forecasts take for granted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecast as fc
from ..operators import seasonality as sn
from ..sources.tables import Tables
from .forecasting import AS_OF, SITE_KEYS

SERIES = ("level", "series_id")


def demand_seasonality(spark: SparkSession, data_dir: str, as_of=AS_OF, months_back: int = 12) -> DataFrame:
    """The season of all demand together, of each warehouse's and of each product's: days, strength and period in days."""
    t = Tables(spark, data_dir)
    sold = fc.daily_sales(t.sales_order_header, t.sales_order_line, as_of, months_back, keys=SITE_KEYS, keep_empty_keys=True)
    named = [("all", F.lit("all")), ("warehouse", F.nullif("warehouse_id", F.lit(""))), ("product", F.col("product_id"))]
    levels = F.inline(F.array(*[F.struct(F.lit(level).alias("level"), name.alias("series_id")) for level, name in named]))
    daily = sold.select(levels, "order_date", "units").filter("series_id is not null").groupBy(*SERIES, "order_date").agg(F.sum("units").alias("units"))
    return sn.season_lengths(fc.dense_daily_sales(daily, as_of, SERIES), SERIES)


# DuckDB SQL (tables as views by name) stating the seasons.
DEMAND_SEASONALITY_SQL = """
with h as (select distinct so_id, order_date, warehouse_id from sales_order_header
           where order_date between date '2025-07-01' and date '2026-07-01'),
l as (select distinct so_line_id, so_id, product_id, quantity from sales_order_line where product_id is not null and quantity is not null),
s as (select * from l join h using (so_id)),
d as (select 'all' as level, 'all' as series_id, order_date, sum(quantity) as units from s group by all
      union all select 'warehouse', warehouse_id, order_date, sum(quantity) from s where warehouse_id <> '' group by all
      union all select 'product', product_id, order_date, sum(quantity) from s group by all),
c as (select level, series_id, unnest(generate_series(min(order_date), date '2026-07-01', interval 1 day))::date as order_date from d group by level, series_id),
y as (select c.*, coalesce(units, 0) as units from c left join d using (level, series_id, order_date)),
r as (select level, series_id, order_date - date '2000-01-01' as day,
             rank() over (partition by level, series_id order by units) + (count(*) over (partition by level, series_id, units) - 1) / 2 as r from y),
g as (select *, avg(r) over (partition by level, series_id, p, day % p) as phase_mean, avg(r) over (partition by level, series_id, p) as mean
      from r, range(2, 15) t(p)),
v as (select level, series_id, p, count(*) as n, sum((r - phase_mean) ** 2) as w, sum((r - mean) ** 2) as t from g group by all),
f as (select *, 1 - (w / (n - p)) / (t / (n - 1)) as strength from v where n >= 180 and t > 0),
m as (select *, max(strength) over (partition by level, series_id) as most from f)
select level, series_id, n::int as days, most as strength, case when most >= 0.1 then min(p) end::int as period
from m where strength >= most - 1e-9 group by level, series_id, n, most
"""
