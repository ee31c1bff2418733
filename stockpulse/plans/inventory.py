"""Stock, warehouse and supplier reports and the metrics job over one folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date
from ..operators import metrics as mt
from ..operators import stock as st
from ..sources.sinks import overwrite_table, run_folder, write_and_reread
from ..sources.tables import Tables, table_path, unique_products

AS_OF = "2026-07-01"
TURNOVER_DAYS = 90
SUPPLIER_DAYS = 180


def _stock_inputs(t: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    return t.unique("inventory"), unique_products(t.product), t.warehouse


def stock_status(spark: SparkSession, data_dir: str, warehouse_ids=None, categories=None, statuses=None) -> DataFrame:
    """Every stock row labelled Critical, Low or Normal, with product and site details."""
    return st.stock_status(*_stock_inputs(Tables(spark, data_dir)), warehouse_ids, categories, statuses)


def stock_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.stock_kpis(stock_status(spark, data_dir))


def stock_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.stock_matrix(stock_status(spark, data_dir))


def stock_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units on hand by category (rows) and site name (one column per site)."""
    return st.stock_matrix_wide(stock_status(spark, data_dir))


def low_stock_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return st.low_stock_products(t.inventory, unique_products(t.product))


def lowest_stock(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return st.lowest_stock(stock_status(spark, data_dir), n)


def reorder_candidates(spark: SparkSession, data_dir: str, warehouse_id: str | None = None, below_only: bool = True) -> DataFrame:
    return st.reorder_candidates(*_stock_inputs(Tables(spark, data_dir)), warehouse_id, below_only)


def stockout_rate(spark: SparkSession, data_dir: str, as_of=AS_OF, period_days: int = 90) -> DataFrame:
    return st.stockout_rate(Tables(spark, data_dir).unique("inventory"), as_of, period_days)


def warehouse_stock_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return st.warehouse_stock_profile(t.warehouse, t.unique("inventory"))


def _recent_lines(t: Tables, as_of, days: int) -> DataFrame:
    return mt.dated_sales_lines(t.sales_order_header, t.sales_order_line, as_of, days)


def warehouse_turnover(spark: SparkSession, data_dir: str, as_of=AS_OF, period_days: int = TURNOVER_DAYS) -> DataFrame:
    t = Tables(spark, data_dir)
    inv, prod, wh = _stock_inputs(t)
    return mt.inventory_turnover(wh, inv, prod, _recent_lines(t, as_of, period_days))


def supplier_delivery(spark: SparkSession, data_dir: str, as_of=AS_OF, period_days: int = SUPPLIER_DAYS) -> DataFrame:
    t = Tables(spark, data_dir)
    return mt.supplier_delivery(t.supplier_master, t.purchase_order_header, as_of, period_days)


def metrics(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Dated metric rows: turnover per warehouse, reliability and lead time per supplier."""
    return mt.metric_rows(warehouse_turnover(spark, data_dir, as_of), supplier_delivery(spark, data_dir, as_of), as_of)


def inventory_health_report(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return st.site_health(stock_status(spark, data_dir), t.warehouse, warehouse_turnover(spark, data_dir, as_of))


def slow_moving_skus(spark: SparkSession, data_dir: str, as_of=AS_OF, period_days: int = 90, threshold: float = 2.0) -> DataFrame:
    t = Tables(spark, data_dir)
    return mt.slow_moving_skus(t.product, t.unique("inventory"), _recent_lines(t, as_of, period_days), threshold)


def supplier_defect_rate(spark: SparkSession, data_dir: str, as_of=AS_OF, period_days: int = SUPPLIER_DAYS) -> DataFrame:
    t = Tables(spark, data_dir)
    return mt.supplier_defect_rate(t.purchase_order_header, t.purchase_order_line, as_of, period_days)


def supplier_scorecard(spark: SparkSession, data_dir: str, performance: str | None = None) -> DataFrame:
    """Suppliers with their stored scores; ``Alert`` when reliability < 0.85 or defects > 0.05."""
    s = Tables(spark, data_dir).unique("supplier_master")
    alert = (F.col("reliability_score") < 0.85) | (F.col("defect_rate") > 0.05)
    out = s.select(
        "supplier_id", "supplier_name", "reliability_score", "avg_lead_time_days", "defect_rate",
        F.when(F.coalesce(alert, F.lit(False)), "Alert").otherwise("Good").alias("performance"),
    )
    if performance is not None:
        out = out.filter(F.col("performance") == performance)
    return out.orderBy(F.col("reliability_score").desc_nulls_last(), F.col("supplier_id").asc())


def reliability_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Supplier counts over ``bins`` equal bins of reliability on [0, 1]."""
    s = supplier_scorecard(spark, data_dir).filter(F.col("reliability_score").isNotNull())
    b = F.least(F.floor(F.col("reliability_score") * bins), F.lit(bins - 1)).cast("int")
    return (
        s.groupBy(b.alias("bin"))
        .agg(F.count(F.lit(1)).alias("suppliers"))
        .select("bin", (F.col("bin") / bins).alias("bin_start"), ((F.col("bin") + 1) / bins).alias("bin_end"), "suppliers")
    )


def supplier_risk_review(spark: SparkSession, data_dir: str, as_of=AS_OF, spend_days: int = 30) -> DataFrame:
    """Stored scores next to measured reliability, lead time, defect rate and recent spend."""
    t = Tables(spark, data_dir)
    card = supplier_scorecard(spark, data_dir).select("supplier_id", "supplier_name", "performance")
    delivery = supplier_delivery(spark, data_dir, as_of).select(
        "supplier_id", F.col("reliability").alias("measured_reliability"), F.col("lead_time_days").alias("measured_lead_time")
    )
    defects = supplier_defect_rate(spark, data_dir, as_of).select("supplier_id", F.col("defect_rate").alias("measured_defect_rate"))
    since = as_date(as_of) - dt.timedelta(days=spend_days)
    spend = (
        t.purchase_order_header.filter(F.col("order_date") >= F.lit(since))
        .groupBy("supplier_id")
        .agg(F.sum("total_amount").alias("spend"))
    )
    out = card.join(delivery, "supplier_id", "left").join(defects, "supplier_id", "left").join(spend, "supplier_id", "left")
    at_risk = (
        (F.col("performance") == "Alert")
        | F.coalesce(F.col("measured_defect_rate") > 0.05, F.lit(False))
        | F.coalesce(F.col("measured_reliability") < 0.85, F.lit(False))
    )
    return out.select(
        "supplier_id", "supplier_name", "performance", "measured_reliability", "measured_lead_time", "measured_defect_rate",
        F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(22,2)").alias("spend_30d"),
        at_risk.alias("at_risk"),
    )


def metrics_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=AS_OF) -> DataFrame:
    """Store the dated metric rows (replacing the ``as_of`` partition), write a refreshed
    supplier snapshot for ``as_of`` and list slow-moving SKUs; returns the metric rows."""
    out_dir = run_folder(spark, data_dir, out_dir)
    t = Tables(spark, data_dir)
    day = as_date(as_of)
    stored = write_and_reread(metrics(spark, data_dir, as_of), f"{out_dir}/inventory_metrics", "calculation_date", day)
    delivery = supplier_delivery(spark, data_dir, as_of)
    overwrite_table(mt.refreshed_suppliers(t.unique("supplier_master"), delivery), f"{out_dir}/supplier_snapshots/as_of={day}")
    overwrite_table(slow_moving_skus(spark, data_dir, as_of), f"{out_dir}/slow_moving_skus/as_of={day}")
    return stored.select("entity_type", "entity_id", "metric_name", "metric_value", "calculation_date")


def turnover_trend(
    spark: SparkSession,
    data_dir: str,
    as_of=AS_OF,
    periods: int = 12,
    baseline_periods: int = 6,
    target: float = 0.10,
    period_days: int = TURNOVER_DAYS,
) -> DataFrame:
    """Turnover per warehouse on each of the last ``periods`` month ends up to ``as_of``, set against a baseline.

    A period's turnover is the cost of what was sold in the ``period_days`` up to its end over the mean value of a stock
    row on that day, as the snapshots tell it; it is 0 without stock of any value. The baseline is the mean of the first
    ``baseline_periods``, and ``on_target`` tells whether the gain over it reaches ``target``.

    Each sales line is assigned to every period whose window holds its date (about three), so all periods come from one
    grouped aggregate.
    """
    t = Tables(spark, data_dir)
    inv, prod, wh = _stock_inputs(t)
    end = as_date(as_of)
    ends = sorted({_month_back(end, k) for k in range(periods)})
    first = ends[0] - dt.timedelta(days=period_days)
    lines = mt.dated_sales_lines(t.sales_order_header, t.sales_order_line, end, (end - first).days)
    ends_col = F.array(*[F.lit(e) for e in ends])
    tagged = lines.withColumn(
        "period_end",
        F.explode(F.filter(ends_col, lambda e: (F.col("order_date") <= e) & (F.col("order_date") >= F.date_sub(e, period_days)))),
    )
    cost = prod.select("product_id", "unit_cost")
    units = tagged.groupBy("warehouse_id", "period_end", "product_id").agg(F.sum("quantity").alias("units"))
    sold = (
        units.join(cost, "product_id")
        .groupBy("warehouse_id", "period_end")
        .agg(F.sum(F.col("units") * F.col("unit_cost")).alias("cogs"))
    )
    history = spark.read.parquet(table_path(data_dir, "inventory_history"))
    placed = inv.select("inventory_id", "product_id", "warehouse_id").join(cost, "product_id", "left")
    value = (
        st.stock_in_force(history, ends)
        .join(placed, "inventory_id")
        .groupBy("warehouse_id", F.col("day").alias("period_end"))
        .agg(F.avg((F.col("quantity_on_hand") * F.col("unit_cost")).cast("double")).alias("mean_value"))
    )
    grid = wh.select("warehouse_id", F.explode(ends_col).alias("period_end"))
    sites = Window.partitionBy("warehouse_id")
    earlier = F.when(F.col("period_end").isin(*ends[:baseline_periods]), F.col("turnover"))
    turnover = F.when(F.col("mean_value") > 0, F.coalesce(F.col("cogs").cast("double"), F.lit(0.0)) / F.col("mean_value")).otherwise(0.0)
    out = (
        grid.join(sold, ["warehouse_id", "period_end"], "left")
        .join(value, ["warehouse_id", "period_end"], "left")
        .select("warehouse_id", "period_end", turnover.alias("turnover"))
        .withColumn("change_vs_previous", F.col("turnover") - F.lag("turnover").over(sites.orderBy("period_end")))
        .withColumn("baseline_turnover", F.avg(earlier).over(sites))
    )
    improvement = F.try_divide(F.col("turnover") - F.col("baseline_turnover"), F.col("baseline_turnover"))
    return out.withColumn("improvement", improvement).withColumn("on_target", F.col("improvement") >= target)


def _month_back(day: dt.date, k: int) -> dt.date:
    """The same day ``k`` months earlier, clamped to the month's last day."""
    y, m = divmod(day.year * 12 + day.month - 1 - k, 12)
    m += 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(day.day, last))


def stockout_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unbroken run of snapshot dates on which a product had no stock at a site, and when it had some again."""
    keys = ["product_id", "warehouse_id"]
    placed = Tables(spark, data_dir).unique("inventory").select("inventory_id", *keys).dropna()
    history = spark.read.parquet(f"{data_dir.rstrip('/')}/inventory_history.parquet").distinct()
    stock = history.filter("quantity_on_hand is not null").join(placed, "inventory_id").groupBy(*keys, "as_of").agg(F.sum("quantity_on_hand").alias("stock"))
    dates = Window.partitionBy(*keys).orderBy("as_of")
    empty = F.col("stock") <= 0
    # All dates of one incident follow the same number of dates with stock.
    runs = stock.select(*keys, "as_of", empty.alias("empty"), F.count_if(~empty).over(dates).alias("run"), F.lead("as_of").over(dates).alias("next"))
    return runs.filter("empty").groupBy(*keys, "run").agg(
        F.min("as_of").alias("first_date"),
        F.max("as_of").alias("last_date"),
        F.count("*").alias("snapshots"),
        F.max_by("next", "as_of").alias("recovered_on"),
    ).drop("run")


# DuckDB SQL (tables as views by name) stating what the queries above return.
UNIQUE_PRODUCT_SQL = """
select * from product where product_id is not null
qualify row_number() over (partition by product_id order by created_at, sku) = 1
"""

STOCK_STATUS_SQL = f"""
with p as ({UNIQUE_PRODUCT_SQL}), i as (select distinct * from inventory)
select i.inventory_id, i.product_id, p.sku, p.product_name, p.category, i.warehouse_id, w.warehouse_name,
       i.quantity_on_hand, p.reorder_point,
       case when i.quantity_on_hand < 0.5 * p.reorder_point then 'Critical'
            when i.quantity_on_hand < p.reorder_point then 'Low' else 'Normal' end as stock_status
from i join p on i.product_id = p.product_id join warehouse w on i.warehouse_id = w.warehouse_id
"""

STOCK_KPIS_SQL = f"""
select count(*) as stock_rows, count(*) filter (where stock_status = 'Critical') as critical,
       count(*) filter (where stock_status = 'Low') as low, coalesce(sum(quantity_on_hand), 0) as total_units
from ({STOCK_STATUS_SQL})
"""

STOCK_MATRIX_SQL = f"""
select category, warehouse_name, sum(quantity_on_hand) as units from ({STOCK_STATUS_SQL}) group by all
"""

LOW_STOCK_PRODUCTS_SQL = f"""
with p as ({UNIQUE_PRODUCT_SQL})
select count(distinct i.product_id) filter (where i.quantity_on_hand < p.reorder_point) as products_below,
       count(distinct i.product_id) as products
from inventory i join p on i.product_id = p.product_id
"""

LOWEST_STOCK_SQL = f"""
select inventory_id, product_id, sku, product_name, warehouse_name, quantity_on_hand, reorder_point
from ({STOCK_STATUS_SQL}) where quantity_on_hand < reorder_point
order by quantity_on_hand, inventory_id limit 10
"""

REORDER_CANDIDATES_SQL = f"""
with p as ({UNIQUE_PRODUCT_SQL}), i as (select distinct * from inventory)
select i.inventory_id, i.product_id, p.sku, p.product_name, i.warehouse_id, w.warehouse_name, i.quantity_on_hand,
       p.reorder_point, p.reorder_quantity, i.quantity_on_hand - p.reorder_point as quantity_above_reorder
from i join p on i.product_id = p.product_id join warehouse w on i.warehouse_id = w.warehouse_id
where i.quantity_on_hand < p.reorder_point
"""

STOCKOUT_RATE_SQL = """
with i as (select distinct * from inventory where product_id is not null)
select product_id,
       count(*) filter (where last_updated >= timestamp '2026-04-02 00:00:00') as recent_rows,
       count(*) filter (where last_updated >= timestamp '2026-04-02 00:00:00' and quantity_on_hand = 0) as zero_rows,
       coalesce(zero_rows / nullif(recent_rows, 0), 0) as stockout_rate
from i group by product_id
"""

WAREHOUSE_STOCK_PROFILE_SQL = """
with i as (select distinct * from inventory)
select w.warehouse_id, w.warehouse_name, w.location, w.capacity, count(distinct i.product_id) as products,
       coalesce(sum(i.quantity_on_hand), 0) as total_units, avg(i.quantity_on_hand) as mean_units
from warehouse w left join i on i.warehouse_id = w.warehouse_id
group by all
"""

SUPPLIER_SCORECARD_SQL = """
select supplier_id, supplier_name, reliability_score, avg_lead_time_days, defect_rate,
       case when reliability_score < 0.85 or defect_rate > 0.05 then 'Alert' else 'Good' end as performance
from (select distinct * from supplier_master)
order by reliability_score desc nulls last, supplier_id
"""

RELIABILITY_HISTOGRAM_SQL = """
with s as (select distinct * from supplier_master where reliability_score is not null),
b as (select least(floor(reliability_score * 20), 19)::int as bin from s)
select bin, bin / 20 as bin_start, (bin + 1) / 20 as bin_end, count(*) as suppliers from b group by bin
"""

SUPPLIER_DEFECT_RATE_SQL = """
with h as (select distinct po_id, supplier_id from purchase_order_header
           where supplier_id is not null and order_date between date '2026-01-02' and date '2026-07-01'),
l as (select distinct po_line_id, po_id, quantity, defective_quantity from purchase_order_line
      where quantity is not null and defective_quantity is not null)
select h.supplier_id, sum(l.quantity) as inspected_units, sum(l.defective_quantity) as defective_units,
       case when sum(l.quantity) > 0 then sum(l.defective_quantity) / sum(l.quantity) end as defect_rate
from l join h on l.po_id = h.po_id group by h.supplier_id
"""

SLOW_MOVING_SKUS_SQL = """
with lines as (
  select distinct l.so_line_id, l.so_id, l.product_id, l.quantity
  from sales_order_line l join sales_order_header h on l.so_id = h.so_id
  where h.order_date between date '2026-04-02' and date '2026-07-01' and l.product_id is not null),
sold as (select product_id, sum(quantity) as units_sold, count(*) as n from lines group by product_id),
stock as (select product_id, count(*) as stock_rows, avg(quantity_on_hand) as mean_on_hand
          from (select distinct * from inventory) group by product_id)
select p.product_id, s.units_sold, k.stock_rows, k.mean_on_hand, k.stock_rows * s.units_sold / k.mean_on_hand as ratio
from (select distinct product_id from product) p join sold s using (product_id) join stock k using (product_id)
where k.mean_on_hand > 0 and k.stock_rows * s.units_sold / k.mean_on_hand < 2.0
"""

WAREHOUSE_TURNOVER_SQL = f"""
with p as ({UNIQUE_PRODUCT_SQL}),
lines as (
  select distinct l.so_line_id, l.so_id, l.product_id, l.quantity, h.warehouse_id
  from sales_order_line l join (select distinct so_id, order_date, warehouse_id from sales_order_header) h on l.so_id = h.so_id
  where h.order_date between date '2026-04-02' and date '2026-07-01'),
sold as (select warehouse_id, sum(quantity * unit_cost) as cogs from lines join p using (product_id) group by warehouse_id),
val as (select i.warehouse_id, avg(i.quantity_on_hand * p.unit_cost) as mean_value
        from (select distinct * from inventory) i left join p using (product_id) group by i.warehouse_id)
select w.warehouse_id, case when v.mean_value > 0 then coalesce(s.cogs, 0) / v.mean_value else 0 end as turnover
from warehouse w left join sold s using (warehouse_id) left join val v using (warehouse_id)
"""

SUPPLIER_DELIVERY_SQL = """
with po as (select * from purchase_order_header where order_date between date '2026-01-02' and date '2026-07-01'),
per as (select supplier_id, count(*) as orders, count(*) filter (where lower(trim(status)) = 'completed') as done,
               avg(expected_delivery_date - order_date) as lead
        from po group by supplier_id)
select s.supplier_id, coalesce(done / nullif(orders, 0), 0) as reliability, coalesce(lead, 0) as lead_time_days
from (select distinct supplier_id from supplier_master where supplier_id is not null) s left join per using (supplier_id)
"""

METRICS_SQL = f"""
select 'warehouse' as entity_type, warehouse_id as entity_id, 'inventory_turnover' as metric_name,
       turnover as metric_value, date '2026-07-01' as calculation_date from ({WAREHOUSE_TURNOVER_SQL})
union all
select 'supplier', supplier_id, 'reliability', reliability, date '2026-07-01' from ({SUPPLIER_DELIVERY_SQL})
union all
select 'supplier', supplier_id, 'lead_time_days', lead_time_days, date '2026-07-01' from ({SUPPLIER_DELIVERY_SQL})
"""

INVENTORY_HEALTH_REPORT_SQL = f"""
with s as ({STOCK_STATUS_SQL}),
per as (select warehouse_id, count(*) as stock_rows, count(*) filter (where stock_status = 'Critical') as critical_rows,
               count(*) filter (where stock_status = 'Low') as low_rows, sum(quantity_on_hand) as total_units,
               count(*) filter (where quantity_on_hand = 0) as empty_rows
        from s group by warehouse_id)
select w.warehouse_id, w.warehouse_name, coalesce(stock_rows, 0) as stock_rows, coalesce(critical_rows, 0) as critical_rows,
       coalesce(low_rows, 0) as low_rows, coalesce(total_units, 0) as total_units, coalesce(empty_rows, 0) as empty_rows,
       t.turnover
from warehouse w left join per using (warehouse_id) left join ({WAREHOUSE_TURNOVER_SQL}) t using (warehouse_id)
"""

SUPPLIER_RISK_REVIEW_SQL = f"""
with card as ({SUPPLIER_SCORECARD_SQL}), d as ({SUPPLIER_DELIVERY_SQL}), x as ({SUPPLIER_DEFECT_RATE_SQL}),
spend as (select supplier_id, sum(total_amount) as spend from purchase_order_header
          where order_date >= date '2026-06-01' group by supplier_id)
select c.supplier_id, c.supplier_name, c.performance, d.reliability as measured_reliability,
       d.lead_time_days as measured_lead_time, x.defect_rate as measured_defect_rate,
       coalesce(spend.spend, 0) as spend_30d,
       (c.performance = 'Alert' or coalesce(x.defect_rate > 0.05, false) or coalesce(d.reliability < 0.85, false)) as at_risk
from card c left join d using (supplier_id) left join x using (supplier_id) left join spend using (supplier_id)
"""

TURNOVER_TREND_SQL = f"""
with p as ({UNIQUE_PRODUCT_SQL}),
ends as (select (date '2026-07-01' - to_months(k::int))::date as period_end from range(12) t(k)),
h as (select distinct so_id, order_date, warehouse_id from sales_order_header
      where order_date between (select min(period_end) from ends) - 90 and date '2026-07-01'),
lines as (select distinct l.so_line_id, l.so_id, l.product_id, l.quantity, h.order_date, h.warehouse_id
          from sales_order_line l join h using (so_id)),
tagged as (select lines.*, ends.period_end from lines join ends
           on lines.order_date between ends.period_end - 90 and ends.period_end),
sold as (select warehouse_id, period_end, sum(quantity * unit_cost) as cogs from tagged join p using (product_id) group by all),
snap as (select inventory_id, as_of, arg_max(quantity_on_hand, snapshot_id) as q from inventory_history
         where quantity_on_hand is not null group by all),
held as (select *, lead(as_of) over (partition by inventory_id order by as_of) as until from snap),
val as (select i.warehouse_id, e.period_end, avg((h.q * p.unit_cost)::double) as mean_value
        from held h join ends e on e.period_end >= h.as_of and e.period_end < coalesce(h.until, date '9999-01-01')
        join (select distinct * from inventory) i using (inventory_id) left join p on i.product_id = p.product_id group by all),
grid as (select w.warehouse_id, e.period_end from warehouse w join ends e on true),
t as (select g.warehouse_id, g.period_end,
             case when v.mean_value > 0 then coalesce(s.cogs, 0)::double / v.mean_value else 0.0 end as turnover
      from grid g left join sold s using (warehouse_id, period_end) left join val v using (warehouse_id, period_end)),
b as (select *, turnover - lag(turnover) over (partition by warehouse_id order by period_end) as change_vs_previous,
             avg(case when period_end in (select period_end from ends order by period_end limit 6) then turnover end)
                 over (partition by warehouse_id) as baseline_turnover
      from t)
select warehouse_id, period_end, turnover, change_vs_previous, baseline_turnover,
       (turnover - baseline_turnover) / nullif(baseline_turnover, 0) as improvement,
       (turnover - baseline_turnover) / nullif(baseline_turnover, 0) >= 0.1 as on_target
from b
"""

STOCK_MATRIX_WIDE_SQL = f"""
pivot (select category, warehouse_name, quantity_on_hand from ({STOCK_STATUS_SQL}))
on warehouse_name using sum(quantity_on_hand)::bigint group by category
"""
