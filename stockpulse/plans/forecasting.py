"""Forecasting jobs over the tables under one folder.

Each function takes ``(spark, data_dir, ...)`` and returns a DataFrame; the
``*_run`` jobs also write their records under ``out_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import as_date, round2, stable_id
from ..operators import accuracy as acc
from ..operators import forecast as fc
from ..sources.sinks import earlier_runs, run_folder, write_and_reread
from ..sources.tables import Tables, unique_products

AS_OF = "2026-07-01"
BACKTEST_DATE = "2026-05-31"
SITE_KEYS = ("product_id", "warehouse_id")


def daily_sales(spark: SparkSession, data_dir: str, as_of=AS_OF, months_back: int | None = 12) -> DataFrame:
    """Units sold per product and order date over the look-back window."""
    t = Tables(spark, data_dir)
    return fc.daily_sales(t.sales_order_header, t.sales_order_line, as_of, months_back)


def sales_summary(spark: SparkSession, data_dir: str, as_of=AS_OF, months_back: int = 12) -> DataFrame:
    return fc.sales_summary(daily_sales(spark, data_dir, as_of, months_back))


def dense_daily_sales(spark: SparkSession, data_dir: str, as_of=AS_OF, months_back: int = 12) -> DataFrame:
    return fc.dense_daily_sales(daily_sales(spark, data_dir, as_of, months_back), as_of)


def product_series(spark: SparkSession, data_dir: str, as_of=AS_OF, months_back: int = 12) -> DataFrame:
    return fc.series(daily_sales(spark, data_dir, as_of, months_back))


def series_holt_winters(spark: SparkSession, data_dir: str, as_of=AS_OF, months_back: int = 12, horizon: int = 7) -> DataFrame:
    fc.check_horizon(horizon)
    return fc.holt_winters(product_series(spark, data_dir, as_of, months_back), horizon)


def series_damped_trend(spark: SparkSession, data_dir: str, as_of=AS_OF, months_back: int = 12, horizon: int = 7) -> DataFrame:
    fc.check_horizon(horizon)
    return fc.damped_trend(product_series(spark, data_dir, as_of, months_back), horizon)


def product_demand_forecast(
    spark: SparkSession, data_dir: str, as_of=AS_OF, months_back: int = 12, horizon: int = 7
) -> DataFrame:
    """Ensemble daily forecast per product with 80% and 95% bands."""
    fc.check_horizon(horizon)
    return fc.ensemble(product_series(spark, data_dir, as_of, months_back), horizon)


def site_demand_forecast(
    spark: SparkSession, data_dir: str, as_of=AS_OF, months_back: int = 12, horizon: int = 7
) -> DataFrame:
    """The ensemble per product and warehouse, from each site's own sales."""
    fc.check_horizon(horizon)
    t = Tables(spark, data_dir)
    daily = fc.daily_sales(t.sales_order_header, t.sales_order_line, as_of, months_back, keys=SITE_KEYS)
    out = fc.ensemble(fc.series(daily, SITE_KEYS), horizon, SITE_KEYS)
    return out.drop("hw", "dt")


def forecast_summary(spark: SparkSession, data_dir: str, as_of=AS_OF, months_back: int = 12, horizon: int = 7) -> DataFrame:
    """Per product: forecast total and daily mean next to the historical daily mean."""
    daily = daily_sales(spark, data_dir, as_of, months_back)
    totals = fc.forecast_totals(fc.series(daily), horizon)
    hist = fc.sales_summary(daily).select("product_id", "mean_units")
    return totals.join(hist, "product_id").select(
        "product_id",
        F.col("horizon_days").cast("int"),
        round2("total_forecast").alias("total_forecast"),
        round2("mean_forecast").alias("mean_forecast"),
        round2("mean_units").alias("historical_mean"),
    )


def smoothing_parameter_search(spark: SparkSession, data_dir: str, as_of=AS_OF, months_back: int = 12) -> DataFrame:
    return fc.smoothing_search(product_series(spark, data_dir, as_of, months_back))


def forecast_window_summary(spark: SparkSession, data_dir: str, start=AS_OF, horizon: int = 7) -> DataFrame:
    """Forecast demand per product in ``[start, start + horizon)``; zeros for products without points.

    The forecast is made as of the day before ``start``.
    """
    fc.check_horizon(horizon)
    begin = as_date(start)
    f = product_demand_forecast(spark, data_dir, begin - dt.timedelta(days=1), 12, horizon)
    kept = f.filter(
        (F.col("forecast_date") >= F.lit(begin)) & (F.col("forecast_date") < F.lit(begin + dt.timedelta(days=horizon)))
    )
    per = kept.groupBy("product_id").agg(F.count(F.lit(1)).alias("points"), F.sum("forecast").alias("total"))
    products = Tables(spark, data_dir).product.select("product_id").filter(F.col("product_id").isNotNull()).distinct()
    return products.join(per, "product_id", "left").select(
        "product_id",
        F.coalesce("points", F.lit(0).cast("bigint")).alias("points"),
        F.coalesce("total", F.lit(0.0)).alias("total"),
        F.coalesce(F.col("total") / F.col("points"), F.lit(0.0)).alias("mean"),
    )


def forecast_window(spark: SparkSession, data_dir: str, start=AS_OF, horizon: int = 7) -> DataFrame:
    """Forecast rows dated in ``[start, start + horizon)`` with the product name and
    both bands, by product and date; made as of the day before ``start``."""
    fc.check_horizon(horizon)
    begin = as_date(start)
    f = product_demand_forecast(spark, data_dir, begin - dt.timedelta(days=1), 12, horizon)
    kept = f.filter(
        (F.col("forecast_date") >= F.lit(begin)) & (F.col("forecast_date") < F.lit(begin + dt.timedelta(days=horizon)))
    )
    names = unique_products(Tables(spark, data_dir).product).select("product_id", "product_name")
    return kept.join(names, "product_id", "left").select(
        "product_id", "product_name", "forecast_date", "forecast", "lower_80", "upper_80", "lower_95", "upper_95"
    ).orderBy("product_id", "forecast_date")


def _backtest_sales(t: Tables, end: dt.date, horizon: int) -> DataFrame:
    """Daily sales from 12 months before ``end``, the history of a back-test, to the last day that it forecasts."""
    headers = t.sales_order_header.filter(F.col("order_date") >= F.add_months(F.lit(end), -12))
    return fc.daily_sales(headers, t.sales_order_line, end + dt.timedelta(days=horizon), None)


def backtest_points(spark: SparkSession, data_dir: str, backtest_date=BACKTEST_DATE, horizon: int = 30) -> DataFrame:
    """Forecast points made as of ``backtest_date`` matched to actual daily sales."""
    end = as_date(backtest_date)
    return _points_of(_backtest_sales(Tables(spark, data_dir), end, horizon), end, horizon)


def _points_of(actual: DataFrame, end: dt.date, horizon: int) -> DataFrame:
    history = actual.filter(
        (F.col("order_date") <= F.lit(end)) & (F.col("order_date") >= F.add_months(F.lit(end), -12))
    )
    return acc.matched_points(fc.ensemble(fc.series(history), horizon), actual)


def accuracy_of(daily: DataFrame, backtest_date, horizon: int = 30) -> DataFrame:
    """``forecast_accuracy`` from daily sales that reach from 12 months before ``backtest_date`` to the last forecast day."""
    end = as_date(backtest_date)
    actual = daily.filter(F.col("order_date") <= F.lit(end + dt.timedelta(days=horizon)))
    return acc.accuracy_metrics(_points_of(actual, end, horizon))


def forecast_accuracy(spark: SparkSession, data_dir: str, backtest_date=BACKTEST_DATE, horizon: int = 30) -> DataFrame:
    """Per product MAPE, MAE, RMSE and bias of a back-test, with grade and bias label."""
    return acc.accuracy_metrics(backtest_points(spark, data_dir, backtest_date, horizon))


def accuracy_records(points: DataFrame, backtest_date) -> DataFrame:
    """One stored record per matched forecast point."""
    day = F.lit(as_date(backtest_date))
    return points.select(
        stable_id("ACC-", "product_id", "forecast_date", day).alias("accuracy_id"),
        "product_id",
        "forecast_date",
        F.col("actual").cast("bigint").alias("actual_demand"),
        F.col("forecast").alias("predicted_demand"),
        F.abs("pct_error").cast("decimal(18,2)").alias("mape"),
        day.alias("backtest_date"),
    )


def forecast_accuracy_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, backtest_date=BACKTEST_DATE, horizon: int = 30
) -> DataFrame:
    """Back-test, store per-point records (replacing this date's) and return per-product scores."""
    out_dir = run_folder(spark, data_dir, out_dir)
    t = Tables(spark, data_dir)
    end = as_date(backtest_date)
    # The daily totals are stored once and serve both as actuals and, up to the
    # back-test date, as history.
    actual = write_and_reread(
        _backtest_sales(t, end, horizon).withColumn("backtest_date", F.lit(end)),
        f"{out_dir}/actual_daily_sales",
        "backtest_date",
        end,
    ).drop("backtest_date")
    history = actual.filter((F.col("order_date") <= F.lit(end)) & (F.col("order_date") >= F.add_months(F.lit(end), -12)))
    points = acc.matched_points(fc.ensemble(fc.series(history), horizon), actual)
    stored = write_and_reread(accuracy_records(points, end), f"{out_dir}/forecast_accuracy", "backtest_date", end)
    scored = stored.select(
        "product_id", "forecast_date", F.col("predicted_demand").alias("forecast"), F.col("actual_demand").alias("actual")
    ).withColumn("error", F.col("forecast") - F.col("actual")).withColumn(
        "pct_error", 100 * F.abs(F.col("error")) / F.col("actual")
    )
    return acc.accuracy_metrics(scored)


def accuracy_by_category(spark: SparkSession, data_dir: str, backtest_date=BACKTEST_DATE) -> DataFrame:
    products = unique_products(Tables(spark, data_dir).product)
    return acc.accuracy_by_category(backtest_points(spark, data_dir, backtest_date), products)


def accuracy_target(spark: SparkSession, data_dir: str, backtest_date=BACKTEST_DATE) -> DataFrame:
    return acc.accuracy_target(accuracy_by_category(spark, data_dir, backtest_date))


def top_volume_accuracy(spark: SparkSession, data_dir: str, as_of=AS_OF, backtest_date=BACKTEST_DATE, top: int = 200) -> DataFrame:
    summary = sales_summary(spark, data_dir, as_of)
    return acc.top_volume_accuracy(summary, forecast_accuracy(spark, data_dir, backtest_date), top)


def forecast_records(
    f: DataFrame, horizon: int | None, run_date, run_ts: str, warehouse_id: str | None = None
) -> DataFrame:
    """Stored forecast rows: prediction and bands truncated to whole units, level 0.80.

    With ``horizon`` None, ``f`` carries a ``horizon`` column per row.
    """
    day = F.lit(as_date(run_date))
    wh = F.col("warehouse_id") if "warehouse_id" in f.columns else F.lit(warehouse_id).cast("string")
    h = F.lit(horizon) if horizon is not None else F.col("horizon")
    return f.select(
        stable_id("FCST-", "product_id", wh, "forecast_date", h, day).alias("forecast_id"),
        "product_id",
        wh.alias("warehouse_id"),
        "forecast_date",
        h.cast("int").alias("forecast_horizon_days"),
        F.col("forecast").cast("int").alias("predicted_demand"),
        F.col("lower_80").cast("int").alias("confidence_interval_lower"),
        F.col("upper_80").cast("int").alias("confidence_interval_upper"),
        F.col("lower_95").cast("int").alias("confidence_95_lower"),
        F.col("upper_95").cast("int").alias("confidence_95_upper"),
        F.lit(0.80).cast("decimal(3,2)").alias("confidence_level"),
        F.to_timestamp_ntz(F.lit(run_ts)).alias("created_at"),
        day.alias("run_date"),
    )


def daily_forecast_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date=AS_OF,
    months_back: int = 12,
    by_site: bool = True,
) -> DataFrame:
    """Forecast every product (and, with ``by_site``, every product and site) over 7 and
    30 days from history up to the day before ``run_date``, and write the records into
    the ``run_date`` partition of ``<out_dir>/demand_forecast``.  A rerun replaces it.
    """
    out_dir = run_folder(spark, data_dir, out_dir)
    day = as_date(run_date)
    history_end = day - dt.timedelta(days=1)
    run_ts = f"{day.isoformat()} 01:00:00"
    t = Tables(spark, data_dir)
    # One pass over the sales lines: daily units per (product, site, date), sites
    # NULL or empty included, stored once; the product series sum it over sites
    # and the site series keep the named sites.
    by_site_daily = fc.daily_sales(
        t.sales_order_header, t.sales_order_line, history_end, months_back, keys=SITE_KEYS, keep_empty_keys=True
    )
    stored = write_and_reread(
        by_site_daily.withColumn("run_date", F.lit(day)), f"{out_dir}/daily_sales_by_site", "run_date", day
    ).drop("run_date")
    product_daily = stored.groupBy("product_id", "order_date").agg(F.sum("units").cast("bigint").alias("units"))
    records = forecast_records(_all_horizons(fc.series(product_daily), ("product_id",)), None, day, run_ts)
    if by_site:
        site_daily = stored.filter(F.col("warehouse_id").isNotNull() & (F.col("warehouse_id") != ""))
        site = _all_horizons(fc.series(site_daily, SITE_KEYS), SITE_KEYS)
        records = records.unionByName(forecast_records(site, None, day, run_ts))
    return write_and_reread(records, f"{out_dir}/demand_forecast", "run_date", day)


def _all_horizons(s: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Ensemble rows for every horizon from one fold per key.

    A step's forecast and bands do not depend on the horizon, so the 7-day
    forecast is the first 7 steps of the 30-day one: each step is emitted once
    per horizon that covers it.
    """
    longest = max(fc.HORIZONS)
    f = fc.ensemble(s, longest, keys)
    covering = F.filter(F.array(*[F.lit(h) for h in fc.HORIZONS]), lambda h: F.col("step") < h)
    return f.withColumn("horizon", F.explode(covering))


def forecast_coverage(spark: SparkSession, data_dir: str, run_date=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Forecast records that ``daily_forecast_run`` stored on ``run_date``, counted per forecast date and horizon.

    Nothing is forecast here, so a missing or partial run shows; without a run there are no rows.
    """
    path = f"{run_folder(spark, data_dir, out_dir)}/demand_forecast"
    records = earlier_runs(spark, path, "run_date", as_date(run_date) + dt.timedelta(days=1))
    if records is None:
        records = spark.createDataFrame([], "forecast_date date, forecast_horizon_days int, run_date date")
    return fc.coverage_counts(records, run_date)


def stored_forecast_accuracy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy of the forecasts that earlier runs stored, per run date and product, by later sales.

    Every stored point with a prediction and non-zero sales on its day counts, whatever its horizon and site. Writes
    one record per point with positive sales; a rerun replaces those of its run dates and leaves the others.
    """
    t = Tables(spark, data_dir)
    stored = spark.read.parquet(f"{data_dir.rstrip('/')}/demand_forecast.parquet")
    points = stored.select("forecast_id", F.to_date("created_at").alias("run_date"), "product_id", "forecast_date", "predicted_demand").distinct()
    span = stored.agg(F.min("forecast_date"), F.max("forecast_date")).first()
    headers = t.sales_order_header.filter(F.col("order_date").between(F.lit(span[0]), F.lit(span[1])))
    actual = fc.daily_sales(headers, t.sales_order_line, None, None).select("product_id", F.col("order_date").alias("forecast_date"), F.col("units").alias("actual"))
    error = F.col("predicted_demand") - F.col("actual")
    points = points.filter(F.col("predicted_demand").isNotNull()).join(actual.filter("actual <> 0"), ["product_id", "forecast_date"])
    points = points.withColumn("error", error).withColumn("pct_error", 100 * F.abs(F.col("error") / F.col("actual")))
    records = points.filter("actual > 0").select("forecast_id", "product_id", "forecast_date", "actual", "predicted_demand", "pct_error", "run_date")
    path = f"{run_folder(spark, data_dir, out_dir)}/stored_forecast_accuracy"
    records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)
    scores = points.groupBy("run_date", "product_id").agg(
        F.round(F.avg("pct_error"), 2).alias("mape"),
        F.round(F.avg(F.abs("error")), 2).alias("mae"),
        F.round(F.sqrt(F.avg(F.col("error") * F.col("error"))), 2).alias("rmse"),
        F.round(F.avg("error"), 2).alias("bias"),
        F.count("*").alias("n"),
    )
    return scores.withColumn("grade", acc.grade(F.col("mape"))).withColumn("bias_label", acc.bias_label(F.col("bias")))


# DuckDB SQL (tables as views by name) for the series queries at their defaults.
DAILY_SALES_SQL = """
with h as (select distinct so_id, order_date from sales_order_header
           where order_date between date '2025-07-01' and date '2026-07-01'),
l as (select distinct so_line_id, so_id, product_id, quantity from sales_order_line
      where product_id is not null and quantity is not null)
select l.product_id, h.order_date, sum(l.quantity)::bigint as units
from l join h on l.so_id = h.so_id group by all
"""

SALES_SUMMARY_SQL = f"""
select product_id, count(*) as points, sum(units)::bigint as total_units, sum(units) / count(*) as mean_units,
       min(order_date) as first_date, max(order_date) as last_date, count(*) >= 14 as eligible
from ({DAILY_SALES_SQL}) group by product_id
"""

DENSE_DAILY_SALES_SQL = f"""
with d as ({DAILY_SALES_SQL}),
span as (select product_id, min(order_date) as first_date from d group by product_id),
cal as (select product_id, unnest(generate_series(first_date, date '2026-07-01', interval 1 day))::date as order_date from span)
select cal.product_id, cal.order_date, coalesce(d.units, 0)::bigint as units
from cal left join d using (product_id, order_date)
"""

# The model series as DuckDB lists (date order), keys with at least 14 points.
# With ``site`` the key is product and site, joined by a unit separator.
def _series_cte(start: str, end: str, site: bool = False) -> str:
    key = "l.product_id || chr(31) || h.warehouse_id" if site else "l.product_id"
    site_filter = "and warehouse_id is not null and warehouse_id <> ''" if site else ""
    return f"""
d as (
  with h as (select distinct so_id, order_date, warehouse_id from sales_order_header
             where order_date between date '{start}' and date '{end}' {site_filter}),
  l as (select distinct so_line_id, so_id, product_id, quantity from sales_order_line
        where product_id is not null and quantity is not null)
  select {key} as product_id, h.order_date, sum(l.quantity)::bigint as units
  from l join h on l.so_id = h.so_id group by all),
s as (select product_id, list(units::double order by order_date) as y, max(order_date) as last_date, count(*)::int as n,
             stddev_pop(units::double) as sd
      from d group by product_id having count(*) >= 14)"""


def _holt_winters_cte(horizon: int) -> str:
    return f"""
hw_init as (select product_id, y, n, last_date,
                   (y[1] + y[2] + y[3] + y[4] + y[5] + y[6] + y[7]) / 7 as l0,
                   ((y[8] + y[9] + y[10] + y[11] + y[12] + y[13] + y[14]) / 7
                    - (y[1] + y[2] + y[3] + y[4] + y[5] + y[6] + y[7]) / 7) / 7 as t0
            from s),
hw_fold as (
  select product_id, y, n, last_date, 0 as t, l0 as level, t0 as trend,
         list_transform(y[1:7], lambda v: v - l0) as season
  from hw_init
  union all
  select product_id, y, n, last_date, t + 1, l2,
         0.1 * (l2 - level) + (1.0 - 0.1) * trend,
         list_transform(season, lambda sv, k: case when k = (t % 7) + 1 then 0.2 * (y[t + 1] - l2) + (1.0 - 0.2) * sv else sv end)
  from (select *, 0.3 * (y[t + 1] - season[(t % 7) + 1]) + (1.0 - 0.3) * (level + trend) as l2 from hw_fold where t < n)),
hw as (select product_id, step::int as step, (last_date + (step + 1)::int)::date as forecast_date,
              greatest(0.0, level + (step + 1) * trend + season[(step % 7) + 1]) as forecast
       from (select *, unnest(range({horizon})) as step from hw_fold where t = n))"""


def _damped_trend_cte(horizon: int) -> str:
    return f"""
dt_d as (select product_id, y, n, last_date, list_transform(range(1, n), lambda k: y[k + 1] - y[k]) as dl from s),
dt_xz as (select *, dl[1:n - 2] as xs, dl[2:n - 1] as zs from dt_d),
dt_m as (select *, list_sum(xs) / len(xs) as mx, list_sum(zs) / len(zs) as mz from dt_xz),
dt_r as (select *,
                list_sum(list_transform(list_zip(xs, zs), lambda p: (p[1] - mx) * (p[2] - mz))) as sxz,
                list_sum(list_transform(xs, lambda v: (v - mx) * (v - mx))) as sxx,
                list_sum(list_transform(zs, lambda v: (v - mz) * (v - mz))) as szz
         from dt_m),
dt_c as (select product_id, last_date, y[n] as v0, dl[n - 1] as delta0,
                case when sxx = 0 or szz = 0 then 0.9 else least(0.9, greatest(-0.9, sxz / sqrt(sxx * szz))) end as r
         from dt_r),
dt_path as (
  select product_id, last_date, r, 0 as step, v0 as v, delta0 as delta from dt_c
  union all
  select product_id, last_date, r, step + 1, greatest(0.0, v + nd), nd
  from (select *, r * delta + 0.3 * (delta - r * delta) as nd from dt_path where step < {horizon})),
dt as (select product_id, (step - 1)::int as step, (last_date + step::int)::date as forecast_date, v as forecast
       from dt_path where step >= 1)"""


def ensemble_cte(start: str, end: str, horizon: int, site: bool = False) -> str:
    return f"""{_series_cte(start, end, site)}, {_holt_winters_cte(horizon)}, {_damped_trend_cte(horizon)},
e as (select hw.product_id, hw.step, hw.forecast_date, (hw.forecast + dt.forecast) / 2 as f, hw.forecast as hwf,
             dt.forecast as dtf, s.sd * sqrt(1 + 0.1 * hw.step) as spread
      from hw join dt using (product_id, step) join s using (product_id)),
ens as (select product_id, step, forecast_date, f as forecast, hwf as hw, dtf as dt,
               greatest(0.0, f - 1.28 * spread) as lower_80, f + 1.28 * spread as upper_80,
               greatest(0.0, f - 1.96 * spread) as lower_95, f + 1.96 * spread as upper_95
        from e)"""


SERIES_HOLT_WINTERS_SQL = f"with recursive {_series_cte('2025-07-01', '2026-07-01')}, {_holt_winters_cte(7)} select * from hw"

SERIES_DAMPED_TREND_SQL = f"with recursive {_series_cte('2025-07-01', '2026-07-01')}, {_damped_trend_cte(7)} select * from dt"

PRODUCT_DEMAND_FORECAST_SQL = f"with recursive {ensemble_cte('2025-07-01', '2026-07-01', 7)} select * from ens"

SITE_DEMAND_FORECAST_SQL = f"""
with recursive {ensemble_cte('2025-07-01', '2026-07-01', 7, site=True)}
select split_part(product_id, chr(31), 1) as product_id, split_part(product_id, chr(31), 2) as warehouse_id, step,
       forecast_date, forecast, lower_80, upper_80, lower_95, upper_95
from ens
"""

FORECAST_SUMMARY_SQL = f"""
with recursive {ensemble_cte('2025-07-01', '2026-07-01', 7)},
tot as (select product_id, sum(forecast) as total from ens group by product_id),
hist as (select product_id, sum(units) / count(*) as mean_units from d group by product_id)
select product_id, 7 as horizon_days, round(total, 2) as total_forecast, round(total / 7, 2) as mean_forecast,
       round(mean_units, 2) as historical_mean
from tot join hist using (product_id)
"""

FORECAST_WINDOW_SUMMARY_SQL = f"""
with recursive {ensemble_cte('2025-06-30', '2026-06-30', 7)},
kept as (select product_id, count(*) as points, sum(forecast) as total from ens
         where forecast_date >= date '2026-07-01' and forecast_date < date '2026-07-08' group by product_id)
select p.product_id, coalesce(points, 0) as points, coalesce(total, 0.0) as total, coalesce(total / points, 0.0) as mean
from (select distinct product_id from product where product_id is not null) p left join kept using (product_id)
"""

_BACKTEST_POINTS_CTE = f"""{ensemble_cte('2025-05-31', '2026-05-31', 30)},
act as (
  with h as (select distinct so_id, order_date from sales_order_header where order_date is not null),
  l as (select distinct so_line_id, so_id, product_id, quantity from sales_order_line
        where product_id is not null and quantity is not null)
  select l.product_id, h.order_date, sum(l.quantity)::bigint as units from l join h using (so_id) group by all),
pts as (select ens.product_id, ens.forecast_date, ens.forecast - act.units as e, act.units as a,
               100 * abs(ens.forecast - act.units) / act.units as pct
        from ens join act on ens.product_id = act.product_id and ens.forecast_date = act.order_date
        where act.units <> 0)"""

FORECAST_ACCURACY_SQL = f"""
with recursive {_BACKTEST_POINTS_CTE},
m as (select product_id, round(avg(abs(pct)), 2) as mape, round(avg(abs(e)), 2) as mae, round(sqrt(avg(e * e)), 2) as rmse,
             round(avg(e), 2) as bias, count(*) as n
      from pts group by product_id)
select *, case when mape < 10 then 'excellent' when mape < 15 then 'good' when mape < 25 then 'acceptable' else 'poor' end as grade,
       case when abs(bias) < 1 then 'minimal' when bias > 0 then 'over' else 'under' end as bias_label
from m
"""

ACCURACY_BY_CATEGORY_SQL = f"""
with recursive {_BACKTEST_POINTS_CTE},
p as (select * from product where product_id is not null
      qualify row_number() over (partition by product_id order by created_at, sku) = 1)
select p.category, avg(pts.pct) as mean_mape, count(*) as points
from pts join p on pts.product_id = p.product_id where p.category is not null
group by p.category order by mean_mape, category
"""

ACCURACY_TARGET_SQL = f"""
select avg(mean_mape) as overall_mape, count(*) as categories, count(*) filter (where mean_mape < 15) as categories_on_target
from ({ACCURACY_BY_CATEGORY_SQL})
"""

TOP_VOLUME_ACCURACY_SQL = f"""
with top as (select product_id, total_units, row_number() over (order by total_units desc, product_id)::int as rank
             from ({SALES_SUMMARY_SQL}) qualify rank <= 200),
acc as ({FORECAST_ACCURACY_SQL})
select top.product_id, top.rank, top.total_units, acc.mape, acc.mape < 15 as on_target
from top left join acc using (product_id)
"""

FORECAST_WINDOW_SQL = f"""
with recursive {ensemble_cte('2025-06-30', '2026-06-30', 7)},
names as (select product_id, product_name from product where product_id is not null
          qualify row_number() over (partition by product_id order by created_at, sku) = 1)
select ens.product_id, names.product_name, forecast_date, forecast, lower_80, upper_80, lower_95, upper_95
from ens left join names using (product_id)
where forecast_date >= date '2026-07-01' and forecast_date < date '2026-07-08'
order by product_id, forecast_date
"""

FORECAST_COVERAGE_SQL = f"""
with recursive product_rows as (
  with recursive {ensemble_cte('2025-06-30', '2026-06-30', 30)} select forecast_date, step from ens),
site_rows as (
  with recursive {ensemble_cte('2025-06-30', '2026-06-30', 30, site=True)} select forecast_date, step from ens),
all_rows as (select * from product_rows union all select * from site_rows),
by_horizon as (select forecast_date, 30 as forecast_horizon_days from all_rows
               union all select forecast_date, 7 from all_rows where step < 7)
select forecast_date, forecast_horizon_days, count(*) as records from by_horizon group by all
"""

_RECORDS_SELECT = """
select 'FCST-' || substr(sha256(concat_ws('|', coalesce(product_id, '␀'), coalesce(warehouse_id, '␀'),
                                          forecast_date::varchar, horizon::varchar, '2026-07-01')), 1, 32) as forecast_id,
       product_id, warehouse_id, forecast_date, horizon as forecast_horizon_days,
       trunc(forecast)::int as predicted_demand, trunc(lower_80)::int as confidence_interval_lower,
       trunc(upper_80)::int as confidence_interval_upper, trunc(lower_95)::int as confidence_95_lower,
       trunc(upper_95)::int as confidence_95_upper, 0.80::decimal(3,2) as confidence_level,
       timestamp '2026-07-01 01:00:00' as created_at, date '2026-07-01' as run_date
from rows_h
"""

DAILY_FORECAST_RUN_SQL = f"""
with recursive product_rows as (
  with recursive {ensemble_cte('2025-06-30', '2026-06-30', 30)}
  select product_id, null::varchar as warehouse_id, step, forecast_date, forecast, lower_80, upper_80, lower_95, upper_95
  from ens),
site_rows as (
  with recursive {ensemble_cte('2025-06-30', '2026-06-30', 30, site=True)}
  select split_part(product_id, chr(31), 1) as product_id, split_part(product_id, chr(31), 2) as warehouse_id, step,
         forecast_date, forecast, lower_80, upper_80, lower_95, upper_95
  from ens),
all_rows as (select * from product_rows union all select * from site_rows),
rows_h as (select *, 30 as horizon from all_rows union all select *, 7 from all_rows where step < 7)
{_RECORDS_SELECT}
"""

SMOOTHING_PARAMETER_SEARCH_SQL = f"""
with recursive {_series_cte('2025-07-01', '2026-07-01')},
w as (select * from (values (0.1), (0.3), (0.5), (0.7), (0.9)) t(v)),
g as (select wa.v as a, wb.v as b, wg.v as gm from w wa, w wb, w wg),
c as (select s.product_id, s.y[1:s.n - 14] as fit, s.y[s.n - 13:s.n] as hold, s.n - 14 as m, g.a, g.b, g.gm
      from s, g where s.n >= 28),
i0 as (select *, (fit[1] + fit[2] + fit[3] + fit[4] + fit[5] + fit[6] + fit[7]) / 7 as l0 from c),
i1 as (select *, ((fit[8] + fit[9] + fit[10] + fit[11] + fit[12] + fit[13] + fit[14]) / 7 - l0) / 7 as t0 from i0),
fold as (
  select product_id, a, b, gm, fit, hold, m, 0 as t, l0 as level, t0 as trend,
         list_transform(fit[1:7], lambda v: v - l0) as season
  from i1
  union all
  select product_id, a, b, gm, fit, hold, m, t + 1, l2, b * (l2 - level) + (1.0 - b) * trend,
         list_transform(season, lambda sv, k: case when k = (t % 7) + 1 then gm * (fit[t + 1] - l2) + (1.0 - gm) * sv else sv end)
  from (select *, a * (fit[t + 1] - season[(t % 7) + 1]) + (1.0 - a) * (level + trend) as l2 from fold where t < m)),
fin as (select *, list_filter(list_zip(list_transform(range(14), lambda i: greatest(0.0, level + (i + 1) * trend
                                                                            + season[(i % 7) + 1])), hold),
                              lambda p: p[2] <> 0) as pairs
        from fold where t = m),
err as (select product_id, a, b, gm,
               case when len(pairs) > 0
                    then list_reduce(list_transform(pairs, lambda p: 100 * abs(p[1] - p[2]) / abs(p[2])), lambda x, y: x + y)
                         / len(pairs) end as error
        from fin),
best as (select * from err
         qualify row_number() over (partition by product_id order by error is null, error, a, b, gm) = 1)
select product_id, case when error is null then 0.3 else a end as alpha, case when error is null then 0.1 else b end as beta,
       case when error is null then 0.2 else gm end as gamma, error
from best
"""
