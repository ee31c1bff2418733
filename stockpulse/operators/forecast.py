"""Demand series and forecasts for every product (or product and site) in one job.

The daily series of each key is short and bounded: at most one point per day of
look-back, however many sales lines feed it.  So after one grouped aggregate the
series of a key is held as a sorted array and the recurrences run as Spark
higher-order functions (``aggregate`` over the array) on the JVM, one row per
key, with no Python in the loop.

Models (``y[0..n-1]`` is the date-ordered series, points taken as consecutive):

* Holt-Winters: additive level, trend and 7-day season with fixed weights
  (0.3, 0.1, 0.2); forecast ``max(0, L + (i+1)T + S[i mod 7])``.
* Damped trend: the last change, damped each step by the lag-1 correlation
  of the changes (clamped to [-0.9, 0.9]); the path is floored at 0.
* Ensemble: the mean of the two, with bands ``z * stddev_pop(y) * sqrt(1 + 0.1 i)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import as_date

HORIZONS = (7, 30)
MIN_POINTS = 14
SEASON = 7
# Fixed smoothing weights of the seasonal model: level, trend, season.
HW_WEIGHTS = (0.3, 0.1, 0.2)
# Share of the undamped change kept each step by the damped-trend model.
DAMPING_MIX = 0.3
# Bound on the lag-1 correlation of the changes.
MAX_CORRELATION = 0.9
# z-scores of the 80% and 95% bands, and the band's growth per step.
Z_80 = 1.28
Z_95 = 1.96
BAND_GROWTH = 0.1


def check_horizon(horizon: int) -> int:
    if horizon not in HORIZONS:
        raise ValueError(f"horizon must be one of {HORIZONS}, got {horizon!r}")
    return horizon


def daily_sales(
    headers: DataFrame,
    lines: DataFrame,
    as_of: str | dt.date | None = None,
    months_back: int | None = 12,
    keys: tuple[str, ...] = ("product_id",),
    keep_empty_keys: bool = False,
) -> DataFrame:
    """Units sold per key and order date: ``(*keys, order_date, units)``.

    Orders dated in ``[as_of - months_back months, as_of]`` (no window when
    ``as_of`` is None), any status and site.  A repeated order or line counts
    once; lines with a NULL product or quantity are dropped; quantities are
    summed as stored, so returns reduce the total.  Header keys other than
    ``so_id`` and ``order_date`` (e.g. ``warehouse_id``) are taken from the
    header, and a NULL or empty one drops the order unless ``keep_empty_keys``.
    """
    header_keys = [k for k in keys if k in headers.columns and k not in lines.columns]
    h = headers.filter(F.col("order_date").isNotNull())
    if as_of is not None:
        end = F.lit(as_date(as_of))
        h = h.filter(F.col("order_date") <= end)
        if months_back is not None:
            h = h.filter(F.col("order_date") >= F.add_months(end, -months_back))
    for k in header_keys if not keep_empty_keys else ():
        h = h.filter(F.col(k).isNotNull() & (F.col(k) != ""))
    h = h.select("so_id", "order_date", *header_keys).distinct()
    ln = lines.filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull()).select(
        "so_line_id", "so_id", "product_id", "quantity"
    )
    joined = lines_with_orders(ln, h)
    return joined.groupBy(*keys, "order_date").agg(F.sum("quantity").cast("bigint").alias("units"))


def lines_with_orders(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Each sales line once, with the columns of its order; both frames hold only the columns that are needed.

    Repeated records are exact copies, so removing them is a DISTINCT over these few columns.  Lines are dealt by their
    order over all shuffle partitions, which serves the join and the DISTINCT alike.  Left to adaptive execution, small
    compressed partitions would be merged into ones of millions of lines, and each task sorts and hashes all of its own.
    """
    return lines.repartition(full_partitions(lines.sparkSession), "so_id").join(headers, "so_id").distinct()


def sales_summary(daily: DataFrame, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Points, total, mean per selling day, first and last date, and eligibility."""
    return (
        daily.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.sum("units").cast("bigint").alias("total_units"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
        .select(
            *keys,
            "points",
            "total_units",
            (F.col("total_units") / F.col("points")).alias("mean_units"),
            "first_date",
            "last_date",
            (F.col("points") >= MIN_POINTS).alias("eligible"),
        )
    )


def dense_daily_sales(
    daily: DataFrame, as_of: str | dt.date, keys: tuple[str, ...] = ("product_id",)
) -> DataFrame:
    """Every calendar day from a key's first sale to ``as_of``, gaps filled with 0.

    The calendar of a key is generated on the key's own row (``sequence``) and
    its observed days are attached by one left join on (key, date), so no key's
    days are gathered into one task.
    """
    end = F.lit(as_date(as_of))
    spans = daily.groupBy(*keys).agg(F.min("order_date").alias("first_date"))
    calendar = spans.select(*keys, F.explode(F.sequence("first_date", F.greatest("first_date", end))).alias("order_date"))
    calendar = calendar.filter(F.col("order_date") <= end)
    return calendar.join(daily, [*keys, "order_date"], "left").select(
        *keys, "order_date", F.coalesce("units", F.lit(0).cast("bigint")).alias("units")
    )


def series(daily: DataFrame, keys: tuple[str, ...] = ("product_id",), min_points: int = MIN_POINTS) -> DataFrame:
    """One row per key with ``y`` (units in date order, as doubles), ``n``,
    ``last_date`` and ``sd`` (population standard deviation of ``y``).

    Keys with fewer than ``min_points`` dates are left out.
    """
    pts = F.array_sort(F.collect_list(F.struct("order_date", F.col("units").cast("double").alias("y"))))
    out = (
        daily.groupBy(*keys)
        .agg(pts.alias("pts"))
        .select(
            *keys,
            F.col("pts.y").alias("y"),
            F.size("pts").alias("n"),
            F.element_at("pts", -1)["order_date"].alias("last_date"),
        )
        .filter(F.col("n") >= min_points)
    )
    # Population standard deviation from the date-ordered array (two passes), so
    # the result does not depend on the order in which partial sums are merged.
    out = spread(out, keys).withColumn("_mean", _mean(F.col("y")))
    sq = F.aggregate("y", F.lit(0.0), lambda acc, v: acc + (v - F.col("_mean")) * (v - F.col("_mean")))
    return out.withColumn("sd", F.sqrt(sq / F.col("n"))).drop("_mean")


def full_partitions(spark: SparkSession) -> int:
    """The number of shuffle partitions, and at least one for each core."""
    setting = str(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    n = int(setting) if setting.isdigit() else 200
    try:
        n = max(n, spark.sparkContext.defaultParallelism)
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) use the shuffle setting.
        pass
    return n


def spread(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Hash-partition one-row-per-key data over all shuffle partitions.

    The series table is small in bytes (one row per key) but the model folds
    over it are CPU-heavy; adaptive execution would otherwise coalesce it into
    very few partitions and run the folds in a handful of tasks.  A shuffle
    with an explicit partition count is never coalesced.
    """
    # Partition on a hash of the keys rather than the keys themselves: a
    # repartition on the grouping keys would be folded into the grouping's own
    # (coalescible) exchange.
    return df.repartition(full_partitions(df.sparkSession), F.xxhash64(*keys))


def _mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)


def _weights(alpha, beta, gamma) -> tuple[Column, Column, Column]:
    return tuple(F.lit(float(w)) if isinstance(w, (int, float)) else w for w in (alpha, beta, gamma))


def with_holt_winters(df: DataFrame, y: str, horizon: int, out: str, alpha=HW_WEIGHTS[0], beta=HW_WEIGHTS[1], gamma=HW_WEIGHTS[2]) -> DataFrame:
    """Add ``out``: the seasonal model's forecast array of length ``horizon`` for series ``y``.

    Each stage is its own projection so the fold over the series runs once per
    row (Catalyst does not inline non-trivial expressions into several uses).
    ``alpha``, ``beta`` and ``gamma`` may be numbers or columns.
    """
    a, b, g = _weights(alpha, beta, gamma)
    one = F.lit(1.0)
    df = df.withColumn("_hw_l0", _mean(F.slice(y, 1, SEASON)))
    df = df.withColumn(
        "_hw_start",
        F.struct(
            F.col("_hw_l0").alias("level"),
            ((_mean(F.slice(y, SEASON + 1, SEASON)) - F.col("_hw_l0")) / SEASON).alias("trend"),
            F.transform(F.slice(y, 1, SEASON), lambda x: x - F.col("_hw_l0")).alias("season"),
            F.lit(0).alias("idx"),
        ),
    )

    def merge(acc: Column, x: Column) -> Column:
        j = acc["idx"] % SEASON
        s_j = F.element_at(acc["season"], j + 1)
        level = a * (x - s_j) + (one - a) * (acc["level"] + acc["trend"])

        def advance(new_level: Column) -> Column:
            trend = b * (new_level - acc["level"]) + (one - b) * acc["trend"]
            season = F.transform(
                acc["season"], lambda s, k: F.when(k == j, g * (x - new_level) + (one - g) * s).otherwise(s)
            )
            return F.struct(
                new_level.alias("level"), trend.alias("trend"), season.alias("season"), (acc["idx"] + 1).alias("idx")
            )

        # The new level is bound once (as the element of a one-element array)
        # instead of being re-evaluated in the trend and in every season slot.
        return F.element_at(F.transform(F.array(level), advance), 1)

    df = df.withColumn("_hw_end", F.aggregate(F.col(y), F.col("_hw_start"), merge))
    fin = F.col("_hw_end")
    df = df.withColumn(
        out,
        F.transform(
            F.sequence(F.lit(0), F.lit(horizon - 1)),
            lambda i: F.greatest(
                F.lit(0.0),
                fin["level"] + (i + 1).cast("double") * fin["trend"] + F.element_at(fin["season"], (i % SEASON) + 1),
            ),
        ),
    )
    return df.drop("_hw_l0", "_hw_start", "_hw_end")


def with_damped_trend(df: DataFrame, y: str, n: str, horizon: int, out: str) -> DataFrame:
    """Add ``out``: the damped-trend forecast array of length ``horizon`` for series ``y``."""
    yc, nc = F.col(y), F.col(n)
    df = df.withColumn(
        "_dt_d", F.zip_with(F.slice(yc, 2, nc - 1), F.slice(yc, 1, nc - 1), lambda later, earlier: later - earlier)
    )
    d = F.col("_dt_d")
    df = df.withColumn("_dt_x", F.slice(d, 1, nc - 2)).withColumn("_dt_z", F.slice(d, 2, nc - 2))
    df = df.withColumn("_dt_mx", _mean(F.col("_dt_x"))).withColumn("_dt_mz", _mean(F.col("_dt_z")))
    mx, mz = F.col("_dt_mx"), F.col("_dt_mz")
    pairs = F.arrays_zip(F.col("_dt_x").alias("x"), F.col("_dt_z").alias("z"))
    df = df.withColumn(
        "_dt_s",
        F.struct(
            F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + (p["x"] - mx) * (p["z"] - mz)).alias("xz"),
            F.aggregate(F.col("_dt_x"), F.lit(0.0), lambda acc, v: acc + (v - mx) * (v - mx)).alias("xx"),
            F.aggregate(F.col("_dt_z"), F.lit(0.0), lambda acc, v: acc + (v - mz) * (v - mz)).alias("zz"),
        ),
    )
    sxz, sxx, szz = F.col("_dt_s.xz"), F.col("_dt_s.xx"), F.col("_dt_s.zz")
    df = df.withColumn(
        "_dt_r",
        F.when((sxx == 0) | (szz == 0), F.lit(MAX_CORRELATION)).otherwise(
            F.least(F.lit(MAX_CORRELATION), F.greatest(F.lit(-MAX_CORRELATION), sxz / F.sqrt(sxx * szz)))
        ),
    )
    r = F.col("_dt_r")
    mix = F.lit(DAMPING_MIX)
    start = F.struct(
        F.element_at(yc, -1).alias("v"),
        F.element_at(d, -1).alias("delta"),
        F.array().cast("array<double>").alias("out"),
    )

    def merge(acc: Column, _i: Column) -> Column:
        delta = r * acc["delta"] + mix * (acc["delta"] - r * acc["delta"])
        v = F.greatest(F.lit(0.0), acc["v"] + delta)
        return F.struct(v.alias("v"), delta.alias("delta"), F.concat(acc["out"], F.array(v)).alias("out"))

    df = df.withColumn(out, F.aggregate(F.sequence(F.lit(0), F.lit(horizon - 1)), start, merge)["out"])
    return df.drop("_dt_d", "_dt_x", "_dt_z", "_dt_mx", "_dt_mz", "_dt_s", "_dt_r")


def _explode_steps(s: DataFrame, keys: tuple[str, ...], arrays: tuple[str, ...]) -> DataFrame:
    zipped = F.arrays_zip(*[F.col(name) for name in arrays])
    return s.select(*keys, "last_date", "sd", F.posexplode(zipped).alias("step", "v")).select(
        *keys,
        F.col("step").cast("int").alias("step"),
        F.date_add("last_date", F.col("step") + 1).alias("forecast_date"),
        *[F.col("v")[name].alias(name) for name in arrays],
        "sd",
    )


def holt_winters(s: DataFrame, horizon: int = 7, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    check_horizon(horizon)
    out = _explode_steps(with_holt_winters(s, "y", horizon, "forecast"), keys, ("forecast",))
    return out.select(*keys, "step", "forecast_date", "forecast")


def damped_trend(s: DataFrame, horizon: int = 7, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    check_horizon(horizon)
    out = _explode_steps(with_damped_trend(s, "y", "n", horizon, "forecast"), keys, ("forecast",))
    return out.select(*keys, "step", "forecast_date", "forecast")


def with_ensemble(s: DataFrame, horizon: int) -> DataFrame:
    """Add both models' forecast arrays ``hw`` and ``dt``."""
    return with_damped_trend(with_holt_winters(s, "y", horizon, "hw"), "y", "n", horizon, "dt")


def ensemble(s: DataFrame, horizon: int = 7, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Mean of the two models per step, with both components and 80%/95% bands."""
    check_horizon(horizon)
    out = _explode_steps(with_ensemble(s, horizon), keys, ("hw", "dt"))
    f = (F.col("hw") + F.col("dt")) / 2
    spread = F.col("sd") * F.sqrt(1 + BAND_GROWTH * F.col("step"))
    zero = F.lit(0.0)
    return out.withColumn("forecast", f).select(
        *keys,
        "step",
        "forecast_date",
        "forecast",
        "hw",
        "dt",
        F.greatest(zero, F.col("forecast") - Z_80 * spread).alias("lower_80"),
        (F.col("forecast") + Z_80 * spread).alias("upper_80"),
        F.greatest(zero, F.col("forecast") - Z_95 * spread).alias("lower_95"),
        (F.col("forecast") + Z_95 * spread).alias("upper_95"),
    )


def forecast_totals(s: DataFrame, horizon: int = 7, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Per key: the ensemble's total over the horizon (summed in step order) and daily mean."""
    check_horizon(horizon)
    ens = F.zip_with(F.col("hw"), F.col("dt"), lambda a, b: (a + b) / 2)
    total = F.aggregate(ens, F.lit(0.0), lambda acc, x: acc + x)
    return with_ensemble(s, horizon).select(
        *keys, F.lit(horizon).alias("horizon_days"), total.alias("total_forecast")
    ).withColumn("mean_forecast", F.col("total_forecast") / horizon)


# Weight grid searched per product for the seasonal model.
GRID_VALUES = (0.1, 0.3, 0.5, 0.7, 0.9)
HOLDOUT_DAYS = 14


def smoothing_search(s: DataFrame, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Pick each key's seasonal weights from a 5x5x5 grid by hold-out error.

    The last 14 points are held out; each grid point is fitted on the rest and
    scored by the mean absolute percentage error over non-zero actuals.  The
    grid is a fixed 125-element array exploded on each key's own row, so the
    search needs no join and stays in the key's partition.
    """
    grid = F.array(
        *[
            F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(g).alias("g"))
            for a in GRID_VALUES
            for b in GRID_VALUES
            for g in GRID_VALUES
        ]
    )
    cand = s.filter(F.col("n") >= 2 * HOLDOUT_DAYS).select(
        *keys,
        F.slice("y", 1, F.col("n") - HOLDOUT_DAYS).alias("fit"),
        F.slice("y", F.col("n") - HOLDOUT_DAYS + 1, HOLDOUT_DAYS).alias("hold"),
        F.explode(grid).alias("w"),
    )
    cand = with_holt_winters(cand, "fit", HOLDOUT_DAYS, "path", F.col("w.a"), F.col("w.b"), F.col("w.g"))
    pairs = F.filter(F.arrays_zip(F.col("path").alias("f"), F.col("hold").alias("act")), lambda p: p["act"] != 0)
    cand = cand.withColumn("pairs", pairs)
    err = F.when(
        F.size("pairs") > 0,
        F.aggregate("pairs", F.lit(0.0), lambda acc, p: acc + 100 * F.abs(p["f"] - p["act"]) / F.abs(p["act"]))
        / F.size("pairs"),
    )
    scored = cand.select(*keys, F.col("w.a").alias("a"), F.col("w.b").alias("b"), F.col("w.g").alias("g"), err.alias("error"))
    best = scored.groupBy(*keys).agg(
        F.min(F.struct(F.col("error").isNull().alias("missing"), "error", "a", "b", "g")).alias("best")
    )
    default = HW_WEIGHTS
    none_ok = F.col("best.missing")
    return best.select(
        *keys,
        F.when(none_ok, F.lit(default[0])).otherwise(F.col("best.a")).alias("alpha"),
        F.when(none_ok, F.lit(default[1])).otherwise(F.col("best.b")).alias("beta"),
        F.when(none_ok, F.lit(default[2])).otherwise(F.col("best.g")).alias("gamma"),
        F.col("best.error").alias("error"),
    )


def coverage_counts(records: DataFrame, run_date) -> DataFrame:
    """Stored forecast records of ``run_date`` per forecast date and horizon."""
    return (
        records.filter(F.col("run_date") == F.lit(as_date(run_date)))
        .groupBy("forecast_date", "forecast_horizon_days")
        .agg(F.count(F.lit(1)).alias("records"))
    )
