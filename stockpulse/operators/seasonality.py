"""The season length of daily series, found by how well the phase within a period explains the days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .forecast import full_partitions

PERIODS = range(2, 15)
#: Days that a series needs, and the strength from which a season counts.
LEAST_DAYS, LEAST_STRENGTH = 180, 0.1


def season_lengths(daily: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(*keys, days, strength, period) of every series in ``daily`` (*keys, order_date, units), which has a row for each day.

    Units count by their rank in the series, so a bulk order weighs no more than any other busy day. For each period the
    variance within its phases is set against that of all days; ``strength`` is the share it explains, at the best period.
    ``period`` is NULL where no season stands out. Short and constant series are left out.
    """
    # Days compress well, so adaptive execution would merge the series of a large catalogue into few, large partitions.
    daily = daily.repartition(full_partitions(daily.sparkSession), *keys)
    series = Window.partitionBy(*keys)
    # Twice the mean rank of equal values is a whole number, so sums don't depend on the order of rows.
    low, same = F.rank().over(series.orderBy("units")), F.count("*").over(Window.partitionBy(*keys, "units"))
    ranked = daily.select(*keys, F.unix_date("order_date").alias("day"), (2 * low + same - 1).cast("bigint").alias("rank"))
    periods = F.explode(F.array(*map(F.lit, PERIODS))).alias("period")
    phases = ranked.select(*keys, "day", "rank", periods).groupBy(*keys, "period", (F.col("day") % F.col("period")).alias("phase"))
    phases = phases.agg(F.count("*").alias("n"), F.sum("rank").alias("sum"), F.sum(F.col("rank") * F.col("rank")).alias("squares"))
    explained = F.sum(F.col("sum") * F.col("sum") / F.col("n"))
    whole = phases.groupBy(*keys, "period").agg(
        F.sum("n").alias("n"), (F.sum("squares") - explained).alias("within"),
        (F.sum("squares") - F.sum("sum") * F.sum("sum") / F.sum("n")).alias("total"),
    )
    left = (F.col("within") / (F.col("n") - F.col("period"))) / (F.col("total") / (F.col("n") - 1))
    scored = whole.filter((F.col("n") >= LEAST_DAYS) & (F.col("total") > 0)).withColumn("strength", 1 - left)
    best = scored.groupBy(*keys).agg(
        F.max("n").cast("int").alias("days"), F.max("strength").alias("strength"), F.sort_array(F.collect_list(F.struct("period", "strength"))).alias("all")
    )
    first = F.filter("all", lambda s: s["strength"] >= F.col("strength") - 1e-9)[0]["period"]
    return best.select(*keys, "days", "strength", F.when(F.col("strength") >= LEAST_STRENGTH, first).cast("int").alias("period"))
