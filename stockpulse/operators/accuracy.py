"""Forecast back-tests: match forecast points to actual daily sales and score them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import round2

# Error target of the forecasts, in percent.
MAPE_TARGET = 15.0


def matched_points(forecast: DataFrame, actual_daily: DataFrame, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Forecast points with the actual units of their key and date.

    Points without an actual, or with an actual of 0, are not scored. On a day with more returns than sales the actual,
    and so ``pct_error``, is negative.
    """
    act = actual_daily.select(*keys, F.col("order_date").alias("forecast_date"), F.col("units").alias("actual"))
    return (
        forecast.select(*keys, "forecast_date", "forecast")
        .join(act, [*keys, "forecast_date"])
        .filter(F.col("actual") != 0)
        .withColumn("error", F.col("forecast") - F.col("actual"))
        .withColumn("pct_error", 100 * F.abs(F.col("error")) / F.col("actual"))
    )


def grade(mape: Column) -> Column:
    return (
        F.when(mape < 10, "excellent")
        .when(mape < 15, "good")
        .when(mape < 25, "acceptable")
        .otherwise("poor")
    )


def bias_label(bias: Column) -> Column:
    return F.when(F.abs(bias) < 1, "minimal").when(bias > 0, "over").otherwise("under")


def _ordered_mean(arr: Column, field) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, p: acc + field(p)) / F.size(arr)


def accuracy_metrics(points: DataFrame, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """MAPE (of the sizes of the errors), MAE, RMSE and bias per key (2 places), point count, grade and bias label.

    A key's matched points are at most one per forecast day, so they are
    gathered in date order and summed in that order: the result does not depend
    on how partial sums would otherwise be merged across partitions.
    """
    pts = F.array_sort(F.collect_list(F.struct("forecast_date", "error", "pct_error"))).alias("pts")
    arr = F.col("pts")
    agg = points.groupBy(*keys).agg(pts).select(
        *keys,
        _ordered_mean(arr, lambda p: F.abs(p["pct_error"])).alias("mape"),
        _ordered_mean(arr, lambda p: F.abs(p["error"])).alias("mae"),
        F.sqrt(_ordered_mean(arr, lambda p: p["error"] * p["error"])).alias("rmse"),
        _ordered_mean(arr, lambda p: p["error"]).alias("bias"),
        F.size(arr).cast("bigint").alias("n"),
    )
    out = agg.select(
        *keys,
        round2("mape").alias("mape"),
        round2("mae").alias("mae"),
        round2("rmse").alias("rmse"),
        round2("bias").alias("bias"),
        "n",
    )
    return out.withColumn("grade", grade(F.col("mape"))).withColumn("bias_label", bias_label(F.col("bias")))


def accuracy_by_category(points: DataFrame, products: DataFrame) -> DataFrame:
    """Mean point error and point count per product category, best first.

    ``products`` must hold one row per product_id.  Categories are compared as
    stored; unknown products and NULL categories are left out.
    """
    cat = products.filter(F.col("category").isNotNull()).select("product_id", "category")
    return (
        points.join(cat, "product_id")
        .groupBy("category")
        .agg(F.avg("pct_error").alias("mean_mape"), F.count(F.lit(1)).alias("points"))
        .orderBy("mean_mape", "category")
    )


def accuracy_target(by_category: DataFrame, target: float = MAPE_TARGET) -> DataFrame:
    """Unweighted mean over categories and the number of categories under ``target``."""
    return by_category.agg(
        F.avg("mean_mape").alias("overall_mape"),
        F.count(F.lit(1)).alias("categories"),
        F.count_if(F.col("mean_mape") < target).alias("categories_on_target"),
    )


def top_volume_accuracy(summary: DataFrame, metrics: DataFrame, top: int = 200, target: float = MAPE_TARGET) -> DataFrame:
    """Accuracy of the ``top`` products by units sold; a top-k report by design."""
    ranked = (
        summary.select("product_id", "total_units")
        .orderBy(F.col("total_units").desc(), F.col("product_id").asc())
        .limit(top)
    )
    w = Window.orderBy(F.col("total_units").desc(), F.col("product_id").asc())
    ranked = ranked.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.join(metrics.select("product_id", "mape"), "product_id", "left").select(
        "product_id", "rank", "total_units", "mape", (F.col("mape") < target).alias("on_target")
    )
