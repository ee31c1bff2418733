"""Results do not depend on how the work is partitioned."""

from datetime import date

from pyspark.sql import functions as F

from stockpulse.operators import metrics, seasonality
from stockpulse.plans import inventory


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _used_partitions(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_sales_lines_stay_spread_over_tasks(spark):
    day = date(2026, 6, 1)
    headers = spark.createDataFrame([(str(i), day, "w") for i in range(400)], "so_id string, order_date date, warehouse_id string")
    lines = [(f"{i}-{k}", str(i), "p", 1) for i in range(400) for k in range(3)]
    lines = spark.createDataFrame(lines, "so_line_id string, so_id string, product_id string, quantity int")
    found = metrics.dated_sales_lines(headers, lines.union(lines), day, 1)
    assert found.count() == 1200
    # Tables of real size are too large to be broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _used_partitions(found.select("*")) == 8
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_series_stay_spread_over_tasks(spark):
    days = F.explode(F.sequence(F.lit(date(2026, 1, 1)), F.lit(date(2026, 7, 1)))).alias("order_date")
    daily = spark.range(100).select(F.col("id").cast("string").alias("name"), days)
    daily = daily.withColumn("units", F.dayofweek("order_date").cast("bigint"))
    found = seasonality.season_lengths(daily, ("name",))
    assert _used_partitions(found) == 8
    assert {r.period for r in found.collect()} == {7}
