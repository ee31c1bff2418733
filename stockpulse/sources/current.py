"""Current versions of tables that jobs change, stored by buckets of a key.

A job replaces only the buckets that hold a changed key, so what it writes grows with the changes and not with the table.
Buckets that were never changed are read from the original table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: More buckets make each rewrite smaller and the files more numerous. A stored table keeps its number.
BUCKETS = 64


def bucket_of(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def touched_buckets(keys: DataFrame, key: str) -> list[int]:
    """The buckets that hold any of ``keys``: at most ``BUCKETS`` numbers."""
    return [r.bucket for r in keys.select(bucket_of(key).alias("bucket")).distinct().collect()]


def in_buckets(rows: DataFrame, key: str, buckets: list[int]) -> DataFrame:
    return rows.filter(bucket_of(key).isin(buckets))


def replace_buckets(rows: DataFrame, path: str, key: str) -> None:
    """Replace the stored buckets that ``rows`` belong to; ``rows`` must hold these buckets whole."""
    rows = rows.withColumn("bucket", bucket_of(key)).hint("rebalance", "bucket")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def current_rows(original: DataFrame, path: str, key: str) -> DataFrame:
    """``original`` with the buckets stored under ``path`` in place of its own."""
    try:
        stored = original.sparkSession.read.parquet(path)
    except AnalysisException:  # nothing has changed yet
        return original
    replaced = [r.bucket for r in stored.select("bucket").distinct().collect()]
    return original.filter(~bucket_of(key).isin(replaced)).unionByName(stored.select(*original.columns))
