"""What changed between two versions of a table: the rows before and after, and single values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _digest(columns: list[str]) -> Column:
    """96 bits of a row. Hash functions pass over NULLs, so the row's pattern of NULLs is hashed as well."""
    nulls = [F.isnull(c) for c in columns]
    return F.struct(F.xxhash64(*columns, *nulls).alias("a"), F.hash(*nulls, *columns).alias("b"))


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """(record_id, before, after) of every record that differs, was added (``before`` NULL) or removed (``after`` NULL).

    Both versions have the columns of ``old``; copies of a record count once. The versions are compared by a digest of
    each row, so that long texts are shuffled for changed records alone. Both are read twice: store them first if they are
    costly to compute.
    """
    columns = old.columns
    digests = [v.select(F.col(key).alias("record_id"), _digest(columns).alias(side)).distinct() for v, side in ((old, "before"), (new, "after"))]
    touched = digests[0].join(digests[1], "record_id", "full_outer").filter(~F.col("before").eqNullSafe(F.col("after")))
    touched = touched.select("record_id")

    def rows(version: DataFrame, side: str) -> DataFrame:
        full = version.select(F.col(key).alias("record_id"), F.struct(*columns).alias(side))
        return full.join(touched, "record_id", "left_semi").distinct()

    return rows(old, "before").join(rows(new, "after"), "record_id", "full_outer")


def changed_values(changed: DataFrame) -> DataFrame:
    """(record_id, column_name, old_value, new_value) for each value that differs in rows of :func:`changed_rows`, as text."""
    values = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("before")[c].cast("string").alias("old_value"),
            F.col("after")[c].cast("string").alias("new_value"),
            (~F.col("before")[c].eqNullSafe(F.col("after")[c])).alias("differs"),
        )
        for c in changed.schema["before"].dataType.names
    ]
    return changed.select("record_id", F.inline(F.filter(F.array(*values), lambda v: v["differs"]))).drop("differs")


def as_json(row: str) -> Column:
    """A row as JSON text with its NULLs, and NULL where there is no row."""
    return F.to_json(F.col(row), {"ignoreNullFields": "false"})
