"""CSV exports of the raw tables: read as text, then conformed to the declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from .tables import SCHEMAS


def declared_type(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def read_csv_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``<base_dir>/<name>.csv`` with a header, every column as text.

    Quoted fields may hold commas, quotes (doubled) and line breaks.
    """
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(f"{base_dir.rstrip('/')}/{name}.csv")
    )


def _typed(c: Column, data_type) -> Column:
    if isinstance(data_type, StringType):
        return c
    if isinstance(data_type, (IntegerType, LongType)):
        # Whole numbers written as "100.0" are read through a decimal; "1.5" is none.
        number = c.try_cast("decimal(38,10)")
        return F.when(number == F.floor(number), number).try_cast(data_type.simpleString())
    if isinstance(data_type, DecimalType):
        return c.try_cast(data_type.simpleString())
    if isinstance(data_type, (DateType, TimestampNTZType, BooleanType)):
        return F.trim(c).try_cast(data_type.simpleString())
    return c.try_cast(data_type.simpleString())


def conform_schema(df: DataFrame, name: str, need_key: bool = False) -> tuple[DataFrame, DataFrame]:
    """Cast text columns to the declared types, drop extra columns and keep the declared order. Empty text is NULL.

    Returns ``(typed, rejects)``: ``rejects`` holds the rows (as text) where a non-empty value does not fit its type or,
    with ``need_key``, where the table's first column is NULL, and the ``reason``. A missing column raises ``ValueError``
    naming the table and the column.
    """
    target = declared_type(name)
    missing = [f.name for f in target.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name}: missing columns {', '.join(missing)}")
    text = df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) for f in target.fields])
    reasons = [
        F.when((F.trim(f.name) != "") & _typed(F.col(f.name), f.dataType).isNull(), F.concat(F.lit(f"{f.name} is no {f.dataType.simpleString()}: "), f.name))
        for f in target.fields
    ]
    if need_key:
        reasons.insert(0, F.when(F.col(target.fields[0].name).isNull(), f"{target.fields[0].name} is missing"))
    flagged = text.withColumn("reason", F.concat_ws("; ", *reasons))
    typed = flagged.filter("reason = ''").select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in target.fields])
    return typed, flagged.filter("reason <> ''")
