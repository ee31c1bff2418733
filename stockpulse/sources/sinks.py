"""Writers: partition-replacing appends, guarded overwrites and CSV export.

Writes are idempotent: log-like tables are partitioned by their run date and a
rerun replaces exactly that partition, with nothing if need be, and IDs are
derived from natural keys, so a job that is retried after losing executors
converges to the same output.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def output_root(spark: SparkSession) -> str:
    """The shared folder this session names for job outputs and checkpoints.

    ``stockpulse.output.dir`` wins when set; otherwise the cluster's
    ``spark.checkpoint.dir``.  Both must be shared storage on a cluster.
    """
    for key in ("stockpulse.output.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    sc = spark.sparkContext
    cp = sc.getCheckpointDir()
    if cp:
        return cp.rstrip("/")
    if sc.master.startswith("local"):
        # A single-machine session with no folder set: take a fresh one and
        # record it as this session's checkpoint folder, so later jobs share it.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockpulse-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir (or stockpulse.output.dir) to a shared folder for job outputs")


def overwrite_partition(df: DataFrame, path: str, partition_col: str, value) -> None:
    """Replace the ``partition_col`` = ``value`` partition with ``df``, even if ``df`` has no rows; others stay."""
    df.drop(partition_col).write.mode("overwrite").parquet(f"{path}/{partition_col}={value}")


def earlier_runs(spark: SparkSession, path: str, partition_col: str, day) -> DataFrame | None:
    """Rows that runs dated before ``day`` stored under ``path``; None if there are none."""
    try:
        rows = spark.read.option("basePath", path).parquet(f"{path}/{partition_col}=*")
    except AnalysisException:  # no run has written here yet
        return None
    return rows.filter(F.col(partition_col) < F.lit(day))


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; fields holding commas, quotes or line breaks are quoted."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", False)
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by ``write_csv`` back with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


# Version of the output layout (paths, schemas, stream state).  Outputs and
# stream checkpoints written under another version are never reused.
OUTPUT_LAYOUT = "layout-5"


def run_folder(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Where a job over ``data_dir`` writes: ``out_dir`` if given, else a folder
    under the session's shared output root named after the input folder, so
    jobs over different inputs never share outputs or stream checkpoints."""
    if out_dir:
        return out_dir.rstrip("/")
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{output_root(spark)}/stockpulse/{OUTPUT_LAYOUT}/{tag}"


def write_and_reread(df: DataFrame, path: str, partition_col: str, value) -> DataFrame:
    """Write ``df`` into its ``partition_col`` partition and read that partition back.

    Later steps then start from the stored rows instead of recomputing the plan
    (this also cuts the lineage).  The schema is given on read, so an empty
    result reads back as an empty DataFrame.
    """
    overwrite_partition(df, path, partition_col, value)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).filter(F.col(partition_col) == F.lit(value))
