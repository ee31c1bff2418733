"""Streaming jobs that keep running totals up to date as rows arrive.

Both jobs read a table's files as a Structured Streaming source, drop repeated
records by their ID in the state store (so a retried or re-delivered row counts
once, however late it arrives), aggregate, and write the totals that changed to
a folder per micro-batch; readers take each key's newest total.  The checkpoint
holds the offsets and the state, so a restarted query resumes without counting
any row twice, and a batch that is repeated replaces its own folder.

The de-duplication state grows with the number of distinct IDs; on a cluster,
run these with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so state lives on local disk
with checkpointed snapshots instead of executor memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.sinks import run_folder
from ..sources.tables import SCHEMAS, read_table, table_path


def read_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table's files under ``base_dir`` as a stream, in file order."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(base_dir, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        # A table stored as one file: stream its folder, restricted to that file.
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def daily_demand_stream(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Units per product and order date from a stream of sales lines.

    ``headers`` is a static lookup of order dates (one row per so_id, NULL
    dates removed); lines of unknown orders are dropped.
    """
    kept = lines.filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    once = kept.select("so_line_id", "so_id", "product_id", "quantity").dropDuplicates(["so_line_id"])
    dated = once.join(headers, "so_id")
    return dated.groupBy("product_id", "order_date").agg(F.sum("quantity").cast("bigint").alias("units"))


def order_dates(headers: DataFrame) -> DataFrame:
    return headers.filter(F.col("order_date").isNotNull()).select("so_id", "order_date").dropDuplicates(["so_id"])


def hourly_action_counts(audit: DataFrame) -> DataFrame:
    """Distinct events per hour of their own timestamp and action type (NULL type included)."""
    once = audit.select("event_id", "timestamp", "action_type").dropDuplicates(["event_id"])
    hour = F.window("timestamp", "1 hour")["start"].cast("timestamp_ntz")
    return once.groupBy(hour.alias("hour"), "action_type").agg(
        F.count(F.lit(1)).alias("events")
    )


def _changes_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def newest_totals(spark: SparkSession, path: str, total: str) -> DataFrame:
    """The current result under ``path``: per key, the ``total`` of the last batch that changed it."""
    changes = spark.read.parquet(path)
    keys = [c for c in changes.columns if c not in (total, "batch")]
    return changes.groupBy(*keys).agg(F.max_by(total, "batch").alias(total))


def start_totals(result: DataFrame, sink_path: str, checkpoint_dir: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start writing the changed totals of a streaming aggregate to ``sink_path``; see :func:`newest_totals`."""
    writer = (
        result.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_changes_sink(sink_path))
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def sales_stream_daily_demand(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Process every sales line available now and return the up-to-date daily totals."""
    out_dir = run_folder(spark, data_dir, out_dir)
    result = daily_demand_stream(
        read_stream(spark, data_dir, "sales_order_line", files_per_batch), order_dates(read_table(spark, data_dir, "sales_order_header"))
    )
    sink = f"{out_dir}/daily_demand"
    q = start_totals(result, sink, f"{out_dir}/_checkpoints/daily_demand")
    q.awaitTermination()
    return newest_totals(spark, sink, "units")


def audit_stream_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Process every audit event available now and return the up-to-date hourly counts."""
    out_dir = run_folder(spark, data_dir, out_dir)
    result = hourly_action_counts(read_stream(spark, data_dir, "audit_log", files_per_batch))
    sink = f"{out_dir}/audit_hourly"
    q = start_totals(result, sink, f"{out_dir}/_checkpoints/audit_hourly")
    q.awaitTermination()
    return newest_totals(spark, sink, "events")


# DuckDB SQL (tables as views by name) stating the final result of each stream.
STREAM_DAILY_DEMAND_SQL = """
with h as (select distinct so_id, order_date from sales_order_header where order_date is not null),
l as (select distinct so_line_id, so_id, product_id, quantity from sales_order_line
      where product_id is not null and quantity is not null)
select l.product_id, h.order_date, sum(l.quantity)::bigint as units from l join h using (so_id) group by all
"""

STREAM_AUDIT_COUNTS_SQL = """
select date_trunc('hour', timestamp) as hour, action_type, count(distinct event_id) as events
from audit_log group by all
"""
