"""The log of settled decisions that all jobs share, and the stock and decisions that follow from it.

Every job that carries out or rejects decisions records them here, so that none is carried out twice, whichever job comes
first. The current stock is the original table with all logged transfers applied. Jobs over one folder run one at a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rebalance as rb
from ..sources.current import current_rows, in_buckets, replace_buckets, touched_buckets
from ..sources.sinks import overwrite_partition
from ..sources.tables import Tables

LOGGED = (
    "decision_id string, status string, product_id string, source_warehouse_id string, destination_warehouse_id string, "
    "quantity bigint, done_at timestamp_ntz"
)


def settled_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """All logged decisions with the job and run_date that settled them; the warehouses are NULL but for transfers."""
    schema = f"{LOGGED}, job string, run_date date"
    try:
        return spark.read.schema(schema).option("basePath", f"{out_dir}/settled").parquet(f"{out_dir}/settled/job=*")
    except AnalysisException:  # no job has run yet
        return spark.createDataFrame([], schema)


def earlier_decisions(spark: SparkSession, out_dir: str, job: str, day) -> DataFrame:
    """The IDs that runs of ``job`` before ``day`` settled."""
    return settled_decisions(spark, out_dir).filter((F.col("job") == job) & (F.col("run_date") < F.lit(day))).select("decision_id")


def settle(t: Tables, out_dir: str, job: str, day, decisions: DataFrame, stored: bool = True) -> DataFrame:
    """Log ``decisions``, apply their transfers to the current stock and set their status; returns those that were new.

    ``decisions`` has the columns of the log, one row each. What another run has settled is left out. A rerun replaces what
    it logged before. Units move only for decisions with the status ``EXECUTED``. Decisions that a job has just made are not
    yet ``stored`` in the decision table, which then stays as it is.
    """
    log = settled_decisions(t.spark, out_dir)
    own = (F.col("job") == job) & (F.col("run_date") == F.lit(day))
    columns = t.spark.createDataFrame([], LOGGED).schema
    new = decisions.select(*[F.col(c.name).cast(c.dataType) for c in columns])
    new = new.join(log.filter(~own).select("decision_id"), "decision_id", "left_anti")
    keys = {"inventory": "product_id", "agent_decision": "decision_id"}
    replaced = {name: touched_buckets(log.filter(own), key) for name, key in keys.items()}
    overwrite_partition(new, f"{out_dir}/settled/job={job}", "run_date", day)

    log = settled_decisions(t.spark, out_dir)
    new = log.filter(own)
    hit = {name: sorted({*replaced[name], *touched_buckets(new, key)}) for name, key in keys.items()}
    moves = log.filter("status = 'EXECUTED' and source_warehouse_id is not null")
    moves = in_buckets(moves, "product_id", hit["inventory"])
    stock = in_buckets(t.unique("inventory"), "product_id", hit["inventory"])
    replace_buckets(rb.apply_deltas(stock, rb.dated_deltas(moves), F.col("done_at")), f"{out_dir}/current/inventory", "product_id")
    if not stored:
        return new
    status = in_buckets(log, "decision_id", hit["agent_decision"]).select("decision_id", F.col("status").alias("settled"))
    rows = in_buckets(t.agent_decision, "decision_id", hit["agent_decision"]).join(status, "decision_id", "left")
    rows = rows.withColumn("status", F.coalesce("settled", "status")).drop("settled")
    replace_buckets(rows, f"{out_dir}/current/agent_decision", "decision_id")
    return new


def current_stock(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The stock rows after all transfers that jobs carried out."""
    return current_rows(Tables(spark, data_dir).unique("inventory"), f"{out_dir}/current/inventory", "product_id")


def current_decisions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The decisions with the status that jobs gave them."""
    return current_rows(Tables(spark, data_dir).agent_decision, f"{out_dir}/current/agent_decision", "decision_id")
