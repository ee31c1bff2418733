"""A day's recommendations, followed through review to execution.

The jobs that recommend purchases and transfers carry out what needs no approval and queue the rest. Here each later day
works on what the day before it left: its decisions, approval queue and stock, stored in the layout of the raw tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import as_date, payload_fields
from ..sources.sinks import overwrite_table, run_folder
from ..sources.tables import Tables, table_path
from .execution import current_decisions
from .governance import execute_approved_run, review_run
from .purchasing import procurement_run
from .rebalancing import rebalance_run

AS_OF = "2026-07-01"
JOBS = ("procurement", "rebalance")


def _recorded(spark: SparkSession, out_dir: str, name: str, day: dt.date) -> DataFrame:
    """What both recommending jobs wrote to their table ``name`` on ``day``."""
    first, second = (spark.read.parquet(f"{out_dir}/{name}/job={job}/run_date={day}") for job in JOBS)
    return first.unionByName(second)


def _open_day(spark: SparkSession, folder: str, decisions: DataFrame, queue: DataFrame, inventory: DataFrame) -> Tables:
    for name, rows in (("agent_decision", decisions), ("approval_queue", queue), ("inventory", inventory)):
        overwrite_table(rows, table_path(folder, name))
    return Tables(spark, folder)


def _executions(spark: SparkSession, out_dir: str, day: dt.date) -> DataFrame:
    """(decision_type, product_id or decision_id, run_date) of every stored order line and executed transfer since ``day``."""
    lines = spark.read.option("basePath", f"{out_dir}/purchase_order_line").parquet(f"{out_dir}/purchase_order_line/job=*")
    events = spark.read.option("basePath", f"{out_dir}/audit_log").parquet(*(f"{out_dir}/audit_log/job={j}" for j in ("rebalance", "execution")))
    moves = events.filter(F.col("action_type").isin("TRANSFER_EXECUTED", "DECISION_EXECUTED") & F.col("entity_id").startswith("IT-"))
    rows = lines.select(F.lit("PURCHASE_ORDER").alias("decision_type"), F.col("product_id").alias("carried_out"), "run_date").unionByName(
        moves.select(F.lit("TRANSFER_INVENTORY").alias("decision_type"), F.col("entity_id").alias("carried_out"), "run_date")
    )
    in_cycle = F.col("run_date").between(F.lit(day), F.lit(day + dt.timedelta(days=2)))
    return rows.filter(in_cycle).groupBy("decision_type", "carried_out").agg(
        F.count("*").alias("executions"), F.min("run_date").alias("executed_on")
    )


def decision_cycle(
    spark: SparkSession, data_dir: str, review: Callable[[DataFrame], DataFrame], out_dir: str | None = None, as_of=AS_OF
) -> DataFrame:
    """One row per purchase and transfer recommended on ``as_of``: whether it was queued, its end and its executions.

    ``review`` gets the waiting entries (approval_id, decision_type, product_id, quantity) and returns the reviewers'
    actions on them. Reviews and approved entries are carried out on the next day; the day after runs execution again,
    which finds nothing to do. A rerun replaces all that the cycle wrote.
    """
    out_dir = f"{run_folder(spark, data_dir, out_dir)}/decision_cycle"
    day, reviewed, after = (as_date(as_of) + dt.timedelta(days=n) for n in range(3))
    procurement_run(spark, data_dir, out_dir, day)
    rebalance_run(spark, data_dir, out_dir, day)

    made = _recorded(spark, out_dir, "agent_decision", day)
    made = made.withColumn("status", F.when(F.col("requires_approval"), F.col("status")).otherwise("EXECUTED"))
    stock = Tables(spark, data_dir).inventory  # the log of settled decisions holds what was moved since
    waiting = f"{out_dir}/open_decisions/as_of={day}"
    t = _open_day(spark, waiting, made, _recorded(spark, out_dir, "approval_queue", day), stock)
    p = payload_fields("decision_data")
    recommended = t.agent_decision.select(
        "decision_id", "decision_type", p["product_id"].alias("product_id"), p["quantity"].alias("quantity"), "requires_approval"
    )
    entries = t.approval_queue.select("approval_id", "decision_id").join(recommended, "decision_id")
    actions = review(entries.select("approval_id", "decision_type", "product_id", "quantity"))
    queue = review_run(spark, waiting, out_dir, actions, reviewed)

    decided = f"{out_dir}/open_decisions/as_of={reviewed}"
    _open_day(spark, decided, spark.read.parquet(f"{out_dir}/agent_decision_snapshots/as_of={reviewed}"), queue, stock)
    for run_date in (reviewed, after):
        execute_approved_run(spark, decided, out_dir, run_date)

    final = current_decisions(spark, decided, out_dir).select("decision_id", "status")
    key = F.when(F.col("decision_type") == "PURCHASE_ORDER", F.col("product_id")).otherwise(F.col("decision_id"))
    rows = recommended.join(final, "decision_id").withColumn("carried_out", key)
    return rows.join(_executions(spark, out_dir, day), ["decision_type", "carried_out"], "left").select(
        "decision_type", "product_id", "quantity", F.col("requires_approval").alias("queued"), F.lower("status").alias("state"),
        "executed_on", F.coalesce("executions", F.lit(0)).alias("executions"),
    )
