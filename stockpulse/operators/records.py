"""Records that the decision jobs write: decisions, approval queue entries and audit events.

IDs come from ``stable_id`` over each record's natural key and run date, so a
rerun for the same date rewrites the same records instead of adding new ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import stable_id


def decision_rows(
    df: DataFrame,
    agent_name: str,
    decision_type: str,
    id_prefix: str,
    payload: Column,
    rationale: Column,
    confidence: Column,
    requires_approval: Column,
    natural_key: list[str | Column],
    run_date: Column,
    run_ts: Column,
) -> DataFrame:
    """Decision rows; the ID is ``<prefix><yyyymmdd>-<32 hex>``."""
    return df.select(
        F.concat(F.lit(id_prefix), F.date_format(run_date, "yyyyMMdd"), F.lit("-"), stable_id("", *natural_key, run_date)).alias(
            "decision_id"
        ),
        F.lit(agent_name).alias("agent_name"),
        F.lit(decision_type).alias("decision_type"),
        F.to_json(payload).alias("decision_data"),
        rationale.alias("rationale"),
        F.round(confidence, 2).cast("decimal(3,2)").alias("confidence_score"),
        F.when(requires_approval, "PENDING_APPROVAL").otherwise("APPROVED").alias("status"),
        requires_approval.alias("requires_approval"),
        run_ts.alias("created_at"),
        run_date.alias("run_date"),
    )


def queue_rows(decisions: DataFrame, role: str) -> DataFrame:
    """A pending approval entry for ``role`` per decision that needs approval."""
    return decisions.filter(F.col("requires_approval")).select(
        stable_id("APR-", "decision_id").alias("approval_id"),
        "decision_id",
        F.lit(role).alias("assigned_role"),
        F.lit("pending").alias("status"),
        F.lit(None).cast("string").alias("approved_by"),
        F.lit(None).cast("timestamp_ntz").alias("approved_at"),
        F.lit(None).cast("string").alias("rejection_reason"),
        "created_at",
        "run_date",
    )


def order_rows(buys: DataFrame, created_by: str, approved_by: Column, run_date: Column, run_ts: Column) -> tuple[DataFrame, DataFrame]:
    """Headers and lines of the orders that carry out purchase decisions, one line each.

    ``buys`` has decision_id, product_id, supplier_id, quantity and unit_price.
    """
    po_id = stable_id("PO-", "decision_id")
    total = (F.col("quantity") * F.col("unit_price")).try_cast("decimal(12,2)")
    headers = buys.select(
        po_id.alias("po_id"), "supplier_id", run_date.alias("order_date"), F.date_add(run_date, 14).alias("expected_delivery_date"),
        total.alias("total_amount"), F.lit("approved").alias("status"), F.lit(created_by).alias("created_by"),
        approved_by.cast("string").alias("approved_by"), run_ts.alias("approved_at"), run_ts.alias("created_at"), run_date.alias("run_date"),
    )
    lines = buys.select(
        stable_id("POL-", "decision_id").alias("po_line_id"), po_id.alias("po_id"), "product_id",
        F.col("quantity").try_cast("int").alias("quantity"), F.col("unit_price").try_cast("decimal(10,2)").alias("unit_price"),
        total.alias("line_total"), F.lit(None).cast("int").alias("defective_quantity"), run_ts.alias("created_at"), run_date.alias("run_date"),
    )
    return headers, lines


def audit_rows(
    df: DataFrame,
    agent_name: Column,
    user_name: Column,
    action_type: Column,
    entity_type: str,
    entity_id: Column,
    rationale: Column,
    confidence: Column,
    before_state: Column,
    after_state: Column,
    metadata: Column,
    ts: Column,
    run_date: Column,
) -> DataFrame:
    """Audit events in the audit log's column order plus ``run_date``."""
    return df.select(
        stable_id("EVT-", action_type, F.lit(entity_type), entity_id, ts).alias("event_id"),
        ts.alias("timestamp"),
        agent_name.cast("string").alias("agent_name"),
        user_name.cast("string").alias("user_name"),
        action_type.alias("action_type"),
        F.lit(entity_type).alias("entity_type"),
        entity_id.alias("entity_id"),
        rationale.cast("string").alias("rationale"),
        confidence.cast("decimal(3,2)").alias("confidence_score"),
        before_state.cast("string").alias("before_state"),
        after_state.cast("string").alias("after_state"),
        metadata.cast("string").alias("metadata"),
        run_date.alias("run_date"),
    )
