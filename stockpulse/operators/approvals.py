"""Approval workflow: reviewer queues, decision payloads, review batches and their audit trail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import payload_fields, status_is

QUEUE_COLUMNS = (
    "approval_id", "decision_id", "assigned_role", "status", "approved_by", "approved_at", "rejection_reason", "created_at",
)
REVIEW_HOURS = 24
BACKLOG_LIMIT = 50


def pending_approvals(queue: DataFrame, decisions: DataFrame, role: str = "Procurement_Manager") -> DataFrame:
    """A role's pending entries with their decisions, newest first (exact status and role)."""
    q = queue.filter((F.col("status") == "pending") & (F.col("assigned_role") == role)).select(
        "approval_id", "decision_id", "created_at"
    )
    d = decisions.select("decision_id", "decision_type", "agent_name", "decision_data", "rationale", "confidence_score")
    return q.join(d, "decision_id").select(
        "approval_id", "decision_id", "created_at", "decision_type", "agent_name", "decision_data", "rationale",
        "confidence_score",
    ).orderBy(F.col("created_at").desc(), F.col("approval_id").desc())


def decision_payloads(decisions: DataFrame) -> DataFrame:
    p = payload_fields("decision_data")
    return decisions.select(
        "decision_id",
        "decision_type",
        p["parsed"].alias("parsed"),
        p["product_id"].alias("product_id"),
        p["quantity"].alias("quantity"),
        p["source_warehouse"].alias("source_warehouse"),
        p["destination_warehouse"].alias("destination_warehouse"),
        p["supplier_id"].alias("supplier_id"),
        p["total_value"].alias("total_value"),
        p["factors"].alias("factors"),
    )


def first_actions(actions: DataFrame) -> DataFrame:
    """One action per approval entry: the earliest (then approve before reject)."""
    pick = F.min(F.struct("acted_at", "action", "reviewer", "reason"))
    return actions.groupBy("approval_id").agg(pick.alias("a")).select(
        "approval_id", "a.acted_at", "a.action", "a.reviewer", "a.reason"
    )


def review_decisions(queue: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply reviewer actions (``approval_id, action, reviewer, reason, acted_at`` with
    action ``approve`` or ``reject``) to the queue.

    Only pending entries change, and only by their earliest action, so applying
    the same actions again changes nothing.  Every queue row is returned.
    """
    a = first_actions(actions)
    j = queue.join(a, "approval_id", "left")
    hit = status_is("status", "pending") & F.col("action").isin("approve", "reject")
    rejected = F.col("action") == "reject"
    return j.select(
        "approval_id",
        "decision_id",
        "assigned_role",
        F.when(hit, F.when(rejected, "rejected").otherwise("approved")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("reviewer")).otherwise(F.col("approved_by")).alias("approved_by"),
        F.when(hit, F.col("acted_at")).otherwise(F.col("approved_at")).alias("approved_at"),
        F.when(hit & rejected, F.col("reason")).otherwise(F.col("rejection_reason")).alias("rejection_reason"),
        "created_at",
    )


def row_json(prefix: str, columns: tuple[str, ...]) -> Column:
    """JSON object of a row's columns (NULL fields kept), NULL when the row is absent."""
    present = F.col(f"{prefix}{columns[0]}").isNotNull()
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    obj = F.to_json(F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in columns]), options)
    return F.when(present, obj)


def change_audit(old: DataFrame, new: DataFrame, key: str = "approval_id", columns: tuple[str, ...] = QUEUE_COLUMNS) -> DataFrame:
    """Before and after images of every row that differs (NULL-safe) or exists on one side only."""
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in columns])
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in columns])
    j = o.join(n, F.col(f"o_{key}") == F.col(f"n_{key}"), "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")), F.lit(c)) for c in columns]),
        lambda x: x.isNotNull(),
    )
    return (
        j.select(
            F.coalesce(F.col(f"o_{key}"), F.col(f"n_{key}")).alias(key),
            row_json("o_", columns).alias("before_state"),
            row_json("n_", columns).alias("after_state"),
            diffs.alias("changed_columns"),
        )
        .filter(F.size("changed_columns") > 0)
    )


def approval_kpis(queue: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per reviewer role: outcome counts and rates, review time, backlog and mean confidence."""
    q = queue.filter(F.col("assigned_role").isNotNull()).join(
        decisions.select("decision_id", F.col("confidence_score").cast("double").alias("conf")), "decision_id", "left"
    )
    reviewed = status_is("status", "approved", "rejected")
    hours = F.when(
        reviewed & F.col("approved_at").isNotNull() & F.col("created_at").isNotNull(),
        F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("approved_at")) / 3.6e9,
    )
    agg = q.groupBy("assigned_role").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(status_is("status", "approved")).alias("approved"),
        F.count_if(status_is("status", "rejected")).alias("rejected"),
        F.count_if(status_is("status", "pending")).alias("pending"),
        F.avg(hours).alias("mean_review_hours"),
        F.avg(F.when(hours.isNotNull(), (hours < REVIEW_HOURS).cast("double"))).alias("within_24h"),
        F.avg("conf").alias("mean_confidence"),
    )
    done = F.col("approved") + F.col("rejected")
    return agg.select(
        "assigned_role", "entries", "approved", "rejected", "pending",
        F.try_divide(F.col("approved").cast("double"), done).alias("approval_rate"),
        F.try_divide(F.col("rejected").cast("double"), done).alias("rejection_rate"),
        "mean_review_hours", "within_24h",
        (F.col("pending") > BACKLOG_LIMIT).alias("backlog_alert"),
        "mean_confidence",
    )


def decision_status_updates(decisions: DataFrame, reviewed_queue: DataFrame, actions_applied: DataFrame) -> DataFrame:
    """Decisions whose queue entry was just reviewed take the review's outcome as status."""
    outcome = (
        reviewed_queue.join(actions_applied.select("approval_id"), "approval_id", "left_semi")
        .groupBy("decision_id")
        .agg(F.max(F.when(status_is("status", "approved"), 1).otherwise(0)).alias("ok"))
    )
    j = decisions.join(outcome, "decision_id", "left")
    waiting = F.col("ok").isNotNull() & (F.col("status") == "PENDING_APPROVAL")
    status = F.when(~waiting, F.col("status")).when(F.col("ok") == 1, "APPROVED").otherwise("REJECTED")
    return j.select(*[status.alias("status") if c == "status" else F.col(c) for c in decisions.columns])
