"""Reviews and purchase orders held against the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Tables

VERDICTS = {"approved": "DECISION_APPROVED", "rejected": "DECISION_REJECTED"}


def review_findings(queue: DataFrame, audit: DataFrame) -> DataFrame:
    """(finding, record_id, events) for queue entries whose verdict the log misses or contradicts, and for unknown entries.

    Events are counted by event_id, so retried copies change nothing.
    """
    found = audit.filter((F.col("entity_type") == "approval") & F.col("action_type").isin(*VERDICTS.values()))
    found = found.filter("entity_id is not null").select(F.col("entity_id").alias("approval_id"), "event_id", "action_type").distinct()
    found = found.groupBy("approval_id").agg(*[F.count_if(F.col("action_type") == action).alias(v) for v, action in VERDICTS.items()])
    entries = queue.select("approval_id", "status", F.lit(True).alias("queued"))
    rows = entries.join(found, "approval_id", "full_outer").fillna(0, list(VERDICTS))

    events, status = F.col("approved") + F.col("rejected"), F.col("status")
    own = F.when(status == "approved", F.col("approved")).when(status == "rejected", F.col("rejected"))
    other = events - F.coalesce(own, F.lit(0))
    known = F.col("queued").isNotNull()
    kinds = {
        "review_missing": (known & (own == 0), F.lit(0).cast("bigint")),
        "review_contradicted": (known & (other > 0), other),
        "review_unknown": (~known, events),
    }
    findings = [F.when(hit, F.struct(F.lit(kind).alias("finding"), n.alias("events"))) for kind, (hit, n) in kinds.items()]
    rows = rows.select(F.col("approval_id").alias("record_id"), F.inline(F.array_compact(F.array(*findings))))
    return rows.select("finding", "record_id", "events")


def unlogged_orders(headers: DataFrame, audit: DataFrame) -> DataFrame:
    """(finding, record_id, events) for purchase orders that no audit event names."""
    logged = audit.filter(F.col("entity_type") == "purchase_order").select(F.col("entity_id").alias("record_id"))
    missing = headers.select(F.lit("order_missing").alias("finding"), F.col("po_id").alias("record_id")).join(logged, "record_id", "left_anti")
    return missing.select("finding", "record_id", F.lit(0).cast("bigint").alias("events"))


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review and purchase order that the audit log misses, contradicts or names without its record."""
    t = Tables(spark, data_dir)
    return review_findings(t.approval_queue, t.audit_log).unionByName(unlogged_orders(t.purchase_order_header, t.audit_log))


# DuckDB SQL (tables as views by name) stating the findings.
AUDIT_RECONCILIATION_SQL = """
with e as (select distinct entity_id, event_id, if(action_type = 'DECISION_APPROVED', 'approved', 'rejected') as verdict
           from audit_log
           where entity_type = 'approval' and action_type in ('DECISION_APPROVED', 'DECISION_REJECTED') and entity_id is not null)
select 'review_missing' as finding, approval_id as record_id, 0 as events from approval_queue q
where status in ('approved', 'rejected') and not exists (from e where entity_id = approval_id and verdict = status)
union all
select 'review_contradicted', approval_id, count(distinct event_id) from approval_queue join e on entity_id = approval_id
where verdict <> status group by approval_id
union all
select 'review_unknown', entity_id, count(distinct event_id) from e
where entity_id not in (select approval_id from approval_queue) group by entity_id
union all
select 'order_missing', po_id, 0 from purchase_order_header
where not exists (from audit_log where entity_type = 'purchase_order' and entity_id = po_id)
"""
