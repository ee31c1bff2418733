"""Reviewers' approvals, rejections and modifications of waiting decisions, and what follows from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import as_date, payload_fields, status_is, ts_lit
from ..operators import records as rec
from ..sources.current import in_buckets, replace_buckets, touched_buckets
from ..sources.sinks import earlier_runs, overwrite_partition, run_folder, write_and_reread
from ..sources.tables import Tables, table_path
from . import execution as ex
from .governance import PAYLOAD_SQL

AS_OF = "2026-07-01"


def reviewed_decisions(actions: DataFrame, queue: DataFrame, decisions: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Waiting decisions with their first review: the old and new quantity and supplier, and the result.

    Only the earliest approval, rejection or modification on a pending queue entry counts. What can't be carried out, for
    want of a product, a positive quantity, a known supplier or a site, is ``invalid``.
    """
    action = F.lower(F.trim("action"))
    known = actions.withColumn("action", action).filter(action.isin("approve", "reject", "modify"))
    pending = queue.filter(status_is("status", "pending")).select("approval_id", "decision_id")
    review = F.struct("acted_at", "action_id", "action", "user_name", "reason", "new_quantity", "new_supplier_id")
    first = known.join(pending, "approval_id").groupBy("decision_id").agg(F.min(review).alias("r"))
    p = payload_fields("decision_data")
    names = ("parsed", "product_id", "source_warehouse_id", "destination_warehouse_id", "unit_price")
    rows = decisions.filter("status = 'PENDING_APPROVAL'").join(first, "decision_id").select(
        "decision_id", "decision_type", "r.acted_at", "r.action", "r.user_name", "r.reason", "r.new_quantity", "r.new_supplier_id",
        *[p[n].alias(n) for n in names], p["quantity"].alias("old_quantity"), p["supplier_id"].alias("old_supplier_id"),
    )
    purchase, modified = F.col("decision_type") == "PURCHASE_ORDER", F.col("action") == "modify"
    rows = rows.withColumns({
        "quantity": F.coalesce(F.when(modified, F.col("new_quantity").cast("bigint")), "old_quantity"),
        "supplier_id": F.coalesce(F.when(modified & purchase, F.col("new_supplier_id")), "old_supplier_id"),
    })
    known_ids = suppliers.select("supplier_id", F.lit(True).alias("known")).distinct()
    no_site = F.col("source_warehouse_id").isin("N/A", "") | F.col("destination_warehouse_id").isin("N/A", "")
    no_partner = F.when(purchase, F.col("known").isNull()).otherwise(no_site)
    invalid = ~F.col("parsed") | F.col("product_id").isin("N/A", "") | (F.col("quantity") <= 0) | no_partner
    result = F.when(F.col("action") == "reject", "rejected").when(invalid, "invalid").otherwise("executed")
    return rows.join(known_ids, "supplier_id", "left").withColumn("result", result).drop("known", "parsed", "new_quantity", "new_supplier_id")


def carry_out_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_date=AS_OF) -> DataFrame:
    """Carry out the reviews of waiting decisions, as the reviewers changed them.

    Writes purchase orders with lines and one audit event per review into the run date's partitions, and changes the
    current queue, decisions and stock. A rerun replaces its date's output, and what an earlier date or another job carried
    out isn't done again. A decision that can't be carried out gets the status ``FAILED``.
    """
    out_dir = run_folder(spark, data_dir, out_dir)
    t = Tables(spark, data_dir)
    day = as_date(run_date)
    dcol, ts = F.lit(day), ts_lit(f"{day.isoformat()} 12:00:00")
    actions = spark.read.parquet(table_path(data_dir, "review_action"))
    new = reviewed_decisions(actions, t.approval_queue, t.agent_decision, t.supplier_master)
    path = f"{out_dir}/carried_reviews"
    before = earlier_runs(spark, path, "run_date", day)
    if before is not None:
        new = new.join(before, "decision_id", "left_anti")
    logged = ex.settled_decisions(spark, out_dir).filter((F.col("job") == "reviews") & (F.col("run_date") == dcol))
    replaced = touched_buckets(logged, "decision_id")
    new = write_and_reread(new.withColumn("run_date", dcol), path, "run_date", day)
    done = new if before is None else new.unionByName(before)

    transfer = F.col("decision_type") == "TRANSFER_INVENTORY"
    status = F.when(F.col("result") == "invalid", "FAILED").otherwise(F.upper("result"))
    sites = {c: F.when(transfer, F.col(c)) for c in ("source_warehouse_id", "destination_warehouse_id")}
    settled = ex.settle(t, out_dir, "reviews", day, new.withColumns({"status": status, "done_at": ts, **sites}))

    outcome = done.select("decision_id", "action", "user_name", "reason", "acted_at")
    rejected, hit = F.col("action") == "reject", F.col("action").isNotNull() & status_is("status", "pending")
    reviewed = sorted({*replaced, *touched_buckets(new, "decision_id")})
    queue = in_buckets(t.approval_queue, "decision_id", reviewed).join(outcome, "decision_id", "left").withColumns({
        "approved_by": F.when(hit, F.col("user_name")).otherwise(F.col("approved_by")),
        "approved_at": F.when(hit, F.col("acted_at")).otherwise(F.col("approved_at")),
        "rejection_reason": F.when(hit & rejected, F.col("reason")).otherwise(F.col("rejection_reason")),
        "status": F.when(hit, F.when(rejected, "rejected").otherwise("approved")).otherwise(F.col("status")),
    })
    replace_buckets(queue.select(*t.approval_queue.columns), f"{out_dir}/current/approval_queue", "decision_id")

    buys = new.filter("result = 'executed' and decision_type = 'PURCHASE_ORDER'").join(settled, "decision_id", "left_semi")
    headers, lines = rec.order_rows(buys, "approval_workflow", F.col("user_name"), dcol, ts)
    overwrite_partition(headers, f"{out_dir}/purchase_order_header/job=reviews", "run_date", day)
    overwrite_partition(lines, f"{out_dir}/purchase_order_line/job=reviews", "run_date", day)

    modified = F.col("action") == "modify"
    old_version = F.to_json(F.struct(F.col("old_quantity").alias("quantity"), F.col("old_supplier_id").alias("supplier_id")))
    events = rec.audit_rows(
        new, F.lit(None), F.col("user_name"), F.concat(F.lit("REVIEW_"), F.upper("action")), "decision", F.col("decision_id"),
        F.col("reason"), F.lit(None), F.when(modified, old_version), F.when(modified, F.to_json(F.struct("quantity", "supplier_id"))),
        F.to_json(F.struct("result")), F.col("acted_at"), dcol,
    )
    overwrite_partition(events, f"{out_dir}/audit_log/job=reviews", "run_date", day)
    return new.select("decision_id", "decision_type", "action", "old_quantity", "quantity", "old_supplier_id", "supplier_id", "result")


# DuckDB SQL (tables as views by name) for the reviews of waiting decisions.
CARRY_OUT_REVIEWS_SQL = f"""
with a as (select q.decision_id, lower(trim(r.action)) as action, r.new_quantity, r.new_supplier_id
           from review_action r join approval_queue q using (approval_id)
           where lower(trim(q.status)) = 'pending' and lower(trim(r.action)) in ('approve', 'reject', 'modify')
           qualify row_number() over (partition by q.decision_id order by r.acted_at, r.action_id) = 1),
d as (select decision_id, decision_type, action, coalesce(parsed, false) as parsed, coalesce(pid, 'N/A') as pid,
             coalesce(src, 'N/A') as src, coalesce(dst, 'N/A') as dst, coalesce(q, 0) as old_quantity,
             coalesce(case when action = 'modify' then new_quantity end, q, 0)::bigint as quantity,
             coalesce(sid, 'N/A') as old_supplier_id,
             coalesce(case when action = 'modify' and decision_type = 'PURCHASE_ORDER' then new_supplier_id end, sid, 'N/A') as supplier_id
      from ({PAYLOAD_SQL}) join a using (decision_id) where status = 'PENDING_APPROVAL')
select decision_id, decision_type, action, old_quantity, quantity, old_supplier_id, supplier_id,
       case when action = 'reject' then 'rejected'
            when not parsed or pid in ('N/A', '') or quantity <= 0 then 'invalid'
            when decision_type = 'PURCHASE_ORDER' and supplier_id not in (select supplier_id from supplier_master) then 'invalid'
            when decision_type <> 'PURCHASE_ORDER' and (src in ('N/A', '') or dst in ('N/A', '')) then 'invalid'
            else 'executed' end as result
from d
"""
