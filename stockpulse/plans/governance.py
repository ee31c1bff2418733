"""Approval and audit jobs over one folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import as_date, payload_fields, ts_lit
from ..operators import approvals as ap
from ..operators import audit as au
from ..operators import metrics as mt
from ..operators import rebalance as rb
from ..operators import records as rec
from ..sources.sinks import overwrite_partition, overwrite_table, run_folder, write_csv
from ..sources.tables import Tables, table_path
from . import execution as ex

AS_OF = "2026-07-01"


def pending_approvals(spark: SparkSession, data_dir: str, role: str = "Procurement_Manager") -> DataFrame:
    t = Tables(spark, data_dir)
    return ap.pending_approvals(t.approval_queue, t.agent_decision, role)


def decision_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return ap.decision_payloads(Tables(spark, data_dir).agent_decision)


def approval_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ap.approval_kpis(t.approval_queue, t.agent_decision)


def latest_records(spark: SparkSession, data_dir: str, n: int = 10, decision_type: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return au.latest_records(t.approval_queue, t.agent_decision, t.audit_log, n, decision_type)


def audit_search(spark: SparkSession, data_dir: str, start=au.SEARCH_START, end=au.SEARCH_END, agents=None, actions=None, users=None) -> DataFrame:
    return au.audit_search(Tables(spark, data_dir).audit_log, start, end, agents, actions, users)


def audit_events(spark: SparkSession, data_dir: str, limit: int | None = 1000, **filters) -> DataFrame:
    """The newest matching audit events, all audit columns."""
    return au.newest_events(audit_search(spark, data_dir, **filters), limit)


def audit_export(spark: SparkSession, data_dir: str, path: str | None = None, limit: int | None = 1000, **filters) -> DataFrame:
    """Search the audit log and write the newest matches to ``path`` as CSV with a header."""
    path = path or f"{run_folder(spark, data_dir)}/audit_export"
    found = audit_events(spark, data_dir, limit, **filters)
    write_csv(found, path)
    return found


def audit_kpis(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return au.audit_kpis(audit_search(spark, data_dir, **filters))


def audit_by_agent(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return au.audit_by_agent(audit_search(spark, data_dir, **filters))


def audit_top_actions(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return au.audit_top_actions(audit_search(spark, data_dir, **filters))


def audit_timeline(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    return au.audit_timeline(audit_search(spark, data_dir, **filters))


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.approx_distinct_entities(Tables(spark, data_dir).audit_log)


def review_decisions(spark: SparkSession, data_dir: str, actions: DataFrame) -> DataFrame:
    """The approval queue after applying a batch of reviewer ``actions``."""
    return ap.review_decisions(Tables(spark, data_dir).approval_queue, actions)


def change_audit(spark: SparkSession, data_dir: str, actions: DataFrame) -> DataFrame:
    """Before and after images of the queue entries that a review batch changes."""
    queue = Tables(spark, data_dir).approval_queue
    return ap.change_audit(queue, ap.review_decisions(queue, actions))


def review_run(spark: SparkSession, data_dir: str, out_dir: str, actions: DataFrame, run_date=AS_OF) -> DataFrame:
    """Apply reviewer actions and record them.

    Writes a new queue snapshot and a decision snapshot whose reviewed decisions
    take the outcome, and one audit event per applied action (in the run date's
    partition).  Returns the new queue.
    """
    t = Tables(spark, data_dir)
    day = as_date(run_date)
    old = t.approval_queue
    new = ap.review_decisions(old, actions)
    overwrite_table(new, f"{out_dir}/approval_queue_snapshots/as_of={day}")
    new = spark.read.parquet(f"{out_dir}/approval_queue_snapshots/as_of={day}")
    changes = ap.change_audit(old, new)
    applied = changes.select("approval_id")
    overwrite_table(ap.decision_status_updates(t.agent_decision, new, applied), f"{out_dir}/agent_decision_snapshots/as_of={day}")
    reviewed = new.join(applied, "approval_id", "left_semi").join(changes, "approval_id")
    action = F.when(F.col("status") == "approved", "DECISION_APPROVED").otherwise("DECISION_REJECTED")
    events = rec.audit_rows(
        reviewed, F.lit(None), F.col("approved_by"), action, "approval", F.col("approval_id"), F.col("rejection_reason"),
        F.lit(None), F.col("before_state"), F.col("after_state"),
        F.to_json(F.struct("decision_id", "assigned_role")), F.col("approved_at"), F.lit(day),
    )
    overwrite_partition(events, f"{out_dir}/audit_log/job=review", "run_date", day)
    return new


def execute_approved_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_date=AS_OF, run_ts: str | None = None) -> DataFrame:
    """Execute approved decisions that have not run yet.

    Transfers change the current stock, approved purchase decisions become purchase orders with one line, executed
    decisions get the status ``EXECUTED``, and each gets an audit event.  Decisions that were executed before, by their
    status or by any other run of this or another job, are not executed again.  Returns the stock changes of the transfers
    that were approved since this job's last date, whichever job carried them out.
    """
    out_dir = run_folder(spark, data_dir, out_dir)
    t = Tables(spark, data_dir)
    day = as_date(run_date)
    dcol, ts = F.lit(day), ts_lit(run_ts or f"{day.isoformat()} 05:00:00")
    decisions = t.agent_decision.join(ex.earlier_decisions(spark, out_dir, "execution", day), "decision_id", "left_anti")
    moves = rb.approved_transfers(decisions, t.approval_queue)

    approved_ids = t.approval_queue.filter(F.lower(F.trim("status")) == "approved").select("decision_id").distinct()
    p = payload_fields("decision_data")
    buys = (
        decisions.filter((F.col("decision_type") == "PURCHASE_ORDER") & (F.col("status") != "EXECUTED"))
        .join(approved_ids, "decision_id", "left_semi")
        .select("decision_id", p["product_id"].alias("product_id"), p["supplier_id"].alias("supplier_id"),
                p["quantity"].alias("quantity"), p["unit_price"].alias("unit_price"))
        .filter((F.col("product_id") != "N/A") & (F.col("supplier_id") != "N/A") & (F.col("quantity") > 0))
        .withColumn("unit_price", F.when(F.col("unit_price") > 0, F.col("unit_price")))  # a reviewer may accept an open price
    )
    found = moves.unionByName(buys.select("decision_id", "product_id", "quantity"), allowMissingColumns=True)
    executed = ex.settle(t, out_dir, "execution", day, found.withColumns({"status": F.lit("EXECUTED"), "done_at": ts}))
    headers, lines = rec.order_rows(buys.join(executed, "decision_id", "left_semi"), "approval_workflow", F.lit(None), dcol, ts)
    overwrite_partition(headers, f"{out_dir}/purchase_order_header/job=execution", "run_date", day)
    overwrite_partition(lines, f"{out_dir}/purchase_order_line/job=execution", "run_date", day)
    events = rec.audit_rows(
        executed, F.lit("execution_job"), F.lit(None), F.lit("DECISION_EXECUTED"), "decision", F.col("decision_id"),
        F.lit(None), F.lit(None), F.lit(None), F.lit(None), F.lit(None), ts, dcol,
    )
    overwrite_partition(events, f"{out_dir}/audit_log/job=execution", "run_date", day)
    return rb.stock_deltas(moves)


# DuckDB SQL (tables as views by name) stating what the queries above return.
PENDING_APPROVALS_SQL = """
select q.approval_id, q.decision_id, q.created_at, d.decision_type, d.agent_name, d.decision_data, d.rationale,
       d.confidence_score
from approval_queue q join agent_decision d on q.decision_id = d.decision_id
where q.status = 'pending' and q.assigned_role = 'Procurement_Manager'
order by q.created_at desc, q.approval_id desc
"""

AUDIT_SEARCH_SQL = """
select * from audit_log
where timestamp between timestamp '2026-06-01 00:00:00' and timestamp '2026-06-30 23:59:59.999999'
"""

AUDIT_KPIS_SQL = f"""
select count(*) as events, count(agent_name) as agent_events, count(user_name) as user_events,
       count(distinct entity_id) as entities
from ({AUDIT_SEARCH_SQL})
"""

AUDIT_BY_AGENT_SQL = f"""
select agent_name, count(*) as events from ({AUDIT_SEARCH_SQL}) where agent_name is not null group by agent_name
"""

AUDIT_TOP_ACTIONS_SQL = f"""
select action_type, count(*) as events from ({AUDIT_SEARCH_SQL}) where action_type is not null
group by action_type order by events desc, action_type limit 10
"""

AUDIT_TIMELINE_SQL = f"""
select timestamp::date as day, count(*) as events from ({AUDIT_SEARCH_SQL}) group by 1
"""

APPROVAL_KPIS_SQL = """
with q as (select q.*, lower(trim(q.status)) as s, d.confidence_score::double as conf,
                  case when lower(trim(q.status)) in ('approved', 'rejected') and q.approved_at is not null
                       then epoch_us(q.approved_at - q.created_at) / 3.6e9 end as hours
           from approval_queue q left join agent_decision d on q.decision_id = d.decision_id
           where q.assigned_role is not null)
select assigned_role, count(*) as entries, count(*) filter (where s = 'approved') as approved,
       count(*) filter (where s = 'rejected') as rejected, count(*) filter (where s = 'pending') as pending,
       approved / nullif(approved + rejected, 0) as approval_rate, rejected / nullif(approved + rejected, 0) as rejection_rate,
       avg(hours) as mean_review_hours, avg(case when hours is not null then (hours < 24)::int end) as within_24h,
       pending > 50 as backlog_alert, avg(conf) as mean_confidence
from q group by assigned_role
"""

LATEST_RECORDS_SQL = """
(select 'approval_queue' as source, approval_id as record_id, created_at as record_time,
        row_number() over (order by created_at desc, approval_id desc)::int as rank
 from approval_queue where status in ('pending', 'approved') qualify rank <= 10)
union all
(select 'agent_decision', decision_id, created_at, row_number() over (order by created_at desc, decision_id desc)::int as rank
 from agent_decision qualify rank <= 10)
union all
(select 'audit_log', event_id, timestamp, row_number() over (order by timestamp desc, event_id desc)::int as rank
 from (select distinct event_id, timestamp from audit_log) qualify rank <= 10)
"""


def _scored_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved and executed decisions with a measured outcome, scored; of several measurements the newest counts."""
    measured = spark.read.parquet(table_path(data_dir, "decision_outcome")).filter("actual_value is not null")
    newest = F.max_by(F.struct("measured_at", "actual_value"), F.struct("measured_at", "actual_value"))
    outcomes = measured.groupBy("decision_id").agg(newest.alias("m")).select("decision_id", "m.measured_at", "m.actual_value")
    p = payload_fields("decision_data")
    decided = Tables(spark, data_dir).agent_decision.filter(F.col("status").isin("APPROVED", "EXECUTED")).select(
        "decision_id", "decision_type", p["product_id"].alias("product_id"), "confidence_score",
        p["quantity"].cast("double").alias("predicted_value"),
    )
    return mt.decision_accuracy(decided.join(outcomes.select("decision_id"), "decision_id", "left_semi"), outcomes)


def decision_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per approved or executed decision: the quantity it predicted, the measured one and the accuracy score."""
    return _scored_decisions(spark, data_dir).select(
        "decision_id", "decision_type", "product_id", "predicted_value", "actual_value", "accuracy_score", "measured_at"
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated confidence against reached accuracy, per decision type and tenth of confidence.

    Negative accuracy scores count as 0. A positive gap means that the agents were too sure.
    """
    band = F.least(F.floor(F.col("confidence_score") * 10), F.lit(9)) / 10
    rows = _scored_decisions(spark, data_dir).filter("confidence_score is not null")
    return (
        rows.groupBy("decision_type", band.cast("decimal(2,1)").alias("band"))
        .agg(
            F.count("*").alias("decisions"),
            F.avg(F.col("confidence_score").cast("double")).alias("mean_confidence"),
            F.avg(F.greatest("accuracy_score", F.lit(0.0))).alias("mean_accuracy"),
        )
        .withColumn("gap", F.col("mean_confidence") - F.col("mean_accuracy"))
    )


PAYLOAD_SQL = """
with v as (select *, case when json_valid(decision_data) then decision_data end as valid from agent_decision),
o as (select *, case when json_type(valid) = 'OBJECT' then valid end as js from v)
select * exclude (valid, js), js is not null as parsed, trunc(try_cast(js ->> 'quantity' as double))::bigint as q,
       try_cast(js ->> 'unit_price' as double) as price, js ->> 'product_id' as pid, js ->> 'supplier_id' as sid,
       js ->> 'source_warehouse_id' as src, js ->> 'destination_warehouse_id' as dst
from o
"""

EXECUTE_APPROVED_SQL = f"""
with d as ({PAYLOAD_SQL}),
ok as (select distinct decision_id from approval_queue where lower(trim(status)) = 'approved'),
t as (select decision_id, pid, src, dst, q from d
      where decision_type = 'TRANSFER_INVENTORY' and status <> 'EXECUTED' and decision_id in (select decision_id from ok)
        and parsed and q > 0 and coalesce(pid, '') not in ('', 'N/A') and coalesce(src, '') not in ('', 'N/A')
        and coalesce(dst, '') not in ('', 'N/A')),
legs as (select decision_id, pid as product_id, src as warehouse_id, -q as delta from t
         union all select decision_id, pid, dst, q from t)
select product_id, warehouse_id, sum(delta)::bigint as delta, count(distinct decision_id) as transfers from legs group by all
"""

AUDIT_EXPORT_SQL = f"""
select * from ({AUDIT_SEARCH_SQL}) order by timestamp desc, event_id desc limit 1000
"""

DISTINCT_ENTITIES_SQL = """
select timestamp::date as day, count(distinct entity_id) as entities from audit_log group by 1
"""

DECISION_ACCURACY_SQL = f"""
with m as (select * from decision_outcome where actual_value is not null
           qualify row_number() over (partition by decision_id order by measured_at desc, actual_value desc) = 1),
d as (select decision_id, decision_type, coalesce(pid, 'N/A') as product_id, coalesce(q, 0)::double as predicted_value
      from ({PAYLOAD_SQL}) where status in ('APPROVED', 'EXECUTED'))
select d.*, m.actual_value::double as actual_value,
       case when predicted_value > 0 then 1 - abs(m.actual_value::double - predicted_value) / predicted_value else 0 end as accuracy_score,
       m.measured_at
from d join m using (decision_id)
"""

CONFIDENCE_CALIBRATION_SQL = f"""
select decision_type, (least(floor(confidence_score * 10), 9) / 10)::decimal(2,1) as band, count(*) as decisions,
       avg(confidence_score::double) as mean_confidence, avg(greatest(accuracy_score, 0)) as mean_accuracy,
       mean_confidence - mean_accuracy as gap
from ({DECISION_ACCURACY_SQL}) join agent_decision using (decision_id, decision_type)
where confidence_score is not null group by 1, 2
"""

DECISION_PAYLOADS_SQL = """
with d as (select decision_id, decision_type, decision_data,
                  coalesce(case when json_valid(decision_data) then json_type(decision_data) = 'OBJECT' end, false) as parsed
           from agent_decision),
j as (select *, case when parsed then decision_data else '{}' end as js from d),
f as (select *, js -> '$.factors' as fobj from j)
select decision_id, decision_type, parsed,
       coalesce(js ->> 'product_id', 'N/A') as product_id,
       coalesce(trunc(try_cast(js ->> 'quantity' as double))::bigint, 0) as quantity,
       coalesce(js ->> 'source_warehouse', 'N/A') as source_warehouse,
       coalesce(js ->> 'destination_warehouse', 'N/A') as destination_warehouse,
       coalesce(js ->> 'supplier_id', 'N/A') as supplier_id,
       coalesce(try_cast(js ->> 'total_value' as double), 0.0) as total_value,
       case when fobj is null or json_type(fobj) <> 'OBJECT' then map()::map(varchar, double)
            else map_from_entries(list_transform(json_keys(fobj), lambda k: struct_pack(
                   k := array_to_string(list_transform(string_split(replace(k, '_', ' '), ' '),
                                                       lambda w: upper(w[1:1]) || lower(w[2:])), ' '),
                   v := try_cast(fobj ->> k as double)))) end as factors
from f
"""
