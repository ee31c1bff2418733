"""Audit of the changes that the daily jobs make to suppliers, stock and decisions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import as_date, ts_lit
from ..operators import changes as ch
from ..operators import metrics as mt
from ..operators import rebalance as rb
from ..operators import records as rec
from ..sources.sinks import overwrite_partition, overwrite_table, run_folder
from ..sources.tables import Tables, key_column, table_path
from .governance import PAYLOAD_SQL
from .inventory import SUPPLIER_DELIVERY_SQL, supplier_delivery

AS_OF = "2026-07-01"


def counted_stock(inventory: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """``inventory`` with the quantities counted on ``as_of``, where there are any."""
    counted = history.filter((F.col("as_of") == F.lit(as_date(as_of)))).groupBy("inventory_id")
    counted = counted.agg(F.max_by("quantity_on_hand", "snapshot_id").alias("counted"))
    quantity = F.coalesce("counted", "quantity_on_hand").alias("quantity_on_hand")
    kept = [quantity if c == "quantity_on_hand" else c for c in inventory.columns]
    return inventory.join(counted, "inventory_id", "left").select(*kept)


def executed_transfers(decisions: DataFrame, queue: DataFrame) -> DataFrame:
    """``decisions`` with the approved transfers marked as executed."""
    done = rb.approved_transfers(decisions, queue).select("decision_id", F.lit("EXECUTED").alias("done"))
    kept = [F.coalesce("done", "status").alias(c) if c == "status" else c for c in decisions.columns]
    return decisions.join(done, "decision_id", "left").select(*kept)


def data_change_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=AS_OF) -> DataFrame:
    """Every value that a day's jobs change in the supplier, stock and decision tables, with the old and the new one.

    The new versions hold the measured supplier scores, the counted stock and the executed transfers of ``as_of``. They are
    written as that day's snapshots and compared with the stored tables. Each changed record gets one audit event with its
    states before and after; a rerun replaces the day's events.
    """
    out_dir = run_folder(spark, data_dir, out_dir)
    day = as_date(as_of)
    t = Tables(spark, data_dir)
    history = spark.read.parquet(table_path(data_dir, "inventory_history"))
    new = {
        "supplier_master": mt.refreshed_suppliers(t.unique("supplier_master"), supplier_delivery(spark, data_dir, day)),
        "inventory": counted_stock(t.unique("inventory"), history, day),
        "agent_decision": executed_transfers(t.agent_decision, t.approval_queue),
    }
    events, values = [], []
    for name, version in new.items():
        path = f"{out_dir}/changed_versions/{name}/as_of={day}"
        overwrite_table(version, path)
        changed = ch.changed_rows(getattr(t, name), spark.read.schema(version.schema).parquet(path), key_column(name))
        values.append(ch.changed_values(changed).select(F.lit(name).alias("table_name"), "*"))
        events.append(
            rec.audit_rows(
                changed, F.lit("change_audit"), F.lit(None), F.lit("RECORD_CHANGED"), name, F.col("record_id"), F.lit(None), F.lit(None),
                ch.as_json("before"), ch.as_json("after"), F.lit(None), ts_lit(f"{day.isoformat()} 06:00:00"), F.lit(day),
            )
        )
    overwrite_partition(reduce(DataFrame.unionByName, events), f"{out_dir}/audit_log/job=data_changes", "run_date", day)
    return reduce(DataFrame.unionByName, values)


# DuckDB SQL (tables as views by name) stating what changes.
DATA_CHANGE_AUDIT_SQL = f"""
with s as (select distinct supplier_id, reliability_score, avg_lead_time_days, round((reliability * 100)::decimal(18, 6)) / 100 as rel,
                  round(lead_time_days)::int as lead
           from supplier_master join ({SUPPLIER_DELIVERY_SQL}) using (supplier_id)),
counted as (select inventory_id, quantity_on_hand as q from inventory_history where as_of = date '2026-07-01'
            qualify row_number() over (partition by inventory_id order by snapshot_id desc) = 1),
stock as (select distinct inventory_id, quantity_on_hand, q from inventory join counted using (inventory_id) where q is not null),
done as (select decision_id, status from ({PAYLOAD_SQL}) d
         where decision_type = 'TRANSFER_INVENTORY' and status <> 'EXECUTED' and parsed and q > 0
           and coalesce(pid, '') not in ('', 'N/A') and coalesce(src, '') not in ('', 'N/A') and coalesce(dst, '') not in ('', 'N/A')
           and decision_id in (select decision_id from approval_queue where lower(trim(status)) = 'approved')),
v as (select 'supplier_master' as table_name, supplier_id as record_id, 'reliability_score' as column_name,
             reliability_score::varchar as old_value, rel::decimal(3, 2)::varchar as new_value from s
      union all select 'supplier_master', supplier_id, 'avg_lead_time_days', avg_lead_time_days::varchar, lead::varchar from s
      union all select 'inventory', inventory_id, 'quantity_on_hand', quantity_on_hand::varchar, q::varchar from stock
      union all select 'agent_decision', decision_id, 'status', status, 'EXECUTED' from done)
select * from v where old_value is distinct from new_value
"""
