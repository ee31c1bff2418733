"""Rebalancing jobs: site cover, transfer recommendations, their routing and execution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import as_date, ts_lit
from ..operators import rebalance as rb
from ..operators import records as rec
from ..sources.sinks import overwrite_partition, run_folder, write_and_reread
from ..sources.tables import Tables, unique_products
from . import execution as ex

AS_OF = "2026-07-01"
TRANSFER_COLUMNS = (
    "product_id", "source_warehouse_id", "destination_warehouse_id", "quantity", "imbalance_score", "confidence",
    "requires_approval",
)


def site_positions(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Stocked (product, site) pairs with their stock, recent demand and cover ratio.

    Site demand is the units sold at the site in the 7 days before ``as_of``,
    a stand-in for a per-site forecast that needs no stored forecast.
    """
    t = Tables(spark, data_dir)
    demand = rb.recent_site_demand(t.sales_order_header, t.sales_order_line, as_of)
    return rb.site_positions(t.unique("inventory"), unique_products(t.product), t.warehouse, demand)


def forecast_site_positions(spark: SparkSession, data_dir: str, records: DataFrame, as_of=AS_OF) -> DataFrame:
    """Site positions with demand read from stored per-site forecast records
    (as written by ``daily_forecast_run``) instead of recent sales."""
    t = Tables(spark, data_dir)
    demand = rb.stored_site_demand(records, as_of)
    return rb.site_positions(t.unique("inventory"), unique_products(t.product), t.warehouse, demand)


def stock_cover_class(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return rb.cover_class(site_positions(spark, data_dir, as_of))


def transfer_recommendations(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """One routed transfer per imbalanced product, with the site figures behind it."""
    return rb.transfers(site_positions(spark, data_dir, as_of))


def rebalance(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    return transfer_recommendations(spark, data_dir, as_of).select(*TRANSFER_COLUMNS)


def transfer_decision_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    return rb.transfer_decision_routing(Tables(spark, data_dir).agent_decision)


def execute_approved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net stock change per (product, site) of approved, not yet executed transfers."""
    t = Tables(spark, data_dir)
    return rb.stock_deltas(rb.approved_transfers(t.agent_decision, t.approval_queue))


def rebalance_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=AS_OF) -> DataFrame:
    """Recommend transfers for ``as_of`` and record them.

    Writes into the ``as_of`` partitions (a rerun replaces them): one
    TRANSFER_INVENTORY decision per transfer, a pending Inventory_Manager queue
    entry for those needing approval, one audit event per transfer, a status row
    per transfer with a report of their counts.  The auto-approved transfers are
    applied to the current stock.  Returns the recommendations.
    """
    out_dir = run_folder(spark, data_dir, out_dir)
    t = Tables(spark, data_dir)
    day = as_date(as_of)
    dcol = F.lit(day)
    ts = ts_lit(f"{day.isoformat()} 03:00:00")
    recs_path = f"{out_dir}/transfer_recommendations"
    recs = write_and_reread(transfer_recommendations(spark, data_dir, day).withColumn("run_date", dcol), recs_path, "run_date", day)

    factors = F.create_map(
        F.lit("source_inventory"), F.col("source_inventory").cast("double"),
        F.lit("source_demand"), F.col("source_demand").cast("double"),
        F.lit("destination_inventory"), F.col("destination_inventory").cast("double"),
        F.lit("destination_demand"), F.col("destination_demand").cast("double"),
        F.lit("imbalance_score"), F.col("imbalance_score"),
    )
    payload = F.struct(
        "product_id", "quantity", "source_warehouse_id", "source_warehouse", "destination_warehouse_id",
        "destination_warehouse", factors.alias("factors"),
    )
    rationale = F.concat(
        F.lit("Move "), F.col("quantity").cast("string"), F.lit(" units of "), F.col("product_id"), F.lit(" from "),
        F.col("source_warehouse"), F.lit(" (stock "), F.col("source_inventory").cast("string"), F.lit(", 7-day demand "),
        F.col("source_demand").cast("string"), F.lit(") to "), F.col("destination_warehouse"), F.lit(" (stock "),
        F.col("destination_inventory").cast("string"), F.lit(", 7-day demand "), F.col("destination_demand").cast("string"),
        F.lit("); imbalance score "), F.format_number("imbalance_score", 2), F.lit("."),
    )
    decisions = rec.decision_rows(
        recs, "inventory_agent", "TRANSFER_INVENTORY", "IT-", payload, rationale, F.col("confidence"),
        F.col("requires_approval"), ["product_id", "source_warehouse_id", "destination_warehouse_id"], dcol, ts,
    )
    decisions = write_and_reread(decisions, f"{out_dir}/agent_decision/job=rebalance", "run_date", day)
    overwrite_partition(rec.queue_rows(decisions, "Inventory_Manager"), f"{out_dir}/approval_queue/job=rebalance", "run_date", day)

    with_ids = recs.join(
        decisions.select("decision_id", F.get_json_object("decision_data", "$.product_id").alias("product_id")), "product_id"
    )
    action = F.when(F.col("requires_approval"), "TRANSFER_RECOMMENDED").otherwise("TRANSFER_EXECUTED")
    after = F.to_json(F.struct("decision_id", "source_warehouse", "destination_warehouse", "quantity"))
    events = rec.audit_rows(
        with_ids, F.lit("inventory_agent"), F.lit(None), action, "transfer", F.col("decision_id"), F.lit(None),
        F.col("confidence"), F.lit(None), after, F.lit(None), ts, dcol,
    )
    overwrite_partition(events, f"{out_dir}/audit_log/job=rebalance", "run_date", day)

    auto = with_ids.filter(~F.col("requires_approval"))
    moves = auto.select("decision_id", "product_id", "source_warehouse_id", "destination_warehouse_id", "quantity")
    ex.settle(t, out_dir, "rebalance", day, moves.withColumns({"status": F.lit("EXECUTED"), "done_at": ts}), stored=False)
    status = with_ids.select(
        "decision_id", "product_id",
        F.when(F.col("requires_approval"), "pending").otherwise("executed").alias("status"), dcol.alias("run_date"),
    )
    overwrite_partition(status, f"{out_dir}/transfer_status", "run_date", day)
    overwrite_partition(rebalance_report(spark, out_dir, day), f"{out_dir}/transfer_report", "run_date", day)
    return recs.select(*TRANSFER_COLUMNS)


def rebalance_report(spark: SparkSession, out_dir: str, as_of=AS_OF) -> DataFrame:
    """Executed, pending and failed transfer counts of a rebalance run."""
    st = spark.read.schema("decision_id string, product_id string, status string, run_date date").parquet(f"{out_dir}/transfer_status").filter(F.col("run_date") == F.lit(as_date(as_of)))
    return st.agg(
        F.count_if(F.col("status") == "executed").alias("executed"),
        F.count_if(F.col("status") == "pending").alias("pending"),
        F.count_if(~F.col("status").isin("executed", "pending")).alias("failed"),
    )


# DuckDB SQL (tables as views by name) stating what the queries above return.
SITE_POSITIONS_SQL = """
with h as (select distinct so_id, warehouse_id from sales_order_header
           where order_date between date '2026-06-24' and date '2026-06-30'),
l as (select distinct l.so_line_id, l.so_id, l.product_id, l.quantity, h.warehouse_id
      from sales_order_line l join h using (so_id) where l.product_id is not null),
dem as (select product_id, warehouse_id, sum(quantity) as demand from l group by all),
stock as (select product_id, warehouse_id, sum(quantity_on_hand) as stock from (select distinct * from inventory)
          where quantity_on_hand > 0 and product_id in (select product_id from product)
            and warehouse_id in (select warehouse_id from warehouse) group by all)
select s.product_id, s.warehouse_id, w.warehouse_name, w.capacity, s.stock, coalesce(d.demand, 0) as demand,
       case when coalesce(d.demand, 0) <= 0 then s.stock::double else s.stock / d.demand end as ratio
from stock s left join dem d using (product_id, warehouse_id) join warehouse w using (warehouse_id)
"""

STOCK_COVER_CLASS_SQL = f"""
select product_id, warehouse_id, stock, demand, ratio,
       case when ratio > 2.0 then 'excess' when ratio < 0.5 then 'shortage' else 'balanced' end as cover_class
from ({SITE_POSITIONS_SQL})
"""

REBALANCE_SQL = f"""
with p as ({SITE_POSITIONS_SQL}),
g as (select product_id, count(*) as sites, stddev_samp(ratio) as sd, avg(ratio) as mean from p group by product_id),
src as (select * from p qualify row_number() over (partition by product_id order by ratio desc, warehouse_id asc) = 1),
dst as (select * from p qualify row_number() over (partition by product_id order by ratio asc, warehouse_id desc) = 1),
s as (select g.product_id, case when mean = 0 then 0 else round(least(sd / mean, 1), 2) end as imbalance_score,
             src.warehouse_id as source_warehouse_id, dst.warehouse_id as destination_warehouse_id,
             floor(0.5 * least(greatest(0, src.stock - src.demand), greatest(0, dst.demand - dst.stock),
                               dst.capacity - dst.stock))::bigint as quantity
      from g join src using (product_id) join dst using (product_id)
      where g.sites >= 2 and dst.capacity is not null)
select product_id, source_warehouse_id, destination_warehouse_id, quantity, imbalance_score,
       round(least(0.95, 0.6 + 0.3 * imbalance_score), 2) as confidence,
       quantity > 100 or round(least(0.95, 0.6 + 0.3 * imbalance_score), 2) < 0.75 as requires_approval
from s where imbalance_score > 0.3 and quantity >= 10
"""

TRANSFER_DECISION_ROUTING_SQL = """
with d as (
  select decision_id, requires_approval as stored, confidence_score,
         coalesce(case when json_valid(decision_data) and json_type(decision_data) = 'OBJECT'
                       then trunc(try_cast(decision_data ->> 'quantity' as double))::bigint end, 0) as quantity
  from agent_decision where decision_type = 'TRANSFER_INVENTORY'),
r as (select *, quantity > 100 as big, coalesce(confidence_score < 0.75, true) as unsure from d)
select decision_id, quantity, big or unsure as requires_approval,
       case when big and unsure then 'quantity above 100; confidence below 0.75' when big then 'quantity above 100'
            when unsure then 'confidence below 0.75' else 'within limits' end as reason,
       (big or unsure) = stored as matches_stored
from r
"""

TRANSFER_RECOMMENDATIONS_SQL = f"""
with p as ({SITE_POSITIONS_SQL}),
r as ({REBALANCE_SQL})
select r.*, s.warehouse_name as source_warehouse, d.warehouse_name as destination_warehouse,
       s.stock as source_inventory, s.demand as source_demand, d.stock as destination_inventory, d.demand as destination_demand
from r join p s on s.product_id = r.product_id and s.warehouse_id = r.source_warehouse_id
join p d on d.product_id = r.product_id and d.warehouse_id = r.destination_warehouse_id
"""
