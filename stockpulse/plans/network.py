"""The transfer plan of the whole network for one day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import as_date, ts_lit
from ..operators import network as nw
from ..operators import records as rec
from ..operators.rebalance import MAX_AUTO_QUANTITY
from ..sources.sinks import overwrite_partition, run_folder, write_and_reread
from ..sources.tables import Tables, unique_products
from .forecasting import SITE_DEMAND_FORECAST_SQL, site_demand_forecast

AS_OF = "2026-07-01"


def network_transfer_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of=AS_OF, intake_share: float = nw.INTAKE_SHARE
) -> DataFrame:
    """Every site's need of every product by its own 7-day forecast, and the units that are planned and accepted for it.

    A product's needs are met in order of urgency until its surpluses at other sites are used up, and a site takes in units
    in order of urgency until its free space, ``intake_share`` of its stock, is used up. Writes the transfers with their
    source sites as decisions, queue entries for those above 100 units and one audit event each; a rerun replaces them.
    """
    out_dir = run_folder(spark, data_dir, out_dir)
    t = Tables(spark, data_dir)
    day = as_date(as_of)
    dcol, ts = F.lit(day), ts_lit(f"{day.isoformat()} 04:00:00")

    def store(frame: DataFrame, name: str) -> DataFrame:
        return write_and_reread(frame.withColumn("run_date", dcol), f"{out_dir}/network_plan/{name}", "run_date", day).drop("run_date")

    forecast = site_demand_forecast(spark, data_dir, day).groupBy(*nw.PAIR).agg(F.round(F.sum("forecast")).cast("bigint").alias("demand"))
    balance = store(nw.site_balance(t.unique("inventory"), forecast, unique_products(t.product), t.warehouse), "balance")
    space = balance.groupBy("warehouse_id").agg(F.floor(F.sum("stock") * F.lit(str(intake_share)).cast("decimal(5,4)")).alias("space"))
    plan = store(nw.accepted(nw.planned_needs(balance), space, lambda ranges: store(ranges, "ranges")), "plan")

    moves = nw.transfers(plan, balance)
    route = ["product_id", "source_warehouse_id", "destination_warehouse_id"]
    rationale = F.format_string("Move %d units of %s from %s to %s, which has less than its forecast demand.", "quantity", *route)
    decisions = rec.decision_rows(
        moves, "network_planner", "TRANSFER_INVENTORY", "NT-", F.struct(*route, "quantity"), rationale, F.lit(None).cast("double"),
        F.col("quantity") > MAX_AUTO_QUANTITY, route, dcol, ts,
    )
    decisions = write_and_reread(decisions, f"{out_dir}/agent_decision/job=network_plan", "run_date", day)
    overwrite_partition(rec.queue_rows(decisions, "Inventory_Manager"), f"{out_dir}/approval_queue/job=network_plan", "run_date", day)
    events = rec.audit_rows(
        decisions, F.col("agent_name"), F.lit(None), F.lit("TRANSFER_PLANNED"), "transfer", F.col("decision_id"), F.col("rationale"),
        F.lit(None), F.lit(None), F.col("decision_data"), F.lit(None), ts, dcol,
    )
    overwrite_partition(events, f"{out_dir}/audit_log/job=network_plan", "run_date", day)
    return plan


# DuckDB SQL (tables as views by name) stating the plan.
NETWORK_TRANSFER_PLAN_SQL = f"""
with f as (select product_id, warehouse_id, round(sum(forecast))::bigint as demand from ({SITE_DEMAND_FORECAST_SQL}) group by all),
i as (select product_id, warehouse_id, sum(quantity_on_hand) as held from (select distinct * from inventory) group by all),
b as (select product_id, warehouse_id, greatest(coalesce(held, 0), 0)::bigint as stock, coalesce(demand, 0) as demand
      from i full join f using (product_id, warehouse_id)
      where product_id in (select product_id from product) and warehouse_id in (select warehouse_id from warehouse)),
s as (select warehouse_id, sum(stock) * 3 // 100 as space from b group by all),
g as (select product_id, sum(greatest(stock - demand, 0)) as surplus from b group by all),
n as (select product_id, warehouse_id, stock, demand - stock as need, stock / demand as cover, surplus,
             sum(demand - stock) over (partition by product_id order by stock / demand, warehouse_id) - (demand - stock) as before
      from b join g using (product_id) where demand > stock),
p as (select *, greatest(least(need, surplus - before), 0)::bigint as planned from n),
q as (select *, sum(planned) over (partition by warehouse_id order by cover, product_id) - planned as taken from p)
select product_id, warehouse_id, stock, need, planned, greatest(least(planned, space - taken), 0)::bigint as quantity
from q join s using (warehouse_id)
"""
