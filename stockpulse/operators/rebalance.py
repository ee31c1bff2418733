"""Stock rebalancing between sites: cover ratios, imbalance scores, transfers and their execution.

A product's site rows are few (one per site), so every per-product step is a
grouped aggregate over at most one row per site; nothing is gathered beyond that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.columns import as_date, payload_fields, stable_id, status_is

# Imbalance score above which a product gets a transfer, and the share of the
# movable surplus that a transfer moves.
MIN_IMBALANCE = 0.3
TRANSFER_SHARE = 0.5
MIN_TRANSFER = 10
# Confidence of a transfer: 0.6 + 0.3 * score, capped at 0.95.
BASE_CONFIDENCE, SCORE_WEIGHT, MAX_CONFIDENCE = 0.6, 0.3, 0.95
# Approval thresholds of transfers: quantity and confidence.
MAX_AUTO_QUANTITY = 100
MIN_AUTO_CONFIDENCE = 0.75
# Cover ratio bands: above EXCESS is excess, below SHORTAGE is shortage.
EXCESS_RATIO, SHORTAGE_RATIO = 2.0, 0.5
DEMAND_DAYS = 7


def recent_site_demand(headers: DataFrame, lines: DataFrame, as_of, days: int = DEMAND_DAYS) -> DataFrame:
    """Units sold per (product, site) on orders dated ``[as_of - days, as_of - 1]``."""
    end = as_date(as_of)
    h = (
        headers.filter(F.col("order_date").between(F.lit(end - dt.timedelta(days=days)), F.lit(end - dt.timedelta(days=1))))
        .select("so_id", "warehouse_id")
        .distinct()
    )
    ln = lines.filter(F.col("product_id").isNotNull()).select("so_line_id", "so_id", "product_id", "quantity")
    j = ln.join(h, "so_id").distinct()
    return j.groupBy("product_id", "warehouse_id").agg(F.sum("quantity").cast("bigint").alias("demand"))


def site_positions(inventory: DataFrame, products: DataFrame, warehouses: DataFrame, demand: DataFrame) -> DataFrame:
    """Stocked (product, site) pairs with stock, demand (0 if none), ratio and capacity."""
    stock = (
        inventory.filter(F.col("quantity_on_hand") > 0)
        .join(products.select("product_id"), "product_id", "left_semi")
        .join(warehouses.select("warehouse_id"), "warehouse_id", "left_semi")
        .groupBy("product_id", "warehouse_id")
        .agg(F.sum("quantity_on_hand").cast("bigint").alias("stock"))
    )
    j = stock.join(demand, ["product_id", "warehouse_id"], "left").join(
        warehouses.select("warehouse_id", "warehouse_name", "capacity"), "warehouse_id"
    )
    j = j.withColumn("demand", F.coalesce(F.col("demand"), F.lit(0).cast("bigint")))
    ratio = F.when(F.col("demand") <= 0, F.col("stock").cast("double")).otherwise(F.col("stock") / F.col("demand"))
    return j.withColumn("ratio", ratio)


def cover_class(positions: DataFrame) -> DataFrame:
    label = F.when(F.col("ratio") > EXCESS_RATIO, "excess").when(F.col("ratio") < SHORTAGE_RATIO, "shortage").otherwise("balanced")
    return positions.select("product_id", "warehouse_id", "stock", "demand", "ratio", label.alias("cover_class"))


def transfer_route(quantity: Column, confidence: Column) -> dict[str, Column]:
    big = quantity > MAX_AUTO_QUANTITY
    unsure = F.coalesce(confidence < MIN_AUTO_CONFIDENCE, F.lit(True))
    reasons = F.concat_ws("; ", F.when(big, F.lit("quantity above 100")), F.when(unsure, F.lit("confidence below 0.75")))
    return {"requires_approval": big | unsure, "reason": F.when(reasons == "", "within limits").otherwise(reasons)}


def transfers(positions: DataFrame) -> DataFrame:
    """At most one transfer per product, from its highest-ratio site to its lowest.

    Ties go to the lowest site ID as source and the highest as destination.
    """
    site = F.struct("warehouse_id", "warehouse_name", "stock", "demand", "capacity", "ratio")
    agg = positions.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sites"),
        F.stddev_samp("ratio").alias("sd"),
        F.avg("ratio").alias("mean"),
        F.min(F.struct((-F.col("ratio")).alias("k"), F.col("warehouse_id").alias("id"), site.alias("s"))).alias("src"),
        F.max(F.struct((-F.col("ratio")).alias("k"), F.col("warehouse_id").alias("id"), site.alias("s"))).alias("dst"),
    )
    score = F.when(F.col("mean") == 0, F.lit(0.0)).otherwise(F.round(F.least(F.col("sd") / F.col("mean"), F.lit(1.0)), 2))
    agg = agg.filter(F.col("sites") >= 2).withColumn("imbalance_score", score).filter(F.col("imbalance_score") > MIN_IMBALANCE)
    src, dst = F.col("src.s"), F.col("dst.s")
    surplus = F.greatest(F.lit(0), src["stock"] - src["demand"])
    need = F.greatest(F.lit(0), dst["demand"] - dst["stock"])
    room = dst["capacity"] - dst["stock"]
    qty = F.floor(TRANSFER_SHARE * F.least(surplus, need, room)).cast("bigint")
    out = agg.filter(dst["capacity"].isNotNull()).withColumn("quantity", qty).filter(F.col("quantity") >= MIN_TRANSFER)
    conf = F.round(F.least(F.lit(MAX_CONFIDENCE), BASE_CONFIDENCE + SCORE_WEIGHT * F.col("imbalance_score")), 2)
    out = out.withColumn("confidence", conf)
    r = transfer_route(F.col("quantity"), F.col("confidence"))
    return out.select(
        "product_id",
        src["warehouse_id"].alias("source_warehouse_id"),
        dst["warehouse_id"].alias("destination_warehouse_id"),
        "quantity",
        "imbalance_score",
        "confidence",
        r["requires_approval"].alias("requires_approval"),
        src["warehouse_name"].alias("source_warehouse"),
        dst["warehouse_name"].alias("destination_warehouse"),
        src["stock"].alias("source_inventory"),
        src["demand"].alias("source_demand"),
        dst["stock"].alias("destination_inventory"),
        dst["demand"].alias("destination_demand"),
    )


def transfer_decision_routing(decisions: DataFrame) -> DataFrame:
    """Re-check stored transfer decisions against the quantity and confidence thresholds."""
    p = payload_fields("decision_data")
    d = decisions.filter(F.col("decision_type") == "TRANSFER_INVENTORY").select(
        "decision_id", "confidence_score", "requires_approval", p["quantity"].alias("quantity")
    )
    r = transfer_route(F.col("quantity"), F.col("confidence_score"))
    return d.select(
        "decision_id",
        "quantity",
        r["requires_approval"].alias("requires_approval"),
        r["reason"].alias("reason"),
        (r["requires_approval"] == F.col("requires_approval")).alias("matches_stored"),
    )


def approved_transfers(decisions: DataFrame, queue: DataFrame) -> DataFrame:
    """Transfer decisions approved in the queue and not yet executed, with a usable payload."""
    approved = queue.filter(status_is("status", "approved")).select("decision_id").distinct()
    p = payload_fields("decision_data")
    d = decisions.filter((F.col("decision_type") == "TRANSFER_INVENTORY") & (F.col("status") != "EXECUTED")).join(
        approved, "decision_id", "left_semi"
    )
    d = d.select(
        "decision_id",
        p["parsed"].alias("parsed"),
        p["product_id"].alias("product_id"),
        p["source_warehouse_id"].alias("source_warehouse_id"),
        p["destination_warehouse_id"].alias("destination_warehouse_id"),
        p["quantity"].alias("quantity"),
    )
    usable = F.col("parsed") & (F.col("quantity") > 0)
    for c in ("product_id", "source_warehouse_id", "destination_warehouse_id"):
        usable = usable & (F.col(c) != "N/A") & (F.col(c) != "")
    return d.filter(usable).drop("parsed")


def _legs(moves: DataFrame, *kept: str) -> DataFrame:
    """Two rows per transfer: the units ``q`` that leave one site and arrive at another."""
    return moves.select(
        *kept,
        "product_id",
        F.inline(
            F.array(
                F.struct(F.col("source_warehouse_id").alias("warehouse_id"), (-F.col("quantity")).alias("q")),
                F.struct(F.col("destination_warehouse_id").alias("warehouse_id"), F.col("quantity").alias("q")),
            )
        ),
    )


def stock_deltas(moves: DataFrame) -> DataFrame:
    """Net stock change per (product, site) of a set of transfers, and how many touch it."""
    return _legs(moves, "decision_id").groupBy("product_id", "warehouse_id").agg(
        F.sum("q").cast("bigint").alias("delta"), F.countDistinct("decision_id").alias("transfers")
    )


def dated_deltas(moves: DataFrame) -> DataFrame:
    """Net stock change per (product, site) of transfers with a time ``done_at``, and the last of these times."""
    return _legs(moves, "done_at").groupBy("product_id", "warehouse_id").agg(
        F.sum("q").cast("bigint").alias("delta"), F.max("done_at").alias("done_at")
    )


def apply_deltas(inventory: DataFrame, deltas: DataFrame, run_ts: Column) -> DataFrame:
    """New inventory snapshot with ``deltas`` applied.

    A pair may be held under several stock rows. Units that leave are taken from them in order of inventory_id, each
    down to zero; only what the whole pair lacks makes its first row negative. Units that arrive go to the first row,
    or to a new row if there is none. Changed rows get ``run_ts``, which may be a column of ``deltas``.
    """
    pair = ["product_id", "warehouse_id"]
    rows = Window.partitionBy(*pair).orderBy("inventory_id")
    held = F.greatest(F.coalesce("quantity_on_hand", F.lit(0)), F.lit(0))
    found = inventory.join(deltas.select(*pair, "delta", run_ts.alias("_ts")), pair)
    found = found.select(
        "*",
        F.row_number().over(rows).alias("_place"),
        held.alias("_held"),
        (F.sum(held).over(rows) - held).alias("_before"),
        F.sum(held).over(Window.partitionBy(*pair)).alias("_all"),
    )
    leaving = F.greatest(-F.col("delta"), F.lit(0))
    taken = F.least(F.col("_held"), F.greatest(leaving - F.col("_before"), F.lit(0)))
    first = F.greatest("delta", F.lit(0)) - F.greatest(leaving - F.col("_all"), F.lit(0))
    change = F.when(F.col("_place") == 1, first).otherwise(0) - taken
    changed = found.withColumn("_change", change).select(
        "inventory_id",
        *pair,
        F.when(F.col("_change") == 0, F.col("quantity_on_hand"))
        .otherwise(F.coalesce("quantity_on_hand", F.lit(0)) + F.col("_change"))
        .cast("int")
        .alias("quantity_on_hand"),
        F.when(F.col("_change") == 0, F.col("last_updated")).otherwise(F.col("_ts")).alias("last_updated"),
    )
    new_rows = deltas.join(inventory, pair, "left_anti").select(
        stable_id("INV-", *pair).alias("inventory_id"), *pair, F.col("delta").cast("int").alias("quantity_on_hand"), run_ts.alias("last_updated")
    )
    same = inventory.join(deltas, pair, "left_anti").select(*changed.columns)
    return same.unionByName(changed).unionByName(new_rows)


def stored_site_demand(records: DataFrame, as_of, horizon: int = 7) -> DataFrame:
    """Site demand from stored forecast records: the ``horizon``-day forecast dated
    ``as_of`` per (product, site); when several runs stored one, the newest wins."""
    day = F.lit(as_date(as_of))
    rows = records.filter(
        F.col("warehouse_id").isNotNull() & (F.col("forecast_date") == day) & (F.col("forecast_horizon_days") == horizon)
    )
    newest = F.max_by("predicted_demand", F.struct("created_at", "forecast_id"))
    return rows.groupBy("product_id", "warehouse_id").agg(newest.cast("bigint").alias("demand"))
