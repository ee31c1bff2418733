"""Transfers planned for all products and sites together: the most urgent needs first, within surpluses and free space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["product_id", "warehouse_id"]
URGENCY = ["cover", "warehouse_id", "product_id"]
#: A site takes in at most this share of its stock at a time.
INTAKE_SHARE = 0.03


def site_balance(inventory: DataFrame, demand: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Stock, demand, need, surplus and cover (stock over demand) of every known product at every site that has either.

    ``demand`` has product_id, warehouse_id and whole units.
    """
    stock = inventory.groupBy(*PAIR).agg(F.sum("quantity_on_hand").alias("held"))
    pairs = stock.join(demand, PAIR, "full_outer").join(products.select("product_id"), "product_id", "left_semi")
    pairs = pairs.join(warehouses.select("warehouse_id"), "warehouse_id", "left_semi").select(
        *PAIR, F.greatest(F.coalesce("held", F.lit(0)), F.lit(0)).cast("bigint").alias("stock"), F.coalesce("demand", F.lit(0)).cast("bigint").alias("demand")
    )
    missing = F.col("demand") - F.col("stock")
    return pairs.select(
        "*", F.greatest(missing, F.lit(0)).alias("need"), F.greatest(-missing, F.lit(0)).alias("surplus"),
        F.when(F.col("demand") > 0, F.col("stock") / F.col("demand")).alias("cover"),
    )


def planned_needs(balance: DataFrame) -> DataFrame:
    """The needs, with the units that the product's surpluses allow to each, the most urgent first."""
    product = Window.partitionBy("product_id")
    needs = balance.withColumn("to_give", F.sum("surplus").over(product)).withColumn(
        "before", F.sum("need").over(product.orderBy(F.col("cover").asc_nulls_last(), "warehouse_id")) - F.col("need")
    )
    planned = F.greatest(F.least("need", F.col("to_give") - F.col("before")), F.lit(0))
    return needs.filter("need > 0").select(*PAIR, "stock", "need", "cover", planned.alias("planned"))


def accepted(planned: DataFrame, space: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``planned`` with the ``quantity`` that each site has room for, the most urgent first.

    ``space`` has warehouse_id and its free space. A site may plan for any number of products, so its running total isn't
    left to one task: the rows are dealt into ranges of urgency, each range starts from the totals of those before it, and
    only rows of one range are added up together. ``store`` keeps the ranges as they were dealt.
    """
    ranges = store(planned.repartitionByRange("warehouse_id", "cover", "product_id").withColumn("range", F.spark_partition_id()))
    site = Window.partitionBy("warehouse_id").orderBy("range")
    totals = ranges.groupBy("warehouse_id", "range").agg(F.sum("planned").alias("total"))
    totals = totals.select("warehouse_id", "range", (F.sum("total").over(site) - F.col("total")).alias("earlier"))
    within = F.sum("planned").over(Window.partitionBy("warehouse_id", "range").orderBy(*URGENCY)) - F.col("planned")
    room = F.coalesce("space", F.lit(0)) - F.col("earlier") - F.col("within")
    return (
        ranges.withColumn("within", within)
        .join(totals, ["warehouse_id", "range"])
        .join(space, "warehouse_id", "left")
        .select(*PAIR, "stock", "need", "planned", F.greatest(F.least("planned", room), F.lit(0)).cast("bigint").alias("quantity"))
    )


def transfers(plan: DataFrame, balance: DataFrame) -> DataFrame:
    """Which site gives each accepted unit: (product_id, source_warehouse_id, destination_warehouse_id, quantity).

    A product's accepted units and its surpluses are laid out in a row each, by site; where two stretches meet, units move.
    A site never gives more than its surplus.
    """

    def stretches(rows: DataFrame, units: str, site: str, prefix: str) -> DataFrame:
        end = F.sum(units).over(Window.partitionBy("product_id").orderBy("warehouse_id"))
        return rows.filter(F.col(units) > 0).select("product_id", F.col("warehouse_id").alias(site), (end - F.col(units)).alias(f"{prefix}_start"), end.alias(f"{prefix}_end"))

    takers = stretches(plan, "quantity", "destination_warehouse_id", "to")
    givers = stretches(balance, "surplus", "source_warehouse_id", "from")
    met = F.least("to_end", "from_end") - F.greatest("to_start", "from_start")
    moves = takers.join(givers, "product_id").select("product_id", "source_warehouse_id", "destination_warehouse_id", met.alias("quantity"))
    return moves.filter("quantity > 0")
