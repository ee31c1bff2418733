"""Declared schemas of the inventory and purchasing tables, and typed readers.

Every table is read with its declared schema, so a file whose physical types
drift does not silently change the types downstream.  Tables are stored one
Parquet dataset per name under a base folder: ``<base>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared column lists of the raw tables; the first column is the record key.
SCHEMAS: dict[str, str] = {
    "product": (
        "product_id string, sku string, product_name string, category string, "
        "unit_cost decimal(10,2), reorder_point int, reorder_quantity int, created_at timestamp_ntz"
    ),
    "warehouse": (
        "warehouse_id string, warehouse_name string, location string, capacity int, "
        "created_at timestamp_ntz"
    ),
    "supplier_master": (
        "supplier_id string, supplier_name string, contact_email string, reliability_score decimal(3,2), "
        "avg_lead_time_days int, defect_rate decimal(5,4), created_at timestamp_ntz"
    ),
    "supplier_offer": (
        "product_id string, supplier_id string, unit_price decimal(10,2), minimum_order_quantity int, "
        "created_at timestamp_ntz"
    ),
    "inventory": (
        "inventory_id string, product_id string, warehouse_id string, quantity_on_hand int, "
        "last_updated timestamp_ntz"
    ),
    "sales_order_header": (
        "so_id string, order_date date, warehouse_id string, status string, created_at timestamp_ntz"
    ),
    "sales_order_line": (
        "so_line_id string, so_id string, product_id string, quantity int, created_at timestamp_ntz"
    ),
    "purchase_order_header": (
        "po_id string, supplier_id string, order_date date, expected_delivery_date date, "
        "total_amount decimal(12,2), status string, created_by string, approved_by string, "
        "approved_at timestamp_ntz, created_at timestamp_ntz"
    ),
    "purchase_order_line": (
        "po_line_id string, po_id string, product_id string, quantity int, unit_price decimal(10,2), "
        "line_total decimal(12,2), defective_quantity int, created_at timestamp_ntz"
    ),
    "agent_decision": (
        "decision_id string, agent_name string, decision_type string, decision_data string, "
        "rationale string, confidence_score decimal(3,2), status string, requires_approval boolean, "
        "created_at timestamp_ntz"
    ),
    "approval_queue": (
        "approval_id string, decision_id string, assigned_role string, status string, approved_by string, "
        "approved_at timestamp_ntz, rejection_reason string, created_at timestamp_ntz"
    ),
    "audit_log": (
        "event_id string, timestamp timestamp_ntz, agent_name string, user_name string, action_type string, "
        "entity_type string, entity_id string, rationale string, confidence_score decimal(3,2), "
        "before_state string, after_state string, metadata string"
    ),
}

TABLE_NAMES = tuple(SCHEMAS)


def key_column(name: str) -> str:
    """The record key of a raw table: its first declared column."""
    return SCHEMAS[name].split(" ", 1)[0]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy, typed access to the tables under one base folder.

    ``Tables(spark, path).sales_order_line`` is a plain DataFrame over the raw
    rows; ``unique(name)`` keeps one row per record (stored repeats of a record
    are exact copies of it, so a DISTINCT removes them).
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def unique(self, name: str) -> DataFrame:
        return unique_rows(getattr(self, name))


def unique_rows(df: DataFrame) -> DataFrame:
    """Drop repeated copies of a record.

    Repeats of a record key are exact copies, so a DISTINCT over the row keeps
    one per key.  It runs as a hash aggregate with a map-side partial step,
    unlike a keyed ``dropDuplicates``, which keeps text columns in ``first()``
    buffers and falls back to a sort-based aggregate.
    """
    return df.distinct()


def first_row_by(df: DataFrame, key: str, *order: str | Column) -> DataFrame:
    """One row per non-NULL key: the first by ``order`` (then by every column).

    Done as a grouped ``min`` over a struct, so the choice is made with a
    map-side partial aggregate instead of a full sort of each key's rows.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    cols = df.columns
    picked = F.min(F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], F.struct(*cols).alias("_row")))
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(picked.alias("_pick"))
        .select(*[F.col(f"_pick._row.{c}").alias(c) for c in cols])
    )


def unique_products(product: DataFrame) -> DataFrame:
    """One catalogue row per product_id: the earliest created, then lowest SKU."""
    return first_row_by(product, "product_id", "created_at", "sku")
