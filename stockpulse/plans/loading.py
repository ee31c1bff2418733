"""Loading jobs: typed ingestion of raw tables, load checks and table profiles."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..operators import quality as q
from ..sources.csv_tables import conform_schema, read_csv_table
from ..sources.sinks import overwrite_table, run_folder
from ..sources.tables import TABLE_NAMES, Tables, key_column, read_table

INGEST_SCHEMA = "table string, rows_read bigint, rows_written bigint, rows_failed bigint, success_rate double, status string"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def clean_table(raw: DataFrame, key: str) -> DataFrame:
    """Empty text becomes NULL (blanks are kept as they are); rows with a NULL key are dropped."""
    cols = [
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in raw.schema.fields
    ]
    return raw.select(*cols).filter(F.col(key).isNotNull())


def _round2(x: float) -> float:
    """Half away from zero on the value's shortest decimal form, as Spark's ``round``."""
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def ingest_table(spark: SparkSession, raw_dir: str, clean_dir: str, name: str, fmt: str = "parquet") -> tuple:
    """Load one table; returns its status row.

    ``fmt`` is ``parquet`` (typed files) or ``csv`` (text with a header, cast to
    the declared types; rows with values that do not cast count as failed).
    The counts are taken first by one pass over few columns, so an input
    without surviving rows never replaces the existing clean table.
    """
    try:
        key = key_column(name)
        if fmt == "csv":
            text = read_csv_table(spark, raw_dir, name)
            raw, _rejects = conform_schema(text, name)
            read = text.count()
        else:
            raw = read_table(spark, raw_dir, name)
            read = None
        counts = raw.agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.nullif(F.col(key), F.lit("")).isNotNull()).alias("kept"),
        ).first()
        read = int(counts["n"]) if read is None else read
        kept = int(counts["kept"])
        if kept > 0:
            overwrite_table(clean_table(raw, key), f"{clean_dir.rstrip('/')}/{name}.parquet")
        status = "loaded" if kept > 0 else "skipped"
        rate = _round2(100.0 * kept / read) if read else 0.0
        return (name, read, kept, read - kept, rate, status)
    except (PySparkException, Py4JJavaError, OSError, ValueError):  # a damaged file shows only when it is read
        return (name, 0, 0, 0, 0.0, "failed")


def ingest_tables(
    spark: SparkSession, raw_dir: str, clean_dir: str | None = None, tables: tuple[str, ...] = TABLE_NAMES, fmt: str = "parquet"
) -> DataFrame:
    """Load every raw table into a typed clean table and report load counts per table.

    One table's failure is recorded as ``failed`` and does not stop the others.
    The result has one small row per table (built from the per-table counts); its
    totals are stored as ``ingest_totals`` next to the clean tables.
    """
    clean_dir = clean_dir or f"{run_folder(spark, raw_dir)}/clean"
    rows = [ingest_table(spark, raw_dir, clean_dir, name, fmt) for name in tables]
    status = spark.createDataFrame(rows, INGEST_SCHEMA)
    overwrite_table(ingest_totals(status), f"{clean_dir.rstrip('/')}/ingest_totals.parquet")
    return status


def ingest_totals(status: DataFrame) -> DataFrame:
    """Totals over the per-table load report."""
    return status.agg(
        F.count(F.lit(1)).alias("tables"),
        F.count_if(F.col("status") == "loaded").alias("loaded"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.sum("rows_read").alias("rows_read"),
        F.sum("rows_written").alias("rows_written"),
        F.sum("rows_failed").alias("rows_failed"),
        F.coalesce(F.round(100.0 * F.try_divide(F.sum("rows_written"), F.sum("rows_read")), 2), F.lit(0.0)).alias("success_rate"),
    )


def verify_loaded_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row minimums, stock below reorder point, winter seasonality, orphans and supplier reliability."""
    t = Tables(spark, data_dir)
    checks = [q.row_count_check(name, getattr(t, name), minimum) for name, minimum in q.MIN_ROWS.items()]
    checks.append(q.below_reorder_check(t.inventory, t.product))
    checks.append(q.seasonality_check(q.monthly_order_counts(t.sales_order_header, distinct_orders=False)))
    for child, column, parent, parent_key in q.ORPHAN_LINKS:
        checks.append(q.orphan_check(child, getattr(t, child), column, getattr(t, parent), parent_key))
    checks.append(q.reliability_check(t.supplier_master))
    return _union(checks)


def null_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return _union(
        [
            q.null_key_counts("product", t.product, ["product_id", "sku"]),
            q.null_key_counts("warehouse", t.warehouse, ["warehouse_id"]),
            q.null_key_counts("supplier_master", t.supplier_master, ["supplier_id"]),
            q.null_key_counts("inventory", t.inventory, ["inventory_id"]),
        ]
    )


def product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.product_profile(Tables(spark, data_dir).product)


def supplier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.supplier_profile(Tables(spark, data_dir).unique("supplier_master"))


def sales_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return q.sales_order_profile(t.sales_order_header, t.sales_order_line)


def monthly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.monthly_order_counts(Tables(spark, data_dir).sales_order_header)


def daily_activity(spark: SparkSession, data_dir: str, day: str = "2026-06-30") -> DataFrame:
    t = Tables(spark, data_dir)
    return q.daily_activity(t.purchase_order_header, t.audit_log, t.approval_queue, day)



# DuckDB SQL (tables as views by name) stating what the profiles return.
NULL_KEY_CHECK_SQL = """
select 'product' as table_name, 'product_id' as column_name, count(*) filter (where product_id is null) as null_count, count(*) as total_rows from product
union all select 'product', 'sku', count(*) filter (where sku is null), count(*) from product
union all select 'warehouse', 'warehouse_id', count(*) filter (where warehouse_id is null), count(*) from warehouse
union all select 'supplier_master', 'supplier_id', count(*) filter (where supplier_id is null), count(*) from supplier_master
union all select 'inventory', 'inventory_id', count(*) filter (where inventory_id is null), count(*) from inventory
"""

PRODUCT_PROFILE_SQL = """
select count(*) as rows, count(distinct sku) as distinct_skus, count(distinct category) as distinct_categories,
       min(unit_cost) as min_cost, max(unit_cost) as max_cost, avg(unit_cost::double) as mean_cost,
       min(reorder_point) as min_reorder_point, max(reorder_point) as max_reorder_point
from product
"""

SUPPLIER_PROFILE_SQL = """
select count(distinct supplier_id) as suppliers, min(reliability_score) as min_reliability,
       max(reliability_score) as max_reliability, avg(reliability_score::double) as mean_reliability,
       min(avg_lead_time_days) as min_lead_time, max(avg_lead_time_days) as max_lead_time,
       avg(avg_lead_time_days::double) as mean_lead_time, min(defect_rate) as min_defect_rate, max(defect_rate) as max_defect_rate
from (select distinct * from supplier_master)
"""

SALES_ORDER_PROFILE_SQL = """
with h as (select distinct so_id, order_date, warehouse_id from sales_order_header),
per as (select so_id, count(distinct so_line_id) as n from sales_order_line group by so_id)
select min(order_date) as first_date, max(order_date) as last_date, count(distinct h.so_id) as orders,
       count(distinct warehouse_id) as warehouses, avg(per.n::double) as mean_lines
from h left join per using (so_id)
"""

MONTHLY_ORDER_COUNTS_SQL = """
select month(order_date)::int as month, count(distinct so_id) as orders
from sales_order_header where order_date is not null group by all
"""

DAILY_ACTIVITY_SQL = """
select 'purchase_orders' as metric, count(distinct po_id) as value from purchase_order_header where order_date = date '2026-06-30'
union all select 'audit_events', count(*) from audit_log where timestamp::date = date '2026-06-30'
union all select 'pending_approvals', count(*) from approval_queue where lower(trim(status)) = 'pending'
"""

VERIFY_LOADED_DATA_SQL = """
select 'rows:product' as "check", count(*)::double as value, count(*) >= 2000 as passed from product
union all select 'rows:warehouse', count(*), count(*) >= 3 from warehouse
union all select 'rows:supplier_master', count(*), count(*) >= 500 from supplier_master
union all select 'rows:inventory', count(*), count(*) >= 6000 from inventory
union all select 'rows:purchase_order_header', count(*), count(*) >= 100 from purchase_order_header
union all select 'rows:sales_order_header', count(*), count(*) >= 10000 from sales_order_header
union all select 'below_reorder', count(*), count(*) > 0
          from inventory i join product p on i.product_id = p.product_id where i.quantity_on_hand < p.reorder_point
union all select 'seasonality', v, case when v is not null then v > 1.2 end from (
  select avg(n) filter (where m in (11, 12, 1, 2)) / avg(n) filter (where m not in (11, 12, 1, 2)) as v
  from (select month(order_date) as m, count(*) as n from sales_order_header where order_date is not null group by 1))
union all select 'orphans:inventory.product_id', count(*), count(*) = 0 from inventory c
          where not exists (select 1 from product p where p.product_id = c.product_id)
union all select 'orphans:inventory.warehouse_id', count(*), count(*) = 0 from inventory c
          where not exists (select 1 from warehouse p where p.warehouse_id = c.warehouse_id)
union all select 'orphans:purchase_order_header.supplier_id', count(*), count(*) = 0 from purchase_order_header c
          where not exists (select 1 from supplier_master p where p.supplier_id = c.supplier_id)
union all select 'orphans:purchase_order_line.po_id', count(*), count(*) = 0 from purchase_order_line c
          where not exists (select 1 from purchase_order_header p where p.po_id = c.po_id)
union all select 'orphans:sales_order_line.so_id', count(*), count(*) = 0 from sales_order_line c
          where not exists (select 1 from sales_order_header p where p.so_id = c.so_id)
union all select 'supplier_reliability', avg(reliability_score::double),
          avg(reliability_score::double) between 0.7 and 0.99 from supplier_master
"""

INGEST_TABLES_SQL = " union all ".join(
    f"""select '{name}' as "table", count(*) as rows_read,
       count(*) filter (where nullif({key}, '') is not null) as rows_written,
       count(*) - count(*) filter (where nullif({key}, '') is not null) as rows_failed,
       case when count(*) = 0 then 0.0
            else round(100.0 * count(*) filter (where nullif({key}, '') is not null) / count(*), 2) end as success_rate,
       case when count(*) filter (where nullif({key}, '') is not null) > 0 then 'loaded' else 'skipped' end as status
from {name}"""
    for name, key in (
        ("product", "product_id"), ("warehouse", "warehouse_id"), ("supplier_master", "supplier_id"),
        ("supplier_offer", "product_id"), ("inventory", "inventory_id"), ("sales_order_header", "so_id"),
        ("sales_order_line", "so_line_id"), ("purchase_order_header", "po_id"), ("purchase_order_line", "po_line_id"),
        ("agent_decision", "decision_id"), ("approval_queue", "approval_id"), ("audit_log", "event_id"),
    )
)
