"""Loading of the daily CSV exports into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.csv_tables import conform_schema, read_csv_table
from ..sources.sinks import overwrite_table
from ..sources.tables import SCHEMAS, table_path

EXPORTED = (
    "product", "warehouse", "supplier_master", "inventory", "purchase_order_header", "purchase_order_line", "sales_order_header",
    "sales_order_line",
)
REPORT = "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint, status string, error string"


def load_csv_exports(spark: SparkSession, export_dir: str, out_dir: str, names: tuple[str, ...] = EXPORTED) -> DataFrame:
    """Load ``<export_dir>/<table>.csv`` for each of ``names`` and report on every table.

    Columns are matched by name, whatever their order; extra ones are dropped. Rows without a key or with a value that
    doesn't fit its column go to ``<out_dir>/quarantine/<table>`` with the reason. An export that lacks a column fails as a
    whole: its table under ``out_dir`` stays as it was, the error tells which column is missing, and the others still load.
    A table's export may be a folder of files, which are then read side by side.
    """
    report = []
    for name in names:
        try:
            typed, rejects = conform_schema(read_csv_table(spark, export_dir, name), name, need_key=True)
        except ValueError as error:
            report.append((name, 0, 0, 0, "failed", str(error)))
            continue
        loaded, quarantine = table_path(out_dir, name), f"{out_dir}/quarantine/{name}"
        overwrite_table(typed, loaded)
        overwrite_table(rejects, quarantine)
        written, rejected = spark.read.schema(SCHEMAS[name]).parquet(loaded).count(), spark.read.schema(rejects.schema).parquet(quarantine).count()
        report.append((name, written + rejected, written, rejected, "loaded", None))
    return spark.createDataFrame(report, REPORT)
