"""Loading of CSV exports. All files are written here."""

from decimal import Decimal
from pathlib import Path

from stockpulse.plans import exports

PRODUCT = '''note,created_at,reorder_quantity,reorder_point,unit_cost,category,product_name,sku,product_id
x,2026-01-01 00:00:00.5,5,100.0,1.25,,"A ""long"", name
on two lines", padded ,p1
x,2026-01-01 00:00:00,5,1.5,1.25,c,n,s,p2
x,,,,,"",,,p3
x,yesterday,many,,,,,,p4
x,2026-01-01 00:00:00,5,1,1.25,c,n,s,
'''


def test_exports_are_loaded_or_quarantined(spark, scratch_dir):
    Path(scratch_dir, "product.csv").write_text(PRODUCT)
    Path(scratch_dir, "warehouse.csv").write_text("warehouse_id,warehouse_name,location,capacity,created_at\nw,a,b,7,\n")
    out = f"{scratch_dir}/out"
    first = exports.load_csv_exports(spark, scratch_dir, out, ("product", "warehouse")).collect()
    assert list(map(tuple, first)) == [("product", 5, 2, 3, "loaded", None), ("warehouse", 1, 1, 0, "loaded", None)]
    loaded = {r.product_id: r for r in spark.read.parquet(f"{out}/product.parquet").collect()}
    assert list(loaded["p1"])[1:7] == [" padded ", 'A "long", name\non two lines', None, Decimal("1.25"), 100, 5]
    assert set(loaded["p3"]) == {"p3", None}
    reasons = {r.product_id: r.reason for r in spark.read.parquet(f"{out}/quarantine/product").collect()}
    assert reasons == {
        "p2": "reorder_point is no int: 1.5",
        "p4": "reorder_quantity is no int: many; created_at is no timestamp_ntz: yesterday",
        None: "product_id is missing",
    }
    # The next export lacks a column: the table stays as it is, and the other one is loaded again.
    Path(scratch_dir, "warehouse.csv").write_text("warehouse_id,location,capacity,created_at\nv,b,7,\n")
    second = exports.load_csv_exports(spark, scratch_dir, out, ("warehouse", "product")).collect()
    assert tuple(second[0]) == ("warehouse", 0, 0, 0, "failed", "table warehouse: missing columns warehouse_name")
    assert second[1].status == "loaded"
    assert [r.warehouse_id for r in spark.read.parquet(f"{out}/warehouse.parquet").collect()] == ["w"]
