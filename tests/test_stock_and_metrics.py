import datetime as dt

import pytest

from stockpulse.operators import metrics as mt
from stockpulse.operators import stock as st

TS = dt.datetime(2026, 6, 15, 8, 0)


@pytest.fixture(scope="module")
def frames(spark):
    # Made-up catalogue, sites and stock rows, with NULLs and unknown keys.
    products = spark.createDataFrame(
        [
            ("P1", "SKU1", "Widget", "Tools", 2.00, 100, 50),
            ("P2", "SKU2", "Gadget", None, 5.00, None, 20),
            ("P3", "SKU3", "Gizmo", "Tools", None, 10, 5),
        ],
        "product_id string, sku string, product_name string, category string, unit_cost double, reorder_point int, reorder_quantity int",
    ).selectExpr("product_id", "sku", "product_name", "category", "cast(unit_cost as decimal(10,2)) unit_cost", "reorder_point", "reorder_quantity")
    warehouses = spark.createDataFrame(
        [("WH-01", "North", "N", 1000), ("WH-02", "South", "", None)],
        "warehouse_id string, warehouse_name string, location string, capacity int",
    )
    inventory = spark.createDataFrame(
        [
            ("I1", "P1", "WH-01", 49, TS),
            ("I2", "P1", "WH-02", 50, TS),
            ("I3", "P1", "WH-02", 100, TS),
            ("I4", "P2", "WH-01", 0, TS),
            ("I5", "P3", "WH-01", None, None),
            ("I6", "P9", "WH-01", 5, TS),
            ("I7", "P1", "WH-99", 5, TS),
            ("I8", "P3", "WH-02", -3, dt.datetime(2026, 1, 1)),
        ],
        "inventory_id string, product_id string, warehouse_id string, quantity_on_hand int, last_updated timestamp_ntz",
    )
    return products, warehouses, inventory


def test_stock_labels_at_boundaries(frames):
    products, warehouses, inventory = frames
    got = {r.inventory_id: r.stock_status for r in st.stock_status(inventory, products, warehouses).collect()}
    assert got == {"I1": "Critical", "I2": "Low", "I3": "Normal", "I4": "Normal", "I5": "Normal", "I8": "Critical"}


def test_stock_kpis_and_matrix(frames):
    products, warehouses, inventory = frames
    status = st.stock_status(inventory, products, warehouses)
    k = st.stock_kpis(status).first()
    assert (k.stock_rows, k.critical, k.low, k.total_units) == (6, 2, 1, 196)
    cells = {(r.category, r.warehouse_name): r.units for r in st.stock_matrix(status).collect()}
    assert cells == {("Tools", "North"): 49, ("Tools", "South"): 147, (None, "North"): 0}


def test_low_stock_and_lowest(frames):
    products, warehouses, inventory = frames
    r = st.low_stock_products(inventory, products).first()
    assert (r.products_below, r.products) == (2, 3)
    low = [r.inventory_id for r in st.lowest_stock(st.stock_status(inventory, products, warehouses)).collect()]
    assert low == ["I8", "I1", "I2"]


def test_reorder_candidates_margin(frames):
    products, warehouses, inventory = frames
    rows = {r.inventory_id: r.quantity_above_reorder for r in st.reorder_candidates(inventory, products, warehouses, below_only=False).collect()}
    assert rows["I1"] == -51 and rows["I5"] is None
    below = {r.inventory_id for r in st.reorder_candidates(inventory, products, warehouses).collect()}
    assert below == {"I1", "I2", "I8"}


def test_stockout_rate(frames):
    _, _, inventory = frames
    got = {r.product_id: (r.recent_rows, r.zero_rows, r.stockout_rate) for r in st.stockout_rate(inventory, "2026-07-01", 90).collect()}
    assert got["P2"] == (1, 1, 1.0)
    assert got["P3"] == (0, 0, 0.0)
    assert got["P1"] == (4, 0, 0.0)


def test_turnover_uses_mean_row_value(spark, frames):
    products, warehouses, inventory = frames
    lines = spark.createDataFrame(
        [("L1", "S1", "P1", 10, dt.date(2026, 6, 1), "WH-01"), ("L2", "S1", "P2", 4, dt.date(2026, 6, 1), "WH-01")],
        "so_line_id string, so_id string, product_id string, quantity int, order_date date, warehouse_id string",
    )
    got = {r.warehouse_id: r.turnover for r in mt.inventory_turnover(warehouses, inventory, products, lines).collect()}
    # WH-01: cogs 10*2 + 4*5 = 40; row values 98, 0, (P3 has no cost), P9 unknown -> mean 49
    assert got["WH-01"] == pytest.approx(40 / 49)
    assert got["WH-02"] == 0.0


def test_slow_movers_keep_row_multiplier(spark):
    products = spark.createDataFrame([("P1",), ("P2",)], "product_id string")
    inventory = spark.createDataFrame(
        [("I1", "P1", 100), ("I2", "P1", 100), ("I3", "P1", 100), ("I4", "P2", 400)],
        "inventory_id string, product_id string, quantity_on_hand int",
    )
    lines = spark.createDataFrame([("P1", 100), ("P2", 100)], "product_id string, quantity int")
    got = {r.product_id: r.ratio for r in mt.slow_moving_skus(products, inventory, lines, 2.0).collect()}
    assert got == {"P2": pytest.approx(0.25)}


def test_decision_accuracy_score(spark):
    preds = spark.createDataFrame([("D1", 100.0), ("D2", 50.0), ("D3", 0.0), ("D4", 10.0)], "decision_id string, predicted_value double")
    outs = spark.createDataFrame([("D1", 80), ("D2", 150), ("D3", 5)], "decision_id string, actual_value bigint")
    got = {r.decision_id: r.accuracy_score for r in mt.decision_accuracy(preds, outs).collect()}
    assert got == {"D1": pytest.approx(0.8), "D2": pytest.approx(-1.0), "D3": 0.0, "D4": 0.0}


def test_wide_matrix_matches_long_cells(frames):
    products, warehouses, inventory = frames
    status = st.stock_status(inventory, products, warehouses)
    wide = {r.category: r.asDict() for r in st.stock_matrix_wide(status).collect()}
    assert wide["Tools"]["North"] == 49 and wide["Tools"]["South"] == 147
    assert wide[None]["North"] == 0 and wide[None]["South"] is None
