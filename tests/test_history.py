"""Queries over what earlier runs stored: forecasts and stock snapshots. All rows are built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockpulse.plans import forecasting, inventory


def day(n):
    return dt.date(2026, 5, n)


def test_stockout_incidents(spark, scratch_dir):
    stock = [("i1", "p", "s", 1), ("i1", "p", "s", 1), ("i2", "p", "s", 1), ("i3", None, "s", 1)]
    rows = spark.createDataFrame(stock, "inventory_id string, product_id string, warehouse_id string, quantity_on_hand int")
    rows.selectExpr("*", "timestamp_ntz'2026-05-01 00:00:00' last_updated").write.parquet(f"{scratch_dir}/inventory.parquet")
    first = [(1, 5), (2, 0), (3, None), (4, -1), (5, 7), (6, 0)]
    history = [(f"a{d}", "i1", q, day(d)) for d, q in first] + [("b2", "i2", 0, day(2)), ("a2", "i1", 0, day(2))]
    history += [("c", "i3", 0, day(1)), ("d", "unknown", 0, day(1))]
    spark.createDataFrame(history, "snapshot_id string, inventory_id string, quantity_on_hand int, as_of date").write.parquet(
        f"{scratch_dir}/inventory_history.parquet"
    )
    found = inventory.stockout_incidents(spark, scratch_dir).orderBy("first_date").collect()
    assert [tuple(r) for r in found] == [("p", "s", day(2), day(4), 2, day(5)), ("p", "s", day(6), day(6), 1, None)]


def test_stored_forecast_accuracy(spark, scratch_dir):
    heads = [("o1", day(10)), ("o1", day(10)), ("o2", day(11)), ("o3", day(12))]
    lines = [("l1", "o1", "p", 10), ("l1", "o1", "p", 10), ("l2", "o2", "p", 4), ("l3", "o3", "p", -2)]
    made = "timestamp_ntz'2026-05-01 03:00:00' created_at"
    spark.createDataFrame(heads, "so_id string, order_date date").selectExpr("*", "'s' warehouse_id", "'x' status", made).write.parquet(
        f"{scratch_dir}/sales_order_header.parquet"
    )
    spark.createDataFrame(lines, "so_line_id string, so_id string, product_id string, quantity int").selectExpr("*", made).write.parquet(
        f"{scratch_dir}/sales_order_line.parquet"
    )
    points = [("f1", "p", day(10), 12), ("f1", "p", day(10), 12), ("f2", "p", day(11), 4), ("f3", "p", day(12), 2), ("f4", "p", day(13), 5), ("f5", "p", day(10), None)]
    spark.createDataFrame(points, "forecast_id string, product_id string, forecast_date date, predicted_demand int").selectExpr("*", made).write.parquet(
        f"{scratch_dir}/demand_forecast.parquet"
    )
    found = forecasting.stored_forecast_accuracy(spark, scratch_dir, f"{scratch_dir}/out").collect()
    # Errors 2, 0 and 4 on sales of 10, 4 and -2.
    assert [tuple(r) for r in found] == [(day(1), "p", 73.33, 2.0, 2.58, 2.0, 3, "poor", "over")]
    assert spark.read.parquet(f"{scratch_dir}/out/stored_forecast_accuracy").count() == 2
    # A later run with other dates leaves these records as they are.
    spark.read.parquet(f"{scratch_dir}/demand_forecast.parquet").withColumn(
        "created_at", F.expr("timestamp_ntz'2026-05-02 03:00:00'")
    ).write.parquet(f"{scratch_dir}/later/demand_forecast.parquet")
    for name in ("sales_order_header", "sales_order_line"):
        spark.read.parquet(f"{scratch_dir}/{name}.parquet").write.parquet(f"{scratch_dir}/later/{name}.parquet")
    forecasting.stored_forecast_accuracy(spark, f"{scratch_dir}/later", f"{scratch_dir}/out")
    dates = spark.read.parquet(f"{scratch_dir}/out/stored_forecast_accuracy").groupBy("run_date").count().collect()
    assert sorted(map(tuple, dates)) == [(day(1), 2), (day(2), 2)]


def test_turnover_follows_the_stock_of_each_month(spark, made_up):
    months = [dt.date(2026, m, 1) for m in range(1, 8)]
    sold = [dt.date(2026, m, 20) for m in range(1, 7)]

    def trend(stock):
        folder = made_up(
            product=["product_id sku unit_cost", ("p", "s", Decimal("2.00"))],
            warehouse=["warehouse_id warehouse_name", ("w", "here"), ("none", "empty")],
            inventory=["inventory_id product_id warehouse_id quantity_on_hand", ("i", "p", "w", 1), ("i", "p", "w", 1)],
            inventory_history=["snapshot_id inventory_id quantity_on_hand as_of", *[(f"s{d}", "i", q, d) for d, q in zip(months, stock)]],
            sales_order_header=["so_id warehouse_id order_date", *[(f"o{d}", "w", d) for d in sold]],
            sales_order_line=["so_line_id so_id product_id quantity", *[(f"l{d}", f"o{d}", "p", 10) for d in sold]],
        )
        rows = inventory.turnover_trend(spark, folder, "2026-07-01", periods=6, baseline_periods=3, period_days=30).collect()
        assert {r.turnover for r in rows if r.warehouse_id == "none"} == {0.0}
        return {r.period_end.month: r for r in rows if r.warehouse_id == "w"}

    first = trend([10, 10, 10, 10, 10, 10, 5])
    assert [first[m].turnover for m in range(2, 8)] == [1.0, 1.0, 1.0, 1.0, 1.0, 2.0]
    assert (first[7].baseline_turnover, first[7].improvement, first[7].on_target, first[6].on_target) == (1.0, 1.0, True, False)
    # Other stock in May changes May alone; an uncounted month keeps the stock of the one before.
    second = trend([10, 10, 10, 10, 20, None, 5])
    assert [second[m].turnover for m in range(2, 8)] == [1.0, 1.0, 1.0, 0.5, 0.5, 2.0]
