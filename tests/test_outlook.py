"""Expected stock levels. All rows are made up for the test."""

import datetime as dt

from stockpulse.plans import outlook

DAY = dt.date(2026, 7, 2)


def days(spark, rows, schema):
    return spark.createDataFrame([(p, DAY + dt.timedelta(days=n), v) for p, n, v in rows], schema)


def test_a_delivery_on_the_day_saves_the_stock(spark):
    demand = days(spark, [(p, n, 4.0) for p in "abc" for n in range(3)], "product_id string, day date, forecast double")
    stock = spark.createDataFrame([("a", 8), ("b", 8), ("d", 1)], "product_id string, stock long")
    orders = [("o1", " Approved", 2), ("o2", "completed", 2), ("o3", "pending", None)]
    headers = [(o, s, n and DAY + dt.timedelta(days=n)) for o, s, n in orders]
    lines = [("o1", "a", 3), ("o1", "a", 1), ("o1", "a", None), ("o2", "b", 9), ("o3", "b", 9), ("o9", "b", 9)]
    arriving = outlook.expected_deliveries(
        spark.createDataFrame(headers, "po_id string, status string, expected_delivery_date date"),
        spark.createDataFrame(lines, "po_id string, product_id string, quantity int"),
    )
    levels = outlook.stock_levels(demand, stock, arriving).orderBy("product_id", "day").collect()
    assert [r.level for r in levels] == [4, 0, 0, 4, 0, -4, -4, -8, -12]
