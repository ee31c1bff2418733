import datetime as dt

import pytest

from stockpulse.operators import accuracy as acc

D = dt.date(2026, 6, 1)


@pytest.fixture(scope="module")
def frames(spark):
    # Made-up forecasts and actual sales for three products.
    forecast = spark.createDataFrame(
        [
            ("A", D, 12.0), ("A", D + dt.timedelta(days=1), 8.0), ("A", D + dt.timedelta(days=2), 5.0),
            ("A", D + dt.timedelta(days=3), 1.0),
            ("B", D, 100.0), ("C", D, 3.0),
        ],
        "product_id string, forecast_date date, forecast double",
    )
    actual = spark.createDataFrame(
        [("A", D, 10), ("A", D + dt.timedelta(days=1), 10), ("A", D + dt.timedelta(days=2), 0), ("B", D, 90), ("Z", D, 5)],
        "product_id string, order_date date, units bigint",
    )
    return forecast, actual


def test_matched_points_skip_missing_and_zero_actuals(frames):
    forecast, actual = frames
    got = {(r.product_id, r.forecast_date): (r.error, r.pct_error) for r in acc.matched_points(forecast, actual).collect()}
    assert got == {("A", D): (2.0, 20.0), ("A", D + dt.timedelta(days=1)): (-2.0, 20.0), ("B", D): (10.0, pytest.approx(100 / 9))}


def test_metrics_by_hand(frames):
    forecast, actual = frames
    got = {r.product_id: r for r in acc.accuracy_metrics(acc.matched_points(forecast, actual)).collect()}
    a = got["A"]
    assert (a.mape, a.mae, a.rmse, a.bias, a.n) == (20.0, 2.0, 2.0, 0.0, 2)
    assert (a.grade, a.bias_label) == ("acceptable", "minimal")
    b = got["B"]
    assert (b.mape, b.mae, b.rmse, b.bias, b.n) == (11.11, 10.0, 10.0, 10.0, 1)
    assert (b.grade, b.bias_label) == ("good", "over")
    assert set(got) == {"A", "B"}


@pytest.mark.parametrize("mape, grade", [(9.99, "excellent"), (10.0, "good"), (14.99, "good"), (15.0, "acceptable"), (24.99, "acceptable"), (25.0, "poor")])
def test_grade_boundaries(spark, mape, grade):
    from pyspark.sql import functions as F

    assert spark.range(1).select(acc.grade(F.lit(mape)).alias("g")).first().g == grade


def test_category_and_target(spark):
    points = spark.createDataFrame(
        [("A", 10.0), ("A", 30.0), ("B", 5.0), ("C", 50.0)], "product_id string, pct_error double"
    )
    products = spark.createDataFrame([("A", "Tools"), ("B", "Toys"), ("C", None)], "product_id string, category string")
    by_cat = acc.accuracy_by_category(points, products)
    assert [(r.category, r.mean_mape, r.points) for r in by_cat.collect()] == [("Toys", 5.0, 1), ("Tools", 20.0, 2)]
    t = acc.accuracy_target(by_cat).first()
    assert (t.overall_mape, t.categories, t.categories_on_target) == (12.5, 2, 1)
    empty = acc.accuracy_target(by_cat.filter("false")).first()
    assert (empty.overall_mape, empty.categories, empty.categories_on_target) == (None, 0, 0)


def test_returns_do_not_lower_the_error(spark):
    # One day sold 10 of 8 forecast; on the other, 4 more units came back than were sold.
    points = spark.createDataFrame([("A", D, -2.0, 20.0), ("A", D + dt.timedelta(days=1), 6.0, -150.0)], "product_id string, forecast_date date, error double, pct_error double")
    [row] = acc.accuracy_metrics(points).collect()
    assert (row.mape, row.grade) == (85.0, "poor")
