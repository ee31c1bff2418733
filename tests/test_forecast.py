import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import forecast as fc

import brute

D0 = dt.date(2026, 1, 1)


def _series_rows():
    rng = random.Random(7)
    series = {
        "constant": [5.0] * 20,
        "zeros_then_sales": [0.0] * 7 + [3.0, 0.0, 8.0, 1.0, 0.0, 2.0, 9.0, 4.0, 0.0],
        "with_returns": [4.0, -2.0, 6.0, 3.0, 0.0, 7.0, 5.0, 1.0, -1.0, 8.0, 2.0, 6.0, 3.0, 9.0],
        "falling_to_zero": [float(x) for x in range(40, 0, -2)],
        "long_noisy": [float(rng.randint(0, 30)) for _ in range(120)],
        "spike": [1.0] * 20 + [5000.0] + [1.0] * 10,
        "too_short": [1.0] * 13,
    }
    rows = []
    for key, ys in series.items():
        # every other day: the models take points as consecutive
        rows += [(key, D0 + dt.timedelta(days=2 * i), int(v)) for i, v in enumerate(ys)]
    return series, rows


@pytest.fixture(scope="module")
def daily(spark):
    series, rows = _series_rows()
    return series, spark.createDataFrame(rows, "product_id string, order_date date, units bigint")


def test_series_drops_short_keys(daily):
    series, df = daily
    got = {r.product_id: r.n for r in fc.series(df).collect()}
    assert set(got) == set(series) - {"too_short"}
    assert got["long_noisy"] == 120


@pytest.mark.parametrize("horizon", [7, 30])
def test_ensemble_matches_brute_force(daily, horizon):
    series, df = daily
    out = fc.ensemble(fc.series(df), horizon).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.product_id, {})[r.step] = r
    for key, ys in series.items():
        if len(ys) < 14:
            assert key not in by_key
            continue
        ref = brute.ensemble(ys, horizon)
        last = D0 + dt.timedelta(days=2 * (len(ys) - 1))
        assert sorted(by_key[key]) == list(range(horizon))
        for i, want in enumerate(ref):
            r = by_key[key][i]
            got = (r.forecast, r.hw, r.dt, r.lower_80, r.upper_80, r.lower_95, r.upper_95)
            for g, w in zip(got, want):
                assert math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-9), (key, i, got, want)
            assert r.forecast_date == last + dt.timedelta(days=i + 1)


def test_constant_series_is_flat(daily):
    _, df = daily
    rows = fc.ensemble(fc.series(df.filter(F.col("product_id") == "constant")), 7).collect()
    for r in rows:
        assert r.forecast == pytest.approx(5.0)
        assert r.lower_95 == pytest.approx(5.0) and r.upper_95 == pytest.approx(5.0)


def test_bad_horizon_raises(daily):
    _, df = daily
    with pytest.raises(ValueError):
        fc.ensemble(fc.series(df), 14)


def test_smoothing_search_matches_brute_force(daily):
    series, df = daily
    got = {r.product_id: r for r in fc.smoothing_search(fc.series(df)).collect()}
    for key, ys in series.items():
        if len(ys) < 28:
            assert key not in got
            continue
        a, b, g, err = brute.holdout_search(ys)
        r = got[key]
        assert (r.alpha, r.beta, r.gamma) == (a, b, g), key
        if err is None:
            assert r.error is None
        else:
            assert r.error == pytest.approx(err, rel=1e-9)


def test_forecast_totals_sum_steps(daily):
    _, df = daily
    s = fc.series(df)
    totals = {r.product_id: r.total_forecast for r in fc.forecast_totals(s, 7).collect()}
    steps = fc.ensemble(s, 7).groupBy("product_id").agg(F.sum("forecast").alias("t")).collect()
    for r in steps:
        assert totals[r.product_id] == pytest.approx(r.t, rel=1e-12)


def _orders(spark):
    # Made-up orders and lines covering repeats, unknown orders, NULLs and window edges.
    headers = spark.createDataFrame(
        [
            ("SO-1", dt.date(2026, 7, 1), "WH-01", "completed"),
            ("SO-1", dt.date(2026, 7, 1), "WH-01", "completed"),
            ("SO-2", dt.date(2025, 7, 1), "WH-02", "cancelled"),
            ("SO-3", dt.date(2025, 6, 30), "WH-01", "completed"),
            ("SO-4", dt.date(2026, 7, 2), "WH-01", "completed"),
            ("SO-5", None, "WH-01", "completed"),
            ("SO-6", dt.date(2026, 6, 1), "", "pending"),
        ],
        "so_id string, order_date date, warehouse_id string, status string",
    )
    lines = spark.createDataFrame(
        [
            ("L1", "SO-1", "P1", 3),
            ("L1", "SO-1", "P1", 3),
            ("L2", "SO-1", "P1", -1),
            ("L3", "SO-1", "P2", 0),
            ("L4", "SO-2", "P1", 5),
            ("L5", "SO-3", "P1", 7),
            ("L6", "SO-4", "P1", 11),
            ("L7", "SO-5", "P1", 13),
            ("L8", "SO-9", "P1", 17),
            ("L9", "SO-1", None, 19),
            ("L10", "SO-1", "P3", None),
            ("L11", "SO-6", "P1", 2),
        ],
        "so_line_id string, so_id string, product_id string, quantity int",
    )
    return headers, lines


def test_daily_sales_rules(spark):
    headers, lines = _orders(spark)
    got = {(r.product_id, r.order_date): r.units for r in fc.daily_sales(headers, lines, "2026-07-01", 12).collect()}
    assert got == {
        ("P1", dt.date(2026, 7, 1)): 2,
        ("P2", dt.date(2026, 7, 1)): 0,
        ("P1", dt.date(2025, 7, 1)): 5,
        ("P1", dt.date(2026, 6, 1)): 2,
    }


def test_site_keys_drop_empty_sites(spark):
    headers, lines = _orders(spark)
    got = fc.daily_sales(headers, lines, "2026-07-01", 12, keys=("product_id", "warehouse_id")).collect()
    assert {r.warehouse_id for r in got} == {"WH-01", "WH-02"}


def test_dense_daily_sales_fills_to_as_of(spark):
    headers, lines = _orders(spark)
    daily = fc.daily_sales(headers, lines, "2026-07-01", 12)
    dense = fc.dense_daily_sales(daily, "2026-07-01").collect()
    p1 = sorted((r.order_date, r.units) for r in dense if r.product_id == "P1")
    assert p1[0] == (dt.date(2025, 7, 1), 5) and p1[-1] == (dt.date(2026, 7, 1), 2)
    assert len(p1) == (dt.date(2026, 7, 1) - dt.date(2025, 7, 1)).days + 1
    assert sum(u for _, u in p1) == 9


def test_site_forecast_equals_forecast_of_that_site_alone(spark, sf001):
    from stockpulse.plans import forecasting
    from stockpulse.sources.tables import Tables

    t = Tables(spark, sf001)
    site = forecasting.site_demand_forecast(spark, sf001).filter(F.col("warehouse_id") == "WH-01").drop("warehouse_id")
    only = fc.daily_sales(t.sales_order_header.filter(F.col("warehouse_id") == "WH-01"), t.sales_order_line, "2026-07-01", 12)
    direct = fc.ensemble(fc.series(only), 7).drop("hw", "dt")
    assert site.count() == direct.count() > 0
    a = sorted(tuple(r) for r in site.collect())
    b = sorted(tuple(r) for r in direct.select(*site.columns).collect())
    for x, y in zip(a, b):
        assert x[:3] == y[:3] and all(math.isclose(p, q, rel_tol=1e-12, abs_tol=1e-12) for p, q in zip(x[3:], y[3:]))
