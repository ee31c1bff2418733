"""Season lengths of invented series."""

import datetime as dt
import random

import pytest

from stockpulse.operators import seasonality as sn


def series(rng, name, days, value):
    first = dt.date(2025, 1, 1)
    return [(name, first + dt.timedelta(days=d), int(value(d, rng))) for d in range(days)]


def test_periods_are_told_apart(spark):
    rng = random.Random(6)
    rows = series(rng, "weekly", 365, lambda d, r: 100 + 40 * (d % 7 in (4, 5)) + r.randint(-15, 15))
    rows += series(rng, "twelve", 365, lambda d, r: 100 + 9 * (d % 12) + r.randint(-15, 15))
    rows += series(rng, "none", 365, lambda d, r: r.randint(0, 99))
    rows += series(rng, "bulk", 365, lambda d, r: 100 + 40 * (d % 7 == 0) + r.randint(-15, 15) + 50_000 * (d % 97 == 0))
    rows += series(rng, "short", 179, lambda d, r: d % 7) + series(rng, "constant", 365, lambda d, r: 5)
    daily = spark.createDataFrame(rows, "name string, order_date date, units bigint")
    found = {r.name: r for r in sn.season_lengths(daily, ("name",)).collect()}
    assert {name: r.period for name, r in found.items()} == {"weekly": 7, "twelve": 12, "none": None, "bulk": 7}
    doubled = sn.season_lengths(daily.selectExpr("name", "order_date", "2 * units units"), ("name",)).collect()
    assert {r.name: r.strength for r in doubled} == {name: r.strength for name, r in found.items()}


def test_strength_by_hand(spark):
    # 90 times (1, 3): each phase is constant, so periods 2, 4, 6 ... explain everything, and the least one counts.
    daily = spark.createDataFrame(series(None, "x", 180, lambda d, r: 1 + 2 * (d % 2)), "name string, order_date date, units bigint")
    [row] = sn.season_lengths(daily, ("name",)).collect()
    assert (row.days, row.period, row.strength) == (180, 2, pytest.approx(1))
