"""Each query checked against SQL stating its result, run by DuckDB on the same files."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from stockpulse.plans import (
    forecasting, inventory, loading,
    reviews,
)
from stockpulse.sources.tables import TABLE_NAMES, table_path


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (str(v) if not isinstance(v, (int, float)) else v)) for v in row)


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def _compare(got, want):
    assert len(got) == len(want)
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in (*TABLE_NAMES, "decision_outcome", "review_action", "inventory_history"):
        con.execute(f"create view {name} as select * from read_parquet('{table_path(folder, name)}')")
    return con


def test_forecast_coverage_matches_sql(spark, folder, duck, scratch_dir):
    assert forecasting.forecast_coverage(spark, folder, "2026-07-01", scratch_dir).count() == 0
    forecasting.daily_forecast_run(spark, folder, scratch_dir, "2026-07-01")
    got = [tuple(r) for r in forecasting.forecast_coverage(spark, folder, "2026-07-01", scratch_dir).collect()]
    _compare(got, duck.execute(forecasting.FORECAST_COVERAGE_SQL).fetchall())


def test_forecast_records_match_sql(spark, folder, duck, scratch_dir):
    got = [tuple(r) for r in forecasting.daily_forecast_run(spark, folder, scratch_dir, "2026-07-01").collect()]
    _compare(got, duck.execute(forecasting.DAILY_FORECAST_RUN_SQL).fetchall())


def test_carried_out_reviews_match_sql(spark, folder, duck, scratch_dir):
    got = [tuple(r) for r in reviews.carry_out_reviews(spark, folder, scratch_dir).collect()]
    _compare(got, duck.execute(reviews.CARRY_OUT_REVIEWS_SQL).fetchall())


def test_ingest_counts_match_sql(spark, folder, duck, scratch_dir):
    from stockpulse.plans import loading

    got = [tuple(r) for r in loading.ingest_tables(spark, folder, scratch_dir).collect()]
    _compare(got, duck.execute(loading.INGEST_TABLES_SQL).fetchall())
