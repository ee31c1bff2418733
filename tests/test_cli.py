import os

from stockpulse.__main__ import jobs, main


def test_jobs_listed_take_data_dir_only():
    table = jobs()
    assert {"product_demand_forecast", "nightly_run", "stock_status"} <= set(table)
    assert "review_decisions" not in table  # needs a batch of actions


def test_run_writes_result(spark, tiny, scratch_dir):
    out = os.path.join(scratch_dir, "kpis.parquet")
    assert main(["run", "stock_kpis", "--data", tiny, "--write", out]) == 0
    assert spark.read.parquet(out).count() == 1
