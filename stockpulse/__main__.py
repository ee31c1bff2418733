"""Command line: run one job over a folder of tables.

    python -m stockpulse list
    python -m stockpulse run product_demand_forecast --data /path/to/tables --show 20
    python -m stockpulse run nightly_run --data /path/to/tables --out /path/to/outputs
    python -m stockpulse run stock_status --data /path/to/tables --write /path/to/result.parquet

Jobs run with their default dates and parameters; call the functions in
``stockpulse.plans`` from Python to set them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from .plans import forecasting, governance, insights, inventory, loading, nightly, purchasing, rebalancing
from .streaming import running_totals

MODULES = (forecasting, inventory, purchasing, rebalancing, governance, loading, insights, nightly, running_totals)


def jobs() -> dict:
    """Public functions of the job modules taking (spark, data_dir) and defaults for the rest."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_default = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "data_dir"] and rest_default:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stockpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="output folder for jobs that write")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--write", help="write the result as Parquet here instead of printing")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            print(name)
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    fn = table[args.job]
    spark = SparkSession.builder.appName(f"stockpulse-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.data, **kwargs)
    if isinstance(result, tuple):
        result = result[0]
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
