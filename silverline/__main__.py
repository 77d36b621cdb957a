"""Run one report over a folder of tables and write its rows.

    python -m silverline --list
    python -m silverline counts_top_sites_per_quarter --tables /data/tables --out /data/reports/top_sites
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from silverline.plans import counts, fleet, landing, passengers, schema_drift, staff, trips


def reports() -> dict:
    """Every documented ``(spark, tables_dir) -> DataFrame`` function of the plan modules, by name."""
    found = {}
    for module in (counts, trips, fleet, schema_drift, passengers, staff, landing):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns_rows = sig.return_annotation in ("DataFrame", DataFrame)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and returns_rows and inspect.getdoc(fn):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="silverline", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report name; see --list")
    parser.add_argument("--list", action="store_true", help="list the reports and what they compute")
    parser.add_argument("--tables", help="folder holding one Parquet dataset per table")
    parser.add_argument("--out", help="new folder for the report's rows")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    found = reports()
    if args.list or not args.report:
        for name, fn in found.items():
            print(f"{name:38s} {inspect.getdoc(fn).splitlines()[0]}")
        return
    if args.report not in found or not args.tables or not args.out:
        parser.error("give a known report, --tables and --out")
    spark = SparkSession.builder.appName(f"silverline-{args.report}").getOrCreate()
    rows = found[args.report](spark, args.tables)
    writer = rows.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
