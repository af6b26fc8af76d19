"""Command line: list the jobs, or run one over a folder of tables.

    python -m larder list
    python -m larder run top_products --data /path/to/tables [--out /path/result] [--master local[8]]
    python -m larder load --data /path/to/tables --database orders_analytics [--location /shared/warehouse]
    python -m larder dashboards --database orders_analytics [--out /path/result]

A run prints up to 50 result rows, or writes the whole result as Parquet with
``--out``.
"""

from __future__ import annotations

import argparse

from larder.plans.catalog import jobs
from larder.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="larder")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--master", default=None)
    load = sub.add_parser("load", help="load the staged lake of a folder into a warehouse database")
    load.add_argument("--data", required=True)
    load.add_argument("--database", default="orders_analytics")
    load.add_argument("--location", default=None)
    load.add_argument("--master", default=None)
    dash = sub.add_parser("dashboards", help="answer every dashboard question from a loaded warehouse")
    dash.add_argument("--database", default="orders_analytics")
    dash.add_argument("--out", default=None)
    dash.add_argument("--location", default=None, help="folder a load wrote, when the catalog does not persist")
    dash.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(master=args.master)
    if args.command == "load":
        from larder.plans.snapshot import load_snapshot
        from larder.sources.tables import staged_order_lines, staged_orders

        result = load_snapshot(
            spark, staged_orders(spark, args.data), staged_order_lines(spark, args.data), args.database, args.location
        )
        result.show(truncate=False)
        return
    if args.command == "dashboards":
        from larder.plans.dashboard_refresh import warehouse_dashboards
        from larder.sources.warehouse import warehouse_attach

        if args.location:
            warehouse_attach(spark, args.database, args.location)
        result = warehouse_dashboards(spark, args.database)
    else:
        result = registry[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
