"""Command line: run one job over a data folder and write its result as Parquet.

    spark-submit --py-files ledgerline.zip ledgerline/__main__.py daily-run \
        --data-dir s3a://bucket/tables --run-date 2024-02-17 --out s3a://bucket/out/daily_run/20240217
    python -m ledgerline report daily_feed_volume --data-dir /data/tables --out /data/reports/volume

Commands: ``build`` and ``load`` (one feed and run date), ``daily-run``, ``backfill``, ``rebuild`` and
``recurring-load`` (every landing not loaded before, in order, then stop) and
``report NAME`` for any report, extraction, sketch or similarity job.  Loads append to the warehouses
under ``--warehouse``, so a repeated run adds nothing; builds land their batches under ``--landing``,
from where ``load`` takes them.
"""

from __future__ import annotations

import argparse
import datetime as dt

from ledgerline.plans import builds, extraction, loads, reports, similarity, sketches
from ledgerline.session import build_session
from ledgerline.streaming import recurring

# Jobs runnable with ``report NAME``: every function of (spark, data_dir) in these modules.
REPORT_MODULES = (reports, extraction, sketches, similarity)


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def report_job(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None, spark=None) -> str:
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.split("\n\n")[0])
    parser.add_argument("command", choices=["build", "load", "daily-run", "backfill", "rebuild", "recurring-load", "report"])
    parser.add_argument("name", nargs="?", help="report name for the report command")
    parser.add_argument("--data-dir", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="where to write the result as Parquet")
    parser.add_argument("--feed", choices=["forum", "news"], default="forum")
    parser.add_argument("--run-date", type=_date, default=None, help="YYYY-MM-DD (default: latest in the data)")
    parser.add_argument("--warehouse", help="folder of the feeds' warehouses (default: new ones on top of the stored history)")
    parser.add_argument("--landing", help="folder of landed batches (default: a new one; load then reads daily_batches)")
    parser.add_argument("--progress", help="folder where the recurring load keeps what it has loaded")
    args = parser.parse_args(argv)
    spark = spark or build_session()
    warehouses = {feed: loads.default_warehouse(spark, args.data_dir, feed, args.warehouse) for feed in loads.FEEDS}
    if args.command == "build":
        df = builds.build_day(spark, args.data_dir, args.feed, args.run_date, args.landing).rows
    elif args.command == "load":
        df = loads.load_day(spark, args.data_dir, args.feed, args.run_date, warehouses[args.feed], args.landing).rows
    elif args.command == "daily-run":
        df = builds.daily_run(spark, args.data_dir, args.run_date, warehouses, args.landing)
    elif args.command == "backfill":
        df = loads.backfill_load(spark, args.data_dir, warehouses)
    elif args.command == "rebuild":
        df = builds.rebuild_batches_from_pages(spark, args.data_dir, args.landing)
    elif args.command == "recurring-load":
        if not (args.progress and args.warehouse):
            parser.error("recurring-load needs --progress and --warehouse, which later runs take up again")
        df = recurring.recurring_load(spark, args.data_dir, args.progress, warehouses)
    else:
        if not args.name:
            parser.error("report needs a name")
        df = report_job(args.name)(spark, args.data_dir)
    df.write.mode("overwrite").parquet(args.out)
    return args.out


if __name__ == "__main__":
    main()
