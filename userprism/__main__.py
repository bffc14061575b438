"""Command line for the scheduled jobs.

    spark-submit --py-files userprism.zip userprism/__main__.py refresh-all \
        --root /exports/2020-01-31 --target /warehouse/features
    python -m userprism refresh-changed --root ... --target ... --loaded-through 20200130
    python -m userprism snapshot --root ... --target /warehouse/membership --statdate 20200131
    python -m userprism backfill --root ... --target /warehouse/membership

The session comes from the submitting environment (master, resources,
``spark.checkpoint.dir``); each command prints a one-line summary.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from userprism.plans import refresh


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="userprism")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("refresh-all", "refresh-changed", "snapshot", "backfill"):
        p = sub.add_parser(name)
        p.add_argument("--root", required=True, help="folder holding <export>.parquet")
        p.add_argument(
            "--target",
            required=True,
            help="published folder (refresh-changed, backfill), folder or database (refresh-all), "
            "folder or table (snapshot)",
        )
        if name == "refresh-changed":
            p.add_argument("--loaded-through", required=True, help="last load day already published")
        if name == "snapshot":
            p.add_argument("--statdate", required=True, help="load day to publish (yyyyMMdd)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"userprism-{args.command}").getOrCreate()
    if args.command == "refresh-all":
        result = refresh.refresh_all_features(spark, args.root, args.target)
    elif args.command == "refresh-changed":
        result = refresh.refresh_changed_features(spark, args.root, args.target, args.loaded_through)
    elif args.command == "snapshot":
        result = refresh.membership_daily_snapshot(spark, args.root, args.statdate, args.target)
    else:
        result = refresh.membership_snapshot_backfill(spark, args.root, args.target)
    if args.command in ("refresh-all", "refresh-changed"):
        for row in result.collect():
            print(f"{row['feature']}: {row['user_keys']} user keys")
    else:
        print(f"{result.count()} snapshot rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
