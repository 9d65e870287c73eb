"""Run a report job from the command line.

    spark-submit --py-files usagelens.zip -m usagelens daily  --tables /data/usage --store /data/reports
    python -m usagelens weekly   --tables /data/usage --store /data/reports
    python -m usagelens publish  --tables /data/usage --store /data/history
    python -m usagelens champion --tables /data/usage --store /data/reports
    python -m usagelens backfill --tables /data/usage --store /data/reports

``--tables`` is the folder of stored tables (``<name>.parquet``); ``--store``
is the report store the jobs read their history from and write to. ``publish`` is the
weekly job on a history in company buckets, which has a folder of its own.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="usagelens", description="Product-usage report jobs on Spark.")
    parser.add_argument("job", choices=["daily", "weekly", "publish", "champion", "backfill", "backfill-champion"])
    parser.add_argument("--tables", required=True, help="folder of stored tables, one <name>.parquet each")
    parser.add_argument("--store", required=True, help="report store root (a shared folder)")
    args = parser.parse_args(argv)

    from usagelens.plans import champion, changes, daily, weekly
    from usagelens.sources import BucketedTables, ReportStore

    spark = SparkSession.builder.appName(f"usagelens-{args.job}").getOrCreate()
    store = ReportStore(spark, args.store)
    if args.job == "daily":
        print(daily.run_daily_job(spark, args.tables, store))
    elif args.job == "weekly":
        print(weekly.run_weekly_company_job(spark, args.tables, store))
    elif args.job == "publish":
        history = BucketedTables(spark, args.store)
        changes.history_changes(history, *changes.run_publishing_job(spark, args.tables, history)).show()
    elif args.job == "champion":
        print(champion.run_champion_job(spark, args.tables, store))
    elif args.job == "backfill":
        weekly.backfill_weekly_history(spark, args.tables, store)
    else:
        champion.backfill_champion_history(spark, args.tables, store)


if __name__ == "__main__":
    main()
