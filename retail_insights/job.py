"""Command line for the batch job, for ``spark-submit``.

    spark-submit retail_insights/job.py CONFIG SALES USERS WEATHER_URL [API_KEY] [--api-key-file PATH]

CONFIG is the job configuration (database, view name, SQL template); SALES is
a path or glob of sales CSV files; USERS is a path or glob of JSON documents,
or one or more comma-separated service page URLs; WEATHER_URL is the weather
service's base address. The access key is best given as a file readable only
by the job, so it does not appear in process listings. The reports are
printed after the tables are written.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from retail_insights.plans.master_tables import JobConfig, run_user_sales_job


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="retail_insights.job", description="Land sales, users and weather; build usersales.")
    parser.add_argument("config", help="configuration file (dbName, tableNameTarget, sql)")
    parser.add_argument("sales", help="sales CSV files (path or glob)")
    parser.add_argument("users", help="user JSON documents (path or glob) or comma-separated page URLs")
    parser.add_argument("weather_url", help="weather service base address, ending in '/'")
    parser.add_argument("api_key", nargs="?", default=None, help="weather service access key")
    parser.add_argument("--api-key-file", default=None, help="file holding the access key")
    parser.add_argument("--weather-partitions", type=int, default=None, help="parallel weather requests")
    parser.add_argument("--rows", type=int, default=20, help="rows of each report to print")
    args = parser.parse_args(argv)
    if (args.api_key is None) == (args.api_key_file is None):
        parser.error("give the access key either as an argument or with --api-key-file")
    return args


def read_key(args: argparse.Namespace) -> str:
    if args.api_key is not None:
        return args.api_key
    with open(args.api_key_file, encoding="utf-8") as key_file:
        return key_file.read().strip()


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("user-sales").getOrCreate()
    config = JobConfig.load(spark, args.config)
    users = args.users.split(",") if "://" in args.users else args.users
    result = run_user_sales_job(
        spark, config, args.sales, users, args.weather_url, read_key(args), weather_partitions=args.weather_partitions
    )
    for name, report in result.reports.items():
        print(f"== {name}")
        report.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
