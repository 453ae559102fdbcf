"""Command-line runner for the jobs that store their results.

    python -m quarry.jobs <job> --tables <folder of <name>.parquet tables> --out <path>

Jobs:
    metering        validated hourly usage, reject counts and per-customer JSON documents
    trades          cleaned trade table (Parquet)
    routes          schedule export of the remaining routes (headerless CSV)
    vehicles        typed vehicle registrations (Parquet)
    ledger          typed transactions and balances per user (Parquet, two sub-folders)

Every job fails if its output path already exists. Spark settings come from ``spark-submit``
or the environment; the session only adds the library's defaults.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from quarry.plans import ledger, metering, routes, trades, vehicles
from quarry.session import build_session
from quarry.tables import table


def run_metering(spark: SparkSession, tables: str, out: str) -> None:
    metering.run_job(table(spark, tables, "usage_lines"), out)


def run_trades(spark: SparkSession, tables: str, out: str) -> None:
    trades.write_cleaned(table(spark, tables, "trade_log"), out)


def run_routes(spark: SparkSession, tables: str, out: str) -> None:
    routes.write_export(table(spark, tables, "flight_legs"), out)


def run_vehicles(spark: SparkSession, tables: str, out: str) -> None:
    vehicles.write_registrations(table(spark, tables, "ev_snapshots"), out)


def run_ledger(spark: SparkSession, tables: str, out: str) -> None:
    pages = table(spark, tables, "ledger_pages")
    ledger.write_transactions(pages, f"{out.rstrip('/')}/transactions")
    ledger.write_balances(pages, f"{out.rstrip('/')}/balances")


JOBS = {
    "metering": run_metering,
    "trades": run_trades,
    "routes": run_routes,
    "vehicles": run_vehicles,
    "ledger": run_ledger,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry.jobs", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
    parser.add_argument("--out", required=True, help="output path; must not exist")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session_from_submit()
    JOBS[args.job](spark, args.tables, args.out)


def build_session_from_submit() -> SparkSession:
    """The session configured by ``spark-submit`` (master, resources), plus the library defaults."""
    from quarry.session import DEFAULT_CONF

    builder = SparkSession.builder.appName("quarry-jobs")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


if __name__ == "__main__":
    main()
