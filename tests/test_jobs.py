"""Whole jobs that write their results: outputs read back equal the queries they store."""

import json
import os

import pytest
from pyspark.sql import functions as F

from quarry import testing
from quarry.plans import ledger, loyalty, metering, routes, vehicles, weather


def test_metering_job_writes_all_outputs(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    lines = spark.read.parquet(os.path.join(root, "usage_lines.parquet"))
    out = os.path.join(scratch, "metering")
    metering.run_job(lines, out)
    hourly = spark.read.parquet(os.path.join(out, "hourly")).drop("day")
    want = testing.spark_rows(metering.hourly_counts(lines))
    assert testing.diff(testing.spark_rows(hourly.select("customer_id", "hour", "events")), want) == ""
    rejects = {r["outcome"]: r["lines"] for r in spark.read.parquet(os.path.join(out, "rejects")).collect()}
    assert sum(rejects.values()) == lines.count()
    parsed = {}
    for r in spark.read.text(os.path.join(out, "documents")).collect():
        doc = json.loads(r[0])
        assert len(doc) == 1
        (cust, hours), = doc.items()
        assert list(hours) == sorted(hours)
        for h, n in hours.items():
            parsed[(cust, h)] = n
    expected = {(c, h.strftime("%Y-%m-%d %H:00:00")): n for c, h, n in want}
    assert parsed == expected


def test_registrations_written(spark, data_dir, scratch):
    exports = spark.read.parquet(os.path.join(data_dir, "sf0.01", "ev_snapshots.parquet"))
    path = os.path.join(scratch, "regs")
    vehicles.write_registrations(exports, path)
    back = spark.read.parquet(path)
    assert testing.diff(testing.spark_rows(back), testing.spark_rows(vehicles.registrations(exports))) == ""


def test_balances_written(spark, data_dir, scratch):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.01", "ledger_pages.parquet"))
    path = os.path.join(scratch, "balances")
    ledger.write_balances(pages, path)
    got = testing.spark_rows(spark.read.parquet(path))
    assert testing.diff(got, testing.spark_rows(ledger.balances(ledger.transactions(pages)))) == ""


def test_route_export_refuses_existing_path(spark, data_dir, scratch):
    legs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "flight_legs.parquet"))
    path = os.path.join(scratch, "routes")
    routes.write_export(legs, path, single_file=True)
    with pytest.raises(Exception):
        routes.write_export(legs, path)


def test_window_lines_written(spark, scratch):
    locs = spark.createDataFrame([(3,), (1,)], "location int")
    path = os.path.join(scratch, "windows")
    weather.write_windows(weather.date_windows(locs, "2010-01-01", "2010-03-05"), path)
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    lines = [ln for p in parts for ln in open(os.path.join(path, p)).read().splitlines()]
    assert lines == ["2010-01-01  2010-01-30", "2010-01-31  2010-03-01"] * 2


def test_deduplicated_members(spark, data_dir):
    members = spark.read.parquet(os.path.join(data_dir, "odd", "loyalty_members.parquet"))
    summary, deduped = loyalty.deduplicated_members(members)
    total, distinct, dup = summary.collect()[0]
    assert deduped.count() == distinct and total - distinct == dup
    assert deduped.groupBy(*deduped.columns).count().where(F.col("count") > 1).count() == 0


def test_command_line_jobs(spark, data_dir, scratch):
    from quarry import jobs

    tables = os.path.join(data_dir, "sf0.001")
    for name in sorted(jobs.JOBS):
        jobs.JOBS[name](spark, tables, os.path.join(scratch, name))
    assert spark.read.parquet(os.path.join(scratch, "ledger", "transactions")).count() == \
        ledger.transactions(spark.read.parquet(os.path.join(tables, "ledger_pages.parquet"))).count()
    assert spark.read.parquet(os.path.join(scratch, "vehicles")).count() > 0
    assert os.path.isdir(os.path.join(scratch, "metering", "documents"))
    with pytest.raises(SystemExit):
        jobs.main(["--help"])
