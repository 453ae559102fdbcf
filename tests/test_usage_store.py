"""The usage store after deliveries, repeats and stops, and late lines over micro-batches. All log lines are made up."""

import os
import random

import pytest
from pyspark.sql import functions as F

from quarry.plans import metering, usage_loads
from quarry.streaming import late_usage

SCHEMA = "line_id long, source_file string, line string"


@pytest.fixture(scope="module")
def log():
    """Six files with a day each, some lines of the days before, and invalid ones; the last file has no valid line."""
    rng, rows = random.Random(3), []
    for day in range(1, 7):
        for _ in range(60):
            customer, at = rng.choice(["a" * 32] * 3 + ["b" * 32, "c" * 32]), max(1, day - rng.choice([0, 0, 0, 0, 1, 4]))
            line = f"{customer},INGEST,t1,2021-03-{at:02d} {rng.randrange(24):02d}:10:00"
            rows.append((len(rows), f"day-{day}.csv", line if rng.random() < 0.9 else "broken"))
    return rows + [(len(rows) + i, "day-9.csv", "broken") for i in range(3)]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_loads_equal_a_full_run(spark, log, scratch, monkeypatch):
    table = spark.createDataFrame(log, SCHEMA)
    store = os.path.join(scratch, "store")
    whole = rows(metering.hourly_counts(table))
    usage_loads.load_new_files(table.where("source_file in ('day-1.csv', 'day-2.csv', 'day-6.csv')"), store)
    first = {r["day"]: r["folder"] for r in usage_loads.load_log(spark, store).collect()}
    usage_loads.load_new_files(table.where("source_file in ('day-2.csv', 'day-5.csv')"), store)

    def stop(*_):
        raise KeyboardInterrupt

    before = rows(usage_loads.stored_counts(spark, store))
    with monkeypatch.context() as patch:  # a load that stops before its last step changes nothing
        patch.setattr(usage_loads, "append_to_log", stop)
        with pytest.raises(KeyboardInterrupt):
            usage_loads.load_new_files(table, store)
    assert rows(usage_loads.stored_counts(spark, store)) == before != whole
    usage_loads.load_new_files(table, store)  # files 3 and 4 come after 5 and 6
    usage_loads.load_new_files(table, store)
    assert rows(usage_loads.stored_counts(spark, store)) == whole
    logged = usage_loads.load_log(spark, store)
    assert logged.agg(F.max("load")).first()[0] == 3 and logged.where("source_file = 'day-9.csv'").count() == 1
    assert logged.agg(F.sum("new_events")).first()[0] == sum(r[2] for r in whole)
    second = logged.where("load = 2 and day is not null").select("day").distinct().collect()
    assert 0 < len(second) < len(first)  # days without new events keep their version


def test_late_lines_count_once(spark, log, scratch):
    table = spark.createDataFrame(log, SCHEMA)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "late")
    source = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing + "/*")
    for part in range(4):
        table.where(F.floor(F.col("line_id") / 100) == part).coalesce(1).write.parquet(f"{landing}/{part}")
        if part != 1:  # the second and third file are read after one restart
            late_usage.run(source, out, os.path.join(scratch, "checkpoint"))
    batches = spark.read.parquet(f"{out}/batches")
    assert batches.count() == 4
    late_usage.add_batch(table.where("line_id between 100 and 199"), 1, out)  # delivered again
    once = os.path.join(scratch, "once")
    late_usage.add_batch(table.repartition(5), 0, once)
    found = rows(late_usage.corrected_hours(spark, out))
    assert found == rows(late_usage.corrected_hours(spark, once)) and sum(r[3] for r in found) > 0
    assert [(r[0], r[1], r[4]) for r in found] == rows(metering.hourly_counts(table))
    latest, late = None, []
    for r in metering.parse_lines(table).where("outcome = 'valid'").orderBy("line_id").collect():
        if latest is not None and r["event_time"] < latest - late_usage.LATENESS:
            late.append(r["line_id"])
        latest = r["event_time"] if latest is None else max(latest, r["event_time"])
    assert [r[0] for r in rows(late_usage.late_lines(spark, out))] == late
