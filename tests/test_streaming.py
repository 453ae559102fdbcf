"""Streaming jobs: equal to their batch twins over several micro-batches, with a stop and restart
from the checkpoint in the middle, and late rows handled by the watermark."""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry import testing
from quarry.plans import metering, viewing
from quarry.streaming import usage as usage_stream
from quarry.streaming import viewing as viewing_stream


def split_in_order(df, order_col, parts):
    """``parts`` consecutive slices of ``df`` in ``order_col`` order, as they would arrive."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col))).cache()
    return [ranked.where(F.col("_part") == p).drop("_part") for p in range(1, parts + 1)]


def land(slices, folder):
    """Write each slice as the next file of the landing folder."""
    for s in slices:
        name = f"{len(os.listdir(folder)) if os.path.isdir(folder) else 0:03d}"
        s.coalesce(1).write.parquet(os.path.join(folder, name))


def on_time_counts(lines):
    """Brute force: valid lines per (customer, hour) that are not more than 48 hours behind the
    latest valid time among lines with a smaller line_id."""
    parsed = metering.parse_lines(lines).where(F.col("outcome") == "valid").select(
        "line_id", "customer_id", "event_time").orderBy("line_id").collect()
    latest, counts = None, {}
    for r in parsed:
        t = r["event_time"]
        if latest is None or t >= latest - dt.timedelta(hours=48):
            key = (r["customer_id"], t.replace(minute=0, second=0, microsecond=0))
            counts[key] = counts.get(key, 0) + 1
        latest = t if latest is None else max(latest, t)
    return counts


def customers_with_droppable_sessions(sessions):
    """Brute force: customers with a first-seen session more than 7 days behind the latest
    started_at among rows received earlier."""
    ordered = sessions.where(F.col("minutes").isNotNull()).orderBy("received_at", "session_id").collect()
    latest, seen, exposed = None, set(), set()
    for r in ordered:
        if r["session_id"] not in seen:
            seen.add(r["session_id"])
            if latest is not None and r["started_at"] < latest - dt.timedelta(days=7):
                exposed.add(r["customer_id"])
        latest = r["started_at"] if latest is None else max(latest, r["started_at"])
    return exposed


def stream_folder(spark, schema, folder):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder + "/*")


def test_hourly_usage_stream_equals_batch_across_restart(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    lines = spark.read.parquet(os.path.join(root, "usage_lines.parquet"))
    slices = split_in_order(lines, "line_id", 6)
    landing = os.path.join(scratch, "landing")
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    land(slices[:3], landing)
    usage_stream.run(spark, stream_folder(spark, usage_stream.LINE_SCHEMA, landing), sink, ck)
    first = usage_stream.final_counts(spark, sink, ck).count()
    land(slices[3:], landing)
    usage_stream.run(spark, stream_folder(spark, usage_stream.LINE_SCHEMA, landing), sink, ck)
    got = {(r[0], r[1]): r[2] for r in testing.spark_rows(usage_stream.final_counts(spark, sink, ck))}
    upper = {(r[0], r[1]): r[2] for r in testing.spark_rows(metering.hourly_counts(lines))}
    lower = on_time_counts(lines)
    assert first > 0
    # Every hour holds at least its on-time lines and at most all of its lines; an hour whose
    # lines were all late may be missing.
    assert set(got) <= set(upper)
    for key, n in upper.items():
        assert lower.get(key, 0) <= got.get(key, 0) <= n
        if lower.get(key, 0) > 0:
            assert key in got


def test_hourly_usage_stream_drops_only_late_lines(spark, scratch):
    # Made-up metering lines: a valid customer id, then a line 3 days behind the latest time.
    cust = "0123456789abcdef0123456789abcdef"
    batches = [
        [(1, "f", f"{cust},SIGNUP,t1,2021-03-10 10:00:00")],
        [(2, "f", f"{cust},SIGNUP,t2,2021-03-07 09:00:00"), (3, "f", f"{cust},SIGNUP,t3,2021-03-09 11:30:00")],
    ]
    landing = os.path.join(scratch, "landing")
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, usage_stream.LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"{i}"))
        usage_stream.run(spark, stream_folder(spark, usage_stream.LINE_SCHEMA, landing), sink, ck)
    got = sorted((r["hour"], r["events"]) for r in usage_stream.final_counts(spark, sink, ck).collect())
    # The 3-day-old line may be dropped and is, since the first run advanced the watermark;
    # the line 22.5 hours behind is kept.
    assert got == [(dt.datetime(2021, 3, 9, 11), 1), (dt.datetime(2021, 3, 10, 10), 1)]


def test_binge_stream_equals_batch_across_restart(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    sessions = spark.read.parquet(os.path.join(root, "viewing_sessions.parquet"))
    slices = split_in_order(sessions, "received_at", 8)
    landing = os.path.join(scratch, "landing")
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    land(slices[:4], landing)
    viewing_stream.run(spark, stream_folder(spark, viewing_stream.SESSION_SCHEMA, landing), sink, ck)
    land(slices[4:], landing)
    viewing_stream.run(spark, stream_folder(spark, viewing_stream.SESSION_SCHEMA, landing), sink, ck)
    got = {r[0]: (r[1], r[2]) for r in testing.spark_rows(viewing_stream.final_summary(spark, sink))}
    want = {r[0]: (r[1], r[2]) for r in testing.spark_rows(viewing.binge_summary(sessions))}
    exposed = customers_with_droppable_sessions(sessions)
    checked = [c for c in want if c not in exposed]
    assert len(checked) > len(want) // 2
    for c in checked:
        assert got.get(c) == want[c]


def test_binge_stream_drops_only_late_sessions(spark, scratch):
    # Made-up viewing sessions for one customer, arriving in three runs of the stream.
    def session(sid, day, hour, minutes):
        start = dt.datetime(2024, 1, day, hour)
        return (sid, 9, start, minutes, start, "tv")

    runs = [
        [session(1, 1, 10, 120), session(2, 1, 12, 130)],
        [session(3, 11, 9, 200)],
        # Day 1 is now 10 days behind the latest start: this 50-minute session may be dropped, and
        # is, so day 1 stays a binge day. Day 10 is within the 7-day lateness and counts.
        [session(4, 1, 20, 50), session(5, 10, 8, 120), session(6, 10, 9, 125), session(2, 1, 12, 130)],
    ]
    landing = os.path.join(scratch, "landing")
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    for i, rows in enumerate(runs):
        spark.createDataFrame(rows, viewing_stream.SESSION_SCHEMA).coalesce(1).write.parquet(
            os.path.join(landing, f"{i}"))
        viewing_stream.run(spark, stream_folder(spark, viewing_stream.SESSION_SCHEMA, landing), sink, ck)
    got = [tuple(r) for r in viewing_stream.final_summary(spark, sink).collect()]
    assert got == [(9, 2, 0)]
