"""Operators on small tables built here, checked against hand-worked answers or brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from quarry import operators as ops
from quarry.plans import billing, loyalty, viewing


def rows(df, *cols):
    return sorted((tuple(r) for r in (df.select(*cols) if cols else df).collect()), key=repr)


def test_duplicate_summary_and_deduplicate(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (1, None), (2, "b")], "k int, v string")
    assert rows(ops.duplicate_summary(df)) == [(5, 3, 2)]
    assert ops.deduplicate(df).count() == 3


def test_duplicate_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (3, "d"), (3, "d")], "k int, v string")
    assert rows(ops.duplicate_keys(df, ["k"])) == [(1, 3, 2), (3, 2, 1)]


def test_key_and_null_profiles(spark):
    df = spark.createDataFrame([(1, "x", None), (2, "x", "p"), (2, None, "")], "a int, b string, c string")
    assert rows(ops.key_profile(df, ["a", "b"])) == [("a", 3, 2, 0), ("b", 3, 1, 1)]
    assert rows(ops.null_profile(df)) == [("a", 0), ("b", 1), ("c", 1)]
    assert ops.drop_null_columns(df).columns == ["a"]


def test_drop_footer_uses_position(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (9, "total"), (2, "b")], "pos int, v string")
    assert rows(ops.drop_footer(df, "pos"), "v") == [("a",), ("b",), ("c",)]
    files = spark.createDataFrame([("f1", 1), ("f1", 2), ("f2", 1), ("f2", 5)], "f string, pos int")
    assert rows(ops.drop_footer(files, "pos", "f")) == [("f1", 1), ("f2", 1)]


def test_validate_first_failing_rule(spark):
    df = spark.createDataFrame([(5,), (-1,), (None,), (50,)], "x int")
    out = ops.validate(df, [("negative", F.col("x") >= 0), ("too_big", F.col("x") < 10)])
    assert rows(out, "x", "reject_reason") == [(-1, "negative"), (5, "valid"), (50, "too_big"), (None, "negative")]
    assert rows(ops.reject_summary(out)) == [("negative", 2), ("too_big", 1), ("valid", 1)]


def test_impute_group_mean(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0), ("b", None)], "g string, v double")
    out = ops.impute_group_mean(df, "v", "g", flag="filled")
    assert rows(out) == [("a", 1.0, False), ("a", 2.0, True), ("a", 3.0, False), ("b", None, False)]


def test_rank_and_dense_rank_keep_ties(spark):
    df = spark.createDataFrame([("g", "w", 9), ("g", "x", 7), ("g", "y", 7), ("g", "z", 5)], "g string, k string, n int")
    by_rank = ops.top_n_per_group(df, ["g"], [F.col("n").desc()], 3, "rank")
    by_dense = ops.top_n_per_group(df, ["g"], [F.col("n").desc()], 3, "dense_rank")
    assert by_rank.count() == 3 and by_dense.count() == 4


def test_rows_to_threshold(spark):
    df = spark.createDataFrame([(10,), (20,), (30,), (40,), (None,)], "d int")
    assert rows(ops.rows_to_threshold(df, "d", 60, True)) == [(2,)]
    assert rows(ops.rows_to_threshold(df, "d", 60, False)) == [(3,)]
    assert rows(ops.rows_to_threshold(df, "d", 1000, False)) == [(4,)]


def test_rows_to_threshold_matches_loop(spark):
    rng = random.Random(7)
    values = [rng.choice([0, 100, 250, 250, 800, 1500, 2000]) for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "d int")
    for desc in (True, False):
        total, n = 0, 0
        for v in sorted(values, reverse=desc):
            if total >= 20000:
                break
            total += v
            n += 1
        assert rows(ops.rows_to_threshold(df, "d", 20000, desc)) == [(n,)]


def test_flights_to_elite_midpoint(spark):
    df = spark.createDataFrame([(10,), (20,), (30,), (40,)], "distance_miles int")
    assert rows(loyalty.flights_to_elite(df, 60)) == [(2, 3, 2)]


def test_percentiles_interpolate(spark):
    tickets = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, 4), (5, 99)], "user_id long, flight_id long")
    flights = spark.createDataFrame([(1, 100), (2, 200), (3, 300), (4, 400)], "flight_id long, distance_miles int")
    assert rows(loyalty.tier_thresholds(tickets, flights)) == [(250.0, 370.0)]


def test_approx_percentiles_within_rank_band(spark):
    rng = random.Random(3)
    n = 3000
    tickets = spark.createDataFrame([(i, i) for i in range(n)], "user_id long, flight_id long")
    miles = [rng.randint(0, 50000) for _ in range(n)]
    flights = spark.createDataFrame([(i, m) for i, m in enumerate(miles)], "flight_id long, distance_miles int")
    silver, gold = rows(loyalty.tier_thresholds_approx(tickets, flights))[0]
    ordered = sorted(miles)
    for value, p in ((silver, 0.5), (gold, 0.9)):
        ranks = [i + 1 for i, m in enumerate(ordered) if m == value]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n


def test_member_miles_equals_plain_join(spark):
    # Made-up tickets and flights with repeated rows on both sides and a null distance.
    tickets = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (2, 12), (3, 99)], "user_id long, flight_id long")
    flights = spark.createDataFrame([(10, 100), (10, 100), (11, None), (12, None)], "flight_id long, distance_miles int")
    got = rows(loyalty.member_miles(tickets, flights))
    plain = tickets.join(flights, "flight_id").groupBy("user_id").agg(
        F.sum("distance_miles").cast("bigint"), F.count(F.lit(1)).cast("bigint"))
    assert got == rows(plain) == [(1, 400, 5), (2, None, 1)]


def test_elite_share_rounds_half_up(spark):
    members = [(i, "Elite" if i < 29 else "Basic") for i in range(100)]
    df = spark.createDataFrame(members, "user_id long, membership_tier string")
    assert rows(loyalty.elite_share(df)) == [(29,)]
    none = spark.createDataFrame([(1, "Elite ")], "user_id long, membership_tier string")
    assert rows(loyalty.elite_share(none)) == [(0,)]


def test_channel_effectiveness_example(spark):
    """Made-up records: Kim pays two ticks after the last e-mail, Lee nine after a call, and Noor never."""
    tick = 10_000
    feed = spark.createDataFrame([
        (1, "kim", "communication", "email", 40 * tick),
        (2, "kim", "communication", "email", 51 * tick),
        (3, "kim", "payment", None, 53 * tick + 17),
        (4, "lee", "communication", "phone_call", 60 * tick),
        (5, "lee", "payment", None, 60 * tick + 9),
        (6, "lee", "payment", None, 69 * tick),
        (7, "noor", "communication", "email", 12 * tick),
        (8, "noor", "payment", None, 11 * tick),
    ], "record_id long, patient_id string, record_type string, channel_type string, event_seconds long")
    got = rows(billing.channel_effectiveness(feed))
    assert got == [("email", 2.0, 1, 1), ("phone_call", 9.0, 1, 0)]


def test_sequence_in_group_matches_brute_force(spark):
    rng = random.Random(11)
    data = []
    for pos in range(600):
        city = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", None])
        # A third of the hot city shares one time, and some rows are exact copies.
        t = 777 if city == "hot" and rng.random() < 0.5 else (None if rng.random() < 0.05 else rng.randint(0, 5000))
        data.append((pos, city, t))
    data += [data[5]] * 40 + [data[9]] * 3
    df = spark.createDataFrame(data, "pos long, city string, t long").repartition(7)
    out = ops.sequence_in_group(df, ["city"], ["t", "pos"])
    got = sorted((r["city"] or "", r["t"] if r["t"] is not None else -1, r["pos"], r["seq"], r["group_size"])
                 for r in out.collect())
    want = []
    for city in ("hot", "a", "b", None):
        members = sorted((d for d in data if d[1] == city), key=lambda d: (d[2] is not None, d[2] or 0, d[0]))
        for i, d in enumerate(members, start=1):
            want.append((city or "", d[2] if d[2] is not None else -1, d[0], i, len(members)))
    assert got == sorted(want)


def test_running_totals_over_blocks(spark):
    values = [-2500, -1001, -1000, -1, 0, 1, 999, 1000, 1001, 5000, 123456]
    df = spark.createDataFrame([(v, i + 1) for i, v in enumerate(values)], "v int, w int").repartition(3)
    got = [tuple(r) for r in ops.running_totals(df, "v", "w").orderBy("v").select("v", "w", "_before", "_total").collect()]
    assert got == [(v, i + 1, i * (i + 1) // 2, 66) for i, v in enumerate(values)]


def test_attach_scalars(spark):
    df = spark.createDataFrame([(1,), (4,)], "x int")
    out = ops.attach_scalars(df, df.agg(F.max("x").alias("most")), df.agg(F.count("x").alias("n")))
    assert rows(out, "x", "most", "n") == [(1, 4, 2), (4, 4, 2)]


def test_binge_summary_days(spark):
    # Made-up viewing: day of the month -> minutes of its sessions. Binge days are 2, 3, 5, 6 and 7.
    days = {1: [99, 300], 2: [100, 100], 3: [110, 150, 160], 4: [240], 5: [105, 115], 6: [180, 100], 7: [101, 103]}
    sessions = [(day * 10 + i, 1, f"2024-02-{day:02d} 20:00:00", m) for day, own in days.items() for i, m in enumerate(own)]
    df = spark.createDataFrame([*sessions, sessions[3]], "session_id long, customer_id long, s string, minutes int").withColumn(
        "started_at", F.col("s").cast("timestamp_ntz"))
    means = {r["day"].day: r["mean_minutes"] for r in viewing.binge_days(df).collect()}
    assert means == {2: 100.0, 3: 140.0, 5: 110.0, 6: 140.0, 7: 102.0}
    assert rows(viewing.binge_summary(df)) == [(1, 5, 3)]


def test_binge_first_day_is_not_a_pair(spark):
    df = spark.createDataFrame([(1, 7, "2024-01-01 09:00:00", 100), (2, 7, "2024-01-01 11:00:00", 100),
                                (3, 8, "2024-01-01 11:00:00", None)],
                               "session_id long, customer_id long, s string, minutes int").withColumn(
        "started_at", F.col("s").cast("timestamp_ntz"))
    assert rows(viewing.binge_summary(df)) == [(7, 1, 0)]


def test_period_over_period_and_rows_at_max(spark):
    df = spark.createDataFrame([("x", 2020, 5), ("x", 2021, 9), ("y", 2021, 4), ("z", 2020, 9)],
                               "k string, yr int, n int")
    assert rows(ops.period_over_period(df, ["k"], "yr", "n"), "k", "yr", "n", "prev_value") == [("x", 2021, 9, 5)]
    assert rows(ops.rows_at_max(df, "n"), "k") == [("x",), ("z",)]


def test_next_event_after_is_strict(spark):
    left = spark.createDataFrame([("p", 10), ("q", 5)], "who string, at long")
    right = spark.createDataFrame([("p", 10), ("p", 12), ("p", 11)], "who string, t long")
    assert rows(ops.next_event_after(left, right, ["who"], "at", "t")) == [("p", 10, 11), ("q", 5, None)]


def test_union_all_labels(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,)], "x int")
    assert rows(ops.union_all(a, b, labels=["first", "second"])) == [("first", 1), ("second", 2)]


def test_leaders_keep_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 9), ("c", 9), ("d", None)], "k string, n int")
    assert rows(ops.leaders(df, ["n"]), "k") == [("b",), ("c",)]
    assert rows(ops.leaders(df, ["n"], descending=False), "k") == [("d",)]


def test_series_delta_matches_global_lag(spark):
    import datetime as dt

    data = [(dt.date(2000 + i // 12, i % 12 + 1, 1), None if i % 7 == 6 else float((i * 37) % 11)) for i in range(40)]
    df = spark.createDataFrame(data, "dt date, v double")
    got = {r["dt"]: r["change"] for r in ops.series_delta(df, "dt", "v", F.year("dt")).collect()}
    for (d0, v0), (d1, v1) in zip(data, data[1:]):
        assert got[d1] == (None if v0 is None or v1 is None else abs(v1 - v0))
    assert got[data[0][0]] is None


@pytest.mark.parametrize("how", ["sum", "min", "max"])
def test_running_equals_a_plain_loop(spark, how):
    """One key has most rows, and few partitions can't hold it whole."""
    rng = random.Random(5)
    data = [(rng.choice(["hot"] * 8 + ["a", "b", None]), i, rng.choice([None, *range(-5, 9)])) for i in range(800)]
    df = spark.createDataFrame(data, "k string, at long, v long").repartition(5)
    got = {(r["k"], r["at"]): (r["before"], r["all"]) for r in ops.running(df, ["k"], [F.col("at").desc()], "v", how, total="all").collect()}
    assert {r["at"]: r["before"] for r in ops.running(df, ["k"], [F.col("at").desc()], "v", how).collect()} == {at: b for (_, at), (b, _) in got.items()}
    of = {"sum": sum, "min": min, "max": max}[how]
    for k, at, _ in data:
        values = [v for other, _, v in data if other == k and v is not None]
        later = [v for other, t, v in data if other == k and t > at and v is not None]
        assert got[k, at] == (of(later) if later else None, of(values) if values else None)


def test_percentiles_of_real_numbers_equal_a_plain_sort(spark):
    """All values lie between 0 and 1, many of them close together; no partition holds most of them."""
    rng = random.Random(7)
    values = [rng.random() ** 9 for _ in range(3000)] + [0.25] * 500 + [None] * 3
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4)
    ps = [0.0, 0.01, 0.5, 0.9, 0.999, 1.0]
    ordered = sorted(v for v in values if v is not None)
    for p, got in zip(ps, ops.weighted_percentiles(df, "v", ps).first()[0], strict=True):
        at = p * (len(ordered) - 1)
        low, high = ordered[math.floor(at)], ordered[math.ceil(at)]
        assert got == pytest.approx(low + (at - math.floor(at)) * (high - low), rel=1e-12)


def test_next_event_of_a_patient_with_most_rows(spark):
    rng = random.Random(8)
    left = [(rng.choice(["hot", "hot", "hot", "b", "none", None]), rng.choice([None, *range(4000)]), i) for i in range(500)]
    right = [(rng.choice(["hot"] * 9 + ["b", None]), rng.choice([None, *range(4000)])) for _ in range(2500)]
    got = ops.next_event_after(spark.createDataFrame(left, "who string, at int, n int"), spark.createDataFrame(right, "who string, t long").repartition(6),
                               ["who"], "at", "t")
    for r in got.collect():
        later = [t for who, t in right if who is not None and who == r["who"] and t is not None and r["at"] is not None and t > r["at"]]
        assert r["next_ts"] == min(later, default=None)
    assert got.count() == len(left)
