"""Column builders on small rows built here, including odd ones (nulls, empty strings)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from quarry import functions as qf


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_parse_money(spark):
    df = one_col(spark, ["$1,012.23343", "$1,342.02", "-$5.00", "USD 12.00", "$", None, "$abc", "x$2$3"])
    got = [r[0] for r in df.select(qf.parse_money("v")).collect()]
    assert got == [Decimal("1012.233430"), Decimal("1342.020000"), Decimal("5.000000"), None, None, None, None, None]


def test_hex_id(spark):
    df = one_col(spark, ["a" * 32, "abc123", "a" * 33, "A" * 32, None])
    got = [r[0] for r in df.select(qf.is_hex_id("v")).collect()]
    assert got == [True, False, False, False, None]


def test_wall_clock_time_and_hour_floor(spark):
    df = one_col(spark, ["2021-03-03 19:47:59.868", "2021-03-03 17:00:58.1", "2021-03-03T05:00:00-08:00",
                         "2021-03-01 25:61:00", "2021-02-30 10:00:00", "yesterday", "2021-03-03 17:00:58.1234567"])
    got = [r[0] for r in df.select(F.date_trunc("hour", qf.wall_clock_time("v"))).collect()]
    assert got[:3] == [dt.datetime(2021, 3, 3, 19), dt.datetime(2021, 3, 3, 17), dt.datetime(2021, 3, 3, 5)]
    assert got[3:] == [None, None, None, None]


def test_tag_first(spark):
    df = spark.createDataFrame([("abc123xyz",), ("ab ab",), (None,), ("none here",)], "t string")
    got = [r[0] for r in df.select(qf.tag_first("t", ["abc", "xyz", "ab"])).collect()]
    # 'ab' is searched after 'abc' was wrapped, so it matches inside the earlier marker's word.
    assert got[0] == "*1*1ab*12c*12123*1xyz*12"
    assert got[2] is None and got[3] == "none here"
    single = [r[0] for r in df.select(qf.tag_first("t", ["ab"])).collect()]
    assert single[1] == "*1ab*12 ab"
    two = [r[0] for r in df.select(qf.tag_first("t", ["abc", "xyz"])).collect()]
    assert two[0] == "*1abc*12123*1xyz*12"


def test_token_and_explode(spark):
    df = one_col(spark, ["5/3/97", "11/31/2000", "2021", None, "1/2/x"])
    got = [r[0] for r in df.select(qf.token_int("v", "/", 2)).collect()]
    assert got == [97, 2000, None, None, None]
    names = spark.createDataFrame([("A / B",), ("C//D",), (None,)], "a string")
    pieces = sorted(r[0] for r in names.select(qf.explode_delimited("a", "/")).collect())
    assert pieces == ["", " B", "A ", "C", "D"]


def test_bucketize(spark):
    df = spark.createDataFrame([(1,), (5,), (12,), (None,), (13,)], "m int")
    got = [r[0] for r in df.select(qf.bucketize("m", [("winter", 1, 3), ("spring", 4, 6), ("fall", 10, 12)],
                                                "other")).collect()]
    assert got == ["winter", "spring", "fall", "other", "other"]


def test_week_start_and_weekday(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 1, 2, 9, 0),), (dt.datetime(2022, 1, 3, 0, 0),)], "t timestamp_ntz")
    got = df.select(qf.week_start("t"), qf.weekday_abbrev("t")).collect()
    assert [tuple(r) for r in got] == [(dt.date(2021, 12, 27), "Sun"), (dt.date(2022, 1, 3), "Mon")]


def test_array_stats(spark):
    df = spark.createDataFrame([([300, 240, 200, 290],), ([130],)], "a array<int>")
    got = [tuple(r[0]) for r in df.select(qf.array_stats("a")).collect()]
    assert got == [(4, 200, 257.5), (1, 130, 130.0)]


def test_wall_clock_text_ignores_session_zone(spark):
    df = spark.createDataFrame([("2021-03-14 02:30:05",), (None,)], "t string").select(
        F.to_timestamp_ntz("t").alias("n"))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [tuple(r) for r in df.select(qf.clock_text("n"), qf.hour_text("n"), qf.hour_floor("n"),
                                           qf.instant_to_wall_clock(qf.wall_clock_to_instant("n"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got[0] == ("02:30:05", "2021-03-14 02:00:00", dt.datetime(2021, 3, 14, 2), dt.datetime(2021, 3, 14, 2, 30, 5))
    assert got[1] == (None, None, None, None)
