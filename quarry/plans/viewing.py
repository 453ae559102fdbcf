"""Streaming-video viewing analyses: per-day session statistics, binge days and runs of
consecutive binge days per customer, and the most sessions running at one moment of each day.

Input: ``viewing_sessions`` (session_id, customer_id, started_at, minutes, ...). A session is one
``session_id``: resent copies count once. Sessions with null minutes are ignored; the viewing day
is the calendar date of ``started_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import consecutive_pairs, running
from quarry.tables import table

MIN_MINUTES = 100
MIN_SESSIONS = 2


def sessions(raw: DataFrame) -> DataFrame:
    """Distinct sessions with known minutes, with their viewing day."""
    return (raw.where(F.col("minutes").isNotNull())
            .dropDuplicates(["session_id"])
            .select("session_id", "customer_id", "minutes", F.to_date("started_at").alias("day")))


def day_stats(raw: DataFrame) -> DataFrame:
    """Per customer and day: number of sessions, shortest session, mean length (2 decimals, half even)."""
    return sessions(raw).groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).cast("int").alias("sessions"),
        F.min("minutes").cast("int").alias("min_minutes"),
        F.bround(F.avg("minutes"), 2).cast("double").alias("mean_minutes"),
    )


def binge_flag(stats: DataFrame, min_minutes: int = MIN_MINUTES, min_sessions: int = MIN_SESSIONS):
    return (F.col("sessions") >= min_sessions) & (F.col("min_minutes") >= min_minutes)


def binge_days(raw: DataFrame, min_minutes: int = MIN_MINUTES, min_sessions: int = MIN_SESSIONS) -> DataFrame:
    """Days with at least ``min_sessions`` sessions, all of at least ``min_minutes``."""
    stats = day_stats(raw)
    return (stats.where(binge_flag(stats, min_minutes, min_sessions))
            .select("customer_id", "day", "sessions", "mean_minutes"))


def binge_summary(raw: DataFrame, min_minutes: int = MIN_MINUTES, min_sessions: int = MIN_SESSIONS) -> DataFrame:
    """Per customer with a session: binge days, and binge days whose previous date is also one."""
    stats = day_stats(raw)
    flagged = stats.withColumn("_binge", binge_flag(stats, min_minutes, min_sessions))
    runs = consecutive_pairs(flagged, ["customer_id"], "day", "_binge")
    return runs.select("customer_id", F.col("flagged").alias("binge_days"), "consecutive_pairs")


def peak_concurrency(raw: DataFrame) -> DataFrame:
    """Per day on which a session runs: ``peak_sessions``, the most sessions running at one moment, and ``peak_at``,
    the first moment of that day with so many.

    A session runs from its start until before its end and counts on every day that it touches; sessions without a
    positive length are ignored. Starts and ends are reduced to one net change per moment, and the running sum of the
    changes is cut over tasks by time, so a busy day isn't worked through in one place.
    """
    runs = raw.where("minutes > 0").dropDuplicates(["session_id"]).select("started_at", F.timestamp_add("MINUTE", "minutes", "started_at").alias("ended_at"))
    last_day = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), "ended_at"))
    by_day = runs.select("*", F.explode(F.sequence(F.to_date("started_at"), last_day)).alias("day"))
    start, end = F.col("day").cast("timestamp_ntz"), F.date_add("day", 1).cast("timestamp_ntz")
    changes = by_day.select("day", F.inline(F.array(F.struct(F.greatest("started_at", start).alias("at"), F.lit(1).alias("change")),
                                                    F.struct(F.least("ended_at", end).alias("at"), F.lit(-1).alias("change")))))
    moments = changes.groupBy("day", "at").agg(F.sum("change").alias("change"))
    running_now = F.coalesce("before", F.lit(0)) + F.col("change")
    counted = running(moments, ["day"], ["at"], "change").select("day", "at", running_now.alias("n"))
    return counted.groupBy("day").agg(F.max("n").alias("peak_sessions"), F.min_by("at", F.struct(-F.col("n"), "at")).alias("peak_at"))


def viewing_peak_concurrency(spark: SparkSession, root: str) -> DataFrame:
    return peak_concurrency(table(spark, root, "viewing_sessions"))


def viewing_day_stats(spark: SparkSession, root: str) -> DataFrame:
    return day_stats(table(spark, root, "viewing_sessions"))


def binge_days_query(spark: SparkSession, root: str) -> DataFrame:
    return binge_days(table(spark, root, "viewing_sessions"))


def binge_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return binge_summary(table(spark, root, "viewing_sessions"))


# Reference SQL (DuckDB) for each query above.
_STATS = """
SELECT customer_id, day, CAST(count(*) AS INTEGER) AS sessions, CAST(min(minutes) AS INTEGER) AS min_minutes,
       CAST(round_even(avg(minutes), 2) AS DOUBLE) AS mean_minutes
FROM (SELECT DISTINCT ON (session_id) session_id, customer_id, minutes, CAST(started_at AS DATE) AS day
      FROM viewing_sessions WHERE minutes IS NOT NULL) GROUP BY 1, 2"""

VIEWING_DAY_STATS_SQL = _STATS

BINGE_DAYS_SQL = f"""
SELECT customer_id, day, sessions, mean_minutes FROM ({_STATS}) WHERE sessions >= 2 AND min_minutes >= 100
"""

BINGE_SUMMARY_SQL = f"""
WITH s AS ({_STATS}),
b AS (SELECT customer_id, day FROM s WHERE sessions >= 2 AND min_minutes >= 100)
SELECT c.customer_id,
       CAST((SELECT count(*) FROM b WHERE b.customer_id = c.customer_id) AS BIGINT) AS binge_days,
       CAST((SELECT count(*) FROM b JOIN b b2 ON b.customer_id = b2.customer_id AND b2.day = b.day - 1
             WHERE b.customer_id = c.customer_id) AS BIGINT) AS consecutive_pairs
FROM (SELECT DISTINCT customer_id FROM s) c
"""

VIEWING_PEAK_CONCURRENCY_SQL = """
WITH s AS (SELECT DISTINCT session_id, started_at AS a, started_at + to_minutes(minutes) AS b FROM viewing_sessions WHERE minutes > 0),
d AS (SELECT DISTINCT CAST(unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS DATE) AS day FROM s),
m AS (SELECT day, CAST(day AS TIMESTAMP) AS moment FROM d UNION SELECT CAST(a AS DATE), a FROM s),
n AS (SELECT day, moment, count(*) AS n FROM m JOIN s ON a <= moment AND moment < b GROUP BY 1, 2)
SELECT day, max(n) AS peak_sessions, arg_min(moment, (-n, moment)) AS peak_at FROM n GROUP BY 1
"""
