"""Weather history: consecutive request windows per location, the fetch of every location and window from a
weather service with the raw responses stored, the daily temperatures in those responses, and the plan of
what is still to be fetched.

A stored response (``weather_responses``) is good when its status is 200 and its body is a whole JSON object;
a body that was cut off is not. Bodies hold ``days`` with a ``date`` and ``hours``, entries of ``time`` and ``temp_c``.

Windows are ``days`` long and inclusive at both ends: window k runs from ``start + days*k`` to
``start + days*k + days - 1``. Only windows ending strictly before ``end`` are kept unless
``keep_tail`` asks for the final, shorter window that reaches ``end - 1``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import new_folder
from quarry.sources.http import Transport, fetch_json
from quarry.tables import store, table

WINDOW_DAYS = 30
RANGE_START = "2010-01-01"
RANGE_END = "2023-03-23"
RECORDING_HOUR = "09:00"
BODY_SCHEMA = "days array<struct<date string, hours array<struct<time string, temp_c double>>>>"


def _as_date(v: str | dt.date | Column) -> Column:
    if isinstance(v, Column):
        return v.cast("date")
    return F.lit(str(v)).cast("date")


def date_windows(locations: DataFrame, start: str | dt.date | Column = RANGE_START,
                 end: str | dt.date | Column = RANGE_END, days: int = WINDOW_DAYS,
                 keep_tail: bool = False) -> DataFrame:
    """One row per location and window: ``window_no``, ``window_start``, ``window_end``.

    The windows of each row are generated with ``sequence`` on the executors, so any number of
    locations, each with its own range, can be expanded in parallel.
    """
    s, e = _as_date(start), _as_date(end)
    span = F.date_diff(e, s)
    last = F.floor((span - F.lit(days)) / F.lit(days)) if not keep_tail else F.floor((span - F.lit(1)) / F.lit(days))
    expanded = locations.withColumn("_s", s).withColumn(
        "window_no", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last.cast("int"))).otherwise(F.array())))
    wstart = F.date_add(F.col("_s"), F.col("window_no") * days)
    wend = F.date_add(wstart, days - 1)
    if keep_tail:
        wend = F.least(wend, F.date_sub(e, 1))
    return expanded.select(*[c for c in locations.columns], F.col("window_no").cast("int"),
                           wstart.alias("window_start"), wend.alias("window_end"))


def write_windows(windows: DataFrame, path: str) -> None:
    """One text line per window: start and end separated by two spaces, in window order."""
    line = F.concat_ws("  ", F.col("window_start").cast("string"), F.col("window_end").cast("string"))
    windows.orderBy(*[c for c in windows.columns if c not in ("window_start", "window_end")]).select(
        line.alias("value")).write.mode("errorifexists").text(path)


def backfill(windows: DataFrame, url: str, out: str | None = None, hour: int = 9, parallelism: int = 8,
             transport: Transport | None = None) -> DataFrame:
    """Fetch history for every (location, window) row; ``url`` is formatted with the row's columns
    plus ``hour``. Every response is kept; with ``out`` they are stored as JSON partitioned by
    location, and the stored responses are returned."""
    reqs = windows.withColumn("hour", F.lit(hour)).withColumn(
        "window_start", F.col("window_start").cast("string")).withColumn(
        "window_end", F.col("window_end").cast("string"))
    responses = fetch_json(reqs, url, parallelism=parallelism, transport=transport)
    if out is not None:
        responses.write.mode("errorifexists").partitionBy("location").json(out)
        return windows.sparkSession.read.schema(responses.schema).json(out)
    return responses


def good_response(status: Column | str = "http_status", body: Column | str = "body") -> Column:
    """Whether a response succeeded and its body is one whole JSON object."""
    status, body = (F.col(c) if isinstance(c, str) else c for c in (status, body))
    return F.coalesce((status == 200) & F.json_object_keys(body).isNotNull(), F.lit(False))


def _days(responses: DataFrame) -> DataFrame:
    return responses.where(good_response()).withColumn("days", F.from_json("body", BODY_SCHEMA)["days"])


def daily_temperatures(responses: DataFrame, hour: str = RECORDING_HOUR) -> DataFrame:
    """One row per location and day with a reading at ``hour``: ``location_id``, ``date``, ``temp_c``.

    The reading of the latest response that has one counts, and of several in one response the last. So a later
    response that failed, was cut off or lacks the day changes nothing. Days without a reading have no row.
    """
    days = _days(responses).select("response_id", "location_id", F.posexplode("days").alias("place", "day"))
    readings = F.filter("day.hours", lambda h: (h["time"] == hour) & h["temp_c"].isNotNull())
    date = F.when(F.col("day.date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("day.date").try_cast("date"))
    found = days.select("response_id", "location_id", "place", date.alias("date"), F.try_element_at(readings, F.lit(-1))["temp_c"].alias("temp_c"))
    return (found.where(F.col("date").isNotNull() & F.col("temp_c").isNotNull()).groupBy("location_id", "date")
            .agg(F.max_by("temp_c", F.struct("response_id", "place")).alias("temp_c")))


def backfill_plan(locations: DataFrame, responses: DataFrame, first: str = RANGE_START, end: str = RANGE_END,
                  days: int = WINDOW_DAYS, hour: str = RECORDING_HOUR) -> DataFrame:
    """The request windows that are still to be fetched: ``location_id``, ``window_start``, ``window_end``.

    A good response with an entry for ``hour`` covers every day of its window. Per listed location, each unbroken run
    of days from ``first`` until before ``end`` that no response covers is cut into windows of ``days``; a run's last
    window may be shorter. Responses are reduced to one row per location and first day before they are ordered, so
    a location that was asked for any number of times is ordered in a few thousand rows.
    """
    first, end = _as_date(first), _as_date(end)
    listed = locations.select("location_id").where(F.col("location_id").isNotNull()).distinct()
    complete = _days(responses).where(F.exists("days", lambda d: F.exists(d["hours"], lambda h: h["time"] == hour)))
    covered = (complete.select("location_id", F.greatest("window_start", first).alias("start"), F.least("window_end", F.date_sub(end, 1)).alias("last"))
               .where("start <= last").groupBy("location_id", "start").agg(F.max("last").alias("last")).join(listed, "location_id", "left_semi"))
    # A closing interval after the range makes the days behind the last response a gap like any other.
    closed = covered.unionByName(listed.select("location_id", end.alias("start"), end.alias("last")))
    before = Window.partitionBy("location_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    gap_start = F.coalesce(F.date_add(F.max("last").over(before), 1), first)
    gaps = closed.select("location_id", gap_start.alias("gap_start"), F.col("start").alias("gap_end")).where("gap_start < gap_end")
    return date_windows(gaps, F.col("gap_start"), F.col("gap_end"), days, keep_tail=True).select("location_id", "window_start", "window_end")


def weather_daily_temperature(spark: SparkSession, root: str) -> DataFrame:
    """The daily temperatures at nine o'clock, stored in a new folder under the checkpoint root."""
    return store(daily_temperatures(table(spark, root, "weather_responses")), new_folder(spark, "daily-temperature"))


def weather_backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    """The windows still to be fetched, stored in a new folder under the checkpoint root."""
    plan = backfill_plan(table(spark, root, "weather_locations"), table(spark, root, "weather_responses"))
    return store(plan, new_folder(spark, "backfill-plan"))


# Reference SQL (DuckDB) for each query above. The plan is found day by day.
_DAYS = """
SELECT response_id, location_id, window_start, window_end, d.date AS day, d.hours AS hours, place
FROM (SELECT *, unnest(days) AS d, unnest(range(len(days))) AS place FROM (
  SELECT *, from_json(body, '{"days":[{"date":"VARCHAR","hours":[{"time":"VARCHAR","temp_c":"DOUBLE"}]}]}').days AS days
  FROM weather_responses WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END))"""

WEATHER_DAILY_TEMPERATURE_SQL = f"""
SELECT location_id, date, arg_max(temp_c, (response_id, place, hour_place)) AS temp_c
FROM (SELECT response_id, location_id, place, hour_place, h.temp_c AS temp_c,
        CASE WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(day AS DATE) END AS date
      FROM (SELECT *, unnest(hours) AS h, unnest(range(len(hours))) AS hour_place FROM ({_DAYS}))
      WHERE h.time = '09:00')
WHERE date IS NOT NULL AND temp_c IS NOT NULL GROUP BY 1, 2
"""

WEATHER_BACKFILL_PLAN_SQL = f"""
WITH complete AS (SELECT DISTINCT location_id, window_start, window_end FROM ({_DAYS})
                  WHERE len(list_filter(hours, lambda h: h.time = '09:00')) > 0),
missing AS (SELECT location_id, day FROM (SELECT DISTINCT location_id FROM weather_locations) w,
              (SELECT CAST(unnest(generate_series(DATE '2010-01-01', DATE '2023-03-22', INTERVAL 1 DAY)) AS DATE) AS day) d
            WHERE NOT EXISTS (SELECT 1 FROM complete c WHERE c.location_id = w.location_id AND day BETWEEN window_start AND window_end)),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY location_id ORDER BY day) AS INTEGER) AS run FROM missing),
placed AS (SELECT *, (row_number() OVER (PARTITION BY location_id, run ORDER BY day) - 1) // 30 AS piece FROM runs)
SELECT location_id, min(day) AS window_start, max(day) AS window_end FROM placed GROUP BY location_id, run, piece
"""
