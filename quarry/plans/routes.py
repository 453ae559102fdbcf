"""Flight-route jobs: find routes flown exactly twice a day or twice a week, count flights per
route and week, export the remaining flights as a schedule file, and summarise one schedule line
per route.

Input: ``flight_legs`` (flight_id, departure_airport, arrival_airport, actual_departure_datetime,
actual_arrival_datetime, distance_miles). A route is directed and its airports compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import clock_text, week_start, weekday_abbrev
from quarry.operators import exclude_keys, skip_first_periods, time_bucket_counts
from quarry.session import new_folder
from quarry.tables import table

ROUTE = ["departure_airport", "arrival_airport"]


def weekly_counts(flights: DataFrame) -> DataFrame:
    """Distinct flights per route and Monday-based week (all years)."""
    return time_bucket_counts(flights, ROUTE, "actual_departure_datetime", "week", "flight_id", "week_start", "flights")


def twice_daily(flights: DataFrame) -> DataFrame:
    """Routes with exactly two distinct flights on at least one departure date."""
    daily = (flights.groupBy(*ROUTE, F.to_date("actual_departure_datetime").alias("day"))
             .agg(F.count_distinct("flight_id").alias("flights")))
    return daily.where(F.col("flights") == 2).select(*ROUTE).distinct()


def twice_weekly(flights: DataFrame, year: int = 2022, skip_weeks: int = 2) -> DataFrame:
    """Routes with exactly two flights in some week of ``year`` after their first ``skip_weeks``
    observed weeks of that year.

    The year is a half-open timestamp range, so the filter reaches the Parquet scan.
    """
    in_year = flights.where((F.col("actual_departure_datetime") >= F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz"))
                            & (F.col("actual_departure_datetime") < F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")))
    weeks = weekly_counts(in_year)
    later = skip_first_periods(weeks, ROUTE, "week_start", skip_weeks)
    return later.where(F.col("flights") == 2).select(*ROUTE).distinct()


def blocked_routes(flights: DataFrame, year: int = 2022, skip_weeks: int = 2) -> DataFrame:
    """Routes that are twice-daily or twice-weekly, from one scan and one pipeline: distinct
    flights per (route, date) and per (route, week of ``year``) come from a single grouping-sets
    aggregate; weeks are numbered per route with a window over those counts, and one more
    aggregate per route decides."""
    dep = F.col("actual_departure_datetime")
    in_year = ((dep >= F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz"))
               & (dep < F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")))
    base = flights.select(*ROUTE, "flight_id", F.to_date(dep).alias("day"),
                          F.when(in_year, week_start(dep)).alias("week_start"))
    counts = base.groupingSets([[*ROUTE, "day"], [*ROUTE, "week_start"]], *ROUTE, "day", "week_start").agg(
        F.count_distinct("flight_id").alias("flights"), F.grouping_id().alias("_set"))
    is_week = (F.col("_set") == 2) & F.col("week_start").isNotNull()
    w = Window.partitionBy(*ROUTE, "_set", F.col("week_start").isNull()).orderBy("week_start")
    numbered = counts.withColumn("_week_no", F.when(is_week, F.rank().over(w)))
    twice = F.col("flights") == 2
    flagged = numbered.groupBy(*ROUTE).agg(F.max(
        ((F.col("_set") == 1) & twice) | (is_week & (F.col("_week_no") > skip_weeks) & twice)).alias("_blocked"))
    return flagged.where(F.col("_blocked")).select(*ROUTE)


def export_rows(flights: DataFrame, year: int = 2022) -> DataFrame:
    """Flights of routes that are neither twice-daily nor twice-weekly, as distinct tuples of
    airports, times and distance, with weekday and times formatted (``Mon``, ``HH:mm:ss``)."""
    kept = exclude_keys(flights, blocked_routes(flights, year), ROUTE)
    tuples = kept.select(*ROUTE, "actual_departure_datetime", "actual_arrival_datetime", "distance_miles").distinct()
    return tuples.select(
        *ROUTE,
        weekday_abbrev("actual_departure_datetime").alias("departure_weekday"),
        clock_text("actual_departure_datetime").alias("departure_time"),
        clock_text("actual_arrival_datetime").alias("arrival_time"),
        F.col("distance_miles").cast("int"),
    )


# Values are written as they are, so that reading the file gives them back.
CSV_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def write_export(flights: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write the export as headerless CSV and return the stored rows; fails if ``path`` already exists.

    ``single_file`` gathers the output into one part file and should only be used when the
    export is known to be small.
    """
    rows = export_rows(flights)
    if single_file:
        rows = rows.coalesce(1)
    rows.write.mode("errorifexists").options(header=False, **CSV_OPTIONS).csv(path)
    return flights.sparkSession.read.schema(rows.schema).options(header=False, **CSV_OPTIONS).csv(path)


def schedule(flights: DataFrame) -> DataFrame:
    """One line per remaining route: ``All`` when its flights cover all seven weekdays, else the
    most frequent weekday; the most frequent departure time, arrival time and distance.
    Ties go to the lowest value (``mode`` with deterministic tie-breaking)."""
    rows = export_rows(flights)
    return rows.groupBy(*ROUTE).agg(
        F.when(F.count_distinct("departure_weekday") == 7, F.lit("All"))
        .otherwise(F.mode("departure_weekday", True)).alias("departure_weekday"),
        F.mode("departure_time", True).alias("departure_time"),
        F.mode("arrival_time", True).alias("arrival_time"),
        F.mode("distance_miles", True).cast("int").alias("distance_miles"),
    )


def twice_daily_routes(spark: SparkSession, root: str) -> DataFrame:
    return twice_daily(table(spark, root, "flight_legs"))


def twice_weekly_routes(spark: SparkSession, root: str) -> DataFrame:
    return twice_weekly(table(spark, root, "flight_legs"))


def route_weekly_counts(spark: SparkSession, root: str) -> DataFrame:
    return weekly_counts(table(spark, root, "flight_legs"))


def route_blocked_routes(spark: SparkSession, root: str) -> DataFrame:
    return blocked_routes(table(spark, root, "flight_legs"))


def route_export(spark: SparkSession, root: str) -> DataFrame:
    """The schedule export, stored in a new folder under the checkpoint root."""
    return write_export(table(spark, root, "flight_legs"), new_folder(spark, "schedule"))


def route_schedule(spark: SparkSession, root: str) -> DataFrame:
    return schedule(table(spark, root, "flight_legs"))


# Reference SQL (DuckDB) for each query above.
_DAILY = """SELECT DISTINCT departure_airport, arrival_airport FROM (
  SELECT departure_airport, arrival_airport, CAST(actual_departure_datetime AS DATE) AS d,
         count(DISTINCT flight_id) AS n FROM flight_legs GROUP BY 1, 2, 3) WHERE n = 2"""

_WEEKLY = """SELECT DISTINCT departure_airport, arrival_airport FROM (
  SELECT *, row_number() OVER (PARTITION BY departure_airport, arrival_airport ORDER BY w) AS week_no FROM (
    SELECT departure_airport, arrival_airport, CAST(date_trunc('week', actual_departure_datetime) AS DATE) AS w,
           count(DISTINCT flight_id) AS n
    FROM flight_legs WHERE year(actual_departure_datetime) = 2022 GROUP BY 1, 2, 3))
  WHERE week_no >= 3 AND n = 2"""

_EXPORT = f"""
SELECT departure_airport, arrival_airport, strftime(actual_departure_datetime, '%a') AS departure_weekday,
       strftime(actual_departure_datetime, '%H:%M:%S') AS departure_time,
       strftime(actual_arrival_datetime, '%H:%M:%S') AS arrival_time, CAST(distance_miles AS INTEGER) AS distance_miles
FROM (SELECT DISTINCT departure_airport, arrival_airport, actual_departure_datetime, actual_arrival_datetime,
             distance_miles FROM flight_legs f
      WHERE NOT EXISTS (SELECT 1 FROM ({_DAILY} UNION {_WEEKLY}) b
                        WHERE b.departure_airport = f.departure_airport AND b.arrival_airport = f.arrival_airport))"""

TWICE_DAILY_ROUTES_SQL = _DAILY

TWICE_WEEKLY_ROUTES_SQL = _WEEKLY

ROUTE_WEEKLY_COUNTS_SQL = """
SELECT departure_airport, arrival_airport, CAST(date_trunc('week', actual_departure_datetime) AS DATE) AS week_start,
       CAST(count(DISTINCT flight_id) AS BIGINT) AS flights FROM flight_legs GROUP BY 1, 2, 3
"""

ROUTE_EXPORT_SQL = _EXPORT

ROUTE_BLOCKED_ROUTES_SQL = f"{_DAILY} UNION {_WEEKLY}"

ROUTE_SCHEDULE_SQL = f"""
WITH e AS ({_EXPORT}),
wd AS (SELECT departure_airport, arrival_airport, departure_weekday AS v, count(*) AS n FROM e
       WHERE departure_weekday IS NOT NULL GROUP BY 1, 2, 3),
dt AS (SELECT departure_airport, arrival_airport, departure_time AS v, count(*) AS n FROM e
       WHERE departure_time IS NOT NULL GROUP BY 1, 2, 3),
arr AS (SELECT departure_airport, arrival_airport, arrival_time AS v, count(*) AS n FROM e
       WHERE arrival_time IS NOT NULL GROUP BY 1, 2, 3),
di AS (SELECT departure_airport, arrival_airport, distance_miles AS v, count(*) AS n FROM e
       WHERE distance_miles IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT DISTINCT departure_airport, arrival_airport FROM e)
SELECT r.departure_airport, r.arrival_airport,
  CASE WHEN (SELECT count(*) FROM wd WHERE wd.departure_airport = r.departure_airport
             AND wd.arrival_airport = r.arrival_airport) = 7 THEN 'All'
       ELSE (SELECT v FROM wd WHERE wd.departure_airport = r.departure_airport
             AND wd.arrival_airport = r.arrival_airport ORDER BY n DESC, v LIMIT 1) END AS departure_weekday,
  (SELECT v FROM dt WHERE dt.departure_airport = r.departure_airport AND dt.arrival_airport = r.arrival_airport
   ORDER BY n DESC, v LIMIT 1) AS departure_time,
  (SELECT v FROM arr WHERE arr.departure_airport = r.departure_airport AND arr.arrival_airport = r.arrival_airport
   ORDER BY n DESC, v LIMIT 1) AS arrival_time,
  (SELECT v FROM di WHERE di.departure_airport = r.departure_airport AND di.arrival_airport = r.arrival_airport
   ORDER BY n DESC, v LIMIT 1) AS distance_miles
FROM r
"""
