"""Traffic-collision analyses: worst borough per year, peak hours, mean casualties, top ZIP codes
and a key check.

Input: ``collisions`` with ``collision_id``, ``crash_date`` text (the year is its third ``/``
field, read without validating the date), ``crash_time`` text ``H:mm``, ``borough``,
``zip_code`` and four casualty counts. Collisions are counted as distinct ids, since ids repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import parse_timestamp, token_int
from quarry.operators import count_distinct_by, top_k, top_n_per_group
from quarry.operators.quality import q
from quarry.tables import table

# Columns summed into a collision's casualty total.
CASUALTY_COLUMNS = ["persons_injured", "pedestrians_killed", "cyclists_killed", "motorists_killed"]


def with_year(crashes: DataFrame) -> DataFrame:
    """Add ``crash_year`` (third ``/`` field of ``crash_date``) and drop rows without a year or borough."""
    return (crashes.withColumn("crash_year", token_int("crash_date", "/", 2))
            .where(F.col("crash_year").isNotNull() & F.col("borough").isNotNull()))


def top_borough(crashes: DataFrame) -> DataFrame:
    """Borough(s) with the most distinct collisions in each year; ties kept."""
    counts = count_distinct_by(with_year(crashes), ["crash_year", "borough"], "collision_id", "collisions")
    best = top_n_per_group(counts, ["crash_year"], [F.col("collisions").desc()], 1, "rank")
    return best.select(F.col("crash_year").cast("int"), "borough", F.col("collisions").cast("bigint"))


def peak_hours(crashes: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` hours of day with the most distinct collisions; ties to the smaller hour, null first."""
    hours = crashes.withColumn("hour", F.hour(parse_timestamp("crash_time", ["H:mm"])).cast("int"))
    counts = count_distinct_by(hours, ["hour"], "collision_id", "collisions")
    return top_k(counts, [F.col("collisions").desc()], k, [F.col("hour").asc_nulls_first()])


def mean_casualties(crashes: DataFrame, columns: list[str] = CASUALTY_COLUMNS) -> DataFrame:
    """Mean casualty total over distinct (collision, total) pairs with a positive total, 2 decimals."""
    total = None
    for c in columns:
        total = q(c) if total is None else total + q(c)
    pairs = crashes.select("collision_id", total.alias("total")).where(F.col("total") > 0).distinct()
    return pairs.agg(F.round(F.avg("total"), 2).cast("double").alias("mean_casualties"))


def top_zips(crashes: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` ZIP codes per year and borough by distinct collisions (dense rank; null ZIP competes)."""
    counts = count_distinct_by(with_year(crashes), ["crash_year", "borough", "zip_code"], "collision_id", "collisions")
    ranked = top_n_per_group(counts, ["crash_year", "borough"], [F.col("collisions").desc()], n, "dense_rank")
    return ranked.select(F.col("crash_year").cast("int"), "borough", "zip_code",
                         F.col("collisions").cast("bigint"), F.col("rnk").cast("int"))


def key_check(crashes: DataFrame, key: str = "collision_id") -> DataFrame:
    """One row: total rows, distinct ids, ids on more than one row, and distinct whole rows.

    Rows are grouped on every column (distinct rows), then per id, then summed: three
    aggregates, each map-side combined.
    """
    per_row = crashes.groupBy(*[q(c) for c in crashes.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    per_id = per_row.groupBy(q(key)).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    return per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(q(key)).cast("bigint").alias("distinct_ids"),
        F.count_if(q(key).isNotNull() & (F.col("_rows") > 1)).cast("bigint").alias("repeated_ids"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
    )


def collision_top_borough(spark: SparkSession, root: str) -> DataFrame:
    return top_borough(table(spark, root, "collisions"))


def collision_peak_hours(spark: SparkSession, root: str) -> DataFrame:
    return peak_hours(table(spark, root, "collisions"))


def collision_mean_casualties(spark: SparkSession, root: str) -> DataFrame:
    return mean_casualties(table(spark, root, "collisions"))


def collision_top_zips(spark: SparkSession, root: str) -> DataFrame:
    return top_zips(table(spark, root, "collisions"))


def collision_key_profile(spark: SparkSession, root: str) -> DataFrame:
    return key_check(table(spark, root, "collisions"))


# Reference SQL (DuckDB) for each query above.
_YEARED = """(SELECT *, TRY_CAST(split_part(crash_date, '/', 3) AS INTEGER) AS crash_year FROM collisions) c
             WHERE crash_year IS NOT NULL AND borough IS NOT NULL"""

COLLISION_TOP_BOROUGH_SQL = f"""
WITH g AS (SELECT crash_year, borough, count(DISTINCT collision_id) AS collisions FROM {_YEARED} GROUP BY 1, 2)
SELECT crash_year, borough, CAST(collisions AS BIGINT) AS collisions FROM g
WHERE collisions = (SELECT max(collisions) FROM g g2 WHERE g2.crash_year = g.crash_year)
"""

COLLISION_PEAK_HOURS_SQL = """
SELECT CAST(hour(try_strptime(crash_time, '%H:%M')) AS INTEGER) AS hour,
       CAST(count(DISTINCT collision_id) AS BIGINT) AS collisions
FROM collisions GROUP BY 1 ORDER BY collisions DESC, hour ASC NULLS FIRST LIMIT 3
"""

COLLISION_MEAN_CASUALTIES_SQL = """
SELECT CAST(round(avg(total), 2) AS DOUBLE) AS mean_casualties FROM (
  SELECT DISTINCT collision_id,
         persons_injured + pedestrians_killed + cyclists_killed + motorists_killed AS total
  FROM collisions) t WHERE total > 0
"""

COLLISION_TOP_ZIPS_SQL = f"""
WITH g AS (SELECT crash_year, borough, zip_code, count(DISTINCT collision_id) AS collisions
           FROM {_YEARED} GROUP BY 1, 2, 3),
r AS (SELECT *, dense_rank() OVER (PARTITION BY crash_year, borough ORDER BY collisions DESC) AS rnk FROM g)
SELECT crash_year, borough, zip_code, CAST(collisions AS BIGINT) AS collisions, CAST(rnk AS INTEGER) AS rnk
FROM r WHERE rnk <= 3
"""

COLLISION_KEY_PROFILE_SQL = """
SELECT (SELECT count(*) FROM collisions) AS total_rows,
       (SELECT count(DISTINCT collision_id) FROM collisions) AS distinct_ids,
       (SELECT count(*) FROM (SELECT collision_id FROM collisions WHERE collision_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS repeated_ids,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM collisions)) AS distinct_rows
"""
