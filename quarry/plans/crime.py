"""Police-report analyses: which years are covered, which crimes rose, and the top crimes by
season, victim age bracket and premise.

Input: ``crime_reports`` with ``dr_no`` (report number), ``date_occ`` text in
``MM/dd/yyyy hh:mm:ss a``, ``crm_cd``/``crm_cd_desc`` (crime), ``vict_age`` and
``premis_cd``/``premis_desc``. Reports are counted as distinct ``dr_no`` because the same report
can appear more than once (repeats and amended copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import bucketize, parse_timestamp
from quarry.operators import count_distinct_by, duplicate_keys, top_k, top_n_per_group
from quarry.tables import table

OCCURRED_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# Calendar quarters as seasons: (label, first month, last month).
SEASONS = [("winter", 1, 3), ("spring", 4, 6), ("summer", 7, 9), ("fall", 10, 12)]

# Ten-year victim age brackets: (label, youngest, oldest).
AGE_BRACKETS = [("20-29", 20, 29), ("30-39", 30, 39), ("40-49", 40, 49), ("50-59", 50, 59)]


def with_occurred(crimes: DataFrame) -> DataFrame:
    """Add ``occurred`` (parsed ``date_occ``) and drop rows whose time is null or unparseable."""
    return (crimes.withColumn("occurred", parse_timestamp("date_occ", [OCCURRED_FORMAT]))
            .where(F.col("occurred").isNotNull()))


def years_present(crimes: DataFrame) -> DataFrame:
    """Distinct years in which crimes occurred."""
    return with_occurred(crimes).select(F.year("occurred").cast("int").alias("year")).distinct()


def largest_increase(crimes: DataFrame, year: int = 2021) -> DataFrame:
    """The crime whose distinct report count rose most from ``year - 1`` to ``year``.

    Groups are (year, crm_cd, crm_cd_desc); a year-``year`` group pairs with every previous-year
    group of the same code, whatever its description. Ties: smallest code, description, then
    previous count. Empty when nothing pairs.
    """
    dated = with_occurred(crimes).withColumn("yr", F.year("occurred"))
    dated = dated.where(F.col("yr").isin(year - 1, year))
    counts = count_distinct_by(dated, ["yr", "crm_cd", "crm_cd_desc"], "dr_no", "reports")
    # The best pair of a code is its largest current group (by smallest description) and its smallest previous one.
    now = F.min(F.when(F.col("yr") == year, F.struct((-F.col("reports")).alias("less"), "crm_cd_desc"))).alias("_now")
    scored = (counts.where(F.col("crm_cd").isNotNull()).groupBy("crm_cd")
              .agg(now, F.min(F.when(F.col("yr") == year - 1, F.col("reports"))).alias("_before"))
              .where("_now is not null and _before is not null").select(
        F.col("crm_cd").cast("int").alias("crm_cd"), F.col("_now.crm_cd_desc").alias("crm_cd_desc"),
        F.col("_before").cast("bigint").alias("reports_prev"), (-F.col("_now.less")).cast("bigint").alias("reports"),
        (-F.col("_now.less") - F.col("_before")).cast("bigint").alias("increase")))
    return top_k(scored, [F.col("increase").desc()], 1,
                 [F.col("crm_cd").asc_nulls_first(), F.col("crm_cd_desc").asc_nulls_first(),
                  F.col("reports_prev").asc_nulls_first()])


def top_by_season(crimes: DataFrame, year: int = 2021, n: int = 3) -> DataFrame:
    """Top ``n`` crimes by distinct reports in each season of ``year``, ties kept (dense rank)."""
    dated = with_occurred(crimes).where(F.year("occurred") == year)
    labelled = dated.withColumn("season", bucketize(F.month("occurred"), SEASONS))
    counts = count_distinct_by(labelled, ["season", "crm_cd", "crm_cd_desc"], "dr_no", "reports")
    ranked = top_n_per_group(counts, ["season"], [F.col("reports").desc()], n, "dense_rank")
    return ranked.select("season", F.col("crm_cd").cast("int"), "crm_cd_desc",
                         F.col("reports").cast("bigint"), F.col("rnk").cast("int"))


def top_by_age(crimes: DataFrame, year: int = 2022, n: int = 3) -> DataFrame:
    """Top ``n`` crimes per ten-year victim age bracket (20 to 59) in ``year``, ties kept."""
    dated = (with_occurred(crimes).where(F.year("occurred") == year)
             .where(F.col("vict_age").between(20, 59)))
    labelled = dated.withColumn("age_bracket", bucketize("vict_age", AGE_BRACKETS))
    counts = count_distinct_by(labelled, ["age_bracket", "crm_cd", "crm_cd_desc"], "dr_no", "reports")
    ranked = top_n_per_group(counts, ["age_bracket"], [F.col("reports").desc()], n, "dense_rank")
    return ranked.select("age_bracket", F.col("crm_cd").cast("int"), "crm_cd_desc",
                         F.col("reports").cast("bigint"), F.col("rnk").cast("int"))


def top_at_premise(crimes: DataFrame, like: str = "%STREET%", years: tuple[int, ...] = (2022, 2023),
                   k: int = 3) -> DataFrame:
    """Top ``k`` (premise code, premise, crime) groups on premises matching ``like``
    (case-sensitive), with the listed years pooled."""
    kept = (crimes.where(F.col("premis_desc").like(like))
            .transform(with_occurred)
            .where(F.year("occurred").isin(*years)))
    counts = count_distinct_by(kept, ["premis_cd", "premis_desc", "crm_cd_desc"], "dr_no", "reports")
    picked = top_k(counts, [F.col("reports").desc()], k,
                   [F.col("premis_cd").asc_nulls_first(), F.col("premis_desc").asc_nulls_first(),
                    F.col("crm_cd_desc").asc_nulls_first()])
    return picked.select(F.col("premis_cd").cast("int"), "premis_desc", "crm_cd_desc",
                         F.col("reports").cast("bigint"))


def duplicate_reports(crimes: DataFrame) -> DataFrame:
    """Report numbers on more than one row, with their row count and distinct-row count."""
    return duplicate_keys(crimes, ["dr_no"]).select(F.col("dr_no").cast("bigint"), "rows", "versions")


def crime_years(spark: SparkSession, root: str) -> DataFrame:
    return years_present(table(spark, root, "crime_reports"))


def crime_largest_increase(spark: SparkSession, root: str) -> DataFrame:
    return largest_increase(table(spark, root, "crime_reports"))


def crime_top_by_season(spark: SparkSession, root: str) -> DataFrame:
    return top_by_season(table(spark, root, "crime_reports"))


def crime_top_by_age(spark: SparkSession, root: str) -> DataFrame:
    return top_by_age(table(spark, root, "crime_reports"))


def crime_top_at_premise(spark: SparkSession, root: str) -> DataFrame:
    return top_at_premise(table(spark, root, "crime_reports"))


def crime_duplicate_reports(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_reports(table(spark, root, "crime_reports"))


# Reference SQL (DuckDB) for each query above, over the table registered under its own name.
_PARSED = """(SELECT *, try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS occurred
              FROM crime_reports) p WHERE occurred IS NOT NULL"""

CRIME_YEARS_SQL = f"""
SELECT DISTINCT CAST(year(occurred) AS INTEGER) AS year FROM {_PARSED}
"""

CRIME_LARGEST_INCREASE_SQL = f"""
WITH c AS (
  SELECT year(occurred) AS yr, crm_cd, crm_cd_desc, count(DISTINCT dr_no) AS reports
  FROM {_PARSED} GROUP BY 1, 2, 3)
SELECT CAST(a.crm_cd AS INTEGER) AS crm_cd, a.crm_cd_desc, CAST(b.reports AS BIGINT) AS reports_prev,
       CAST(a.reports AS BIGINT) AS reports, CAST(a.reports - b.reports AS BIGINT) AS increase
FROM c a JOIN c b ON a.crm_cd = b.crm_cd AND a.yr = 2021 AND b.yr = 2020
ORDER BY increase DESC, crm_cd ASC NULLS FIRST, crm_cd_desc ASC NULLS FIRST, reports_prev ASC NULLS FIRST
LIMIT 1
"""

CRIME_TOP_BY_SEASON_SQL = f"""
WITH c AS (
  SELECT CASE WHEN month(occurred) BETWEEN 1 AND 3 THEN 'winter'
              WHEN month(occurred) BETWEEN 4 AND 6 THEN 'spring'
              WHEN month(occurred) BETWEEN 7 AND 9 THEN 'summer' ELSE 'fall' END AS season,
         crm_cd, crm_cd_desc, count(DISTINCT dr_no) AS reports
  FROM {_PARSED} AND year(occurred) = 2021 GROUP BY 1, 2, 3),
r AS (SELECT *, dense_rank() OVER (PARTITION BY season ORDER BY reports DESC) AS rnk FROM c)
SELECT season, CAST(crm_cd AS INTEGER) AS crm_cd, crm_cd_desc, CAST(reports AS BIGINT) AS reports,
       CAST(rnk AS INTEGER) AS rnk FROM r WHERE rnk <= 3
"""

CRIME_TOP_BY_AGE_SQL = f"""
WITH c AS (
  SELECT CASE WHEN vict_age BETWEEN 20 AND 29 THEN '20-29' WHEN vict_age BETWEEN 30 AND 39 THEN '30-39'
              WHEN vict_age BETWEEN 40 AND 49 THEN '40-49' ELSE '50-59' END AS age_bracket,
         crm_cd, crm_cd_desc, count(DISTINCT dr_no) AS reports
  FROM {_PARSED} AND year(occurred) = 2022 AND vict_age BETWEEN 20 AND 59 GROUP BY 1, 2, 3),
r AS (SELECT *, dense_rank() OVER (PARTITION BY age_bracket ORDER BY reports DESC) AS rnk FROM c)
SELECT age_bracket, CAST(crm_cd AS INTEGER) AS crm_cd, crm_cd_desc, CAST(reports AS BIGINT) AS reports,
       CAST(rnk AS INTEGER) AS rnk FROM r WHERE rnk <= 3
"""

CRIME_TOP_AT_PREMISE_SQL = f"""
SELECT CAST(premis_cd AS INTEGER) AS premis_cd, premis_desc, crm_cd_desc,
       CAST(count(DISTINCT dr_no) AS BIGINT) AS reports
FROM {_PARSED} AND premis_desc LIKE '%STREET%' AND year(occurred) IN (2022, 2023)
GROUP BY 1, 2, 3
ORDER BY reports DESC, premis_cd ASC NULLS FIRST, premis_desc ASC NULLS FIRST, crm_cd_desc ASC NULLS FIRST
LIMIT 3
"""

CRIME_DUPLICATE_REPORTS_SQL = """
SELECT r.dr_no, CAST(r.rows AS BIGINT) AS rows, CAST(v.versions AS BIGINT) AS versions
FROM (SELECT dr_no, count(*) AS rows FROM crime_reports GROUP BY dr_no HAVING count(*) > 1) r
JOIN (SELECT dr_no, count(*) AS versions FROM (SELECT DISTINCT * FROM crime_reports) d GROUP BY dr_no) v
  ON r.dr_no = v.dr_no
"""
