"""Frequent-flyer analyses: elite share, miles per member, mileage tier thresholds, flights
needed to reach elite status, miles per month, the move of all members into a programme of three
tiers, and member-table quality checks.

Inputs: ``loyalty_members`` (user_id, membership_tier, ...), ``ticket_sales`` (user_id,
flight_id) and ``flight_legs`` (flight_id, distance_miles, actual_departure_datetime, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import (approx_percentiles, deduplicate, drop_null_columns, duplicate_summary, null_profile,
                              rows_to_threshold_both, share_of_total, weighted_percentiles)
from quarry.session import stored
from quarry.tables import table

ELITE_MILES = 75000
SILVER_PERCENTILE = 0.5
GOLD_PERCENTILE = 0.9


def elite_share(members: DataFrame, tier: str = "elite") -> DataFrame:
    """Whole-number percentage (half up) of distinct members per lower-cased tier that are ``tier``.

    Each tier group counts its distinct users; a user under several tiers counts in each. The
    ratio is computed in decimal so the rounding is exact; 0 when no member has the tier.
    """
    share = share_of_total(members, F.lower("membership_tier"), "user_id", tier)
    return share.select(F.col("share").cast("int").alias("elite_percent"))


def member_miles(tickets: DataFrame, flights: DataFrame) -> DataFrame:
    """Miles and joined-ticket pairs per user, equal to a plain inner join of every ticket row to
    every flight row with the same flight_id, summed per user.

    Both sides are first reduced to one row per key (tickets per (user, flight); flights per
    flight with their row count and distance sum), so the join carries no fan-out from repeated
    rows and a popular flight or heavy user is combined before the shuffle.
    """
    t = tickets.groupBy("user_id", "flight_id").agg(F.count(F.lit(1)).alias("_t"))
    f = flights.groupBy("flight_id").agg(F.count(F.lit(1)).alias("_f"), F.sum("distance_miles").alias("_d"))
    joined = t.join(f, "flight_id")
    return joined.groupBy("user_id").agg(
        F.sum(F.col("_t") * F.col("_d")).cast("bigint").alias("miles"),
        F.sum(F.col("_t") * F.col("_f")).cast("bigint").alias("tickets"),
    )


def tier_thresholds(tickets: DataFrame, flights: DataFrame, silver: float = SILVER_PERCENTILE,
                    gold: float = GOLD_PERCENTILE) -> DataFrame:
    """Exact silver and gold thresholds: interpolated percentiles of miles per member, 2 decimals
    (half to even). Members without a joined flight or with null miles are left out."""
    return _thresholds(member_miles(tickets, flights), silver, gold)


def _thresholds(miles: DataFrame, silver: float, gold: float) -> DataFrame:
    p = weighted_percentiles(miles.where(F.col("miles").isNotNull()), "miles", [silver, gold])
    return p.select(F.bround(F.col("_p")[0], 2).cast("double").alias("silver_miles"),
                    F.bround(F.col("_p")[1], 2).cast("double").alias("gold_miles"))


def tier_thresholds_approx(tickets: DataFrame, flights: DataFrame, silver: float = SILVER_PERCENTILE,
                           gold: float = GOLD_PERCENTILE, accuracy: int = 10000) -> DataFrame:
    """Approximate thresholds for very many members: each is a member's miles value whose rank is
    within ``n / accuracy`` of the exact percentile rank, from mergeable sketches."""
    miles = member_miles(tickets, flights).where(F.col("miles").isNotNull())
    p = approx_percentiles(miles, "miles", [silver, gold], accuracy)
    return p.select(F.col("_p")[0].cast("double").alias("silver_miles"),
                    F.col("_p")[1].cast("double").alias("gold_miles"))


def flights_to_elite(flights: DataFrame, threshold: float = ELITE_MILES) -> DataFrame:
    """Flights needed to reach ``threshold`` miles taking the longest first, the shortest first,
    and their truncated midpoint. Every non-null, non-negative distance row counts."""
    both = rows_to_threshold_both(flights, "distance_miles", threshold).select(
        F.col("rows_desc").alias("flights_desc"), F.col("rows_asc").alias("flights_asc"))
    return both.withColumn("flights", F.floor((F.col("flights_desc") + F.col("flights_asc")) / 2).cast("bigint"))


def assign_tiers(members: DataFrame, tickets: DataFrame, flights: DataFrame, silver: float = SILVER_PERCENTILE,
                 gold: float = GOLD_PERCENTILE) -> DataFrame:
    """One row per member: ``user_id``, ``miles`` (0 for members who never flew) and ``new_tier``, ``Gold`` or ``Silver``
    from the threshold of that name on, else ``Bronze``.

    The thresholds are those of all travellers, members or not; without any, every member is ``Bronze``. The miles
    are stored once, as both the thresholds and the members need them.
    """
    miles = stored(member_miles(tickets, flights).select("user_id", "miles"), "member-miles")
    limits = _thresholds(miles, silver, gold).first()
    flown = F.coalesce("miles", F.lit(0).cast("bigint"))
    tier = (F.when(flown >= F.lit(limits["gold_miles"]), "Gold").when(flown >= F.lit(limits["silver_miles"]), "Silver").otherwise("Bronze"))
    return members.select("user_id").distinct().join(miles, "user_id", "left").select("user_id", flown.alias("miles"), tier.alias("new_tier"))


def monthly_miles(flights: DataFrame) -> DataFrame:
    """Flight miles per calendar month (years pooled), not weighted by tickets."""
    return (flights.groupBy(F.month("actual_departure_datetime").cast("int").alias("month"))
            .agg(F.sum("distance_miles").cast("bigint").alias("miles")))


def deduplicated_members(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The row-count summary of the member table and the table without duplicate rows."""
    return duplicate_summary(members), deduplicate(members)


def member_tier_assignment(spark: SparkSession, root: str) -> DataFrame:
    return assign_tiers(table(spark, root, "loyalty_members"), table(spark, root, "ticket_sales"), table(spark, root, "flight_legs"))


def elite_share_query(spark: SparkSession, root: str) -> DataFrame:
    return elite_share(table(spark, root, "loyalty_members"))


def member_miles_query(spark: SparkSession, root: str) -> DataFrame:
    return member_miles(table(spark, root, "ticket_sales"), table(spark, root, "flight_legs"))


def tier_thresholds_query(spark: SparkSession, root: str) -> DataFrame:
    return tier_thresholds(table(spark, root, "ticket_sales"), table(spark, root, "flight_legs"))


def tier_thresholds_approx_query(spark: SparkSession, root: str) -> DataFrame:
    return tier_thresholds_approx(table(spark, root, "ticket_sales"), table(spark, root, "flight_legs"))


def flights_to_elite_query(spark: SparkSession, root: str) -> DataFrame:
    return flights_to_elite(table(spark, root, "flight_legs"))


def monthly_miles_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_miles(table(spark, root, "flight_legs"))


def member_null_profile_query(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(table(spark, root, "loyalty_members"))


def member_duplicate_summary_query(spark: SparkSession, root: str) -> DataFrame:
    """The row counts; the table without duplicates is stored in a new folder under the checkpoint root."""
    summary, members = deduplicated_members(table(spark, root, "loyalty_members"))
    stored(members, "members")
    return summary


def member_drop_null_columns_query(spark: SparkSession, root: str) -> DataFrame:
    return drop_null_columns(table(spark, root, "loyalty_members"))


# Reference SQL (DuckDB) for each query above.
ELITE_SHARE_SQL = """
WITH g AS (SELECT lower(membership_tier) AS tier, count(DISTINCT user_id) AS users FROM loyalty_members GROUP BY 1)
SELECT CAST(coalesce(round(100 * CAST(sum(CASE WHEN tier = 'elite' THEN users ELSE 0 END) AS DECIMAL(38,6))
                           / nullif(sum(users), 0)), 0) AS INTEGER) AS elite_percent FROM g
"""

_MILES = """
SELECT t.user_id, CAST(sum(f.distance_miles) AS BIGINT) AS miles, CAST(count(*) AS BIGINT) AS tickets
FROM ticket_sales t JOIN flight_legs f ON t.flight_id = f.flight_id GROUP BY t.user_id"""

MEMBER_MILES_SQL = _MILES

TIER_THRESHOLDS_SQL = f"""
SELECT CAST(round_even(quantile_cont(miles, 0.5), 2) AS DOUBLE) AS silver_miles,
       CAST(round_even(quantile_cont(miles, 0.9), 2) AS DOUBLE) AS gold_miles
FROM ({_MILES}) m WHERE miles IS NOT NULL
"""

MEMBER_TIER_ASSIGNMENT_SQL = f"""
WITH m AS ({_MILES}), t AS ({TIER_THRESHOLDS_SQL})
SELECT user_id, coalesce(miles, 0) AS miles,
       CASE WHEN coalesce(miles, 0) >= gold_miles THEN 'Gold' WHEN coalesce(miles, 0) >= silver_miles THEN 'Silver' ELSE 'Bronze' END AS new_tier
FROM (SELECT DISTINCT user_id FROM loyalty_members) LEFT JOIN m USING (user_id), t
"""

FLIGHTS_TO_ELITE_SQL = """
WITH d AS (SELECT distance_miles AS v FROM flight_legs WHERE distance_miles IS NOT NULL AND distance_miles >= 0),
a AS (SELECT count(*) FILTER (WHERE before < 75000) AS n FROM (
        SELECT coalesce(sum(v) OVER (ORDER BY v DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
        FROM d)),
b AS (SELECT count(*) FILTER (WHERE before < 75000) AS n FROM (
        SELECT coalesce(sum(v) OVER (ORDER BY v ASC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
        FROM d))
SELECT CAST(a.n AS BIGINT) AS flights_desc, CAST(b.n AS BIGINT) AS flights_asc,
       CAST((a.n + b.n) // 2 AS BIGINT) AS flights FROM a, b
"""

MONTHLY_MILES_SQL = """
SELECT CAST(month(actual_departure_datetime) AS INTEGER) AS month, CAST(sum(distance_miles) AS BIGINT) AS miles
FROM flight_legs GROUP BY 1
"""

MEMBER_NULL_PROFILE_SQL = """
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS null_count FROM loyalty_members
UNION ALL SELECT 'membership_tier', count(*) FILTER (WHERE membership_tier IS NULL) FROM loyalty_members
UNION ALL SELECT 'member_name', count(*) FILTER (WHERE member_name IS NULL) FROM loyalty_members
UNION ALL SELECT 'joined_on', count(*) FILTER (WHERE joined_on IS NULL) FROM loyalty_members
UNION ALL SELECT 'home_airport', count(*) FILTER (WHERE home_airport IS NULL) FROM loyalty_members
"""

MEMBER_DUPLICATE_SUMMARY_SQL = """
SELECT count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM loyalty_members)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loyalty_members)) AS duplicate_rows
FROM loyalty_members
"""
