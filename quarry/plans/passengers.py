"""Passenger-trip analyses: trips per arrival date, the top destination, mean age, approximate
median ticket price and the most frequent nationalities.

Input: trips with ``arrival_date``, ``arrival_airport``, ``departure_airport``,
``passenger_age``, ``ticket_price`` and ``nationality``. Valid trips have both airports and an
arrival airport other than the sentinel ``'0'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import top_k

SENTINEL_AIRPORT = "0"


def valid_trips(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("arrival_airport").isNotNull() & F.col("departure_airport").isNotNull()
                       & (F.col("arrival_airport") != SENTINEL_AIRPORT))


def flights_by_date(trips: DataFrame) -> DataFrame:
    return valid_trips(trips).groupBy("arrival_date").agg(F.count(F.lit(1)).cast("bigint").alias("trips"))


def top_destination(trips: DataFrame) -> DataFrame:
    counts = valid_trips(trips).groupBy("arrival_airport").agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
    return top_k(counts, [F.col("trips").desc()], 1, [F.col("arrival_airport")])


def mean_age(trips: DataFrame) -> DataFrame:
    return valid_trips(trips).agg(F.round(F.avg("passenger_age"), 0).cast("double").alias("mean_age"))


def median_price(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Rounded approximate median price: an input value whose rank is within n/``accuracy`` of n/2."""
    kept = valid_trips(trips).where(F.col("ticket_price").isNotNull())
    return kept.agg(F.round(F.percentile_approx("ticket_price", 0.5, accuracy), 0).cast("double").alias("median_price"))


def top_nationalities(trips: DataFrame, k: int = 5) -> DataFrame:
    kept = valid_trips(trips).where(F.col("nationality").isNotNull())
    counts = kept.groupBy("nationality").agg(F.count(F.lit(1)).cast("bigint").alias("trips"))
    return top_k(counts, [F.col("trips").desc()], k, [F.col("nationality")])
