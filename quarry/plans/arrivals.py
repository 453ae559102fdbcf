"""Arrival-record and city-list analyses: arrivals per airline and per visa type after removing
duplicate records, and the state with the most listed cities.

Inputs: arrival records (``cicid``, ``airline``, ``visatype``) and a city file (``sr_no``,
``city``, ``state`` plus the line position captured when the file was read; its last line is a
footer with totals).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import deduplicate, drop_footer, drop_null_rows, top_k


def airline_usage(arrivals: DataFrame) -> DataFrame:
    """Arrivals per airline after removing exact duplicate rows; a null airline counts zero."""
    return (deduplicate(arrivals).groupBy("airline")
            .agg(F.count("airline").cast("bigint").alias("arrivals")))


def by_visa(arrivals: DataFrame) -> DataFrame:
    """Arrivals with a non-null ``cicid`` per visa type, after removing exact duplicate rows."""
    return (deduplicate(arrivals).groupBy("visatype")
            .agg(F.count("cicid").cast("bigint").alias("arrivals")))


def state_with_most_cities(cities: DataFrame, position: str = "position") -> DataFrame:
    """Drop the file's last line, then exact duplicates, then rows without a serial; return the
    state with the most non-null cities (ties: smallest state text, null first)."""
    body = drop_footer(cities, position).drop(position)
    cleaned = drop_null_rows(deduplicate(body), ["sr_no"])
    counts = cleaned.groupBy("state").agg(F.count("city").cast("bigint").alias("cities"))
    return top_k(counts, [F.col("cities").desc()], 1, [F.col("state").asc_nulls_first()])
