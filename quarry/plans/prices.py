"""Daily price-bar analyses per month of year (all years pooled): highest and lowest close with
the dates they occurred, and mean close and volume.

Input: bars with ``date`` (date), ``close`` (double) and ``volume`` (bigint).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import extremes_by


def monthly_extremes(bars: DataFrame) -> DataFrame:
    """Per month with a known close: the highest and lowest close, each with the earliest date
    having it."""
    known = bars.where(F.col("close").isNotNull()).withColumn("month", F.month("date").cast("int"))
    ext = extremes_by(known, ["month"], "close", "date")
    return ext.select("month", F.col("high").alias("high_close"), F.col("high_at").alias("high_date"),
                      F.col("low").alias("low_close"), F.col("low_at").alias("low_date"))


def monthly_means(bars: DataFrame) -> DataFrame:
    """Per month: mean close (2 decimals) and mean volume (whole number), both half to even."""
    return bars.groupBy(F.month("date").cast("int").alias("month")).agg(
        F.bround(F.avg("close"), 2).cast("double").alias("mean_close"),
        F.bround(F.avg("volume"), 0).cast("double").alias("mean_volume"),
    )


# Schema of a market-data response body: the symbol and its daily bars.
RESPONSE_SCHEMA = "symbol string, data array<struct<date: date, close: double, volume: bigint>>"


def fetch_history(requests: DataFrame, url: str, parallelism: int = 8, transport=None) -> DataFrame:
    """One GET per request row (``url`` formatted with the row's columns, such as symbol and date
    range); returns the request columns with ``status`` and the raw ``body``. Any non-200
    answer fails the job, so a stored history is never silently incomplete."""
    from quarry.sources.http import fetch_json

    return fetch_json(requests, url, parallelism=parallelism, transport=transport).drop("url")


def store_responses(responses: DataFrame, path: str, partition_by: str = "symbol") -> None:
    """Store raw responses as JSON lines, one folder per ``partition_by`` value."""
    responses.write.mode("errorifexists").partitionBy(partition_by).json(path)


def bars_from_responses(responses: DataFrame) -> DataFrame:
    """Daily bars (symbol, date, close, volume) parsed from stored response bodies."""
    parsed = responses.select(F.from_json("body", RESPONSE_SCHEMA).alias("_b"))
    return parsed.select(F.col("_b.symbol").alias("symbol"), F.inline("_b.data"))
