"""Monthly temperature-series analyses: fill missing months with the mean of the same calendar
month over all years, then find the largest month-to-month change, the hottest month and the
mean per year.

Input: a series with one row per month, ``dt`` (first day of the month, a date) and ``temp``
(double, null when missing). Month-to-month changes are computed per year with the previous
year's last month carried over, so no step sorts the whole series in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import impute_group_mean, rows_at_max, series_delta, top_k


def imputed(series: DataFrame) -> DataFrame:
    """Fill null ``temp`` with the mean of non-null temps of the same calendar month; ``imputed``
    marks filled rows. A month number with no known temp stays null (imputed false)."""
    out = impute_group_mean(series.select("dt", "temp"), "temp", F.month("dt"), flag="imputed")
    return out.select("dt", F.col("temp").cast("double"), F.col("imputed").cast("boolean"))


def largest_change(series: DataFrame) -> DataFrame:
    """The month with the largest absolute change from the previous month present in the series
    (ties: earliest); rows touching a null temp have no change."""
    changes = series_delta(imputed(series), "dt", "temp", F.year("dt"), "change").select("dt", "change")
    return top_k(changes.where(F.col("change").isNotNull()), [F.col("change").desc()], 1, [F.col("dt")])


def hottest_month(series: DataFrame) -> DataFrame:
    """Every month whose filled temp equals the maximum, with its year."""
    top = rows_at_max(imputed(series).where(F.col("temp").isNotNull()), "temp")
    return top.select("dt", F.year("dt").cast("int").alias("year"), "temp")


def yearly_means(series: DataFrame) -> DataFrame:
    return (imputed(series).groupBy(F.year("dt").cast("int").alias("year"))
            .agg(F.avg("temp").cast("double").alias("mean_temp")))


def largest_yearly_rise(series: DataFrame) -> DataFrame:
    """The year whose mean filled temperature rose most over the previous year with data
    (ties: earliest year): year, mean_temp and rise. Empty when fewer than two years have data."""
    means = yearly_means(series).where(F.col("mean_temp").isNotNull())
    rises = series_delta(means, "year", "mean_temp", F.floor(F.col("year") / 10), "rise", absolute=False)
    return top_k(rises.where(F.col("rise").isNotNull()).select("year", "mean_temp", "rise"),
                 [F.col("rise").desc()], 1, [F.col("year")])
