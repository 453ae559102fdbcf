"""Grouped aggregates. Spark plans each as a partial (map-side) aggregate, a shuffle on the group
keys and a final aggregate, so a hot key is combined before it is shuffled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import floor_time

Keys = Sequence[Column | str]


def count_by(df: DataFrame, keys: Keys, col: str | None = None, name: str = "count") -> DataFrame:
    """Rows per group, or non-null values of ``col`` per group."""
    counted = F.count(F.lit(1)) if col is None else F.count(F.col(col))
    return df.groupBy(*keys).agg(counted.cast("bigint").alias(name))


def count_distinct_by(df: DataFrame, keys: Keys, col: str, name: str = "distinct_count") -> DataFrame:
    """Exact distinct non-null count of ``col`` per group (global when ``keys`` is empty).

    Spark rewrites this into two aggregates: first on (keys, col), then on keys, both with
    map-side combining, so no group's values are ever gathered into one buffer.
    """
    return df.groupBy(*keys).agg(F.count_distinct(col).cast("bigint").alias(name))


def mean_by(df: DataFrame, keys: Keys, col: str, scale: int | None = None, half_even: bool = False,
            name: str = "mean") -> DataFrame:
    """Mean per group, optionally rounded half up (``round``) or half to even (``bround``)."""
    mean = F.avg(col)
    if scale is not None:
        mean = F.bround(mean, scale) if half_even else F.round(mean, scale)
    return df.groupBy(*keys).agg(mean.alias(name))


def conditional_counts(df: DataFrame, keys: Keys, conditions: Mapping[str, Column]) -> DataFrame:
    """One count column per named condition (``SUM(CASE WHEN ...)``)."""
    return df.groupBy(*keys).agg(*[F.count_if(F.coalesce(c, F.lit(False))).cast("bigint").alias(n)
                                   for n, c in conditions.items()])


def share_of_total(df: DataFrame, category: Column | str, id_col: str, target: str, scale: int = 0) -> DataFrame:
    """One row: 100 x (distinct ``id_col`` in the ``target`` category) / (sum over categories of
    their distinct counts), rounded half up to ``scale`` decimals in exact decimal arithmetic;
    0 when the target category is absent. An id in several categories counts in each."""
    cat = F.col(category) if isinstance(category, str) else category
    per_cat = df.groupBy(cat.alias("_cat")).agg(F.count_distinct(id_col).alias("_n"))
    totals = per_cat.agg(
        F.sum(F.when(F.col("_cat") == target, F.col("_n")).otherwise(0)).cast("decimal(20,0)").alias("_hit"),
        F.sum("_n").cast("decimal(20,0)").alias("_all"),
    )
    # In whole units of the last decimal, so that nothing is rounded twice.
    units = F.expr(f"(2 * _hit * {100 * 10**scale} + _all) div nullif(2 * _all, 0)")
    share = (units / F.lit(10**scale)).cast(f"decimal(38,{scale})")
    return totals.select(F.coalesce(share, F.lit(0)).alias("share"))


def weighted_percentiles(values: DataFrame, col: str, ps: Sequence[float]) -> DataFrame:
    """Exact percentiles with linear interpolation (the value at 0-based rank ``p * (n - 1)``,
    interpolated between its neighbours), as one row with the array column ``_p``.

    Values, whole or real numbers, are grouped into a (value, frequency) histogram, whose running
    counts come from ``running_totals``; each wanted rank is then picked out by a plain aggregate. No
    step holds all values, or all distinct values, in one task.
    """
    from quarry.operators.windows import running_totals

    hist = values.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(
        F.count(F.lit(1)).alias("_freq"))
    ranked = running_totals(hist, "_v", "_freq", total="_n")

    def value_at(rank: Column) -> Column:
        inside = (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_freq"))
        return F.max(F.when(inside, F.col("_v")))

    aggs = []
    for i, p in enumerate(ps):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        aggs += [value_at(F.floor(pos)).alias(f"_lo{i}"), value_at(F.ceil(pos)).alias(f"_hi{i}"),
                 F.max(pos - F.floor(pos)).alias(f"_fr{i}")]
    picked = ranked.agg(*aggs)
    interp = [(F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).cast("double")
              for i in range(len(ps))]
    return picked.select(F.array(*interp).alias("_p"))


def approx_percentiles(values: DataFrame, col: str, ps: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketch): each result is an input value whose rank
    is within ``n / accuracy`` of the exact rank. Sketches merge, so the work is fully distributed."""
    return values.agg(F.percentile_approx(col, [float(p) for p in ps], accuracy).alias("_p"))


def extremes_by(df: DataFrame, keys: Keys, value: str, arg: str) -> DataFrame:
    """Maximum and minimum of ``value`` per group, each with the smallest ``arg`` having it."""
    return df.groupBy(*keys).agg(
        F.max(value).alias("high"),
        F.min_by(F.col(arg), F.struct(-F.col(value), F.col(arg))).alias("high_at"),
        F.min(value).alias("low"),
        F.min_by(F.col(arg), F.struct(F.col(value), F.col(arg))).alias("low_at"),
    )


def time_bucket_counts(df: DataFrame, keys: Keys, ts: str, unit: str, distinct: str | None = None,
                       bucket: str = "bucket", name: str = "count") -> DataFrame:
    """Counts per key and time bucket (``hour``, ``day``, or ``week`` starting Monday)."""
    b = floor_time(F.col(ts), unit)
    if unit in ("day", "week"):
        b = b.cast("date")
    counted = F.count(F.lit(1)) if distinct is None else F.count_distinct(distinct)
    return df.groupBy(*keys, b.alias(bucket)).agg(counted.cast("bigint").alias(name))
