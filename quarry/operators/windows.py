"""Window operators: top-n per group, deltas, skipping first periods, running thresholds,
sequence numbers and consecutive runs.

Windows here run over *aggregated* inputs (one row per group and period). What must look at all earlier
rows of a group (``running``, ``running_totals``, ``sequence_in_group``) goes by range partitions, so no large
group is gathered in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored

Keys = Sequence[Column | str]


def _cols(keys: Keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def top_n_per_group(df: DataFrame, keys: Keys, order: Sequence[Column], n: int, method: str = "dense_rank",
                    rank_col: str = "rnk") -> DataFrame:
    """Rows ranked 1..n within each group; ``rank`` keeps ties with gaps, ``dense_rank`` without.

    The filter against a literal lets Spark insert a ``WindowGroupLimit`` before the shuffle.
    """
    fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}[method]
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(rank_col, fn().over(w)).where(F.col(rank_col) <= n)


def leaders(df: DataFrame, cols: Sequence[str], descending: bool = True) -> DataFrame:
    """Rows tied for first place overall on ``cols`` (rank 1 of an unpartitioned ranking).

    The leading key comes from a top-1 (each task keeps its own best row before one small
    merge) and is broadcast into a null-safe semi join, so no step sorts all rows in one task.
    """
    best = df.select(*[F.col(c).alias(f"_l{i}") for i, c in enumerate(cols)]).orderBy(
        *[F.col(f"_l{i}").desc() if descending else F.col(f"_l{i}").asc() for i in range(len(cols))]).limit(1)
    cond = [df[c].eqNullSafe(best[f"_l{i}"]) for i, c in enumerate(cols)]
    return df.join(F.broadcast(best), cond, "left_semi")


def lag_delta(df: DataFrame, keys: Keys, order: Sequence[Column], value: str, name: str = "delta") -> DataFrame:
    """Signed change from the key's previous observed row; null for the first."""
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(name, F.col(value) - F.lag(value).over(w))


def skip_first_periods(df: DataFrame, keys: Keys, period: str, n: int, rank_col: str = "period_no") -> DataFrame:
    """Number each key's periods 1, 2, ... and keep those after the first ``n``."""
    w = Window.partitionBy(*_cols(keys)).orderBy(F.col(period))
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) > n)


# Aggregates of earlier rows, and how two of them make one (nulls count for nothing).
_RUNNING = {"sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)), "min": (F.min, F.least), "max": (F.max, F.greatest)}


def running(df: DataFrame, keys: Keys, order: Sequence[Column | str], value: Column | str, how: str = "sum", name: str = "before",
            total: str | None = None) -> DataFrame:
    """``df`` with the ``sum``, ``min`` or ``max`` of ``value`` over the rows of the same keys that come earlier in
    ``order`` (null for the first), and over all of them in column ``total`` if one is named.

    Rows are range-partitioned by keys and order and stored once, so a key of any size is cut over many tasks.
    Each piece (one key in one partition) adds what the key's earlier pieces hold. Only a partition's first key can
    have any, so that table has at most a row per partition and is broadcast. ``order`` should be unique within a
    key: rows that tie count each other or not as they are read.
    """
    aggregate, both = _RUNNING[how]
    names = [f"_k{i}" for i in range(len(keys))]
    order = _cols(order)
    staged = df.select("*", *[c.alias(k) for c, k in zip(_cols(keys), names)], *[v.alias("_value") for v in _cols([value])])
    ranged = staged.repartitionByRange(*[F.col(k) for k in names], *order).withColumn("_part", F.spark_partition_id())
    ranged = stored(ranged, "running")
    pieces = ranged.groupBy("_part", *names).agg(aggregate("_value").alias("_piece"))
    key = Window.partitionBy(*names)
    carried = pieces.select(F.col("_part").alias("_of_part"), *[F.col(k).alias(f"_of{k}") for k in names],
                            aggregate("_piece").over(key.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"),
                            *([aggregate("_piece").over(key).alias(total)] if total else []))
    if not total:
        carried = F.broadcast(carried.where(F.col("_carried").isNotNull()))
    inside = Window.partitionBy("_part", *names).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_inside", aggregate("_value").over(inside))
    same = [F.col("_part") == F.col("_of_part"), *[F.col(k).eqNullSafe(F.col(f"_of{k}")) for k in names]]
    return (ranged.join(carried, same, "left").withColumn(name, both(F.col("_inside"), F.col("_carried")))
            .drop("_value", "_part", "_of_part", "_carried", "_inside", *names, *[f"_of{k}" for k in names]))


def running_totals(bins: DataFrame, value: str, weight: Column | str, before: str = "_before", total: str = "_total",
                   keys: Keys = ()) -> DataFrame:
    """``bins`` with the sum of ``weight`` over the rows of smaller ``value`` (``before``) and over all rows (``total``),
    both within the same ``keys``.

    ``bins`` has one row per value, like a histogram. The values may be of any kind and spread: partitions are cut
    where the data is (see ``running``), not at fixed distances.
    """
    return running(bins, keys, [value], weight, "sum", before, total).withColumn(before, F.coalesce(before, F.lit(0)))


def _threshold_take(before: Column, value: Column, count: Column, threshold: float) -> Column:
    need = F.ceil((F.lit(threshold) - before) / value)
    return (F.when(before >= threshold, F.lit(0))
            .when(value == 0, count)
            .otherwise(F.least(count, need)))


def rows_to_threshold_both(values: DataFrame, value: str, threshold: float) -> DataFrame:
    """Rows taken from the values sorted largest first and smallest first until the running sum
    first reaches ``threshold`` (counting the row that reaches it; all rows when the total never
    does), as one row with ``rows_desc`` and ``rows_asc``.

    Rows are grouped by value into (value, count) bins; one ascending running sum over the bins
    (``running_totals``) gives both directions, since the sum
    before a bin in descending order is the total minus the bin and everything before it in
    ascending order. A bin of n rows of value d, with p already summed before it, contributes
    ``min(n, ceil((threshold - p) / d))`` while ``p < threshold`` (n when d is 0).
    """
    bins = (values.where(F.col(value).isNotNull() & (F.col(value) >= 0))
            .groupBy(F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    mass = F.col("_v") * F.col("_n")
    staged = running_totals(bins, "_v", mass, total="_all")
    before_desc = F.col("_all") - F.col("_before") - mass
    return staged.agg(
        F.coalesce(F.sum(_threshold_take(before_desc, F.col("_v"), F.col("_n"), threshold)), F.lit(0))
        .cast("bigint").alias("rows_desc"),
        F.coalesce(F.sum(_threshold_take(F.col("_before"), F.col("_v"), F.col("_n"), threshold)), F.lit(0))
        .cast("bigint").alias("rows_asc"),
    )


def rows_to_threshold(values: DataFrame, value: str, threshold: float, descending: bool) -> DataFrame:
    """One direction of ``rows_to_threshold_both``, as one row with column ``rows``."""
    both = rows_to_threshold_both(values, value, threshold)
    return both.select(F.col("rows_desc" if descending else "rows_asc").alias("rows"))


def sequence_in_group(df: DataFrame, keys: Keys, order: Sequence[str], name: str = "seq",
                      size_name: str = "group_size") -> DataFrame:
    """Number rows 1, 2, ... within each group by ``order`` (ascending, nulls first) and attach
    the group size. Rows that tie take consecutive numbers in the order in which they are read.

    The rows are range-partitioned and sorted once, so a group of any size is cut over many tasks, ties
    and exact copies included. Each row gets a rising id and is stored with it under the checkpoint
    folder. Its number is its id less the first id of its piece (one group in one partition), plus the
    rows in the group's earlier pieces. ``df`` should read its rows in a fixed order, as file scans do.
    """
    names = [f"_k{i}" for i in range(len(keys))]
    staged = df.select("*", *[c.alias(k) for c, k in zip(_cols(keys), names)], F.monotonically_increasing_id().alias("_read"))
    sort = [*[F.col(c).asc_nulls_first() for c in [*names, *order]], F.col("_read")]
    ranged = staged.repartitionByRange(*sort).sortWithinPartitions(*sort)
    tagged = stored(ranged.withColumn("_id", F.monotonically_increasing_id()).drop("_read"), "sequence")
    tagged = tagged.withColumn("_part", F.shiftright("_id", 33))  # the partition is in the id's upper bits
    pieces = tagged.groupBy("_part", *names).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    group = Window.partitionBy(*names)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(F.col("_part").alias("_of_part"), *[F.col(k).alias(f"_of{k}") for k in names],
                           (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
                           F.sum("_rows").over(group).alias(size_name))
    same = [tagged["_part"] == starts["_of_part"], *[tagged[k].eqNullSafe(starts[f"_of{k}"]) for k in names]]
    return (tagged.join(starts, same).withColumn(name, F.col("_id") + F.col("_shift"))
            .drop("_id", "_part", "_of_part", "_shift", *names, *[f"_of{k}" for k in names]))


def consecutive_pairs(df: DataFrame, keys: Keys, period: str, flag: str, name: str = "consecutive_pairs") -> DataFrame:
    """Per key present in ``df``: flagged periods, and flagged periods directly following a
    flagged period (keys without flagged periods get 0 and 0).

    ``period`` is a date (or integer day index); a run of k consecutive flagged periods gives
    k - 1, and an unflagged or missing period breaks a run. Expects one row per (key, period);
    one window per key over its periods carries the last flagged period forward, so every key
    comes out of a single aggregate without a join back.
    """
    k = _cols(keys)
    w = Window.partitionBy(*k).orderBy(F.col(period)).rowsBetween(Window.unboundedPreceding, -1)
    prev_flagged = F.last(F.when(F.col(flag), F.col(period)), ignorenulls=True).over(w)
    is_date = dict(df.dtypes)[period] == "date"
    step = F.date_diff(F.col(period), prev_flagged) if is_date else F.col(period) - prev_flagged
    return (df.withColumn("_step", step)
            .groupBy(*k)
            .agg(F.count_if(F.col(flag)).cast("bigint").alias("flagged"),
                 F.count_if(F.col(flag) & (F.col("_step") == 1)).cast("bigint").alias(name)))


def series_delta(df: DataFrame, order: str, value: str, bucket: Column, name: str = "change",
                 absolute: bool = True) -> DataFrame:
    """Change of ``value`` from the previous row of one unpartitioned series ordered by ``order``
    (null for the first row and next to nulls), without sorting the whole series in one task.

    Rows are partitioned by ``bucket`` (a coarse, order-preserving key such as the year) and
    lagged within it; each bucket's first row takes the last value of the previous non-empty
    bucket from a table with one row per bucket. ``order`` must be unique.
    """
    staged = df.withColumn("_b", bucket)
    w = Window.partitionBy("_b").orderBy(order)
    lagged = staged.withColumn("_prev", F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    lasts = staged.groupBy("_b").agg(F.max_by(F.col(value), F.col(order)).alias("_last"))
    prev_bucket = lasts.select(F.col("_b").alias("_pb"),
                               F.lag("_last").over(Window.orderBy("_b")).alias("_carry"))
    joined = lagged.join(prev_bucket, lagged["_b"] == prev_bucket["_pb"], "left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    delta = F.col(value) - prev
    return (joined.withColumn(name, F.abs(delta) if absolute else delta)
            .drop("_b", "_prev", "_first", "_pb", "_carry"))
