"""Join operators: period-over-period, exclusion, scalar attachment, lookup, as-of."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.windows import running


def period_over_period(df: DataFrame, keys: Sequence[str], period: str, value: str,
                       prev_value: str = "prev_value") -> DataFrame:
    """Pair each (keys, period) row with the same keys' row at ``period - 1``.

    Inner join: keys missing from either period drop out; null keys never pair.
    """
    cur = df.alias("cur")
    prev = df.select(*[F.col(k).alias(f"_p_{k}") for k in keys],
                     (F.col(period) + 1).alias("_p_period"),
                     F.col(value).alias(prev_value))
    cond = [F.col(k) == F.col(f"_p_{k}") for k in keys] + [F.col(period) == F.col("_p_period")]
    return cur.join(prev, cond, "inner").drop(*[f"_p_{k}" for k in keys], "_p_period")


def exclude_keys(df: DataFrame, blocked: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``blocked`` (anti join; null keys survive)."""
    return df.join(blocked.select(*on).distinct(), list(on), "left_anti")


def attach_scalars(df: DataFrame, *one_row_dfs: DataFrame) -> DataFrame:
    """Attach the columns of one-row aggregates to every row.

    Each argument is a global aggregate (exactly one row), so the broadcast is of a proven size.
    """
    out = df
    for one in one_row_dfs:
        out = out.crossJoin(F.broadcast(one))
    return out


def rows_at_max(df: DataFrame, value: str) -> DataFrame:
    """Every row whose ``value`` equals the global maximum (semi join to the one-row max)."""
    top = df.agg(F.max(value).alias("_max"))
    return df.join(F.broadcast(top), F.col(value) == F.col("_max"), "left_semi")


def next_event_after(left: DataFrame, right: DataFrame, by: Sequence[str], left_ts: str, right_ts: str,
                     out: str = "next_ts") -> DataFrame:
    """Forward as-of join: each left row with the smallest ``right_ts`` of the same ``by`` strictly after its ``left_ts``.

    Left rows without a later right row, without a time or with a null in ``by`` get null. Both sides are put in one
    order, latest first, and each left row takes the smallest right time before it. No row of one side is paired
    with another: a key with any number of rows is cut over many tasks, and the next event is carried from one
    range partition to the next (``running``).
    """
    keys = [f"_b{i}" for i in range(len(by))]
    events = right.select(*[F.col(c).alias(k) for c, k in zip(by, keys)], F.col(right_ts).alias("_at")).dropna().distinct()
    events = events.withColumn("_event", F.col("_at")).withColumn("_side", F.lit(1))
    # At equal times left rows come first, so an event at the same time isn't after them.
    asking = left.select(*[F.col(c).alias(k) for c, k in zip(by, keys)], F.col(left_ts).alias("_at"), F.struct(*left.columns).alias("_row"),
                         F.lit(0).alias("_side"))
    both = asking.unionByName(events, allowMissingColumns=True)
    found = running(both, keys, [F.col("_at").desc(), F.col("_side")], "_event", "min", "_next").where("_side = 0")
    return found.select("_row.*", F.when(F.col("_at").isNotNull(), F.col("_next")).alias(out))
