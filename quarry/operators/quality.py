"""Projection, filtering and data-quality operators.

All are lazy DataFrame transformations except ``drop_null_columns``, whose output schema depends
on the data and so must look at it first (one aggregate row, never the data rows).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """Column by name, quoted so names with spaces or dots resolve."""
    return F.col("`" + name.replace("`", "``") + "`")


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a null in any listed column (all columns by default)."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def deduplicate(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Remove whole-row duplicates (nulls equal), or duplicates on ``subset``."""
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def duplicate_summary(df: DataFrame) -> DataFrame:
    """One row: total_rows, distinct_rows and duplicate_rows, comparing whole rows with nulls equal.

    One shuffle: rows are grouped on every column (map-side combined), then the group sizes are
    summed, so the total and the distinct count come from the same pass.
    """
    cols = [q(c) for c in df.columns]
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur on more than one row, with their row count and number of distinct rows."""
    cols = [q(c) for c in df.columns]
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_row.groupBy(*[q(k) for k in keys])
            .agg(F.sum("_copies").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).cast("bigint").alias("versions"))
            .where(F.col("rows") > 1))


def key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per candidate key: total rows, distinct non-null values and null rows, from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, k in enumerate(keys):
        aggs.append(F.count_distinct(q(k)).alias(f"_d{i}"))
        aggs.append(F.count_if(q(k).isNull()).alias(f"_n{i}"))
    row = df.agg(*aggs)
    stack = ", ".join(f"'{k}', `_d{i}`, `_n{i}`" for i, k in enumerate(keys))
    return row.selectExpr(
        f"stack({len(keys)}, {stack}) as (column_name, distinct_values, null_rows)", "_total"
    ).select(
        F.col("column_name"),
        F.col("_total").cast("bigint").alias("total_rows"),
        F.col("distinct_values").cast("bigint"),
        F.col("null_rows").cast("bigint"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Null count for every column, computed in one pass and returned one row per column."""
    names = df.columns
    counts = df.agg(*[F.count_if(q(c).isNull()).cast("bigint").alias(f"_n{i}") for i, c in enumerate(names)])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(names)]
    return counts.select(F.inline(F.array(*pairs)))


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop every column that holds any null.

    The single eager step: one aggregate row of per-column flags is collected to decide the
    output schema. The data itself stays distributed.
    """
    names = df.columns
    flags = df.agg(*[F.max(q(c).isNull().cast("int")).alias(f"_n{i}") for i, c in enumerate(names)]).first()
    keep = [c for i, c in enumerate(names) if not (flags and flags[f"_n{i}"])]
    return df.select(*[q(c) for c in keep])


def drop_footer(df: DataFrame, position: str, file_col: str | None = None) -> DataFrame:
    """Remove the last row of each file, by a position column captured at the scan."""
    keys = [file_col] if file_col else []
    footer = df.groupBy(*keys).agg(F.max(position).alias(position))
    return df.join(footer, [*keys, position], "left_anti")


def validate(df: DataFrame, rules: Sequence[tuple[str, Column]], valid_label: str = "valid",
             reason_col: str = "reject_reason") -> DataFrame:
    """Give each row the first failing rule's name, or ``valid_label``.

    ``rules`` are ``(name, passes)`` pairs checked in order; a null ``passes`` counts as a failure.
    """
    expr = None
    for name, passes in rules:
        failed = ~F.coalesce(passes, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    expr = F.lit(valid_label) if expr is None else expr.otherwise(F.lit(valid_label))
    return df.withColumn(reason_col, expr)


def reject_summary(df: DataFrame, reason_col: str = "reject_reason") -> DataFrame:
    """Row count per validation outcome."""
    return df.groupBy(F.col(reason_col).alias("outcome")).agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def impute_group_mean(df: DataFrame, value: str, by: Column | str, flag: str | None = None) -> DataFrame:
    """Fill nulls in ``value`` with the mean of the non-null values in the same group.

    A group whose values are all null stays null. The group means form a table with one row
    per group, joined back on the group key.
    """
    key = F.col(by) if isinstance(by, str) else by
    keyed = df.withColumn("_grp", key)
    means = keyed.groupBy("_grp").agg(F.avg(value).alias("_mean"))
    out = keyed.join(means, "_grp", "left")
    filled = F.coalesce(F.col(value), F.col("_mean"))
    if flag:
        out = out.withColumn(flag, F.col(value).isNull() & F.col("_mean").isNotNull())
    return out.withColumn(value, filled).drop("_grp", "_mean")
