"""Writers. Each fails if its target exists unless told otherwise, so a rerun never silently
mixes old and new output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, single_file: bool = False, header: bool = False,
              mode: str = "errorifexists") -> None:
    """CSV output; ``single_file`` gathers everything into one part file (small outputs only)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", header).csv(path)


def write_json(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """JSON lines, optionally partitioned into folders by column values."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.json(path)


def nested_documents(df: DataFrame, key: str, subkey: str, value: str) -> DataFrame:
    """One ``{key: {subkey: value, ...}}`` JSON text per key, subkeys ascending.

    Each key's entries are gathered into one map, so this suits data with a bounded number of
    subkeys per key (such as hours per customer).
    """
    entries = df.select(F.col(key).alias("_k"), F.struct(F.col(subkey).cast("string").alias("k"),
                                                         F.col(value).alias("v")).alias("_e"))
    grouped = entries.groupBy("_k").agg(F.array_sort(F.collect_list("_e")).alias("_es"))
    return grouped.select(F.col("_k").alias(key),
                          F.to_json(F.create_map(F.col("_k").cast("string"), F.map_from_entries("_es"))).alias("document"))


def write_nested_json(df: DataFrame, key: str, subkey: str, value: str, path: str, mode: str = "errorifexists") -> None:
    """Write ``nested_documents`` as text, one document per line."""
    nested_documents(df, key, subkey, value).select("document").write.mode(mode).text(path)


def write_lines(df: DataFrame, line: Column, order_by: Sequence[str], path: str, mode: str = "errorifexists") -> None:
    """One formatted text line per row, in ``order_by`` order across the part files."""
    df.orderBy(*order_by).select(line.alias("value")).write.mode(mode).text(path)
