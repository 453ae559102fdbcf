"""Photo renaming: every catalogued photo gets ``<city>_<number>.<extension>``, numbered in time
order within its city and zero-padded to the digit count of the city's photo count.

Input: a catalogue with ``position`` (input order), ``city``, ``time`` and ``extension``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import sequence_in_group


def assign_names(photos: DataFrame) -> DataFrame:
    """One row per photo: ``position`` and ``new_name`` (null when the city is null).

    Photos are numbered by (time, position), null times first. A city, a single time or a group
    of copies can hold a large share of the catalogue, so the numbering runs over range
    partitions of the sort order rather than one window per city.
    """
    numbered = sequence_in_group(photos, ["city"], ["time", "position"])
    width = F.length(F.col("group_size").cast("string"))
    name = F.concat(F.col("city"), F.lit("_"), F.lpad(F.col("seq").cast("string"), width, "0"),
                    F.lit("."), F.col("extension"))
    return numbered.select(F.col("position"), name.alias("new_name"))


def write_names(names: DataFrame, path: str) -> None:
    """One name per line, ordered by position (a range-partitioned sort, then text files)."""
    (names.orderBy("position").select(F.coalesce(F.col("new_name"), F.lit("")).alias("value"))
     .write.mode("errorifexists").text(path))
