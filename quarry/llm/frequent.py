"""The most frequent keys of a table of counts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counted: DataFrame, most: int) -> pd.DataFrame:
    """Rows of ``counted`` with the largest ``n``, at most ``most`` of them, without a sort.

    Counts are grouped by sixteenths of a power of two, and whole groups are taken from the top, so
    the result depends on the counts alone and no task sends more than its share of it."""
    level = F.floor(16 * F.log2("n")).cast("int")
    left, least = most, None
    for row in sorted(counted.groupBy(level.alias("level")).count().collect(), reverse=True):
        left -= row["count"]
        if left < 0:
            break
        least = row["level"]
    return counted.where(level >= least if least is not None else F.lit(False)).toPandas()
