"""Set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame, labels: Sequence[str] | None = None, label_col: str = "label") -> DataFrame:
    """Bag union by position, optionally prefixing each branch with a literal label column."""
    if not dfs:
        raise ValueError("union_all needs at least one DataFrame")
    if labels is not None:
        if len(labels) != len(dfs):
            raise ValueError("one label per DataFrame")
        dfs = tuple(d.select(F.lit(lab).alias(label_col), "*") for d, lab in zip(dfs, labels))
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out
