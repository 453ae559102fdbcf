"""Sorting and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, order: Sequence[Column], k: int, tiebreak: Sequence[Column] = ()) -> DataFrame:
    """At most ``k`` rows by ``order``, ties broken by ``tiebreak`` so the result is deterministic.

    ``orderBy(...).limit(k)`` is planned as ``TakeOrderedAndProject``: each task keeps its own
    top k and only those reach the final merge, so no full sort or shuffle of the input happens.
    """
    return df.orderBy(*order, *tiebreak).limit(k)
