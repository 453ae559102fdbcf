"""Fetching that can stop at any point and go on later.

Every answer is stored as it was received, failures too, and the stored answers are the ledger: from them a run
sees which requests have a good answer, and asks only for the others. Requests go out in batches, and each batch's
answers are stored before the next one starts. So a stop costs at most the answers of the batch under way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.sources.http import Transport, fetch_json
from quarry.tables import read_if_written

# Takes requests with their ``attempt``, from 1 on, and returns an answer for each that the service still answers.
Call = Callable[[DataFrame], DataFrame]


def http_call(url: str, parallelism: int = 8, timeout: float = 30.0, transport: Transport | None = None) -> Call:
    """One GET per request (see ``fetch_json``); a failed one gives an answer with its status, or none if there was no answer."""
    return lambda requests: fetch_json(requests, url, parallelism, timeout, fail_on_error=False, transport=transport)


def request_ledger(requests: DataFrame, answers: DataFrame, keys: Sequence[str], good: Column, keep: Sequence[str] = ()) -> DataFrame:
    """One row per distinct request: its ``keys``, ``attempts``, whether it is ``answered``, and the columns ``keep`` of its
    first good answer (null without one)."""
    first = [F.min_by(F.when(good, F.col(c)), F.when(good, F.col("attempt"))).alias(c) for c in keep]
    known = answers.groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"), F.max(good).alias("answered"), *first)
    return requests.select(*keys).distinct().join(known, list(keys), "left").fillna({"attempts": 0, "answered": False})


def fetch_missing(requests: DataFrame, call: Call, path: str, schema: str, good: Column, batches: int = 1) -> int:
    """Ask once for every request without a good answer, and return the number of answers. They are added to those under
    ``path``, which have the columns ``schema`` (the request's columns, ``attempt`` and what ``call`` adds).

    Requests are told apart by all their columns, none of which may be null. ``good`` decides on an answer's columns.
    """
    spark, keys = requests.sparkSession, requests.columns
    received = 0
    for batch in range(batches):
        answers = read_if_written(spark, path, schema)
        ledger = request_ledger(requests.where(F.pmod(F.xxhash64(*keys), F.lit(batches)) == batch), answers, keys, good)
        missing = ledger.where("not answered").select(*keys, (F.col("attempts") + 1).cast("int").alias("attempt"))
        call(missing).select(*StructType.fromDDL(schema).names).write.mode("append").parquet(path)
        received += read_if_written(spark, path, schema).count() - answers.count()
    return received
