"""One HTTP GET per row of a request table, run inside Spark tasks.

The request table is repartitioned to ``parallelism`` partitions, which bounds the number of
concurrent requests; each task fetches its rows in Arrow batches with ``mapInPandas`` and
returns (request columns, url, status, body). Responses are stored raw; parsing is a later,
repeatable step. A non-200 answer, or none at all, fails the task (and so the job) when ``fail_on_error`` is
set. Without it, a request without an answer has a null status and the error as its body, and all others are kept.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quarry.session import ship_by_value
from quarry.sources import api as api_module
from quarry.sources.api import PageFetchError, fetch

Transport = Callable[[str, float], tuple[int, str]]


def fetch_json(requests_df: DataFrame, url: str, parallelism: int = 8, timeout: float = 30.0,
               fail_on_error: bool = True, transport: Transport | None = None) -> DataFrame:
    """Fetch ``url`` formatted with each row's columns (``str.format(**row)``).

    ``transport`` replaces the HTTP call (``file://`` URLs are read directly by the default),
    which lets the job replay stored responses.
    """
    ship_by_value(api_module, sys.modules[__name__])
    get = transport or fetch
    cols = requests_df.columns
    schema = StructType(list(requests_df.schema.fields) + [
        StructField("url", StringType()), StructField("status", IntegerType()), StructField("body", StringType())])

    def run(batches: Iterator) -> Iterator:
        for pdf in batches:
            urls, statuses, bodies = [], [], []
            for rec in pdf.to_dict("records"):
                u = url.format(**rec)
                try:
                    status, body = get(u, timeout)
                except OSError as error:
                    if fail_on_error:
                        raise
                    status, body = None, str(error)
                if fail_on_error and status != 200:
                    raise PageFetchError(f"{u}: HTTP {status}")
                urls.append(u)
                statuses.append(status)
                bodies.append(body)
            out = pdf[cols].copy()
            out["url"] = urls
            out["status"] = pd.array(statuses, "Int32")
            out["body"] = bodies
            yield out

    return requests_df.repartition(parallelism).mapInPandas(run, schema)
