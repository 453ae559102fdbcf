"""Paged JSON API as a Spark data source.

``paged_api`` reads ``total_pages`` from the first page, then fetches pages ``first_page`` to
``total_pages`` inclusive, spread over ``partitions`` tasks, and fails on any non-200 response.
Each row is one page response: ``page_no``, ``http_status``, ``fetched_at`` and the raw ``body``,
the shape stored by the ledger jobs, so parsing stays a separate, repeatable step.

Task retries repeat requests, so the API must tolerate repeated GETs. Concurrency is bounded by
the number of partitions. URLs are templates with ``{page}``; ``file://`` URLs are supported for
replaying stored responses.
"""

from __future__ import annotations

import datetime as dt
import sys
import json
import os
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from quarry.session import ship_by_value
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

PAGE_SCHEMA = StructType([
    StructField("page_no", IntegerType()),
    StructField("http_status", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("body", StringType()),
])


class PageFetchError(RuntimeError):
    """A page answered with a status other than 200."""


def fetch(url: str, timeout: float = 30.0) -> tuple[int, str]:
    """GET one URL and return (status, body text).

    ``file://`` URLs read a stored response: a file, or a folder written by Spark whose data
    files together hold the response text.
    """
    if url.startswith("file://"):
        path = urllib.request.url2pathname(url[len("file://"):])
        if os.path.isdir(path):
            parts = sorted(p for p in os.listdir(path) if not p.startswith((".", "_")))
            text = "".join(open(os.path.join(path, p), encoding="utf-8").read() for p in parts)
            return 200, text.rstrip("\n")
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return 200, resp.read().decode("utf-8")
    import requests

    resp = requests.get(url, timeout=timeout)
    return resp.status_code, resp.text


class _PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first = first
        self.last = last


class _PagedReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.url = options["url"]
        self.first_page = int(options.get("first_page", 0))
        self.num_partitions = int(options.get("partitions", 4))
        self.timeout = float(options.get("timeout", 30))
        self.pages_field = options.get("total_pages_field", "total_pages")

    def partitions(self):
        """Page ranges, one per task; the first page is read here for ``total_pages``."""
        status, body = fetch(self.url.format(page=self.first_page), self.timeout)
        if status != 200:
            raise PageFetchError(f"page {self.first_page}: HTTP {status}")
        total = int(json.loads(body)[self.pages_field])
        pages = list(range(self.first_page, total + 1))
        n = max(1, min(self.num_partitions, len(pages)))
        size = -(-len(pages) // n)
        return [_PageRange(pages[i], pages[min(i + size, len(pages)) - 1]) for i in range(0, len(pages), size)]

    def read(self, partition: _PageRange) -> Iterator[tuple]:
        for page in range(partition.first, partition.last + 1):
            status, body = fetch(self.url.format(page=page), self.timeout)
            if status != 200:
                raise PageFetchError(f"page {page}: HTTP {status}")
            yield (page, status, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), body)


class PagedApiDataSource(DataSource):
    """``spark.read.format("paged_api").option("url", "https://host/txns?page={page}").load()``."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _PagedReader(self.options, schema)


def read_paged_api(spark: SparkSession, url: str, first_page: int = 0, partitions: int = 4,
                   timeout: float = 30.0) -> DataFrame:
    """Every page of a paged API, one row per page response."""
    ship_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedApiDataSource)
    return (spark.read.format("paged_api").option("url", url).option("first_page", first_page)
            .option("partitions", partitions).option("timeout", timeout).load())
