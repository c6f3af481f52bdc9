"""Fetch every page of a paged source, asking again for those that failed.

Requests go out in waves: the first asks for every page, each later one only
for the pages without a usable answer so far. A wave is one Spark job whose
tasks ask side by side, and its answers are written before the next one starts,
so a lost executor repeats a part of one wave at most. Every answer is kept
with its number, which makes the failed requests a table of their own.

A source says which offsets it has and answers a request for some of them. An
offset without an answer is left alone from then on.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.sources.pages import usable
from claimlens.sources.paged_api import SCHEMA, end_of_pages, fetch, is_empty_array

ANSWER_SCHEMA = f"{SCHEMA}, try int"


class PageSource(Protocol):
    def offsets(self, spark: SparkSession) -> DataFrame:
        """One row per page, in the column ``request_offset``."""

    def answers(self, offsets: DataFrame, number: int) -> DataFrame:
        """The responses to the request with this number for each of the offsets."""


@dataclass
class PagedApi:
    """Pages of ``size`` records; ``request`` gives status and body for an offset and runs on the executors."""

    request: Callable[[int], tuple[int, str]]
    size: int = 5000
    cap: int | None = None
    connections: int = 8

    def offsets(self, spark: SparkSession) -> DataFrame:
        cap = self.cap
        if cap is None:
            cap = self.size * end_of_pages(lambda page: is_empty_array(self.request(page * self.size)[1]))
        return spark.range(0, cap, self.size).withColumnRenamed("id", "request_offset")

    def answers(self, offsets: DataFrame, number: int) -> DataFrame:
        request, size = self.request, self.size

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for offset in (offset for batch in batches for offset in batch.column(0).to_pylist()):
                status, body = request(offset)
                row = {
                    "request_offset": offset,
                    "request_size": size,
                    "fetched_at": dt.datetime.now(dt.timezone.utc),
                    "status_code": status,
                    "body": body,
                }
                types = [pa.int64(), pa.int32(), pa.timestamp("us", "UTC"), pa.int32(), pa.string()]
                yield pa.record_batch([pa.array([x], t) for x, t in zip(row.values(), types)], names=list(row))

        return offsets.select("request_offset").repartition(self.connections).mapInArrow(run, SCHEMA)


def http_source(base: str, size: int = 5000, cap: int | None = None, timeout_s: float = 120.0) -> PagedApi:
    """The source at an ``http(s)://`` address, asked as ``<base>?size=<size>&offset=<offset>``."""
    return PagedApi(partial(fetch, base, size, timeout_s=timeout_s), size, cap)


@dataclass
class CapturedPages:
    """A source that answers from captured responses: the n-th request for an offset gets its n-th response."""

    pages: DataFrame

    def offsets(self, spark: SparkSession) -> DataFrame:
        return self.pages.select("request_offset").distinct()

    def answers(self, offsets: DataFrame, number: int) -> DataFrame:
        # Bodies stay out of the sort; an offset's responses are told apart by their time.
        order = Window.partitionBy("request_offset").orderBy("fetched_at")
        times = self.pages.select("request_offset", "fetched_at").distinct().withColumn("n", F.row_number().over(order))
        wanted = times.where(F.col("n") == number).join(offsets, "request_offset", "left_semi")
        found = self.pages.join(wanted, ["request_offset", "fetched_at"], "left_semi")
        return found.select("request_offset", "request_size", "fetched_at", "status_code", "body")


def fetch_pages(
    spark: SparkSession, source: PageSource, fetch_dir: str, most_tries: int | None = None, wait_s: float = 0.0
) -> DataFrame:
    """All answers with their ``try``, kept in the new folder ``fetch_dir``.

    Asks until every page has a usable answer, the source has no further answer
    or ``most_tries`` requests were made for a page.
    """
    pending, number = source.offsets(spark), 0
    while most_tries is None or number < most_tries:
        number += 1
        path = os.path.join(fetch_dir, f"wave={number}")
        source.answers(pending, number).withColumn("try", F.lit(number)).write.parquet(path)
        wave = spark.read.schema(ANSWER_SCHEMA).parquet(path)
        pending = wave.where(~F.coalesce(usable(), F.lit(False))).select("request_offset")
        if pending.isEmpty():
            break
        time.sleep(wait_s)
    return spark.read.schema(ANSWER_SCHEMA).parquet(*(os.path.join(fetch_dir, f"wave={k}") for k in range(1, number + 1)))
