"""The paged JSON API as a Spark data source, fetched on the executors.

``spark.read.format("paged_json")`` requests pages of ``size`` records at
offsets 0, size, 2*size, ... (below ``cap``, if given) and returns one row per response,
in the same shape as the captured ``claim_pages`` table:
(request_offset, request_size, fetched_at, status_code, body). The ingest
jobs then keep the latest usable response per offset and land its records.

The offsets are split into ranges of ``pages_per_partition`` pages; each
range is one input partition, fetched whole by one task, so an empty page
hides no later one. Without a cap, the end is looked for first: the smallest
power of two of pages, 16 at least, after which as many pages again are all
empty. The log says where that is.
Concurrency is therefore the number of partitions running at once, which a
caller bounds with ``pages_per_partition``.

``base`` is an ``http(s)://`` URL, requested as
``<base>?size=<size>&offset=<offset>``. ``read_paged_api`` also takes a folder
with one file per page named ``<offset>.json``, which Spark reads from
whatever store it is in.

Executors must be able to import this module, so on a cluster the package is
installed on the workers or shipped with ``SparkContext.addPyFile``.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

log = logging.getLogger(__name__)

SCHEMA = "request_offset bigint, request_size int, fetched_at timestamp, status_code int, body string"


@dataclass
class OffsetRange(InputPartition):
    first: int
    stop: int


def fetch(base: str, size: int, offset: int, timeout_s: float) -> tuple[int, str]:
    """Status and body of one request. A source that cannot be reached has status 0 and the reason as body."""
    url = f"{base}{'&' if '?' in base else '?'}size={size}&offset={offset}"
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except OSError as err:
        return 0, str(err)


def end_of_pages(is_empty: Callable[[int], bool]) -> int:
    """The page number at which a whole range of empty pages begins; each range is as long as all before it."""
    pages = 16
    while not all(is_empty(page) for page in range(pages, 2 * pages + 1)):
        pages *= 2
    return pages


def is_empty_array(body: str) -> bool:
    try:
        return json.loads(body) == []
    except ValueError:
        return False


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.base = options["base"]
        self.size = int(options.get("size", "5000"))
        self.cap = int(options["cap"]) if "cap" in options else None
        self.pages_per_partition = int(options.get("pages_per_partition", "1"))
        self.timeout_s = float(options.get("timeout_s", "120"))

    def partitions(self):
        cap = self.cap
        if cap is None:
            cap = self.size * end_of_pages(lambda page: is_empty_array(self._get(page * self.size)[1]))
            log.warning("No records at offsets %d to %d; the fetch stops there", cap, 2 * cap)
        offsets = list(range(0, cap, self.size))
        step = self.pages_per_partition
        return [OffsetRange(offsets[i], offsets[min(i + step, len(offsets)) - 1] + 1) for i in range(0, len(offsets), step)]

    def _get(self, offset: int) -> tuple[int, str]:
        return fetch(self.base, self.size, offset, self.timeout_s)

    def read(self, partition: OffsetRange):
        for offset in range(partition.first, partition.stop, self.size):
            status, body = self._get(offset)
            yield (offset, self.size, dt.datetime.now(dt.timezone.utc), status, body)


class PagedJsonSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedJsonReader(self.options)


def read_paged_api(
    spark: SparkSession, base: str, size: int = 5000, cap: int | None = None, pages_per_partition: int = 1
) -> DataFrame:
    """Page responses of the API at ``base`` as a DataFrame shaped like ``claim_pages``.

    Each action on the result fetches again; land the responses (for example
    with ``claimlens.plans.ingest.ingest_pages``) before using them twice.
    """
    if not base.startswith(("http://", "https://")):
        return _read_page_files(spark, base, size, cap)
    spark.dataSource.register(PagedJsonSource)
    reader = spark.read.format("paged_json").option("base", base).option("size", str(size))
    if cap is not None:
        reader = reader.option("cap", str(cap))
    return reader.option("pages_per_partition", str(pages_per_partition)).load()


def _read_page_files(spark: SparkSession, folder: str, size: int, cap: int | None) -> DataFrame:
    """Page files as successful responses that arrived when each file was written."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    offset = F.regexp_extract("_metadata.file_name", r"^(\d+)\.json$", 1).try_cast("bigint")
    pages = files.select(
        offset.alias("request_offset"),
        F.lit(size).cast("int").alias("request_size"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).alias("status_code"),
        F.col("value").alias("body"),
    )
    return pages.where(F.col("request_offset") < cap) if cap is not None else pages.where("request_offset is not null")
