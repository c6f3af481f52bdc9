"""Continuous landing of page responses and incremental curation of the landed records.

Landing keeps append-only logs, one folder per micro-batch attempt:

    pages/batch_id=N/attempt=A       request_offset, fetched_at (every usable page version seen)
    records/batch_id=N/attempt=A     request_offset, fetched_at, record_offset, 28 raw columns
    quarantine/batch_id=N/attempt=A  failed tries

A batch replayed after a failure writes a new attempt; readers take one
complete attempt per batch, so replays never add copies. The current
landed table is read on demand: for each offset, the records of its latest
page version by ``fetched_at``. A later response thus replaces an offset's
records (an empty array removes them), and an older one arriving late
changes nothing. No per-offset state is held in memory, so the stream can
run over any number of pages.

Curation streams the records log, curates every record with the batch
rules, flags whether it passes the validity filter, and appends to a
curated log through the exactly-once file sink. The curated table is the
curated log restricted to the latest page versions and to passing rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens import schemas
from claimlens.operators import curate
from claimlens.session import new_work_dir
from claimlens.sources import pages as pg
from claimlens.sources.tables import table_path
from claimlens.sources.versions import complete_batches, new_attempt
from claimlens.streaming.common import run_until_caught_up, stream_parquet

RECORDS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("request_offset", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("record_offset", T.LongType()),
        *schemas.RAW_SCHEMA.fields,
    ]
)
PAGES_LOG_SCHEMA = "request_offset bigint, fetched_at timestamp"


def _land_batch(land_dir: str):
    def land(batch: DataFrame, batch_id: int) -> None:
        pg.failed_tries(batch).write.parquet(new_attempt(os.path.join(land_dir, "quarantine"), batch_id))
        latest = pg.latest_usable(batch)
        records = pg.explode_records(latest, keep=["request_offset", "fetched_at"])
        # Records first, the page index last: a page version is only listed
        # once its records are durable.
        records.write.parquet(new_attempt(os.path.join(land_dir, "records"), batch_id))
        latest.select("request_offset", "fetched_at").write.parquet(new_attempt(os.path.join(land_dir, "pages"), batch_id))

    return land


def land_page_stream(spark: SparkSession, pages_path: str, land_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Land every page response available now; resumable from ``land_dir/checkpoint``."""
    pages = stream_parquet(spark, pages_path, schemas.CLAIM_PAGES_SCHEMA, max_files_per_trigger)
    writer = pages.writeStream.foreachBatch(_land_batch(land_dir))
    run_until_caught_up(writer, os.path.join(land_dir, "checkpoint"))


def _read_log(spark: SparkSession, root: str, schema) -> DataFrame:
    paths = complete_batches(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def latest_page_versions(spark: SparkSession, land_dir: str) -> DataFrame:
    pages = _read_log(spark, os.path.join(land_dir, "pages"), PAGES_LOG_SCHEMA)
    return pages.groupBy("request_offset").agg(F.max("fetched_at").alias("fetched_at"))


def landed_records(spark: SparkSession, land_dir: str) -> DataFrame:
    """The current landed table: records of each offset's latest page version."""
    records = _read_log(spark, os.path.join(land_dir, "records"), RECORDS_LOG_SCHEMA)
    current = records.join(latest_page_versions(spark, land_dir), ["request_offset", "fetched_at"], "left_semi")
    return current.select("record_offset", *schemas.RAW_NAMES)


def curate_landed_stream(spark: SparkSession, land_dir: str, curated_dir: str) -> None:
    """Curate every landed record not yet curated; exactly-once via the file sink's log."""
    records = stream_parquet(spark, os.path.join(land_dir, "records"), RECORDS_LOG_SCHEMA)
    renamed = curate.standardize_columns(records)
    derived = curate.copy_partition_keys(curate.derive_measures(curate.fill_unknown(renamed)))
    out = derived.select(
        "request_offset",
        "fetched_at",
        "record_offset",
        *schemas.CURATED_NAMES,
        curate.validity_condition().alias("passes"),
    )
    writer = out.writeStream.format("parquet").option("path", os.path.join(curated_dir, "log")).outputMode("append")
    run_until_caught_up(writer, os.path.join(curated_dir, "checkpoint"))


def curated_landed(spark: SparkSession, land_dir: str, curated_dir: str) -> DataFrame:
    """Curated rows of the current landed records: latest page versions, passing rows only.

    The curation stream reads every attempt folder, so a replayed landing
    batch can appear twice in the curated log with identical rows; one copy
    per (record_offset, page version) is kept.
    """
    log = spark.read.parquet(os.path.join(curated_dir, "log"))
    current = log.join(latest_page_versions(spark, land_dir), ["request_offset", "fetched_at"], "left_semi")
    current = current.where(F.col("passes")).dropDuplicates(["record_offset", "request_offset", "fetched_at"])
    return current.select("record_offset", *schemas.CURATED_NAMES)


def stream_page_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    land_dir = work_dir or new_work_dir(spark, "stream-landing")
    land_page_stream(spark, table_path(data_dir, "claim_pages"), land_dir)
    return landed_records(spark, land_dir)


def stream_curate_landed(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, "stream-curate")
    land_dir = os.path.join(work_dir, "landing")
    curated_dir = os.path.join(work_dir, "curated")
    land_page_stream(spark, table_path(data_dir, "claim_pages"), land_dir)
    curate_landed_stream(spark, land_dir, curated_dir)
    return curated_landed(spark, land_dir, curated_dir)
