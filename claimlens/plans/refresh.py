"""The quarterly refresh: land pages, curate and publish, load the warehouse, train and log.

Each stage's outcome is appended to a small state table in the refresh
folder. A stage starts only after the previous one succeeded; a failed
stage is retried once after a delay, and a second failure stops the
refresh. Starting it again on the same folder goes on with an unfinished
refresh: stages that succeeded are skipped and the rest run from their start,
in the same process or another one. ``stage_report`` says for each stage of the
latest refresh how it ended, after how many tries and with which error. After a finished refresh, the next start is
a new one that runs all stages; the landing stage then takes only responses it
has not landed, and the run log gains three more runs.

Folder layout: ``raw/`` (landing zone), ``published/`` (curated and star
files), ``tables/`` (warehouse table locations), ``models/`` and
``run_log/``, and ``state/`` (stage outcomes).
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.modeling import training
from claimlens.plans import ingest, publish
from claimlens.plans.modeling import compare_models
from claimlens.session import new_work_dir
from claimlens.sources.fetching import PageSource
from claimlens.sources.tables import read_claim_pages, read_model_runs
from claimlens.sources.files import exists

STAGES = ["ingest", "curate", "load", "train"]
RESULT_SCHEMA = "stage string, position int, status string, rows bigint"
STATE_SCHEMA = f"{RESULT_SCHEMA}, finished_at timestamp, refresh string, error string, tries int"
# Requests for a page that keeps failing, before the refresh goes on without it.
MOST_TRIES = 5

log = logging.getLogger(__name__)


def _state_path(refresh_dir: str) -> str:
    return os.path.join(refresh_dir, "state")


def open_refresh(spark: SparkSession, refresh_dir: str) -> tuple[str, set[str]]:
    """Id and succeeded stages of the refresh to go on with; a new id if the last one is finished."""
    path = _state_path(refresh_dir)
    if exists(spark, os.path.join(path, "_SUCCESS")):
        state = spark.read.schema(STATE_SCHEMA).parquet(path)
        last = state.agg(F.max_by("refresh", "finished_at")).first()[0]
        done = state.where((F.col("refresh") == last) & (F.col("status") == "succeeded")).select("stage").distinct()
        stages = {row.stage for row in done.collect()}
        if last and stages != set(STAGES):
            return last, stages
    return uuid.uuid4().hex, set()


def _record(
    spark: SparkSession,
    refresh_dir: str,
    refresh: str,
    stage: str,
    status: str,
    tries: int,
    rows: int | None = None,
    error: str | None = None,
) -> tuple:
    row = (stage, STAGES.index(stage) + 1, status, rows, dt.datetime.now(dt.timezone.utc), refresh, error, tries)
    spark.createDataFrame([row], STATE_SCHEMA).write.mode("append").parquet(_state_path(refresh_dir))
    return row[:4]


def stage_report(spark: SparkSession, refresh_dir: str) -> DataFrame:
    """One row for each stage of the latest refresh: status (``not_run`` if it never started), tries and error."""
    state = spark.read.schema(STATE_SCHEMA).parquet(_state_path(refresh_dir))
    latest = state.agg(F.max_by("refresh", "finished_at").alias("refresh"))
    last = F.max_by(F.struct("status", "tries", "error"), "finished_at").alias("last")
    ended = state.join(F.broadcast(latest), "refresh").groupBy("stage").agg(last).select("stage", "last.*")
    stages = spark.createDataFrame([(stage, i) for i, stage in enumerate(STAGES, 1)], "stage string, position int")
    found = stages.join(ended, "stage", "left").fillna({"status": "not_run", "tries": 0})
    return found.select("stage", "position", "status", "tries", "error")


def _stage_actions(
    spark: SparkSession,
    data_dir: str,
    refresh_dir: str,
    experiment: str,
    refresh: str,
    source: PageSource | None,
) -> dict[str, Callable[[], int]]:
    raw_dir = os.path.join(refresh_dir, "raw")
    out_dir = os.path.join(refresh_dir, "published")

    def run_ingest() -> int:
        if source is not None:
            return ingest.ingest_from_source(spark, source, raw_dir, MOST_TRIES).count()
        return ingest.ingest_pages(spark, read_claim_pages(spark, data_dir), raw_dir).count()

    def run_curate() -> int:
        raw = ingest.read_landed(spark, raw_dir).drop("record_offset")
        publish.publish_curated(spark, raw, out_dir)
        return publish.read_curated(spark, out_dir).count()

    def run_load() -> int:
        counts = publish.load_warehouse(spark, os.path.join(out_dir, "star"), os.path.join(refresh_dir, "tables"))
        return counts.where(F.col("table_name") == "fact_claims").first().rows

    def run_train() -> int:
        # The published file is what the warehouse was loaded from, and it outlives this process.
        fact = publish.read_star(spark, out_dir, "fact_claims").select(*schemas.FACT_NAMES)
        split = training.split_rows(training.training_rows(fact, keep_keys=True))
        compared = compare_models(spark, split, refresh_dir, read_model_runs(spark, data_dir), experiment, run_key=refresh)
        return compared.metrics.count()

    return {"ingest": run_ingest, "curate": run_curate, "load": run_load, "train": run_train}


def run_refresh(
    spark: SparkSession,
    data_dir: str,
    refresh_dir: str,
    experiment: str = "payment-model-quarterly",
    retry_delay_s: float = 300.0,
    stop_after: str | None = None,
    source: PageSource | None = None,
) -> DataFrame:
    """Run (or resume) a refresh in ``refresh_dir``; one row per stage run in this call.

    Pages come from ``source``, or from the captured responses in ``data_dir``.

    ``stop_after`` ends the call right after the named stage succeeds, as
    an interruption would; the next call continues with the next stage.
    """
    refresh, done = open_refresh(spark, refresh_dir)
    actions = _stage_actions(spark, data_dir, refresh_dir, experiment, refresh, source)
    if "load" in done:
        publish.attach_warehouse(spark, os.path.join(refresh_dir, "tables"))
    ran = []
    for stage in STAGES:
        if stage in done:
            continue
        for attempt in (1, 2):
            try:
                rows = actions[stage]()
            except Exception as error:
                log.exception("refresh %s: stage %s failed at attempt %d", refresh, stage, attempt)
                if attempt == 1:
                    time.sleep(retry_delay_s)
                    continue
                ran.append(_record(spark, refresh_dir, refresh, stage, "failed", attempt, error=str(error)))
                return spark.createDataFrame(ran, RESULT_SCHEMA)
            ran.append(_record(spark, refresh_dir, refresh, stage, "succeeded", attempt, rows))
            break
        if stage == stop_after:
            break
    return spark.createDataFrame(ran, RESULT_SCHEMA)


def full_refresh(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None, source: PageSource | None = None
) -> DataFrame:
    return run_refresh(spark, data_dir, refresh_dir or new_work_dir(spark, "refresh"), source=source)


def refresh_restart_after_failure(
    spark: SparkSession, data_dir: str, refresh_dir: str | None = None, stopped_after: str = "curate"
) -> DataFrame:
    """Stop a refresh after ``stopped_after``, start it again, and return the restart's stage rows."""
    refresh_dir = refresh_dir or new_work_dir(spark, "refresh")
    run_refresh(spark, data_dir, refresh_dir, stop_after=stopped_after)
    return run_refresh(spark, data_dir, refresh_dir)


def refreshed_tables(spark: SparkSession, refresh_dir: str) -> dict[str, DataFrame]:
    """The refresh's published outputs, for inspection and comparison."""
    out_dir = os.path.join(refresh_dir, "published")
    tables = {
        "raw": ingest.read_landed(spark, os.path.join(refresh_dir, "raw")),
        "curated": publish.read_curated(spark, out_dir),
    }
    for name in schemas.STAR_SCHEMAS:
        tables[name] = publish.read_star(spark, out_dir, name)
    return tables

