"""Streaming aggregations with checkpointed state: revenue per state and the run leaderboard.

Both keep one small state row per group (a state code, an experiment) in
the state store, with no watermark: late records are never dropped, and
the groups are few, so the state stays small however long the stream runs.
Each micro-batch publishes the complete result as a new version of the
result dataset, so a replayed batch only adds an identical version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.operators import curate
from claimlens.operators.runs import finished, usable_r2
from claimlens.session import new_work_dir
from claimlens.sources.sinks import read_dataset, write_dataset
from claimlens.sources.tables import table_path
from claimlens.streaming.common import run_until_caught_up, stream_parquet


def _publish_to(root: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_dataset(batch, root)

    return publish


def running_revenue_by_state(
    spark: SparkSession, raw_path: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream raw claim rows, curate each, and keep rows and payment per row's own state."""
    raw = stream_parquet(spark, raw_path, schemas.RAW_SCHEMA, max_files_per_trigger)
    totals = (
        curate.curate(raw)
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("total_medicare_payment").alias("payment_sum"))
    )
    out = os.path.join(work_dir, "revenue_by_state")
    writer = totals.writeStream.outputMode("complete").foreachBatch(_publish_to(out))
    run_until_caught_up(writer, os.path.join(work_dir, "checkpoint_revenue"))
    return read_dataset(spark, out).select("state", "rows", F.round("payment_sum", 2).alias("total_payment"))


def stream_revenue_by_state(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, "stream-revenue")
    return running_revenue_by_state(spark, table_path(data_dir, "raw_claims"), work_dir)


def run_leaderboard(
    spark: SparkSession, runs_path: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Best finished run per experiment over every run record seen so far."""
    runs = stream_parquet(spark, runs_path, schemas.RUN_LOG_SCHEMA, max_files_per_trigger)
    best = (
        runs.where(finished() & usable_r2())
        .groupBy("experiment_name")
        .agg(F.max(F.struct("r2", "start_time", "run_id", "model")).alias("best"))
    )
    out = os.path.join(work_dir, "leaderboard")
    writer = best.writeStream.outputMode("complete").foreachBatch(_publish_to(out))
    run_until_caught_up(writer, os.path.join(work_dir, "checkpoint_leaderboard"))
    return read_dataset(spark, out).select(
        "experiment_name",
        F.col("best.run_id").alias("run_id"),
        F.col("best.model").alias("model"),
        F.col("best.r2").alias("r2"),
        F.col("best.start_time").alias("start_time"),
    )


def stream_model_leaderboard(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, "stream-leaderboard")
    return run_leaderboard(spark, table_path(data_dir, "model_runs"), work_dir)
