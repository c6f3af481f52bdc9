"""The accumulating training-run log, stored as an append-only Parquet dataset.

Each run appends its own files; earlier files are never rewritten, so a
failed or concurrent append cannot damage the runs already logged.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.sources.files import exists
from claimlens.sources.tables import conform


@dataclass
class RunRecord:
    experiment_name: str
    model: str
    start_time: dt.datetime
    end_time: dt.datetime
    r2: float | None
    rmse: float | None
    mae: float | None
    train_rows: int
    test_rows: int
    artifact_uri: str
    test_size: float = 0.2
    status: str = "FINISHED"
    run_id: str = ""

    def __post_init__(self):
        if not self.run_id:
            self.run_id = uuid.uuid4().hex


def open_run_log(spark: SparkSession, path: str, seed: DataFrame | None = None) -> str:
    """Make sure a run log exists at ``path``, starting it from ``seed`` rows if none was committed yet."""
    if not exists(spark, os.path.join(path, "_SUCCESS")):
        start = seed if seed is not None else spark.createDataFrame([], schemas.RUN_LOG_SCHEMA)
        conform(start, schemas.RUN_LOG_SCHEMA).write.mode("append").parquet(path)
    return path


def append_runs(spark: SparkSession, path: str, records: list[RunRecord]) -> None:
    """Log the runs whose ids are not in the log yet, so a repeated append adds nothing."""
    ids = [r.run_id for r in records]
    logged = {row.run_id for row in read_run_log(spark, path).where(F.col("run_id").isin(ids)).select("run_id").collect()}
    records = [r for r in records if r.run_id not in logged]
    if not records:
        return
    rows = [
        (
            r.run_id,
            r.experiment_name,
            r.model,
            r.model,
            float(r.test_size),
            r.status,
            r.start_time,
            r.end_time,
            r.r2,
            r.rmse,
            r.mae,
            int(r.train_rows),
            int(r.test_rows),
            r.artifact_uri,
        )
        for r in records
    ]
    spark.createDataFrame(rows, schemas.RUN_LOG_SCHEMA).write.mode("append").parquet(path)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), schemas.RUN_LOG_SCHEMA)
