"""Queries over the training-run log (``model_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.operators import runs as ops
from claimlens.sources.tables import read_model_runs

DEFAULT_EXPERIMENT = "payment-model-quarterly"


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.best_run_per_experiment(read_model_runs(spark, data_dir))


def latest_run_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_run_per_model(read_model_runs(spark, data_dir))


def run_history_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.run_history_by_quarter(read_model_runs(spark, data_dir))


def r2_trend_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.r2_trend_by_quarter(run_history_by_quarter(spark, data_dir))


def ml_results_feed(spark: SparkSession, data_dir: str, experiment: str = DEFAULT_EXPERIMENT) -> DataFrame:
    return ops.ml_results(read_model_runs(spark, data_dir), experiment)


def run_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.run_duration_outliers(read_model_runs(spark, data_dir))
