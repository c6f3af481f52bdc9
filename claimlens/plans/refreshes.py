"""Jobs over ``quarterly_claims``: what each quarterly refresh held, and how it differs from the one before."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.modeling import models, training
from claimlens.operators import refreshes
from claimlens.session import new_work_dir
from claimlens.sources.files import exists
from claimlens.sources.sinks import read_dataset, write_dataset
from claimlens.sources.tables import read_table

TRAINING_SCHEMA = "total_services double, total_beneficiaries bigint, avg_submitted_charge double, avg_medicare_payment double, quarter string"


def provider_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each provider's attributes, with the first and last refresh that had it."""
    curated = refreshes.curated_by_quarter(read_table(spark, data_dir, "quarterly_claims"))
    return refreshes.merge_versions(refreshes.provider_versions(curated))


def extend_provider_history(spark: SparkSession, landed: DataFrame, history_dir: str) -> DataFrame:
    """Add the refreshes in ``landed`` that are later than the stored history; earlier ones are left out.

    The history is a versioned dataset, so readers see the old one until the new one is complete.
    """
    versions = refreshes.provider_versions(refreshes.curated_by_quarter(landed))
    if exists(spark, history_dir):
        known = read_dataset(spark, history_dir)
        last = known.agg(F.max("to_quarter").alias("last"))
        later = versions.join(F.broadcast(last), F.col("last").isNull() | (F.col("from_quarter") > F.col("last"))).drop("last")
        versions = known.drop("is_current").unionByName(later)
    write_dataset(refreshes.merge_versions(versions), history_dir)
    return read_dataset(spark, history_dir)


def refresh_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return refreshes.changed_records(read_table(spark, data_dir, "quarterly_claims"))


def claims_trend_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    return refreshes.claims_trend(refreshes.curated_by_quarter(read_table(spark, data_dir, "quarterly_claims")))


def backtest_payment_models(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, names: list[str] = models.MODEL_NAMES
) -> DataFrame:
    """Score each refresh with the payment models fitted on the one before.

    The training rows are written once, a folder per refresh, so each fit and
    each scoring reads only its own refresh.
    """
    path = os.path.join(work_dir or new_work_dir(spark, "backtest"), "training_rows")
    curated = refreshes.curated_by_quarter(read_table(spark, data_dir, "quarterly_claims"))
    training.training_rows(curated, keep=("quarter",)).write.partitionBy("quarter").parquet(path)
    rows = spark.read.schema(TRAINING_SCHEMA).parquet(path)
    counts = {r.quarter: r["count"] for r in rows.groupBy("quarter").count().collect()}
    quarters, scored = sorted(counts), []
    for before, now in zip(quarters, quarters[1:]):
        train, test = (rows.where(F.col("quarter") == quarter) for quarter in (before, now))
        with models.TrainingRows(train) as shared:
            for name in names:
                m = models.regression_metrics(models.predict(models.fit(name, shared), test)).first()
                scored.append((now, name, before, counts[before], m.test_rows, m.r2, m.rmse, m.mae))
    columns = "quarter string, model string, trained_on string, train_rows bigint, test_rows bigint"
    return spark.createDataFrame(scored, f"{columns}, r2 double, rmse double, mae double")
