"""Payment-model queries: training data, the split, fits, predictions, metrics and runs.

The three models are fitted on the train side of one hash split of the
fact's positive-payment rows. A fitted model is reused for later queries in
the same Spark application that read the same input files, so asking for
predictions, metrics and stage errors does not refit 100 trees each time.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.modeling import models, training
from claimlens.modeling.runlog import RunRecord, append_runs, open_run_log, read_run_log
from claimlens.operators import runs as run_ops
from claimlens.operators import star
from claimlens.plans.claims import curated_claims
from claimlens.session import new_work_dir
from claimlens.sources.files import stamp
from claimlens.sources.tables import read_model_runs, table_path

DEFAULT_EXPERIMENT = "payment-model-quarterly"

_FITTED: dict[tuple, PipelineModel] = {}


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.training_rows(star.fact_claims(curated_claims(spark, data_dir)))


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.features_and_label(training_set(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = training.training_rows(star.fact_claims(curated_claims(spark, data_dir)), keep_keys=True)
    return training.split_rows(rows)


def _side(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    return train_test_split(spark, data_dir).where(F.col("split") == side)


def fitted_models(
    spark: SparkSession, data_dir: str, names: list[str] = models.MODEL_NAMES
) -> dict[str, PipelineModel]:
    """The named models fitted on the train rows, each once per application and input."""
    source = (spark.sparkContext.applicationId, stamp(spark, table_path(data_dir, "raw_claims")))
    with models.TrainingRows(_side(spark, data_dir, "train")) as train:
        for name in names:
            if (*source, name) not in _FITTED:
                _FITTED[(*source, name)] = models.fit(name, train)
    return {name: _FITTED[(*source, name)] for name in names}


def fitted_model(spark: SparkSession, data_dir: str, name: str) -> PipelineModel:
    return fitted_models(spark, data_dir, [name])[name]


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    lm = models.final_stage(fitted_model(spark, data_dir, "linear_regression"))
    coefs = [float(c) for c in lm.coefficients.toArray()]
    train_rows = _side(spark, data_dir, "train").agg(F.count(F.lit(1)).alias("train_rows"))
    return train_rows.select(
        F.lit(float(lm.intercept)).alias("intercept"),
        *[F.lit(c).alias(f"coef_{n}") for c, n in zip(coefs, schemas.FEATURES)],
        "train_rows",
    )


def _predictions(spark: SparkSession, data_dir: str, name: str, rows: DataFrame) -> DataFrame:
    return models.predict(fitted_model(spark, data_dir, name), rows)


def batch_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _predictions(spark, data_dir, "linear_regression", _side(spark, data_dir, "test"))
    return scored.select(
        "provider_id",
        "hcpcs_code",
        schemas.LABEL,
        "prediction",
        (F.col(schemas.LABEL) - F.col("prediction")).alias("residual"),
    )


def _metrics(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    scored = _predictions(spark, data_dir, name, _side(spark, data_dir, "test"))
    return models.regression_metrics(scored).select(F.lit(name).alias("model"), "*")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _metrics(spark, data_dir, "linear_regression").select("model", "test_rows", "r2", "rmse", "mae")


def _test_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    scored = _predictions(spark, data_dir, name, _side(spark, data_dir, "test"))
    return scored.select("provider_id", "hcpcs_code", schemas.LABEL, "prediction")


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_predictions(spark, data_dir, "random_forest")


def gradient_boosting_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _test_predictions(spark, data_dir, "gradient_boosting")


def boosting_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test RMSE after each boosting stage: one distributed pass per side."""
    model = fitted_model(spark, data_dir, "gradient_boosting")
    train = models.stage_rmse(model, _side(spark, data_dir, "train"))
    test = models.stage_rmse(model, _side(spark, data_dir, "test"))
    rows = [(i + 1, a, b) for i, (a, b) in enumerate(zip(train, test))]
    return spark.createDataFrame(rows, "stage int, train_rmse double, test_rmse double")


@dataclass
class ComparedModels:
    metrics: DataFrame
    run_log_path: str
    model_uris: dict[str, str]


def compare_models(
    spark: SparkSession,
    split: DataFrame,
    work_dir: str,
    run_log_seed: DataFrame | None = None,
    experiment: str = DEFAULT_EXPERIMENT,
    fitted: dict[str, PipelineModel] | None = None,
    run_key: str | None = None,
) -> ComparedModels:
    """Fit the three models on the split's train rows, score its test rows, save and log them.

    Runs are appended to the log only after all three models are fitted,
    scored and saved, so an interrupted comparison logs no finished run.
    ``fitted`` supplies models already trained on this split. With a
    ``run_key``, a repeated comparison logs its runs only once.
    """
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    train_rows = train.count()
    records, uris, metric_rows = [], {}, []
    with models.TrainingRows(train) as shared:
        for name in models.MODEL_NAMES:
            start = dt.datetime.now(dt.timezone.utc)
            model = (fitted or {}).get(name) or models.fit(name, shared)
            m = models.regression_metrics(models.predict(model, test)).first()
            uri = os.path.join(work_dir, "models", f"{name}-{start.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}")
            models.save(model, uri)
            end = dt.datetime.now(dt.timezone.utc)
            uris[name] = uri
            metric_rows.append((name, m.r2, m.rmse, m.mae, train_rows, m.test_rows))
            run_id = uuid.uuid5(uuid.NAMESPACE_OID, f"{run_key}/{name}").hex if run_key else ""
            measured = (m.r2, m.rmse, m.mae, train_rows, m.test_rows)
            records.append(RunRecord(experiment, name, start, end, *measured, uri, run_id=run_id))
    log_path = open_run_log(spark, os.path.join(work_dir, "run_log"), run_log_seed)
    append_runs(spark, log_path, records)
    metrics = spark.createDataFrame(
        metric_rows, "model string, r2 double, rmse double, mae double, train_rows bigint, test_rows bigint"
    )
    return ComparedModels(metrics, log_path, uris)


def _compare_for_input(
    spark: SparkSession, data_dir: str, work_dir: str, experiment: str = DEFAULT_EXPERIMENT
) -> ComparedModels:
    fitted = fitted_models(spark, data_dir)
    split = train_test_split(spark, data_dir)
    return compare_models(spark, split, work_dir, read_model_runs(spark, data_dir), experiment, fitted)


def train_and_compare_models(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, "train")
    return _compare_for_input(spark, data_dir, work_dir).metrics


def run_log_append(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, experiment: str = DEFAULT_EXPERIMENT
) -> DataFrame:
    work_dir = work_dir or new_work_dir(spark, "runlog")
    return read_run_log(spark, _compare_for_input(spark, data_dir, work_dir, experiment).run_log_path)


def _metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = []
    for name in fitted_models(spark, data_dir):
        m = _metrics(spark, data_dir, name).first()
        rows.append((name, m.r2, m.rmse, m.mae))
    return spark.createDataFrame(rows, "model string, r2 double, rmse double, mae double")


def best_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = run_ops.flag_best(_metric_rows(spark, data_dir))
    return flagged.where("is_best").select("model", "r2", "rmse", "mae")


def score_claims_with_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    best = best_trained_model(spark, data_dir).first().model
    scored = _predictions(spark, data_dir, best, train_test_split(spark, data_dir))
    return scored.select(
        "provider_id", "hcpcs_code", "split", schemas.LABEL, F.lit(best).alias("model"), "prediction"
    )


def model_save_reload(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Predictions of each saved model before and after loading it in a new session."""
    work_dir = work_dir or new_work_dir(spark, "models")
    test = _side(spark, data_dir, "test")
    fresh = spark.newSession()
    parts = []
    for name, before in fitted_models(spark, data_dir).items():
        uri = os.path.join(work_dir, "models", f"{name}-{uuid.uuid4().hex}")
        models.save(before, uri)
        after = PipelineModel.read().session(fresh).load(uri)
        both = models.predict(before, test).withColumnRenamed("prediction", "prediction_before")
        both = models.predict(after, both).withColumnRenamed("prediction", "prediction_after")
        parts.append(
            both.select(F.lit(name).alias("model"), "provider_id", "hcpcs_code", "prediction_before", "prediction_after")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def payment_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Rows whose residual from the linear model exceeds ``threshold`` train RMSEs.

    The train RMSE is a scalar subquery (one global aggregate), so the
    filter runs in the same distributed pass as the scoring.
    """
    scored = _predictions(spark, data_dir, "linear_regression", train_test_split(spark, data_dir))
    scored = scored.withColumn("residual", F.col(schemas.LABEL) - F.col("prediction"))
    s = scored.where(F.col("split") == "train").agg(F.sqrt(F.avg(F.col("residual") ** 2))).scalar()
    return scored.where(F.abs("residual") > F.lit(threshold) * s).select(
        "provider_id", "hcpcs_code", "split", schemas.LABEL, "prediction", "residual", (F.col("residual") / s).alias("z")
    )

