"""The three payment regressors: fit, predict, evaluate, save and reload.

Fitting is distributed: the linear model aggregates its normal equations in
one pass over the rows. The tree ensembles see binned features, so one pass adds
the rows up by cell of the binned features, and the trees grow from these totals.
Nothing pulls training rows to the driver.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.modeling import grid
from claimlens.modeling.forest import fit_forest
from claimlens.session import ensure_checkpoint_dir

MODEL_NAMES = ["linear_regression", "random_forest", "gradient_boosting"]
SEED = 42
TREES = 100
MAX_DEPTH = 5
LEARNING_RATE = 0.1


def _assembler(columns: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=columns, outputCol="features_vec", handleInvalid="error")


COMMON = {"featuresCol": "features_vec", "labelCol": schemas.LABEL, "predictionCol": "prediction"}


class TrainingRows:
    """Training rows that several fits share.

    They are dealt out and kept as ``rows`` when the first fit asks for them, and
    their bins are found once. Leaving the ``with`` block lets them go.
    """

    def __init__(self, train: DataFrame) -> None:
        self.train = train

    @cached_property
    def rows(self) -> DataFrame:
        return spread(self.train).persist()

    @cached_property
    def binner(self) -> Bucketizer:
        return grid.binner(self.rows if "rows" in vars(self) else self.train)

    def __enter__(self) -> TrainingRows:
        return self

    def __exit__(self, *error: object) -> None:
        if "rows" in vars(self):
            self.rows.unpersist()


def _shared(train: DataFrame | TrainingRows) -> AbstractContextManager[TrainingRows]:
    """``train`` as it is if other fits share it, else kept for one fit."""
    return nullcontext(train) if isinstance(train, TrainingRows) else TrainingRows(train)


def fit_linear(train: DataFrame | TrainingRows) -> PipelineModel:
    """Plain least squares with intercept, solved from the normal equations."""
    linear = LinearRegression(regParam=0.0, elasticNetParam=0.0, solver="normal", fitIntercept=True, **COMMON)
    with _shared(train) as kept:
        return Pipeline(stages=[_assembler(schemas.FEATURES), linear]).fit(kept.rows)


def fit_random_forest(
    train: DataFrame | TrainingRows, trees: int = TREES, max_depth: int = MAX_DEPTH
) -> PipelineModel:
    """Bootstrap samples of all rows, every feature considered at each split, squared error."""
    with _shared(train) as kept:
        rows, binner = kept.rows, kept.binner
        shape = [len(splits) - 1 for splits in binner.getSplitsArray()]
        binned = binner.transform(rows)
        return PipelineModel([binner, fit_forest(binned, grid.BIN_COLUMNS, schemas.LABEL, shape, trees, max_depth, SEED)])


def fit_gradient_boosting(
    train: DataFrame | TrainingRows, trees: int = TREES, max_depth: int = MAX_DEPTH, learning_rate: float = LEARNING_RATE
) -> PipelineModel:
    """Each tree is fitted to the residuals of all rows, added up by cell.

    MLlib fits each tree to the squared-loss pseudo-residual 2 * (y - F), so
    half the step adds ``learning_rate`` times a tree fitted to y - F: split
    choice is unchanged by scaling the target, leaf means scale by 2.

    The learner checkpoints its intermediate data every ``checkpointInterval``
    stages, so a reliable folder for that is made sure of first.
    """
    assembler = _assembler(grid.BIN_COLUMNS)
    boosting = GBTRegressor(
        # MLlib takes the first tree whole, as the start value; ``trees`` scaled ones follow.
        maxIter=trees + 1,
        maxDepth=max_depth,
        stepSize=learning_rate / 2,
        seed=SEED,
        lossType="squared",
        subsamplingRate=1.0,
        checkpointInterval=10,
        featureSubsetStrategy="all",
        weightCol="weight",
        # MLlib looks for splits in at least the square of this many rows, so in every cell.
        maxBins=math.isqrt(grid.BINS ** len(schemas.FEATURES)) + 1,
        **COMMON,
    )
    with _shared(train) as kept:
        ensure_checkpoint_dir(kept.train.sparkSession)
        cells = assembler.transform(grid.cells(kept.binner.transform(kept.train))).coalesce(CELL_PARTITIONS).persist()
        try:
            return PipelineModel([kept.binner, assembler, boosting.fit(cells)])
        finally:
            cells.unpersist()


FITS = {
    "linear_regression": fit_linear,
    "random_forest": fit_random_forest,
    "gradient_boosting": fit_gradient_boosting,
}


def fit(name: str, train: DataFrame | TrainingRows, **params) -> PipelineModel:
    """Fit the named model on ``train``; fits on the same ``TrainingRows`` deal them out once."""
    if name not in FITS:
        raise ValueError(f"unknown model {name!r}")
    return FITS[name](train, **params)


CELL_PARTITIONS = 4
ROWS_PER_PARTITION = 1_000_000
LEAST_PARTITIONS = 8


def spread(df: DataFrame) -> DataFrame:
    """Deal the training rows out by their values, in partitions that depend on the data alone.

    Bootstrap samples are drawn partition by partition. With the same rows in
    the same places, a seeded fit gives the same model on any cluster.
    """
    columns = [*schemas.FEATURES, schemas.LABEL]
    partitions = max(LEAST_PARTITIONS, -(-df.count() // ROWS_PER_PARTITION))
    return df.select(*columns).repartition(partitions, *columns).sortWithinPartitions(*columns)


def final_stage(model: PipelineModel):
    return model.stages[-1]


def linear_prediction(model: LinearRegressionModel) -> Column:
    """``intercept + sum(coef_i * x_i)`` as a Catalyst expression from the fitted coefficients."""
    coefs = model.coefficients.toArray().tolist()
    expr = F.lit(float(model.intercept))
    for c, name in zip(coefs, schemas.FEATURES):
        expr = expr + F.lit(float(c)) * F.col(name).cast("double")
    return expr


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with a ``prediction`` column.

    A linear model predicts through a plain column expression that stays in
    whole-stage code generation; tree ensembles go through the pipeline.
    """
    last = final_stage(model)
    if isinstance(last, LinearRegressionModel):
        return rows.withColumn("prediction", linear_prediction(last))
    return model.transform(rows).drop("features_vec", *grid.BIN_COLUMNS)


def regression_metrics(predictions: DataFrame, label: str = schemas.LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: test_rows, r2, rmse, mae, in a single aggregation pass.

    r2 = 1 - SSE / SST with SST = n * var_pop(y); null when SST is 0 or
    there are no rows.
    """
    e = F.col(label) - F.col(prediction)
    agg = predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum(e * e).alias("_sse"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        "test_rows",
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
        F.sqrt("_mse").alias("rmse"),
        "mae",
    )


def stage_rmse(model: PipelineModel, rows: DataFrame) -> list[float]:
    """RMSE after each boosting stage, from one pass over ``rows``; the start value is no stage.

    All rows of a cell get the same prediction, so their squared error is that
    of their mean and what they differ from it.
    """
    last = final_stage(model)
    if not isinstance(last, GBTRegressionModel):
        raise TypeError("per-stage errors need a gradient-boosted model")
    binner, assembler = model.stages[:2]
    cells = assembler.transform(grid.cells(binner.transform(rows))).coalesce(CELL_PARTITIONS).persist()
    try:
        within = cells.agg(F.sum("spread") / F.sum("weight")).first()[0]
        return [(mse + within) ** 0.5 for mse in last.evaluateEachIteration(cells, "squared")[1:]]
    finally:
        cells.unpersist()


@dataclass
class SavedModel:
    name: str
    uri: str


def save(model: PipelineModel, uri: str) -> SavedModel:
    """Save to ``uri``, which must not exist yet; saved models are never overwritten."""
    model.write().save(uri)
    return SavedModel(type(final_stage(model)).__name__, uri)


def load(uri: str) -> PipelineModel:
    return PipelineModel.load(uri)
