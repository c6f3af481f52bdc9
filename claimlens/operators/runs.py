"""Analytics over the training-run log: best, latest, quarterly history and trends.

Winners are picked with ``max`` over a struct whose leading fields are the
ranking keys, a plain aggregate with map-side partial results, rather than
a window that sorts every run of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FINISHED = "FINISHED"
MODEL_ORDER = ["linear_regression", "random_forest", "gradient_boosting"]


def usable_r2(c: str = "r2") -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def finished() -> Column:
    return F.col("status") == F.lit(FINISHED)


def best_run_per_experiment(runs: DataFrame) -> DataFrame:
    """Finished run with the highest r2 per experiment; ties to the later start, then larger run_id."""
    best = (
        runs.where(finished() & usable_r2())
        .groupBy("experiment_name")
        .agg(F.max(F.struct("r2", "start_time", "run_id", "model")).alias("_b"))
    )
    return best.select(
        "experiment_name",
        F.col("_b.run_id").alias("run_id"),
        F.col("_b.model").alias("model"),
        F.col("_b.r2").alias("r2"),
        F.col("_b.start_time").alias("start_time"),
    )


def latest_run_per_model(runs: DataFrame) -> DataFrame:
    """Latest finished run per (experiment, model), ties to the larger run_id, with the finished count."""
    latest = (
        runs.where(finished() & F.col("model").isNotNull())
        .groupBy("experiment_name", "model")
        .agg(
            F.max(F.struct("start_time", "run_id", "r2", "rmse", "mae")).alias("_l"),
            F.count(F.lit(1)).alias("finished_runs"),
        )
    )
    return latest.select(
        "experiment_name",
        "model",
        F.col("_l.run_id").alias("run_id"),
        F.col("_l.start_time").alias("start_time"),
        F.col("_l.r2").alias("r2"),
        F.col("_l.rmse").alias("rmse"),
        F.col("_l.mae").alias("mae"),
        "finished_runs",
    )


def utc_quarter(ts: str) -> Column:
    """Calendar quarter of a timestamp in UTC, like ``2025-Q3``, whatever the session time zone."""
    utc = F.to_utc_timestamp(F.col(ts), F.current_timezone())
    return F.format_string("%04d-Q%d", F.year(utc), F.quarter(utc))


def run_minutes() -> Column:
    """Run time from start_time to end_time in minutes; null while a run has no end."""
    return (F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(60_000_000.0)


def run_history_by_quarter(runs: DataFrame) -> DataFrame:
    good = finished() & usable_r2()
    return (
        runs.withColumn("quarter", utc_quarter("start_time"))
        .groupBy("experiment_name", "model", "quarter")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(finished()).alias("finished"),
            F.count_if(F.col("status").isin("FAILED", "KILLED")).alias("failed"),
            F.max(F.when(good, F.col("r2"))).alias("best_r2"),
            F.avg(F.when(good, F.col("r2"))).alias("mean_r2"),
            F.avg(run_minutes()).alias("mean_minutes"),
        )
    )


def r2_trend_by_quarter(history: DataFrame) -> DataFrame:
    """Change of each pair's best r2 against its nearest earlier quarter that had one.

    The window runs over the quarterly summary (one row per pair and
    quarter), never over the raw runs.
    """
    w = Window.partitionBy("experiment_name", "model").orderBy("quarter")
    have = history.where(F.col("best_r2").isNotNull())
    return have.select(
        "experiment_name",
        "model",
        "quarter",
        "best_r2",
        F.lag("quarter").over(w).alias("previous_quarter"),
        F.lag("best_r2").over(w).alias("previous_best_r2"),
        (F.col("best_r2") - F.lag("best_r2").over(w)).alias("change"),
    )


def model_position(c: str = "model") -> Column:
    expr = F
    for i, name in enumerate(MODEL_ORDER):
        expr = expr.when(F.col(c) == name, F.lit(i))
    return expr


def flag_best(metrics: DataFrame, r2_col: str = "r2") -> DataFrame:
    """Mark the one best model row: highest r2 (null and NaN lowest); ties to the later model.

    Runs over the handful of per-model metric rows.
    """
    w = Window.orderBy(
        F.desc(usable_r2(r2_col).cast("int")), F.desc_nulls_last(r2_col), F.desc(model_position())
    )
    return metrics.withColumn("is_best", F.row_number().over(w) == 1)


def ml_results(runs: DataFrame, experiment: str) -> DataFrame:
    """Latest finished metrics per known model of one experiment, rounded to 4 decimals, best flagged."""
    latest = latest_run_per_model(
        runs.where((F.col("experiment_name") == F.lit(experiment)) & F.col("model").isin(*MODEL_ORDER))
    )
    rounded = latest.select(
        "model",
        "run_id",
        F.round("r2", 4).alias("r2"),
        F.round("rmse", 4).alias("rmse"),
        F.round("mae", 4).alias("mae"),
    )
    return flag_best(rounded)


def run_duration_outliers(runs: DataFrame, factor: float = 3.0, accuracy: int = 10_000) -> DataFrame:
    """Finished runs that took more than ``factor`` times their (experiment, model)'s median duration.

    The medians are approximate (rank error at most 1/accuracy), one small
    row per pair, joined back null-safely so a null model is its own pair;
    the join input is the aggregated medians, never a group's runs.
    """
    timed = runs.where(finished() & F.col("end_time").isNotNull()).withColumn("minutes", run_minutes())
    medians = timed.groupBy("experiment_name", "model").agg(
        F.percentile_approx("minutes", 0.5, accuracy).alias("median_minutes")
    )
    m = medians.select(F.col("experiment_name").alias("_e"), F.col("model").alias("_m"), "median_minutes")
    joined = timed.join(m, (timed["experiment_name"] == m["_e"]) & timed["model"].eqNullSafe(m["_m"]), "inner")
    return joined.where(F.col("minutes") > F.lit(factor) * F.col("median_minutes")).select(
        "experiment_name",
        "model",
        "run_id",
        "start_time",
        "minutes",
        "median_minutes",
        F.try_divide(F.col("minutes"), F.col("median_minutes")).alias("ratio"),
    )
