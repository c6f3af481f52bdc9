"""Payment models: split, least squares against NumPy, tree quality floors, runs and reloads."""

from __future__ import annotations

import re

import numpy as np
import pytest
from compare import assert_same_rows, duckdb_rows
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.modeling import forest, grid, models
from claimlens.plans import modeling, modeling_sql


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_matches_reference_sql(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    assert_same_rows(modeling.train_test_split(spark, d), duckdb_rows(modeling_sql.TRAIN_TEST_SPLIT_SQL, d))
    assert_same_rows(modeling.training_set(spark, d), duckdb_rows(modeling_sql.TRAINING_SET_SQL, d))


def test_split_ignores_partitioning(spark, sf01):
    a = modeling.train_test_split(spark, sf01)
    b = a.repartition(5, "hcpcs_code")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.where("split = 'test'").count() / a.count()
    assert 0.15 < share < 0.25


def _train_arrays(spark, d, side="train"):
    rows = modeling.train_test_split(spark, d).where(f"split = '{side}'").collect()
    x = np.array([[r.total_services, float(r.total_beneficiaries), r.avg_submitted_charge] for r in rows])
    y = np.array([r.avg_medicare_payment for r in rows])
    return x, y


def test_linear_fit_matches_least_squares(spark, sf01):
    x, y = _train_arrays(spark, sf01)
    design = np.column_stack([np.ones(len(x)), x])
    want, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = modeling.linear_regression_fit(spark, sf01).first()
    assert got.train_rows == len(y)
    np.testing.assert_allclose(
        [got.intercept, got.coef_total_services, got.coef_total_beneficiaries, got.coef_avg_submitted_charge],
        want,
        rtol=1e-6,
        atol=1e-9,
    )


def test_metrics_match_predictions(spark, sf01):
    preds = modeling.batch_prediction(spark, sf01).collect()
    e = np.array([p.residual for p in preds])
    y = np.array([p.avg_medicare_payment for p in preds])
    m = modeling.regression_metrics(spark, sf01).first()
    assert m.test_rows == len(e)
    assert m.r2 == pytest.approx(1 - (e**2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-9)
    assert m.rmse == pytest.approx(np.sqrt((e**2).mean()), rel=1e-9)
    assert m.mae == pytest.approx(np.abs(e).mean(), rel=1e-9)
    assert m.rmse >= m.mae >= 0


def test_trees_beat_the_mean_and_stay_in_label_range(spark, sf01):
    _, y_train = _train_arrays(spark, sf01)
    for query in (modeling.random_forest_fit, modeling.gradient_boosting_fit):
        preds = query(spark, sf01).collect()
        y = np.array([p.avg_medicare_payment for p in preds])
        p = np.array([p.prediction for p in preds])
        r2 = 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert r2 > 0
        if query is modeling.random_forest_fit:
            assert p.min() >= y_train.min() - 1e-9 and p.max() <= y_train.max() + 1e-9


def test_boosting_train_error_never_increases(spark, sf01):
    rows = modeling.boosting_stage_metrics(spark, sf01).orderBy("stage").collect()
    assert [r.stage for r in rows] == list(range(1, 101))
    for a, b in zip(rows, rows[1:]):
        assert b.train_rmse <= a.train_rmse * (1 + 1e-9)


def test_compare_best_and_reload(spark, sf01, work_dir):
    metrics = {r.model: r for r in modeling.train_and_compare_models(spark, sf01, work_dir).collect()}
    assert list(metrics) == ["linear_regression", "random_forest", "gradient_boosting"]
    lin = modeling.regression_metrics(spark, sf01).first()
    assert metrics["linear_regression"].r2 == lin.r2
    for m in metrics.values():
        assert m.r2 <= 1 and m.rmse >= m.mae >= 0
    best = modeling.best_trained_model(spark, sf01).first()
    assert best.model in metrics and all(m.r2 <= best.r2 for m in metrics.values())

    reload = modeling.model_save_reload(spark, sf01, f"{work_dir}/reload")
    assert reload.where("prediction_before <> prediction_after").count() == 0
    linear = reload.where("model = 'linear_regression'").select("provider_id", "hcpcs_code", "prediction_before")
    batch = modeling.batch_prediction(spark, sf01).select("provider_id", "hcpcs_code", "prediction")
    assert sorted(map(tuple, linear.collect())) == sorted(map(tuple, batch.collect()))


def test_run_log_only_grows(spark, sf01, work_dir):
    before = {r.run_id for r in spark.read.parquet(f"{sf01}/model_runs.parquet").collect()}
    log = modeling.run_log_append(spark, sf01, work_dir).collect()
    new = [r for r in log if r.run_id not in before]
    assert len(log) == len(before) + 3 and len(new) == 3
    for r in new:
        assert re.fullmatch("[0-9a-f]{32}", r.run_id)
        assert r.status == "FINISHED" and r.test_size == 0.2 and r.start_time <= r.end_time
        assert r.experiment_name == "payment-model-quarterly" and r.model == r.run_name
    again = modeling.run_log_append(spark, sf01, work_dir).count()
    assert again == len(before) + 6


def test_outliers_are_beyond_three_sigma(spark, sf01):
    out = modeling.payment_outliers(spark, sf01).collect()
    assert out and all(abs(r.z) > 3 - 1e-6 for r in out)
    scored = modeling.score_claims_with_best_model(spark, sf01)
    assert scored.count() == modeling.training_set(spark, sf01).count()
    assert scored.select("model").distinct().count() == 1


def _priced_rows(spark, n):
    x = [(F.rand(i) * 1000).alias(c) for i, c in enumerate(schemas.FEATURES)]
    return spark.range(n).select(*x).withColumn(schemas.LABEL, F.col(schemas.FEATURES[2]) / 4 + F.rand(9))


def _counted_rows(spark):
    """500 rows, and how many of them have been read so far."""
    rows = spark.range(500).selectExpr(*(f"cast(id * {k} % 97 as double) {c}" for k, c in enumerate([*schemas.FEATURES, schemas.LABEL], 3)))
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(count, rows.schema), read


def test_a_linear_fit_reads_its_rows_for_their_number_and_once_for_all_passes(spark):
    rows, read = _counted_rows(spark)
    models.fit_linear(rows)
    assert read.value == 2 * 500


def test_fits_that_share_their_rows_read_them_once_more_for_the_cells_only(spark):
    rows, read = _counted_rows(spark)
    with models.TrainingRows(rows) as shared:
        models.fit("linear_regression", shared)
        models.fit("random_forest", shared, trees=2)
        models.fit("gradient_boosting", shared, trees=1)
    assert read.value == 3 * 500


def test_cells_stand_for_every_row(spark):
    rows = _priced_rows(spark, 60_000)
    cells = grid.cells(grid.binner(rows).transform(rows)).collect()
    assert len(cells) <= grid.BINS**3
    assert sum(c.weight for c in cells) == 60_000
    total = rows.agg(F.sum(schemas.LABEL)).first()[0]
    assert sum(c.weight * c[schemas.LABEL] for c in cells) == pytest.approx(total)


def test_boosting_splits_keep_the_order_of_values_and_errors_are_those_of_rows(spark):
    rows = _priced_rows(spark, 5_000)
    model = models.fit("gradient_boosting", rows, trees=3)
    assert " in {" not in models.final_stage(model)._call_java("toDebugString")
    found = models.regression_metrics(models.predict(model, rows)).first()
    assert models.stage_rmse(model, rows)[-1] == pytest.approx(found.rmse)


def test_forest_draws_every_row_about_once_for_each_tree(spark):
    rows = _priced_rows(spark, 20_000).withColumn("bin", F.floor(F.col(schemas.FEATURES[2]) / 100))
    drawn = forest.bootstrap_totals(rows, ["bin"], schemas.LABEL, [10], 20, 1).groupBy("tree").agg(F.sum("rows").alias("n")).collect()
    assert len(drawn) == 20 and len({r.n for r in drawn}) > 1
    assert all(abs(r.n - 20_000) < 1_000 for r in drawn)


def test_a_tree_splits_where_the_error_falls_most():
    rows, totals = np.ones((3, 4)), np.zeros((3, 4))
    totals[:, 2:] = 8
    totals[2, 3] = 9
    leaves = sorted(forest.grow(rows, totals, 1))
    assert leaves == [[0, 3, 0, 2, 0], [0, 3, 2, 4, pytest.approx(49 / 6)]]
