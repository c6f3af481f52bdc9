"""Profiling, quality checks, approximate aggregates and run-log queries."""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict

import pytest
from compare import assert_same_rows, duckdb_rows

from claimlens.plans import claims, claims_sql, runs, runs_sql

CASES = [
    (claims.profile_shape, claims_sql.PROFILE_SHAPE_SQL),
    (claims.profile_nulls, claims_sql.PROFILE_NULLS_SQL),
    (claims.profile_stats, claims_sql.PROFILE_STATS_SQL),
    (claims.profile_text_stats, claims_sql.PROFILE_TEXT_STATS_SQL),
    (claims.duplicate_raw_rows, claims_sql.DUPLICATE_RAW_ROWS_SQL),
    (claims.provider_attribute_conflicts, claims_sql.PROVIDER_ATTRIBUTE_CONFLICTS_SQL),
    (claims.approx_top_procedures, claims_sql.APPROX_TOP_PROCEDURES_SQL),
    (runs.best_model, runs_sql.BEST_MODEL_SQL),
    (runs.latest_run_per_model, runs_sql.LATEST_RUN_PER_MODEL_SQL),
    (runs.run_history_by_quarter, runs_sql.RUN_HISTORY_BY_QUARTER_SQL),
    (runs.r2_trend_by_quarter, runs_sql.R2_TREND_BY_QUARTER_SQL),
    (runs.ml_results_feed, runs_sql.ML_RESULTS_FEED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(query(spark, data_dir), duckdb_rows(sql, data_dir))


def test_profile_schema_lists_declared_types(spark, sf01):
    rows = claims.profile_schema(spark, sf01).collect()
    assert len(rows) == 28
    types = {r.column_name: r.data_type for r in rows}
    assert types["Rndrng_NPI"] == "bigint" and types["Tot_Srvcs"] == "double" and types["HCPCS_Cd"] == "string"
    assert [r.position for r in rows] == list(range(1, 29))


def test_profile_sample_rows_come_from_the_table(spark, sf01):
    sample = claims.profile_sample(spark, sf01, 5).collect()
    raw = Counter(tuple(r) for r in spark.read.parquet(f"{sf01}/raw_claims.parquet").collect())
    assert len(sample) == 5
    for row, n in Counter(tuple(r) for r in sample).items():
        assert raw[row] >= n


def test_profile_on_empty_table(spark, sf01):
    from claimlens.operators import profiling
    from claimlens.sources.tables import read_raw_claims

    empty = read_raw_claims(spark, sf01).limit(0)
    assert {r.null_count for r in profiling.null_counts(empty).collect()} == {0}
    assert profiling.shape(empty).collect()[0].rows == 0
    stats = profiling.text_stats(empty).collect()
    assert len(stats) == 19 and all(r["count"] == 0 and r["min"] is None for r in stats)


def _groups(spark, data_dir, key, value):
    groups = defaultdict(list)
    for r in claims.curated_claims(spark, data_dir).select(key, value).collect():
        if r[1] is not None and not math.isnan(r[1]):
            groups[r[0]].append(r[1])
        else:
            groups.setdefault(r[0], [])
    return groups


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    below = bisect.bisect_left(values, v)
    at_most = bisect.bisect_right(values, v)
    return v in values and below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payment_quantiles_within_rank_bounds(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    groups = _groups(spark, d, "provider_type", "avg_medicare_payment")
    out = claims.approx_payment_quantiles_by_type(spark, d).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[r.provider_type]
        assert r.rows == len(vals)
        if not vals:
            assert r.p50 is None and r.p90 is None
            continue
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_median_charge_within_rank_bounds(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    groups = _groups(spark, d, "hcpcs_code", "avg_submitted_charge")
    out = claims.approx_median_charge_by_procedure(spark, d).collect()
    assert len(out) == len(groups)
    for r in out:
        assert r.rows == len(groups[r.hcpcs_code])
        assert _rank_ok(groups[r.hcpcs_code], r.median_charge, 0.5)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_codes_within_five_percent(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    exact = duckdb_rows(
        f"SELECT state, count(*), count(DISTINCT hcpcs_code) FROM ({claims_sql.CURATED_CLAIMS_SQL}) c GROUP BY state", d
    ).rows
    want = {s: (n, k) for s, n, k in exact}
    out = claims.approx_distinct_procedures_by_state(spark, d).collect()
    assert len(out) == len(want)
    for r in out:
        n, k = want[r.state]
        assert r.rows == n
        assert abs(r.distinct_codes - k) <= 0.05 * k


def test_best_model_ties_go_to_the_later_model(spark):
    from claimlens.operators.runs import flag_best

    # Made-up metric rows: an exact tie on r2, then NaN and null, which rank lowest.
    rows = [("linear_regression", 0.9), ("random_forest", 0.9), ("gradient_boosting", 0.5)]
    best = flag_best(spark.createDataFrame(rows, "model string, r2 double")).where("is_best").collect()
    assert [r.model for r in best] == ["random_forest"]
    rows = [("linear_regression", float("nan")), ("random_forest", None), ("gradient_boosting", -3.0)]
    best = flag_best(spark.createDataFrame(rows, "model string, r2 double")).where("is_best").collect()
    assert [r.model for r in best] == ["gradient_boosting"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dimension_keys_are_unique_and_cover_the_fact(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    for dim, key in ((claims.dim_provider, "provider_id"), (claims.dim_procedure, "hcpcs_code")):
        df = dim(spark, d)
        assert df.count() == df.select(key).distinct().count()
        assert claims.fact_claims(spark, d).join(df, key, "left_anti").count() == 0
    assert claims.fact_with_provider(spark, d).count() == claims.fact_claims(spark, d).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_duration_outliers_brute_force(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    groups = defaultdict(list)
    for r in spark.read.parquet(f"{d}/model_runs.parquet").collect():
        if r.status == "FINISHED" and r.end_time is not None:
            groups[(r.experiment_name, r.model)].append(((r.end_time - r.start_time).total_seconds() / 60, r.run_id))
    out = {r.run_id: r for r in runs.run_duration_outliers(spark, d).collect()}
    for key, items in groups.items():
        flagged = [o for o in out.values() if (o.experiment_name, o.model) == key]
        if not flagged:
            continue
        median = flagged[0].median_minutes
        values = [m for m, _ in items]
        assert _rank_ok(values, min(values, key=lambda v: abs(v - median)), 0.5)
        for minutes, run_id in items:
            if minutes > 3 * median + 1e-9:
                assert run_id in out
            elif minutes < 3 * median - 1e-9:
                assert run_id not in out
