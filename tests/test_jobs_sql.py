"""Writing jobs whose returned rows are stated by reference SQL: publish, CSV, profile, warehouse, leaderboard."""

from __future__ import annotations

from pathlib import Path

from compare import assert_same_rows, duckdb_rows

from claimlens.plans import claims, claims_sql, publish, runs_sql
from claimlens.streaming import aggregates


def test_publish_returns_the_curated_rows(spark, sf01, work_dir):
    assert_same_rows(publish.curate_and_publish(spark, sf01, work_dir), duckdb_rows(claims_sql.CURATED_CLAIMS_SQL, sf01))


def test_raw_csv_roundtrip_matches_the_table(spark, sf01, work_dir):
    got = publish.raw_csv_roundtrip(spark, sf01, work_dir)
    assert_same_rows(got, duckdb_rows(claims_sql.RAW_CSV_ROUNDTRIP_SQL, sf01))


def test_profile_raw_claims(spark, sf01, work_dir):
    got = claims.profile_raw_claims(spark, sf01, work_dir)
    assert_same_rows(got, duckdb_rows(claims_sql.PROFILE_RAW_CLAIMS_SQL, sf01))


def test_warehouse_load_counts_and_sql(spark, sf01, work_dir):
    assert_same_rows(publish.warehouse_load(spark, sf01, f"{work_dir}/a"), duckdb_rows(claims_sql.WAREHOUSE_LOAD_SQL, sf01))
    got = publish.warehouse_sql(spark, sf01, out_dir=f"{work_dir}/b")
    assert_same_rows(got, duckdb_rows(claims_sql.PAYMENT_PER_SERVICE_SQL, sf01))


def test_loaded_tables_answer_without_being_rebuilt(spark, sf01, work_dir):
    publish.warehouse_load(spark, sf01, work_dir)
    files = lambda: sorted(str(p) for p in Path(work_dir).rglob("*.parquet"))
    before = files()
    spark.sql(f"DROP TABLE {publish.WAREHOUSE_DATABASE}.fact_claims")
    for statement in (publish.PAYMENT_PER_SERVICE_STATEMENT, f"SELECT count(*) FROM {publish.WAREHOUSE_DATABASE}.dim_provider"):
        assert publish.query_warehouse(spark, f"{work_dir}/tables", statement).count() > 0
    assert files() == before


def test_stream_leaderboard_matches_sql(spark, sf01, work_dir):
    got = aggregates.stream_model_leaderboard(spark, sf01, work_dir)
    assert_same_rows(got, duckdb_rows(runs_sql.BEST_MODEL_SQL, sf01))
