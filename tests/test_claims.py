"""Claims curation, star schema and reports against reference SQL run in DuckDB."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duckdb_rows

from claimlens.plans import claims, claims_sql
from claimlens.sources.sinks import read_dataset

CASES = [
    (claims.claim_measures, claims_sql.CLAIM_MEASURES_SQL),
    (claims.curated_claims, claims_sql.CURATED_CLAIMS_SQL),
    (claims.rejected_rows_by_reason, claims_sql.REJECTED_ROWS_BY_REASON_SQL),
    (claims.dim_provider, claims_sql.DIM_PROVIDER_SQL),
    (claims.dim_procedure, claims_sql.DIM_PROCEDURE_SQL),
    (claims.fact_claims, claims_sql.FACT_CLAIMS_SQL),
    (claims.fact_with_provider, claims_sql.FACT_WITH_PROVIDER_SQL),
    (claims.revenue_by_provider_type, claims_sql.REVENUE_BY_PROVIDER_TYPE_SQL),
    (claims.revenue_by_state, claims_sql.REVENUE_BY_STATE_SQL),
    (claims.revenue_by_type_and_state, claims_sql.REVENUE_BY_TYPE_AND_STATE_SQL),
    (claims.top_providers_by_payment, claims_sql.TOP_PROVIDERS_BY_PAYMENT_SQL),
    (claims.providers_per_type, claims_sql.PROVIDERS_PER_TYPE_SQL),
    (claims.providers_per_state, claims_sql.PROVIDERS_PER_STATE_SQL),
    (claims.revenue_by_procedure, claims_sql.REVENUE_BY_PROCEDURE_SQL),
    (claims.drug_vs_nondrug_revenue, claims_sql.DRUG_VS_NONDRUG_REVENUE_SQL),
    (claims.payment_ratio_by_provider_type, claims_sql.PAYMENT_RATIO_BY_PROVIDER_TYPE_SQL),
    (claims.provider_payment_summary, claims_sql.PROVIDER_PAYMENT_SUMMARY_SQL),
    (claims.place_of_service_mix, claims_sql.PLACE_OF_SERVICE_MIX_SQL),
    (claims.procedure_charge_spread, claims_sql.PROCEDURE_CHARGE_SPREAD_SQL),
    (claims.charge_histogram, claims_sql.CHARGE_HISTOGRAM_SQL),
    (claims.claims_partition_counts, claims_sql.CLAIMS_PARTITION_COUNTS_SQL),
    (claims.provider_type_share_by_state, claims_sql.PROVIDER_TYPE_SHARE_BY_STATE_SQL),
    (claims.charge_to_allowed_by_procedure, claims_sql.CHARGE_TO_ALLOWED_BY_PROCEDURE_SQL),
    (claims.standardized_payment_gap_by_state, claims_sql.STANDARDIZED_PAYMENT_GAP_BY_STATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, query, sql, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(query(spark, data_dir), duckdb_rows(sql, data_dir))


def test_top_lists_keep_order(spark, sf01):
    for query, sql in [
        (claims.revenue_by_provider_type, claims_sql.REVENUE_BY_PROVIDER_TYPE_SQL),
        (claims.revenue_by_state, claims_sql.REVENUE_BY_STATE_SQL),
    ]:
        got = [tuple(r) for r in query(spark, sf01).collect()]
        want = duckdb_rows(sql, sf01).rows
        assert got == want


def test_rejected_rows_add_up(spark, sf01, work_dir):
    counts = claims.rejected_rows_by_reason(spark, sf01, quarantine_path=f"{work_dir}/quarantine")
    raw = spark.read.parquet(f"{sf01}/raw_claims.parquet").count()
    curated = claims.curated_claims(spark, sf01).count()
    assert sum(r["rows"] for r in counts.collect()) == raw - curated
    assert read_dataset(spark, f"{work_dir}/quarantine").count() == raw - curated


def test_dashboard_feed_publishes_json_arrays(spark, sf01, work_dir):
    import json

    from claimlens.sources.versions import current_version

    feeds = claims.revenue_dashboard_feed(spark, sf01, work_dir).orderBy("feed", "rank").collect()
    for name in ("provider_type", "state"):
        rows = [r for r in feeds if r.feed == name]
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        text = "".join(r.value for r in spark.read.text(current_version(spark, f"{work_dir}/{name}")).collect())
        records = json.loads(text)
        assert [(rec[name], rec["total_payment"]) for rec in records] == [(r.label, r.total_payment) for r in rows]
        for r in rows:
            assert json.loads(r.record) == {name: r.label, "total_payment": r.total_payment}
            assert r.short_label == (r.label if r.label is None or len(r.label) <= 20 else r.label[:20] + "...")
