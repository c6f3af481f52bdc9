"""Curation, star-schema and report queries over a data folder's raw claims.

Each function takes a Spark session and the folder holding ``raw_claims``
and returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import curate as cur
from claimlens.operators import approx, profiling, quality, reports, star
from claimlens.session import new_work_dir
from claimlens.sources.sinks import write_dataset, write_json_array
from claimlens.sources.tables import read_raw_claims, read_table


def curated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.curate(read_raw_claims(spark, data_dir))


def claim_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cur.claim_measures(read_raw_claims(spark, data_dir))


def rejected_rows_by_reason(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rejected raw rows counted by first failing reason.

    The rejected rows, with their reason, are first written as a new
    version of the quarantine dataset at ``quarantine_path`` (by default a
    fresh folder under the shared work root) and the counts are taken from
    that copy, so the quarantine and the report always agree.
    """
    quarantine_path = quarantine_path or new_work_dir(spark, "quarantine")
    written = write_dataset(cur.rejected_rows(read_raw_claims(spark, data_dir)), quarantine_path)
    return cur.rejected_counts(spark.read.parquet(written))


def dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_provider(curated_claims(spark, data_dir))


def dim_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_procedure(curated_claims(spark, data_dir))


def fact_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.fact_claims(curated_claims(spark, data_dir))


def fact_with_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact joined with the provider dimension.

    The dimension is written first: joined from its files, a provider with
    very many rows is split over tasks, which an aggregate in the same stage
    would prevent.
    """
    curated = curated_claims(spark, data_dir)
    path = new_work_dir(spark, "dim-provider")
    star.dim_provider(curated).write.parquet(path)
    return star.fact_with_provider(star.fact_claims(curated), spark.read.parquet(path))


def revenue_by_provider_type(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.revenue_top(reports.provider_rollup(curated_claims(spark, data_dir)), "provider_type", k)


def revenue_by_state(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.revenue_top(reports.provider_rollup(curated_claims(spark, data_dir)), "state", k)


def revenue_by_type_and_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_type_and_state(reports.provider_rollup(curated_claims(spark, data_dir)))


def top_providers_by_payment(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_providers(reports.provider_rollup(curated_claims(spark, data_dir)), k)


def providers_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.providers_per(dim_provider(spark, data_dir), "provider_type")


def providers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.providers_per(dim_provider(spark, data_dir), "state")


def revenue_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_by_procedure(curated_claims(spark, data_dir))


def drug_vs_nondrug_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.drug_vs_nondrug_revenue(curated_claims(spark, data_dir))


def payment_ratio_by_provider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_ratio_by_provider_type(curated_claims(spark, data_dir))


def provider_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.provider_payment_summary(curated_claims(spark, data_dir))


def place_of_service_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.place_of_service_mix(curated_claims(spark, data_dir))


def procedure_charge_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.procedure_charge_spread(curated_claims(spark, data_dir))


def charge_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.charge_histogram(curated_claims(spark, data_dir))


def claims_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.claims_partition_counts(curated_claims(spark, data_dir))


def revenue_dashboard_feed(spark: SparkSession, data_dir: str, publish_dir: str | None = None) -> DataFrame:
    """Both dashboard revenue feeds as ranked chart records.

    Each feed is also published as a JSON array of its records, a new
    version under ``<publish_dir>/provider_type`` and ``<publish_dir>/state``
    (by default a fresh folder under the shared work root). The feeds are
    computed once, written as Parquet, and both the arrays and the returned
    rows come from that copy, so they always agree.
    """
    publish_dir = publish_dir or new_work_dir(spark, "feeds")
    rollup = reports.provider_rollup(curated_claims(spark, data_dir))
    by_type = reports.dashboard_feed("provider_type", reports.revenue_top(rollup, "provider_type"), "provider_type")
    by_state = reports.dashboard_feed("state", reports.revenue_top(rollup, "state"), "state")
    feeds = spark.read.parquet(write_dataset(by_type.unionByName(by_state), f"{publish_dir}/records"))
    for name in ("provider_type", "state"):
        write_json_array(feeds.where(F.col("feed") == name), "record", "rank", f"{publish_dir}/{name}")
    return feeds


# Profiling -------------------------------------------------------------------


def profile_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.shape(read_raw_claims(spark, data_dir))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types as the table's files have them."""
    return profiling.schema_table(read_table(spark, data_dir, "raw_claims"))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(read_raw_claims(spark, data_dir))


def profile_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_stats(read_raw_claims(spark, data_dir))


def profile_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.text_stats(read_raw_claims(spark, data_dir))


def profile_sample(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return profiling.sample(read_raw_claims(spark, data_dir), n)


# Data quality ----------------------------------------------------------------


def duplicate_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows(read_raw_claims(spark, data_dir))


def provider_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.provider_attribute_conflicts(curated_claims(spark, data_dir))


# Approximate aggregates ------------------------------------------------------


def approx_payment_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.quantiles_by(
        curated_claims(spark, data_dir), "provider_type", "avg_medicare_payment", {"p50": 0.5, "p90": 0.9}
    )


def approx_median_charge_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.quantiles_by(
        curated_claims(spark, data_dir), "hcpcs_code", "avg_submitted_charge", {"median_charge": 0.5}
    )


def approx_distinct_procedures_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.distinct_by(curated_claims(spark, data_dir), "state", "hcpcs_code", "distinct_codes")


def approx_top_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitters(curated_claims(spark, data_dir), "hcpcs_code", 0.01, "approx_rows")


def profile_raw_claims(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Profile the raw claims before curation.

    Writes the shape, five untruncated sample rows, numeric statistics and
    text statistics under ``report_dir`` (by default a fresh folder under
    the shared work root) and returns one row per column with its position,
    SQL type, null count and non-null count, all from one pass.
    """
    report_dir = report_dir or new_work_dir(spark, "profile")
    raw = read_raw_claims(spark, data_dir)
    write_dataset(profiling.shape(raw), f"{report_dir}/shape")
    write_dataset(profiling.sample(raw, 5), f"{report_dir}/sample")
    write_dataset(profiling.numeric_stats(raw), f"{report_dir}/numeric_stats")
    write_dataset(profiling.text_stats(raw), f"{report_dir}/text_stats")
    return profiling.null_counts(raw, with_schema=True)


# Further reports -------------------------------------------------------------


def provider_type_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.provider_type_share_by_state(curated_claims(spark, data_dir))


def charge_to_allowed_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.charge_to_allowed_by_procedure(curated_claims(spark, data_dir))


def standardized_payment_gap_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.standardized_payment_gap_by_state(curated_claims(spark, data_dir))


def provider_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.provider_price_index(curated_claims(spark, data_dir))
