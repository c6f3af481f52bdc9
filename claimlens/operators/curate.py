"""Curation of raw provider-and-service rows.

drop unused columns -> snake-case names -> fill unknown names -> derived
totals and ratio -> partition-key copies -> validity filter.

All steps are narrow projections and one filter, so they fuse into a single
whole-stage-codegen stage over the scan and never shuffle. The filter only
references raw measure columns, so Catalyst pushes it into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.functions import guarded_ratio, money_round

MIN_BENEFICIARIES = 11


def standardize_columns(raw: DataFrame) -> DataFrame:
    """Drop the eight unused raw columns and rename the rest to snake case."""
    kept = raw.drop(*schemas.DROPPED_RAW_COLUMNS)
    return kept.withColumnsRenamed({k: v for k, v in schemas.RENAMES.items() if k in kept.columns})


def fill_unknown(df: DataFrame) -> DataFrame:
    """Null first names and credentials become ``Unknown``; empty strings stay."""
    return df.fillna(schemas.UNKNOWN_FILL)


def derive_measures(df: DataFrame) -> DataFrame:
    """Charge and payment totals (2 decimals) and the payment ratio (4 decimals)."""
    return df.withColumns(
        {
            "total_submitted_charge": money_round(F.col("total_services") * F.col("avg_submitted_charge"), 2),
            "total_medicare_payment": money_round(F.col("total_services") * F.col("avg_medicare_payment"), 2),
            "payment_ratio": guarded_ratio("avg_medicare_payment", "avg_submitted_charge", 4),
        }
    )


def copy_partition_keys(df: DataFrame) -> DataFrame:
    """Keep provider type and state inside the data files of a partitioned write."""
    return df.withColumns({copy: F.col(src) for copy, src in schemas.PARTITION_KEY_COPIES.items()})


def validity_condition(
    charge: str = "avg_submitted_charge",
    services: str = "total_services",
    beneficiaries: str = "total_beneficiaries",
    min_beneficiaries: int = MIN_BENEFICIARIES,
) -> Column:
    """Positive charge and services and enough beneficiaries; a null fails, NaN passes.

    NaN is named because file statistics leave it out: a pushed-down ``> 0``
    alone could skip a block whose only passing value is NaN.
    """
    positive = [(F.col(c) > 0) | F.isnan(c) for c in (charge, services)]
    known = F.col(charge).isNotNull() & F.col(services).isNotNull()
    return known & positive[0] & positive[1] & (F.col(beneficiaries) >= min_beneficiaries)


def claim_measures(raw: DataFrame) -> DataFrame:
    """Renamed raw rows with derived measures, before the validity filter."""
    df = copy_partition_keys(derive_measures(fill_unknown(standardize_columns(raw))))
    return df.select(*schemas.CURATED_NAMES)


def filter_valid(df: DataFrame, min_beneficiaries: int = MIN_BENEFICIARIES) -> DataFrame:
    # NULL in any comparison is not true, so the row drops; NaN > 0 holds in Spark.
    return df.where(validity_condition(min_beneficiaries=min_beneficiaries))


def curate(raw: DataFrame, min_beneficiaries: int = MIN_BENEFICIARIES) -> DataFrame:
    """The curated claims: one row per valid raw row, repeats kept, 25 columns."""
    return filter_valid(claim_measures(raw), min_beneficiaries)


# Validity tests in the order a rejected row's reason is chosen.
REJECTION_REASONS = [
    "charge_null",
    "charge_not_positive",
    "services_null",
    "services_not_positive",
    "beneficiaries_null",
    "beneficiaries_below_11",
]


def rejection_reason(min_beneficiaries: int = MIN_BENEFICIARIES) -> Column:
    """First failed validity test of a raw row, in a fixed order; null for a valid row."""
    charge, services, benes = F.col("Avg_Sbmtd_Chrg"), F.col("Tot_Srvcs"), F.col("Tot_Benes")
    tests = [
        charge.isNull(),
        ~(charge > 0),
        services.isNull(),
        ~(services > 0),
        benes.isNull(),
        ~(benes >= min_beneficiaries),
    ]
    expr = F
    for name, failed in zip(REJECTION_REASONS, tests):
        expr = expr.when(failed, F.lit(name))
    return expr


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows the validity filter removes, each with its first failing reason."""
    return raw.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def rejected_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
