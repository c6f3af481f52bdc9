"""Data-quality checks: repeated raw rows and providers with conflicting attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens import schemas


def duplicate_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows occurring at least twice, with their number of copies.

    Grouping treats two nulls as equal and compares text exactly. The
    partial aggregate already merges repeats inside each map partition.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) >= 2)


def provider_attribute_conflicts(curated: DataFrame) -> DataFrame:
    """Providers whose curated rows carry two or more attribute variants.

    Level one reduces rows to distinct (provider, variant) pairs with a
    count; level two counts variants and distinct states and types.
    """
    attrs = schemas.PROVIDER_ATTRIBUTES
    variants = curated.groupBy("provider_id", *attrs).agg(F.count(F.lit(1)).alias("rows"))
    return (
        variants.groupBy("provider_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("rows").alias("rows"),
            F.count_distinct("state").alias("states"),
            F.count_distinct("provider_type").alias("types"),
        )
        .where(F.col("variants") >= 2)
    )
