"""Training data for the payment models: rows, features, and the reproducible split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.functions import split_bucket

SPLIT_SEED = 42
TEST_PERCENT = 20


def training_rows(fact: DataFrame, keep_keys: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows with a positive payment: three features and the label, led by the columns to ``keep``.

    Spark ranks NaN above every number, so NaN is excluded explicitly, as
    a warehouse comparison would drop it.
    """
    label = F.col(schemas.LABEL)
    cols = [*keep, *(["provider_id", "hcpcs_code"] if keep_keys else [])] + schemas.FEATURES + [schemas.LABEL]
    return fact.where((label > 0) & ~F.isnan(label)).select(*cols)


def features_and_label(rows: DataFrame) -> DataFrame:
    """One ``array<double>`` of the unscaled features and the label per row."""
    return rows.select(
        F.array(*[F.col(c).cast("double") for c in schemas.FEATURES]).alias("features"),
        F.col(schemas.LABEL).cast("double").alias("label"),
    )


def split_rows(rows_with_keys: DataFrame, seed: int = SPLIT_SEED, test_percent: int = TEST_PERCENT) -> DataFrame:
    """Tag each row ``train`` or ``test`` from a hash of its keys and the seed.

    The side depends only on (provider_id, hcpcs_code, seed), so it is the
    same under any partitioning, on every rerun, and rows with equal keys
    never straddle the split. No shuffle and no random state are involved.
    """
    bucket = split_bucket("provider_id", "hcpcs_code", F.lit(str(seed)))
    return rows_with_keys.withColumn("split", F.when(bucket < test_percent, "test").otherwise("train"))
