"""Sketch-based aggregates with stated error bounds.

Spark's ``percentile_approx`` (a Greenwald-Khanna summary) and
``approx_count_distinct`` (HyperLogLog++) merge partial sketches map-side,
so a hot group never lands whole on one task and memory per group is fixed
by the accuracy, not by the group's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# approx_count_distinct relative standard deviation.
DISTINCT_RSD = 0.01


def _usable(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def quantiles_by(df: DataFrame, key: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Exact count of usable values and approximate quantiles per group.

    Nulls and NaN are left out of both; a group without usable values keeps
    its row with count 0 and null quantiles.
    """
    usable = _usable(value)
    q = F.percentile_approx(F.when(usable, F.col(value)), list(probs.values()), QUANTILE_ACCURACY)
    grouped = df.groupBy(key).agg(F.count_if(usable).alias("rows"), q.alias("_q"))
    return grouped.select(key, "rows", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def distinct_by(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(value, DISTINCT_RSD).alias(out)
    )


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, out: str = "approx_rows") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    The per-key counts come from a map-side combined group-by, so only one
    partial count per key and partition crosses the shuffle; for a key of
    bounded cardinality such as a procedure code this is cheaper than a
    sketch and the counts are exact, which meets any error bound. The total
    row count is a scalar subquery: one global count, evaluated once.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(out))
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col(out) >= F.lit(share) * total)
