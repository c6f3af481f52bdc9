"""Feature values cut into bins, and the few cells that the bins of all features make.

A tree learner compares binned features only, so rows in the same cell always
end in the same leaf, and their number and label sum say all that a split by
squared error needs. There are at most ``BINS`` to the power of the number of
features such cells, however many rows there are.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens import schemas

BINS = 32
BIN_COLUMNS = [f"{name}_bin" for name in schemas.FEATURES]
# Values are counted in groups that differ by a ten-thousandth of their size.
DIGITS = 4


def value_counts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``feature``, ``low``, ``high`` and ``n`` for each group of nearly equal values of each column."""
    pairs = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(c).cast("double").alias("x")) for i, c in enumerate(columns)])
    x = F.col("x")
    size = F.round(F.signum(x) * F.log1p(F.abs(x)), DIGITS)
    groups = rows.select(F.inline(pairs)).groupBy("feature", size.alias("size"))
    return groups.agg(F.min("x").alias("low"), F.max("x").alias("high"), F.count("x").alias("n"))


def cut_points(groups: list[tuple[float, float, int]], bins: int = BINS) -> list[float]:
    """Cuts between neighbouring groups of values (lowest, highest, rows), for bins of about equal size."""
    groups = sorted(groups)
    middles = [(a[1] + b[0]) / 2 for a, b in zip(groups, groups[1:])]
    if len(middles) < bins:
        return middles
    step = sum(n for *_, n in groups) / bins
    cuts, seen, target = [], groups[0][2], step
    for middle, (*_, n) in zip(middles, groups[1:]):
        if abs(seen - target) < abs(seen + n - target):
            cuts.append(middle)
            target += step
        seen += n
    return cuts[: bins - 1]


def binner(rows: DataFrame) -> Bucketizer:
    """Bins of every feature, from the counts of all values in ``rows``."""
    found: list[list[tuple[float, float, int]]] = [[] for _ in schemas.FEATURES]
    for feature, _, low, high, n in value_counts(rows, schemas.FEATURES).collect():
        found[feature].append((low, high, n))
    # A feature of one value has no cut; the one at 0 changes nothing.
    splits = [[float("-inf"), *(cut_points(groups) or [0.0]), float("inf")] for groups in found]
    return Bucketizer(splitsArray=splits, inputCols=schemas.FEATURES, outputCols=BIN_COLUMNS, handleInvalid="error")


def cells(binned: DataFrame, label: str = schemas.LABEL) -> DataFrame:
    """One row per occupied cell: its bins, mean ``label``, number of rows as ``weight``, and ``spread`` within it."""
    y = F.col(label).cast("double")
    # As plain numbers the bins keep their order; the binner marks them as categories without one.
    bins = [(F.col(c) + 0.0).alias(c) for c in BIN_COLUMNS]
    return binned.groupBy(*bins).agg(
        F.avg(y).alias(label), F.count(F.lit(1)).cast("double").alias("weight"), (F.var_pop(y) * F.count(F.lit(1))).alias("spread")
    )
