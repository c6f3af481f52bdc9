"""Star schema cut from the curated claims: two dimensions and the fact.

A dimension keeps one whole row per key: the smallest row when its
attributes are compared in declared order, nulls first. ``min`` over a
struct does exactly that and, unlike ``dropDuplicates``, is deterministic.
It is a regular aggregate, so Spark combines map-side before the shuffle:
a provider or code holding a third of all rows still sends one candidate
row per map partition, never the whole group to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens import schemas


def smallest_row_per_key(
    df: DataFrame, key: str, attributes: list[str], sums: dict[str, str] | None = None
) -> DataFrame:
    """One row per distinct ``key``: the smallest whole row of ``attributes``.

    Struct comparison is field by field in order with nulls first, and
    strings compare by UTF-8 bytes, which is Unicode code point order.

    Written as two levels: distinct (key, attributes) variants with their
    row counts, then the struct ``min`` per key. With ``sums`` (output name
    -> input column) the first level is a map-side hash aggregate that also
    carries per-key sums and a ``rows`` count. Without sums, Catalyst drops
    the first level (``min`` ignores duplicates) and runs a sort-based
    partial ``min`` per map task instead; both shapes combine map-side, so a
    hot key still sends one candidate row per map task, and both measured
    the same on 1.2 million rows.
    """
    sums = sums or {}
    variants = df.groupBy(key, *attributes).agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(src).alias(name) for name, src in sums.items()]
    )
    packed = variants.groupBy(key).agg(
        F.min(F.struct(*[F.col(a) for a in attributes])).alias("_row"),
        F.sum("rows").alias("rows"),
        *[F.sum(name).alias(name) for name in sums],
    )
    cols = [key, *[F.col(f"_row.{a}").alias(a) for a in attributes]]
    if sums:
        cols += ["rows", *sums]
    return packed.select(*cols)


def dim_provider(curated: DataFrame) -> DataFrame:
    return smallest_row_per_key(curated, "provider_id", schemas.PROVIDER_ATTRIBUTES)


def dim_procedure(curated: DataFrame) -> DataFrame:
    return smallest_row_per_key(curated, "hcpcs_code", schemas.PROCEDURE_ATTRIBUTES)


def fact_claims(curated: DataFrame) -> DataFrame:
    """The two keys and ten measures of every curated row; repeats kept."""
    return curated.select(*schemas.FACT_NAMES)


def fact_with_provider(fact: DataFrame, providers: DataFrame) -> DataFrame:
    """Inner equi-join of the fact with the provider dimension on provider_id.

    No broadcast is forced: the dimension grows with the data, so the join
    strategy is left to Catalyst and AQE, which broadcast it only when its
    measured size is under the broadcast threshold.
    """
    return fact.join(providers, on="provider_id", how="inner").select(
        *schemas.FACT_NAMES, *schemas.PROVIDER_ATTRIBUTES
    )
