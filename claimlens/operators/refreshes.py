"""What changes from one quarterly refresh of the claims to the next.

Rows carry the time when they were landed; its calendar quarter in UTC names
their refresh. Windows run over refreshes of one provider or over the few
refreshes themselves, never over a refresh's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.operators import curate
from claimlens.operators.runs import utc_quarter

RECORD_KEY = {"Rndrng_NPI": "provider_id", "HCPCS_Cd": "hcpcs_code", "Place_Of_Srvc": "place_of_service"}
VERSION = ["provider_id", *schemas.PROVIDER_ATTRIBUTES, "from_quarter", "to_quarter"]


def with_quarter(landed: DataFrame) -> DataFrame:
    """The 28 raw columns and the row's ``quarter``."""
    return landed.select(utc_quarter("landed_at").alias("quarter"), *schemas.RAW_NAMES)


def curated_by_quarter(landed: DataFrame) -> DataFrame:
    """Curated rows of every refresh, led by their ``quarter``."""
    renamed = curate.fill_unknown(curate.standardize_columns(with_quarter(landed)))
    measured = curate.copy_partition_keys(curate.derive_measures(renamed))
    return curate.filter_valid(measured.select("quarter", *schemas.CURATED_NAMES))


# Provider history ----------------------------------------------------------------


def provider_versions(curated: DataFrame) -> DataFrame:
    """One version per refresh and provider: the provider dimension's row of that refresh."""
    attributes = F.min(F.struct(*schemas.PROVIDER_ATTRIBUTES)).alias("row")
    rows = curated.groupBy("provider_id", "quarter").agg(attributes)
    return rows.select("provider_id", "row.*", F.col("quarter").alias("from_quarter"), F.col("quarter").alias("to_quarter"))


def merge_versions(versions: DataFrame) -> DataFrame:
    """Join a provider's successive versions with equal attributes, and mark the current one.

    The result can be merged again together with a later refresh's versions:
    only a provider's latest version is then extended or followed by a new one.
    """
    in_time = Window.partitionBy("provider_id").orderBy("from_quarter")
    attributes = F.struct(*schemas.PROVIDER_ATTRIBUTES)
    starts = F.lag(attributes).over(in_time).isNull() | ~F.lag(attributes).over(in_time).eqNullSafe(attributes)
    numbered = versions.select(*VERSION, starts.cast("int").alias("starts"))
    numbered = numbered.withColumn("version", F.sum("starts").over(in_time))
    merged = numbered.groupBy("provider_id", "version", *schemas.PROVIDER_ATTRIBUTES).agg(
        F.min("from_quarter").alias("from_quarter"), F.max("to_quarter").alias("to_quarter")
    )
    latest = F.max("version").over(Window.partitionBy("provider_id"))
    return merged.select(*VERSION, (F.col("version") == latest).alias("is_current"))


# Changed records -----------------------------------------------------------------


def record_contents(landed: DataFrame) -> DataFrame:
    """Per refresh and record key, a fingerprint of its set of distinct rows and their payment.

    A row becomes two 64-bit hashes of its JSON text, in which nulls are left
    out and -0.0 is written like 0.0. Repeats fall away before the hashes are
    combined, and no key's rows are gathered in one place.
    """
    plain = [F.col(n) + 0.0 if t.typeName() == "double" else F.col(n) for n, t in schemas.RAW_COLUMNS]
    text = F.to_json(F.struct(*(c.alias(n) for c, n in zip(plain, schemas.RAW_NAMES))))
    rows = with_quarter(landed).select(
        "quarter",
        *(F.col(raw).alias(name) for raw, name in RECORD_KEY.items()),
        F.xxhash64(text).alias("one"),
        F.xxhash64(text, F.lit(1)).alias("other"),
        (F.col("Tot_Srvcs") * F.col("Avg_Mdcr_Pymt_Amt")).alias("payment"),
    )
    key = ["quarter", *RECORD_KEY.values()]
    distinct = rows.groupBy(*key, "one", "other").agg(F.first("payment").alias("payment"))
    content = F.struct(F.count("*").alias("rows"), F.bit_xor("one").alias("one"), F.bit_xor("other").alias("other"))
    return distinct.groupBy(*key).agg(content.alias("content"), F.sum("payment").alias("payment"))


def quarter_pairs(rows: DataFrame) -> DataFrame:
    """The ``quarter`` of each refresh and the ``previous_quarter``; one row per refresh, few in all."""
    return rows.select("quarter").distinct().withColumn("previous_quarter", F.lag("quarter").over(Window.orderBy("quarter")))


def changed_records(landed: DataFrame) -> DataFrame:
    """Record keys that a refresh added, removed or revised against the one before."""
    contents = record_contents(landed)
    pairs = quarter_pairs(with_quarter(landed)).where("previous_quarter is not null")
    later = contents.join(F.broadcast(pairs.select("quarter")), "quarter").withColumn("side", F.lit("after"))
    earlier = contents.withColumnRenamed("quarter", "previous_quarter").join(F.broadcast(pairs), "previous_quarter")
    both = later.unionByName(earlier.drop("previous_quarter").withColumn("side", F.lit("before")))

    def side(name: str, column: str):
        return F.max(F.when(F.col("side") == name, F.col(column)))

    compared = both.groupBy("quarter", *RECORD_KEY.values()).agg(
        side("before", "content").alias("before"),
        side("after", "content").alias("after"),
        side("before", "payment").alias("payment_before"),
        side("after", "payment").alias("payment_after"),
    )
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("revised")
    differing = compared.where(~F.col("before").eqNullSafe(F.col("after")))
    return differing.select("quarter", *RECORD_KEY.values(), change.alias("change"), "payment_before", "payment_after")


# Trend ---------------------------------------------------------------------------


def claims_trend(curated: DataFrame) -> DataFrame:
    """Services and payment per provider type and refresh, with the growth since the refresh before."""
    groups = curated.groupBy("quarter", "provider_type").agg(
        F.count("*").alias("rows"),
        F.sum("total_services").alias("total_services"),
        F.sum("total_medicare_payment").alias("total_payment"),
    )
    now = groups.join(F.broadcast(quarter_pairs(groups)), "quarter").alias("now")
    before = groups.select("quarter", "provider_type", F.col("total_payment").alias("previous_payment")).alias("before")
    same = (F.col("now.previous_quarter") == F.col("before.quarter")) & F.col("now.provider_type").eqNullSafe(
        F.col("before.provider_type")
    )
    joined = now.join(before, same, "left").select("now.*", "previous_payment")
    return joined.withColumn("growth_factor", F.try_divide("total_payment", "previous_payment"))
