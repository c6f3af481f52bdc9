"""Revenue and mix reports over the curated claims and the star schema.

Reports credited through the provider dimension group by the dimension's
surviving attributes, not by each row's own values. Instead of joining every
fact row to the dimension and then grouping, they roll the curated rows up
to one row per provider in a single aggregation that carries both the
dimension's smallest row and the provider's measure sums. That is the same
result as fact JOIN dim_provider GROUP BY attribute (both are cut from the
same curated rows and every fact row has exactly one match), but it scans
once, shuffles pre-aggregated rows only, and needs no join at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.operators.star import smallest_row_per_key
from claimlens.functions import money_round, power_of_ten_bucket, short_label, sum_rounded


def top_k(df: DataFrame, measure: str, key: str | list[str], k: int = 10) -> DataFrame:
    """The k rows with the largest ``measure``, nulls last; ties to the smaller key, nulls last.

    ``orderBy`` next to ``limit`` plans as TakeOrderedAndProject: each task
    keeps its own top k, so there is no full sort.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [F.desc_nulls_last(measure)] + [F.asc_nulls_last(c) for c in keys]
    return df.orderBy(*order).limit(k)


def provider_rollup(curated: DataFrame) -> DataFrame:
    """One row per provider: its dimension attributes and its fact measure sums.

    Columns: provider_id, the eight provider attributes of the dimension's
    survivor, rows, total_services (unrounded sum) and payment_sum (unrounded
    sum of the already rounded row totals, null when all are null). Rows with
    a null provider_id are left out, as the inner join to the dimension would.
    """
    return smallest_row_per_key(
        curated.where(F.col("provider_id").isNotNull()),
        "provider_id",
        schemas.PROVIDER_ATTRIBUTES,
        sums={"total_services": "total_services", "payment_sum": "total_medicare_payment"},
    )


def revenue_by(rollup: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, services and rounded payment per group of dimension attributes."""
    return rollup.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("total_services").alias("total_services"),
        sum_rounded("payment_sum", 2).alias("total_payment"),
    )


def revenue_top(rollup: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Top k values of one dimension attribute by total payment."""
    return top_k(revenue_by(rollup, [key]).select(key, "total_payment"), "total_payment", key, k)


def revenue_by_type_and_state(rollup: DataFrame) -> DataFrame:
    return revenue_by(rollup, ["provider_type", "state"]).select(
        "provider_type", "state", "rows", "total_services", "total_payment"
    )


def top_providers(rollup: DataFrame, k: int = 10) -> DataFrame:
    ranked = rollup.select(
        "provider_id",
        "provider_name",
        "provider_type",
        "state",
        "rows",
        money_round("payment_sum", 2).alias("total_payment"),
    )
    return top_k(ranked, "total_payment", "provider_id", k)


def providers_per(dim: DataFrame, key: str) -> DataFrame:
    """Distinct providers per value of a dimension attribute (null is its own group)."""
    return dim.groupBy(key).agg(F.count(F.lit(1)).alias("providers"))


def revenue_by_procedure(curated: DataFrame) -> DataFrame:
    """Per code: the procedure dimension's text and flag, rows, provider reach and totals.

    Two aggregation levels: (code, provider) first, so the distinct provider
    count needs no Expand and a hot code is pre-combined map-side, then code.
    """
    attrs = ["hcpcs_desc", "drug_indicator", "place_of_service"]
    per_pair = (
        curated.where(F.col("hcpcs_code").isNotNull())
        .groupBy("hcpcs_code", "provider_id")
        .agg(
            F.min(F.struct(*[F.col(a) for a in attrs])).alias("_dim"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("total_services").alias("total_services"),
            F.sum("total_medicare_payment").alias("payment_sum"),
        )
    )
    per_code = per_pair.groupBy("hcpcs_code").agg(
        F.min("_dim").alias("_dim"),
        F.sum("rows").alias("rows"),
        F.count("provider_id").alias("providers"),
        F.sum("total_services").alias("total_services"),
        sum_rounded("payment_sum", 2).alias("total_payment"),
    )
    return per_code.select(
        "hcpcs_code",
        F.col("_dim.hcpcs_desc").alias("hcpcs_desc"),
        F.col("_dim.drug_indicator").alias("drug_indicator"),
        "rows",
        "providers",
        "total_services",
        "total_payment",
    )


def drug_vs_nondrug_revenue(curated: DataFrame) -> DataFrame:
    """Charges and payments split by the row's own drug flag, with each group's payment share.

    The share divides by the all-rows total, taken with a window over the
    already aggregated groups (a handful of rows), not over the claims.
    """
    grouped = curated.groupBy("drug_indicator").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_submitted_charge").alias("_charge"),
        F.sum("total_medicare_payment").alias("_payment"),
    )
    overall = F.sum("_payment").over(Window.partitionBy())
    return grouped.select(
        "drug_indicator",
        "rows",
        money_round("_charge", 2).alias("total_charge"),
        money_round("_payment", 2).alias("total_payment"),
        F.round(F.try_divide(F.col("_payment"), overall), 4).alias("payment_share"),
    )


def payment_ratio_by_provider_type(curated: DataFrame) -> DataFrame:
    both = F.col("total_medicare_payment").isNotNull() & F.col("total_submitted_charge").isNotNull()
    grouped = curated.groupBy("provider_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("payment_ratio").alias("mean_ratio"),
        F.sum(F.when(both, F.col("total_medicare_payment"))).alias("_pay"),
        F.sum(F.when(both, F.col("total_submitted_charge"))).alias("_charge"),
    )
    return grouped.select(
        "provider_type", "rows", "mean_ratio", F.try_divide(F.col("_pay"), F.col("_charge")).alias("weighted_ratio")
    )


def provider_payment_summary(curated: DataFrame) -> DataFrame:
    return curated.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("hcpcs_code").alias("procedures"),
        F.count_distinct("place_of_service").alias("places"),
        F.sum("total_services").alias("total_services"),
        sum_rounded("total_submitted_charge", 2).alias("total_charge"),
        sum_rounded("total_medicare_payment", 2).alias("total_payment"),
    )


def place_of_service_mix(curated: DataFrame) -> DataFrame:
    place = F.col("place_of_service")
    office, facility = place == "O", place == "F"
    return curated.groupBy("hcpcs_code").agg(
        F.count_if(office).alias("office_rows"),
        F.count_if(facility).alias("facility_rows"),
        F.count_if(~(office | facility) | place.isNull()).alias("other_rows"),
        sum_rounded(F.when(office, F.col("total_medicare_payment")), 2).alias("office_payment"),
        sum_rounded(F.when(facility, F.col("total_medicare_payment")), 2).alias("facility_payment"),
    )


def procedure_charge_spread(curated: DataFrame) -> DataFrame:
    grouped = curated.groupBy("hcpcs_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("provider_id").alias("providers"),
        F.min("avg_submitted_charge").alias("min_charge"),
        F.max("avg_submitted_charge").alias("max_charge"),
        F.avg("avg_submitted_charge").alias("mean_charge"),
        F.stddev_samp("avg_submitted_charge").alias("stddev_charge"),
    )
    return grouped.withColumn("max_to_min", F.try_divide(F.col("max_charge"), F.col("min_charge")))


def charge_histogram(curated: DataFrame) -> DataFrame:
    """Curated rows per power-of-ten bucket of the average submitted charge."""
    return (
        curated.withColumn("bucket", power_of_ten_bucket("avg_submitted_charge"))
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("avg_submitted_charge").alias("min_charge"),
            F.max("avg_submitted_charge").alias("max_charge"),
            sum_rounded("total_medicare_payment", 2).alias("total_payment"),
        )
    )


def empty_as_null(c: str) -> Column:
    return F.nullif(F.col(c), F.lit(""))


def claims_partition_counts(curated: DataFrame) -> DataFrame:
    """Rows and payment per provider-type and state folder of the partitioned dataset."""
    return (
        curated.select(
            empty_as_null("provider_type").alias("provider_type"),
            empty_as_null("state").alias("state"),
            "total_medicare_payment",
        )
        .groupBy("provider_type", "state")
        .agg(F.count(F.lit(1)).alias("rows"), sum_rounded("total_medicare_payment", 2).alias("total_payment"))
    )


def dashboard_feed(feed: str, ranked: DataFrame, label_col: str) -> DataFrame:
    """Chart records of one top-k feed: rank, label, short label and a JSON record.

    The rank is taken over the already limited k rows.
    """
    w = Window.orderBy(F.desc_nulls_last("total_payment"), F.asc_nulls_last(label_col))
    record = F.to_json(
        F.struct(F.col(label_col).alias(feed), F.col("total_payment")), {"ignoreNullFields": "false"}
    )
    return ranked.select(
        F.lit(feed).alias("feed"),
        F.row_number().over(w).cast("int").alias("rank"),
        F.col(label_col).alias("label"),
        F.col("total_payment"),
        short_label(label_col).alias("short_label"),
        record.alias("record"),
    )


def provider_type_share_by_state(curated: DataFrame) -> DataFrame:
    """Each provider type's payment and its share of its state's payment, by the rows' own values.

    The state total is a window over the (state, type) aggregates, whose
    row count is bounded by states times types, never over the claims.
    """
    grouped = curated.groupBy("state", "provider_type").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_medicare_payment").alias("_pay")
    )
    state_total = F.sum("_pay").over(Window.partitionBy("state"))
    return grouped.select(
        "state",
        "provider_type",
        "rows",
        money_round("_pay", 2).alias("total_payment"),
        F.round(F.try_divide(F.col("_pay"), state_total), 4).alias("share_of_state"),
    )


def charge_to_allowed_by_procedure(curated: DataFrame) -> DataFrame:
    """How far submitted charges run above allowed amounts, per procedure code.

    The weighted ratio weighs each row by its services: total allowed over
    total charged, over rows where both averages and services are known.
    """
    both = (
        F.col("avg_medicare_allowed").isNotNull()
        & F.col("avg_submitted_charge").isNotNull()
        & F.col("total_services").isNotNull()
    )
    grouped = curated.groupBy("hcpcs_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.try_divide(F.col("avg_medicare_allowed"), F.col("avg_submitted_charge"))).alias("mean_allowed_ratio"),
        F.sum(F.when(both, F.col("avg_medicare_allowed") * F.col("total_services"))).alias("_allowed"),
        F.sum(F.when(both, F.col("avg_submitted_charge") * F.col("total_services"))).alias("_charged"),
    )
    return grouped.select(
        "hcpcs_code",
        "rows",
        "mean_allowed_ratio",
        F.try_divide(F.col("_allowed"), F.col("_charged")).alias("weighted_allowed_ratio"),
    )


def standardized_payment_gap_by_state(curated: DataFrame) -> DataFrame:
    """Actual against geography-standardised payment per state (services-weighted totals).

    A ratio above 1 means the state's payments run above the national
    standard for the same services.
    """
    both = F.col("avg_medicare_payment").isNotNull() & F.col("avg_standardized_amount").isNotNull()
    grouped = curated.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(both, F.col("total_services") * F.col("avg_medicare_payment"))).alias("_paid"),
        F.sum(F.when(both, F.col("total_services") * F.col("avg_standardized_amount"))).alias("_standard"),
    )
    return grouped.select(
        "state",
        "rows",
        money_round("_paid", 2).alias("paid"),
        money_round("_standard", 2).alias("standardized"),
        F.round(F.try_divide(F.col("_paid"), F.col("_standard")), 4).alias("paid_to_standard"),
    )


def leading_procedures(fact: DataFrame, providers: DataFrame, procedures: DataFrame, k: int = 10) -> DataFrame:
    """Per provider type, the ``k`` procedure codes with the highest total payment, with their descriptions.

    The fact is summed per provider and code first, so that a provider or code
    with very many rows goes into the join as one row.
    """
    payment = F.sum("total_medicare_payment")
    billed = fact.groupBy("provider_id", "hcpcs_code").agg(F.count("*").alias("rows"), payment.alias("paid"))
    typed = billed.join(providers.select("provider_id", "provider_type"), "provider_id")
    totals = typed.groupBy("provider_type", "hcpcs_code").agg(
        F.sum("rows").alias("rows"), sum_rounded("paid").alias("total_payment")
    )
    best = Window.partitionBy("provider_type").orderBy(F.desc_nulls_last("total_payment"), "hcpcs_code")
    leading = totals.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    described = leading.join(procedures.select("hcpcs_code", "hcpcs_desc"), "hcpcs_code", "left")
    return described.select("provider_type", "position", "hcpcs_code", "hcpcs_desc", "rows", "total_payment")


def provider_price_index(curated: DataFrame) -> DataFrame:
    """Each provider's submitted charges against what all providers charge for the same procedures and places.

    Rows are summed per provider, code and place first. The typical charges
    are joined to these sums, so a code that everyone bills is no hot key.
    """
    endless = [float("inf"), float("-inf"), float("nan")]
    usable = curated.where(~F.col("total_services").isin(endless) & ~F.col("avg_submitted_charge").isin(endless))
    billed = usable.groupBy("provider_id", "hcpcs_code", "place_of_service").agg(
        F.count("*").alias("rows"),
        F.sum("total_services").alias("services"),
        F.sum(F.col("total_services") * F.col("avg_submitted_charge")).alias("submitted"),
    )
    typical = billed.groupBy("hcpcs_code", "place_of_service").agg(
        (F.sum("submitted") / F.sum("services")).alias("typical_charge")
    )
    priced = billed.join(typical, ["hcpcs_code", "place_of_service"])
    return (
        priced.groupBy("provider_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("submitted").alias("submitted"),
            F.sum(F.col("services") * F.col("typical_charge")).alias("expected"),
        )
        .withColumn("charge_index", F.col("submitted") / F.col("expected"))
    )
