"""Reference SQL (DuckDB dialect) stating what the claims queries return.

Each constant is a full statement over the input tables registered as views
under their own names (``raw_claims``). The tests run them in DuckDB and
compare with the Spark queries.

DuckDB rounds doubles in binary while Spark rounds the double's decimal
text half up, so ``round`` below goes through the shortest decimal string.
"""

from __future__ import annotations


def sql_round(expr: str, scale: int) -> str:
    """Half-up rounding of a double's shortest decimal form, in DuckDB."""
    return (
        f"CASE WHEN isnan({expr}) OR isinf({expr}) THEN {expr} "
        f"ELSE CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 20)), {scale}) AS DOUBLE) END"
    )


def claim_measures_sql(leading: str = "", source: str = "raw_claims") -> str:
    """Renamed, filled and derived columns of ``source``, optionally led by extra columns."""
    return f"""
SELECT
  {leading}  Rndrng_NPI AS provider_id,
  Rndrng_Prvdr_Last_Org_Name AS provider_name,
  coalesce(Rndrng_Prvdr_First_Name, 'Unknown') AS first_name,
  coalesce(Rndrng_Prvdr_Crdntls, 'Unknown') AS credentials,
  Rndrng_Prvdr_Ent_Cd AS entity_code,
  Rndrng_Prvdr_St1 AS address,
  Rndrng_Prvdr_City AS city,
  Rndrng_Prvdr_State_Abrvtn AS state,
  Rndrng_Prvdr_Type AS provider_type,
  HCPCS_Cd AS hcpcs_code,
  HCPCS_Desc AS hcpcs_desc,
  HCPCS_Drug_Ind AS drug_indicator,
  Place_Of_Srvc AS place_of_service,
  Tot_Benes AS total_beneficiaries,
  Tot_Srvcs AS total_services,
  Tot_Bene_Day_Srvcs AS total_bene_day_services,
  Avg_Sbmtd_Chrg AS avg_submitted_charge,
  Avg_Mdcr_Alowd_Amt AS avg_medicare_allowed,
  Avg_Mdcr_Pymt_Amt AS avg_medicare_payment,
  Avg_Mdcr_Stdzd_Amt AS avg_standardized_amount,
  {sql_round("Tot_Srvcs * Avg_Sbmtd_Chrg", 2)} AS total_submitted_charge,
  {sql_round("Tot_Srvcs * Avg_Mdcr_Pymt_Amt", 2)} AS total_medicare_payment,
  {sql_round("Avg_Mdcr_Pymt_Amt / CASE WHEN Avg_Sbmtd_Chrg = 0 THEN 1e0 ELSE Avg_Sbmtd_Chrg END", 4)} AS payment_ratio,
  Rndrng_Prvdr_Type AS provider_type_col,
  Rndrng_Prvdr_State_Abrvtn AS state_col
FROM {source}
"""


CLAIM_MEASURES_SQL = claim_measures_sql()

CURATED_CLAIMS_SQL = f"""
SELECT * FROM ({CLAIM_MEASURES_SQL}) m
WHERE avg_submitted_charge > 0 AND total_services > 0 AND total_beneficiaries >= 11
"""

REJECTED_ROWS_BY_REASON_SQL = """
SELECT reason, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT CASE
    WHEN Avg_Sbmtd_Chrg IS NULL THEN 'charge_null'
    WHEN NOT (Avg_Sbmtd_Chrg > 0) THEN 'charge_not_positive'
    WHEN Tot_Srvcs IS NULL THEN 'services_null'
    WHEN NOT (Tot_Srvcs > 0) THEN 'services_not_positive'
    WHEN Tot_Benes IS NULL THEN 'beneficiaries_null'
    WHEN NOT (Tot_Benes >= 11) THEN 'beneficiaries_below_11'
  END AS reason
  FROM raw_claims
) r WHERE reason IS NOT NULL GROUP BY reason
"""

_PROVIDER_COLS = "provider_name, first_name, credentials, entity_code, address, city, state, provider_type"
_PROVIDER_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in _PROVIDER_COLS.split(", "))

DIM_PROVIDER_SQL = f"""
SELECT provider_id, {_PROVIDER_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY provider_id ORDER BY {_PROVIDER_ORDER}) AS rn
  FROM ({CURATED_CLAIMS_SQL}) c
) WHERE rn = 1
"""

DIM_PROCEDURE_SQL = f"""
SELECT hcpcs_code, hcpcs_desc, drug_indicator, place_of_service FROM (
  SELECT *, row_number() OVER (PARTITION BY hcpcs_code ORDER BY hcpcs_desc ASC NULLS FIRST,
    drug_indicator ASC NULLS FIRST, place_of_service ASC NULLS FIRST) AS rn
  FROM ({CURATED_CLAIMS_SQL}) c
) WHERE rn = 1
"""

_FACT_COLS = (
    "provider_id, hcpcs_code, total_beneficiaries, total_services, total_bene_day_services, "
    "avg_submitted_charge, avg_medicare_allowed, avg_medicare_payment, avg_standardized_amount, "
    "total_submitted_charge, total_medicare_payment, payment_ratio"
)

FACT_CLAIMS_SQL = f"SELECT {_FACT_COLS} FROM ({CURATED_CLAIMS_SQL}) c"

FACT_WITH_PROVIDER_SQL = f"""
SELECT f.*, {", ".join("p." + c for c in _PROVIDER_COLS.split(", "))}
FROM ({FACT_CLAIMS_SQL}) f JOIN ({DIM_PROVIDER_SQL}) p ON f.provider_id = p.provider_id
"""


def _revenue_top(key: str) -> str:
    return f"""
SELECT {key}, {sql_round("sum(total_medicare_payment)", 2)} AS total_payment
FROM ({FACT_WITH_PROVIDER_SQL}) j
GROUP BY {key}
ORDER BY total_payment DESC NULLS LAST, {key} ASC NULLS LAST
LIMIT 10
"""


REVENUE_BY_PROVIDER_TYPE_SQL = _revenue_top("provider_type")
REVENUE_BY_STATE_SQL = _revenue_top("state")

REVENUE_BY_TYPE_AND_STATE_SQL = f"""
SELECT provider_type, state, CAST(count(*) AS BIGINT) AS rows, sum(total_services) AS total_services,
  {sql_round("sum(total_medicare_payment)", 2)} AS total_payment
FROM ({FACT_WITH_PROVIDER_SQL}) j GROUP BY provider_type, state
"""

TOP_PROVIDERS_BY_PAYMENT_SQL = f"""
SELECT provider_id, any_value(provider_name) AS provider_name, any_value(provider_type) AS provider_type,
  any_value(state) AS state, CAST(count(*) AS BIGINT) AS rows,
  {sql_round("sum(total_medicare_payment)", 2)} AS total_payment
FROM ({FACT_WITH_PROVIDER_SQL}) j GROUP BY provider_id
ORDER BY total_payment DESC NULLS LAST, provider_id ASC
LIMIT 10
"""

PROVIDERS_PER_TYPE_SQL = f"""
SELECT provider_type, CAST(count(*) AS BIGINT) AS providers FROM ({DIM_PROVIDER_SQL}) d GROUP BY provider_type
"""

PROVIDERS_PER_STATE_SQL = f"""
SELECT state, CAST(count(*) AS BIGINT) AS providers FROM ({DIM_PROVIDER_SQL}) d GROUP BY state
"""

REVENUE_BY_PROCEDURE_SQL = f"""
SELECT f.hcpcs_code, any_value(p.hcpcs_desc) AS hcpcs_desc, any_value(p.drug_indicator) AS drug_indicator,
  CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT f.provider_id) AS BIGINT) AS providers,
  sum(f.total_services) AS total_services, {sql_round("sum(f.total_medicare_payment)", 2)} AS total_payment
FROM ({FACT_CLAIMS_SQL}) f JOIN ({DIM_PROCEDURE_SQL}) p ON f.hcpcs_code = p.hcpcs_code
GROUP BY f.hcpcs_code
"""

DRUG_VS_NONDRUG_REVENUE_SQL = f"""
SELECT drug_indicator, rows, {sql_round("charge", 2)} AS total_charge, {sql_round("payment", 2)} AS total_payment,
  {sql_round("payment / nullif(sum(payment) OVER (), 0)", 4)} AS payment_share
FROM (
  SELECT drug_indicator, CAST(count(*) AS BIGINT) AS rows, sum(total_submitted_charge) AS charge,
    sum(total_medicare_payment) AS payment
  FROM ({CURATED_CLAIMS_SQL}) c GROUP BY drug_indicator
) g
"""

PAYMENT_RATIO_BY_PROVIDER_TYPE_SQL = f"""
SELECT provider_type, CAST(count(*) AS BIGINT) AS rows, avg(payment_ratio) AS mean_ratio,
  sum(total_medicare_payment) FILTER (WHERE total_medicare_payment IS NOT NULL AND total_submitted_charge IS NOT NULL)
  / nullif(sum(total_submitted_charge) FILTER (WHERE total_medicare_payment IS NOT NULL
      AND total_submitted_charge IS NOT NULL), 0) AS weighted_ratio
FROM ({CURATED_CLAIMS_SQL}) c GROUP BY provider_type
"""

PROVIDER_PAYMENT_SUMMARY_SQL = f"""
SELECT provider_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT hcpcs_code) AS BIGINT) AS procedures,
  CAST(count(DISTINCT place_of_service) AS BIGINT) AS places, sum(total_services) AS total_services,
  {sql_round("sum(total_submitted_charge)", 2)} AS total_charge,
  {sql_round("sum(total_medicare_payment)", 2)} AS total_payment
FROM ({CURATED_CLAIMS_SQL}) c GROUP BY provider_id
"""

PLACE_OF_SERVICE_MIX_SQL = f"""
SELECT hcpcs_code,
  CAST(count(*) FILTER (WHERE place_of_service = 'O') AS BIGINT) AS office_rows,
  CAST(count(*) FILTER (WHERE place_of_service = 'F') AS BIGINT) AS facility_rows,
  CAST(count(*) FILTER (WHERE place_of_service IS NULL OR place_of_service NOT IN ('O', 'F')) AS BIGINT) AS other_rows,
  {sql_round("sum(total_medicare_payment) FILTER (WHERE place_of_service = 'O')", 2)} AS office_payment,
  {sql_round("sum(total_medicare_payment) FILTER (WHERE place_of_service = 'F')", 2)} AS facility_payment
FROM ({CURATED_CLAIMS_SQL}) c GROUP BY hcpcs_code
"""

PROCEDURE_CHARGE_SPREAD_SQL = f"""
SELECT hcpcs_code, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT provider_id) AS BIGINT) AS providers,
  min(avg_submitted_charge) AS min_charge, max(avg_submitted_charge) AS max_charge,
  avg(avg_submitted_charge) AS mean_charge, stddev_samp(avg_submitted_charge) AS stddev_charge,
  max(avg_submitted_charge) / min(avg_submitted_charge) AS max_to_min
FROM ({CURATED_CLAIMS_SQL}) c GROUP BY hcpcs_code
"""

CHARGE_HISTOGRAM_SQL = f"""
SELECT bucket, CAST(count(*) AS BIGINT) AS rows, min(avg_submitted_charge) AS min_charge,
  max(avg_submitted_charge) AS max_charge, {sql_round("sum(total_medicare_payment)", 2)} AS total_payment
FROM (
  SELECT *, CASE WHEN isnan(avg_submitted_charge) OR isinf(avg_submitted_charge) THEN NULL
    ELSE CAST(floor(log10(avg_submitted_charge)) AS INTEGER)
      - CASE WHEN pow(10e0, floor(log10(avg_submitted_charge))) > avg_submitted_charge THEN 1 ELSE 0 END
      + CASE WHEN pow(10e0, floor(log10(avg_submitted_charge)) + 1) <= avg_submitted_charge THEN 1 ELSE 0 END
  END AS bucket
  FROM ({CURATED_CLAIMS_SQL}) c
) b GROUP BY bucket
"""

CLAIMS_PARTITION_COUNTS_SQL = f"""
SELECT nullif(provider_type, '') AS provider_type, nullif(state, '') AS state, CAST(count(*) AS BIGINT) AS rows,
  {sql_round("sum(total_medicare_payment)", 2)} AS total_payment
FROM ({CURATED_CLAIMS_SQL}) c GROUP BY 1, 2
"""


# Raw column names and types, in table order, for the profiling statements.
_RAW_COLUMNS = [
    ("Rndrng_NPI", "bigint"), ("Rndrng_Prvdr_Last_Org_Name", "string"), ("Rndrng_Prvdr_First_Name", "string"),
    ("Rndrng_Prvdr_MI", "string"), ("Rndrng_Prvdr_Crdntls", "string"), ("Rndrng_Prvdr_Ent_Cd", "string"),
    ("Rndrng_Prvdr_St1", "string"), ("Rndrng_Prvdr_St2", "string"), ("Rndrng_Prvdr_City", "string"),
    ("Rndrng_Prvdr_State_Abrvtn", "string"), ("Rndrng_Prvdr_State_FIPS", "string"), ("Rndrng_Prvdr_Zip5", "string"),
    ("Rndrng_Prvdr_RUCA", "double"), ("Rndrng_Prvdr_RUCA_Desc", "string"), ("Rndrng_Prvdr_Cntry", "string"),
    ("Rndrng_Prvdr_Type", "string"), ("Rndrng_Prvdr_Mdcr_Prtcptg_Ind", "string"), ("HCPCS_Cd", "string"),
    ("HCPCS_Desc", "string"), ("HCPCS_Drug_Ind", "string"), ("Place_Of_Srvc", "string"), ("Tot_Benes", "bigint"),
    ("Tot_Srvcs", "double"), ("Tot_Bene_Day_Srvcs", "bigint"), ("Avg_Sbmtd_Chrg", "double"),
    ("Avg_Mdcr_Alowd_Amt", "double"), ("Avg_Mdcr_Pymt_Amt", "double"), ("Avg_Mdcr_Stdzd_Amt", "double"),
]

PROFILE_SHAPE_SQL = f"SELECT CAST(count(*) AS BIGINT) AS rows, CAST({len(_RAW_COLUMNS)} AS INTEGER) AS columns FROM raw_claims"

PROFILE_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM raw_claims"
    for c, _ in _RAW_COLUMNS
)

PROFILE_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, min(CAST({c} AS DOUBLE)) AS min, max(CAST({c} AS DOUBLE)) AS max "
    f"FROM raw_claims"
    for c, t in _RAW_COLUMNS
    if t != "string"
)

PROFILE_TEXT_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values, min({c}) AS min, max({c}) AS max, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM raw_claims"
    for c, t in _RAW_COLUMNS
    if t == "string"
)

_RAW_LIST = ", ".join(c for c, _ in _RAW_COLUMNS)

DUPLICATE_RAW_ROWS_SQL = f"""
SELECT {_RAW_LIST}, CAST(count(*) AS BIGINT) AS copies FROM raw_claims
GROUP BY ALL HAVING count(*) >= 2
"""

PROVIDER_ATTRIBUTE_CONFLICTS_SQL = f"""
SELECT provider_id, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS rows,
  CAST(count(DISTINCT state) AS BIGINT) AS states, CAST(count(DISTINCT provider_type) AS BIGINT) AS types
FROM (
  SELECT provider_id, {_PROVIDER_COLS}, count(*) AS n FROM ({CURATED_CLAIMS_SQL}) c
  GROUP BY provider_id, {_PROVIDER_COLS}
) v GROUP BY provider_id HAVING count(*) >= 2
"""

APPROX_TOP_PROCEDURES_SQL = f"""
SELECT hcpcs_code, CAST(count(*) AS BIGINT) AS approx_rows FROM ({CURATED_CLAIMS_SQL}) c
GROUP BY hcpcs_code HAVING count(*) >= 0.01 * (SELECT count(*) FROM ({CURATED_CLAIMS_SQL}) t)
"""

PARTITIONED_CLAIMS_ROUNDTRIP_SQL = f"""
SELECT * REPLACE (nullif(provider_type, '') AS provider_type, nullif(state, '') AS state)
FROM ({CURATED_CLAIMS_SQL}) c
"""

CURATED_REVENUE_BY_STATE_SQL = f"""
SELECT state, CAST(count(*) AS BIGINT) AS rows, {sql_round("sum(total_medicare_payment)", 2)} AS total_payment
FROM ({CURATED_CLAIMS_SQL}) c GROUP BY state
"""

PROFILE_RAW_CLAIMS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, CAST(count({c}) AS BIGINT) AS non_null_count "
    f"FROM raw_claims"
    for i, (c, t) in enumerate(_RAW_COLUMNS)
)

PROVIDER_TYPE_SHARE_BY_STATE_SQL = f"""
SELECT state, provider_type, rows, {sql_round("pay", 2)} AS total_payment,
  {sql_round("pay / nullif(sum(pay) OVER (PARTITION BY state), 0)", 4)} AS share_of_state
FROM (
  SELECT state, provider_type, CAST(count(*) AS BIGINT) AS rows, sum(total_medicare_payment) AS pay
  FROM ({CURATED_CLAIMS_SQL}) c GROUP BY state, provider_type
) g
"""

CHARGE_TO_ALLOWED_BY_PROCEDURE_SQL = f"""
SELECT hcpcs_code, CAST(count(*) AS BIGINT) AS rows,
  avg(avg_medicare_allowed / nullif(avg_submitted_charge, 0)) AS mean_allowed_ratio,
  sum(avg_medicare_allowed * total_services) FILTER (WHERE avg_medicare_allowed IS NOT NULL
      AND avg_submitted_charge IS NOT NULL AND total_services IS NOT NULL)
  / nullif(sum(avg_submitted_charge * total_services) FILTER (WHERE avg_medicare_allowed IS NOT NULL
      AND avg_submitted_charge IS NOT NULL AND total_services IS NOT NULL), 0) AS weighted_allowed_ratio
FROM ({CURATED_CLAIMS_SQL}) c GROUP BY hcpcs_code
"""

STANDARDIZED_PAYMENT_GAP_BY_STATE_SQL = f"""
SELECT state, rows, {sql_round("paid", 2)} AS paid, {sql_round("standard", 2)} AS standardized,
  {sql_round("paid / nullif(standard, 0)", 4)} AS paid_to_standard
FROM (
  SELECT state, CAST(count(*) AS BIGINT) AS rows,
    sum(total_services * avg_medicare_payment) FILTER (WHERE avg_medicare_payment IS NOT NULL
      AND avg_standardized_amount IS NOT NULL) AS paid,
    sum(total_services * avg_standardized_amount) FILTER (WHERE avg_medicare_payment IS NOT NULL
      AND avg_standardized_amount IS NOT NULL) AS standard
  FROM ({CURATED_CLAIMS_SQL}) c GROUP BY state
) g
"""

WAREHOUSE_LOAD_SQL = f"""
SELECT 'dim_provider' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({DIM_PROVIDER_SQL}) p
UNION ALL SELECT 'dim_procedure', CAST(count(*) AS BIGINT) FROM ({DIM_PROCEDURE_SQL}) q
UNION ALL SELECT 'fact_claims', CAST(count(*) AS BIGINT) FROM ({FACT_CLAIMS_SQL}) f
"""

PAYMENT_PER_SERVICE_SQL = f"""
SELECT d.drug_indicator, d.place_of_service, CAST(count(DISTINCT d.hcpcs_code) AS BIGINT) AS procedures,
       round(sum(f.total_medicare_payment) / sum(f.total_services), 2) AS payment_per_service
FROM ({DIM_PROCEDURE_SQL}) d JOIN ({FACT_CLAIMS_SQL}) f USING (hcpcs_code)
GROUP BY d.drug_indicator, d.place_of_service
"""

# The raw claims as landed: a lossless CSV round trip returns exactly these rows.
RAW_CSV_ROUNDTRIP_SQL = "SELECT * FROM raw_claims"

PROVIDER_PRICE_INDEX_SQL = f"""
WITH usable AS (
  SELECT * FROM ({CURATED_CLAIMS_SQL}) c WHERE isfinite(total_services) AND isfinite(avg_submitted_charge)
), typical AS (
  SELECT hcpcs_code, place_of_service, sum(total_services * avg_submitted_charge) / sum(total_services) AS typical_charge
  FROM usable GROUP BY hcpcs_code, place_of_service
)
SELECT provider_id, CAST(count(*) AS BIGINT) AS rows, sum(total_services * avg_submitted_charge) AS submitted,
  sum(total_services * typical_charge) AS expected,
  sum(total_services * avg_submitted_charge) / sum(total_services * typical_charge) AS charge_index
FROM usable JOIN typical USING (hcpcs_code, place_of_service) GROUP BY provider_id
"""

LEADING_PROCEDURES_BY_TYPE_SQL = f"""
WITH totals AS (
  SELECT p.provider_type, f.hcpcs_code, CAST(count(*) AS BIGINT) AS rows, {sql_round("sum(f.total_medicare_payment)", 2)} AS total_payment
  FROM ({CURATED_CLAIMS_SQL}) f JOIN ({DIM_PROVIDER_SQL}) p USING (provider_id) GROUP BY p.provider_type, f.hcpcs_code
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY provider_type ORDER BY total_payment DESC NULLS LAST, hcpcs_code) AS position FROM totals
)
SELECT provider_type, CAST(position AS INTEGER) AS position, hcpcs_code, d.hcpcs_desc, rows, total_payment
FROM ranked JOIN ({DIM_PROCEDURE_SQL}) d USING (hcpcs_code) WHERE position <= 10
"""
