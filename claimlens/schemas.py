"""Declared schemas of every table the pipeline reads or publishes.

The raw layout is the 28-column provider-and-service table as the paged API
delivers it. Curation drops eight columns and renames the other twenty to
snake case; the star schema is cut from the curated rows.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()

# Raw column names and types, in landed table order.
RAW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("Rndrng_NPI", _L),
    ("Rndrng_Prvdr_Last_Org_Name", _S),
    ("Rndrng_Prvdr_First_Name", _S),
    ("Rndrng_Prvdr_MI", _S),
    ("Rndrng_Prvdr_Crdntls", _S),
    ("Rndrng_Prvdr_Ent_Cd", _S),
    ("Rndrng_Prvdr_St1", _S),
    ("Rndrng_Prvdr_St2", _S),
    ("Rndrng_Prvdr_City", _S),
    ("Rndrng_Prvdr_State_Abrvtn", _S),
    ("Rndrng_Prvdr_State_FIPS", _S),
    ("Rndrng_Prvdr_Zip5", _S),
    ("Rndrng_Prvdr_RUCA", _D),
    ("Rndrng_Prvdr_RUCA_Desc", _S),
    ("Rndrng_Prvdr_Cntry", _S),
    ("Rndrng_Prvdr_Type", _S),
    ("Rndrng_Prvdr_Mdcr_Prtcptg_Ind", _S),
    ("HCPCS_Cd", _S),
    ("HCPCS_Desc", _S),
    ("HCPCS_Drug_Ind", _S),
    ("Place_Of_Srvc", _S),
    ("Tot_Benes", _L),
    ("Tot_Srvcs", _D),
    ("Tot_Bene_Day_Srvcs", _L),
    ("Avg_Sbmtd_Chrg", _D),
    ("Avg_Mdcr_Alowd_Amt", _D),
    ("Avg_Mdcr_Pymt_Amt", _D),
    ("Avg_Mdcr_Stdzd_Amt", _D),
]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])
RAW_NAMES = [n for n, _ in RAW_COLUMNS]

# Raw columns that curation discards.
DROPPED_RAW_COLUMNS = [
    "Rndrng_Prvdr_MI",
    "Rndrng_Prvdr_St2",
    "Rndrng_Prvdr_RUCA",
    "Rndrng_Prvdr_RUCA_Desc",
    "Rndrng_Prvdr_State_FIPS",
    "Rndrng_Prvdr_Cntry",
    "Rndrng_Prvdr_Zip5",
    "Rndrng_Prvdr_Mdcr_Prtcptg_Ind",
]

# Raw name -> curated name for the twenty kept columns.
RENAMES = {
    "Rndrng_NPI": "provider_id",
    "Rndrng_Prvdr_Last_Org_Name": "provider_name",
    "Rndrng_Prvdr_First_Name": "first_name",
    "Rndrng_Prvdr_Crdntls": "credentials",
    "Rndrng_Prvdr_Ent_Cd": "entity_code",
    "Rndrng_Prvdr_St1": "address",
    "Rndrng_Prvdr_City": "city",
    "Rndrng_Prvdr_State_Abrvtn": "state",
    "Rndrng_Prvdr_Type": "provider_type",
    "HCPCS_Cd": "hcpcs_code",
    "HCPCS_Desc": "hcpcs_desc",
    "HCPCS_Drug_Ind": "drug_indicator",
    "Place_Of_Srvc": "place_of_service",
    "Tot_Benes": "total_beneficiaries",
    "Tot_Srvcs": "total_services",
    "Tot_Bene_Day_Srvcs": "total_bene_day_services",
    "Avg_Sbmtd_Chrg": "avg_submitted_charge",
    "Avg_Mdcr_Alowd_Amt": "avg_medicare_allowed",
    "Avg_Mdcr_Pymt_Amt": "avg_medicare_payment",
    "Avg_Mdcr_Stdzd_Amt": "avg_standardized_amount",
}

# Name columns whose nulls become this placeholder.
UNKNOWN_FILL = {"first_name": "Unknown", "credentials": "Unknown"}

KEPT_CURATED = [RENAMES[n] for n in RAW_NAMES if n in RENAMES]
DERIVED_COLUMNS = ["total_submitted_charge", "total_medicare_payment", "payment_ratio"]
PARTITION_KEYS = ["provider_type", "state"]
PARTITION_KEY_COPIES = {"provider_type_col": "provider_type", "state_col": "state"}
CURATED_NAMES = KEPT_CURATED + DERIVED_COLUMNS + list(PARTITION_KEY_COPIES)

_CURATED_TYPES = {RENAMES[n]: t for n, t in RAW_COLUMNS if n in RENAMES}
_CURATED_TYPES.update({c: _D for c in DERIVED_COLUMNS})
_CURATED_TYPES.update({c: _S for c in PARTITION_KEY_COPIES})
CURATED_SCHEMA = T.StructType([T.StructField(n, _CURATED_TYPES[n], True) for n in CURATED_NAMES])

PROVIDER_ATTRIBUTES = [
    "provider_name",
    "first_name",
    "credentials",
    "entity_code",
    "address",
    "city",
    "state",
    "provider_type",
]
DIM_PROVIDER_NAMES = ["provider_id"] + PROVIDER_ATTRIBUTES
PROCEDURE_ATTRIBUTES = ["hcpcs_desc", "drug_indicator", "place_of_service"]
DIM_PROCEDURE_NAMES = ["hcpcs_code"] + PROCEDURE_ATTRIBUTES
FACT_MEASURES = [
    "total_beneficiaries",
    "total_services",
    "total_bene_day_services",
    "avg_submitted_charge",
    "avg_medicare_allowed",
    "avg_medicare_payment",
    "avg_standardized_amount",
    "total_submitted_charge",
    "total_medicare_payment",
    "payment_ratio",
]
FACT_NAMES = ["provider_id", "hcpcs_code"] + FACT_MEASURES


def _project(names: list[str]) -> T.StructType:
    return T.StructType([CURATED_SCHEMA[n] for n in names])


DIM_PROVIDER_SCHEMA = _project(DIM_PROVIDER_NAMES)
DIM_PROCEDURE_SCHEMA = _project(DIM_PROCEDURE_NAMES)
FACT_SCHEMA = _project(FACT_NAMES)

# Declared warehouse schemas, by table name.
STAR_SCHEMAS = {
    "dim_provider": DIM_PROVIDER_SCHEMA,
    "dim_procedure": DIM_PROCEDURE_SCHEMA,
    "fact_claims": FACT_SCHEMA,
}

FEATURES = ["total_services", "total_beneficiaries", "avg_submitted_charge"]
LABEL = "avg_medicare_payment"

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", _S),
        T.StructField("experiment_name", _S),
        T.StructField("run_name", _S),
        T.StructField("model", _S),
        T.StructField("test_size", _D),
        T.StructField("status", _S),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("r2", _D),
        T.StructField("rmse", _D),
        T.StructField("mae", _D),
        T.StructField("train_rows", _L),
        T.StructField("test_rows", _L),
        T.StructField("artifact_uri", _S),
    ]
)

CLAIM_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("request_offset", _L),
        T.StructField("request_size", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", _S),
    ]
)
