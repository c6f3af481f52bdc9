"""Hand-built raw rows with known outputs: rounding, guards, the filter, survivors and top-k order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.modeling.training import training_rows
from claimlens.operators import curate, reports, star

# Made-up providers and procedures for the test. Columns: provider_id, first_name, state, provider_type,
# hcpcs_code, place, beneficiaries, services, charge, payment.
EDGE_ROWS = [
    (1, "Ann", "CA", "Internal Medicine", "99213", "O", 11, 20.0, 100.0, 25.0),
    (1, "Ann", "CA", "Internal Medicine", "99213", "F", 12, 10.0, 80.0, 20.0),
    (2, None, "TX", "Hematology/Oncology", "00100", "O", 15, 1.0, 3.0, 1.005),
    (3, "Bo", "WA", "Cardiology", "93000", "O", 10, 20.0, 50.0, 10.0),
    (3, "Bo", "WA", "Cardiology", "93005", "O", 20, 20.0, 0.0, 10.0),
    (3, "Bo", "WA", "Cardiology", "93010", "O", 20, 0.0, 50.0, 10.0),
    (3, "Bo", "WA", "Cardiology", "93015", "O", 20, 20.0, None, 10.0),
    (4, "Cy", "NY", "Internal Medicine", "3008F", "O", 11, 12.5, 8.0, 0.0),
    (5, "Di", None, "Nurse Practitioner", "99214", "O", 14, 14.0, 60.0, 50.0),
]


def _raw(spark):
    rows = []
    for pid, first, state, ptype, code, place, benes, services, charge, payment in EDGE_ROWS:
        rec = {n: None for n in schemas.RAW_NAMES}
        rec.update(
            Rndrng_NPI=pid,
            Rndrng_Prvdr_Last_Org_Name=f"Name{pid}",
            Rndrng_Prvdr_First_Name=first,
            Rndrng_Prvdr_Crdntls="M.D.",
            Rndrng_Prvdr_Ent_Cd="I",
            Rndrng_Prvdr_St1="1 Main St",
            Rndrng_Prvdr_City="Town",
            Rndrng_Prvdr_State_Abrvtn=state,
            Rndrng_Prvdr_Type=ptype,
            HCPCS_Cd=code,
            HCPCS_Desc="Visit",
            HCPCS_Drug_Ind="N",
            Place_Of_Srvc=place,
            Tot_Benes=benes,
            Tot_Srvcs=services,
            Tot_Bene_Day_Srvcs=benes,
            Avg_Sbmtd_Chrg=charge,
            Avg_Mdcr_Alowd_Amt=payment,
            Avg_Mdcr_Pymt_Amt=payment,
            Avg_Mdcr_Stdzd_Amt=payment,
        )
        rows.append(tuple(rec[n] for n in schemas.RAW_NAMES))
    return spark.createDataFrame(rows, schemas.RAW_SCHEMA)


@pytest.fixture()
def curated(spark):
    return curate.curate(_raw(spark))


def test_derived_measures_and_filter(spark, curated):
    got = {
        (r.provider_id, r.hcpcs_code, r.place_of_service): (r.total_submitted_charge, r.total_medicare_payment, r.payment_ratio)
        for r in curated.collect()
    }
    assert got == {
        (1, "99213", "O"): (2000.0, 500.0, 0.25),
        (1, "99213", "F"): (800.0, 200.0, 0.25),
        (2, "00100", "O"): (3.0, 1.01, 0.335),
        (4, "3008F", "O"): (100.0, 0.0, 0.0),
        (5, "99214", "O"): (840.0, 700.0, 0.8333),
    }
    assert {r.first_name for r in curated.where("provider_id = 2").collect()} == {"Unknown"}


def test_guard_is_visible_before_the_filter(spark):
    measures = {r.hcpcs_code: r.payment_ratio for r in curate.claim_measures(_raw(spark)).collect()}
    assert measures["93005"] == 10.0 and measures["93015"] is None


def test_star_and_training_rows(spark, curated):
    fact = star.fact_claims(curated)
    assert fact.count() == 5
    assert star.dim_provider(curated).count() == 4
    procedures = {r.hcpcs_code: r.place_of_service for r in star.dim_procedure(curated).collect()}
    assert len(procedures) == 4 and procedures["99213"] == "F"
    assert training_rows(fact).count() == 4


def test_top_lists_order_ties_and_nulls(spark, curated):
    rollup = reports.provider_rollup(curated)
    by_state = [tuple(r) for r in reports.revenue_top(rollup, "state").collect()]
    assert by_state == [("CA", 700.0), (None, 700.0), ("TX", 1.01), ("NY", 0.0)]
    by_type = [tuple(r) for r in reports.revenue_top(rollup, "provider_type").collect()]
    assert by_type == [("Internal Medicine", 700.0), ("Nurse Practitioner", 700.0), ("Hematology/Oncology", 1.01)]


def test_one_provider_in_two_states_credits_the_survivor(spark):
    raw = _raw(spark)
    moved = raw.where("Rndrng_NPI = 1 AND Place_Of_Srvc = 'F'").withColumn("Rndrng_Prvdr_State_Abrvtn", F.lit(""))
    both = curate.curate(raw.where("NOT (Rndrng_NPI = 1 AND Place_Of_Srvc = 'F')").unionByName(moved))
    by_state = dict(tuple(r) for r in reports.revenue_top(reports.provider_rollup(both), "state").collect())
    # The empty-string state sorts before "CA", so provider 1's whole 700.0 goes to "".
    assert by_state[""] == 700.0 and "CA" not in by_state


def test_short_labels(spark):
    from claimlens.functions import short_label

    df = spark.createDataFrame([("a" * 20,), ("b" * 21,), (None,)], "s string")
    got = [r[0] for r in df.select(short_label("s")).collect()]
    assert got == ["a" * 20, "b" * 20 + "...", None]
