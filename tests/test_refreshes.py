"""Quarterly refreshes, the repeating source, stage reports and warehouse questions."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import numpy as np
import pytest
from compare import Rows, assert_same_rows

from claimlens import schemas
from claimlens.operators import refreshes as ops
from claimlens.plans import  publish, refresh, refreshes
from claimlens.sources.fetching import CapturedPages
from claimlens.sources.sinks import write_dataset
from claimlens.sources.tables import read_claim_pages, read_table

TABLES = ("raw_claims", "claim_pages", "model_runs", "quarterly_claims")


def _landed(spark, *rows):
    # Made-up records: quarter, provider, city, charge.
    records = []
    for quarter, provider, city, charge in rows:
        values = dict.fromkeys(schemas.RAW_NAMES) | {"Rndrng_NPI": provider, "HCPCS_Cd": "99213", "Place_Of_Srvc": "O"}
        values |= {"Rndrng_Prvdr_City": city, "Tot_Benes": 20, "Tot_Srvcs": 2.0, "Avg_Sbmtd_Chrg": charge, "Avg_Mdcr_Pymt_Amt": 3.0}
        records.append((*values.values(), dt.datetime(2026, 3 * quarter - 2, 1)))
    return spark.createDataFrame(records, LANDED)


LANDED = ", ".join(f"{n} {t.simpleString()}" for n, t in schemas.RAW_COLUMNS) + ", landed_at timestamp"


def test_a_history_grows_like_one_built_at_once(spark, work_dir):
    rows = [(1, 1, "a", 5.0), (2, 1, "b", 5.0), (3, 1, "a", 5.0), (4, 1, "a", 5.0), (1, 2, None, 5.0), (3, 2, None, 5.0), (4, 3, "c", 5.0)]
    for last in (1, 2, 3, 4):
        grown = refreshes.extend_provider_history(spark, _landed(spark, *(r for r in rows if r[0] <= last)), f"{work_dir}/history")
    versions = {(r.provider_id, r.city, r.from_quarter, r.to_quarter, r.is_current) for r in grown.collect()}
    assert versions == {
        (1, "a", "2026-Q1", "2026-Q1", False), (1, "b", "2026-Q2", "2026-Q2", False), (1, "a", "2026-Q3", "2026-Q4", True),
        (2, None, "2026-Q1", "2026-Q3", True), (3, "c", "2026-Q4", "2026-Q4", True),
    }
    whole = ops.merge_versions(ops.provider_versions(ops.curated_by_quarter(_landed(spark, *rows))))
    assert_same_rows(grown, Rows(whole.columns, [tuple(r) for r in whole.collect()]))


def test_repeats_nulls_and_nan_are_no_change(spark):
    nan = float("nan")
    same = [(1, 1, None, nan), (2, 1, None, nan), (2, 1, None, nan), (1, 2, "x", 0.0), (2, 2, "x", -0.0)]
    changed = [(1, 3, "x", 1.0), (2, 3, "x", 2.0), (1, 4, "x", 1.0), (2, 5, "x", 1.0), (1, 6, "x", None), (2, 6, None, None)]
    got = {r.provider_id: r.change for r in ops.changed_records(_landed(spark, *same, *changed)).collect()}
    assert got == {3: "revised", 4: "removed", 5: "added", 6: "revised"}


def test_linear_backtest_equals_least_squares(spark, sf001, work_dir):
    got = refreshes.backtest_payment_models(spark, sf001, work_dir, names=["linear_regression"]).collect()
    rows = ops.curated_by_quarter(read_table(spark, sf001, "quarterly_claims")).where("avg_medicare_payment > 0").toPandas()
    parts = {quarter: part for quarter, part in rows.groupby("quarter")}
    assert [(r.trained_on, r.quarter) for r in got] == list(zip(sorted(parts), sorted(parts)[1:]))
    for r in got:
        x, y = ((lambda p: np.c_[np.ones(len(p)), p[schemas.FEATURES].astype(float)])(parts[q]) for q in (r.trained_on, r.quarter))
        coefficients = np.linalg.lstsq(x, parts[r.trained_on][schemas.LABEL], rcond=None)[0]
        error = parts[r.quarter][schemas.LABEL] - y @ coefficients
        assert (r.train_rows, r.test_rows) == (len(x), len(y))
        assert np.isclose(r.rmse, np.sqrt((error**2).mean())) and np.isclose(r.mae, error.abs().mean())


def test_a_failed_stage_is_reported_and_nothing_runs_after_it(spark, sf001, work_dir):
    publish.warehouse_load(spark, sf001, f"{work_dir}/before")
    before = spark.table(f"{publish.WAREHOUSE_DATABASE}.fact_claims").count()
    refresh.run_refresh(spark, sf001, f"{work_dir}/r", stop_after="curate", source=CapturedPages(read_claim_pages(spark, sf001)))
    star = publish.star_path(f"{work_dir}/r/published", "fact_claims")
    write_dataset(publish.read_star(spark, f"{work_dir}/r/published", "fact_claims").drop("payment_ratio"), star)
    refresh.run_refresh(spark, sf001, f"{work_dir}/r", retry_delay_s=0)
    rows = {r.position: (r.stage, r.status, r.tries, r.error) for r in refresh.stage_report(spark, f"{work_dir}/r").collect()}
    assert rows[1] == ("ingest", "succeeded", 1, None) and rows[2] == ("curate", "succeeded", 1, None)
    assert rows[3][:3] == ("load", "failed", 2) and "fact_claims" in rows[3][3] and "payment_ratio" in rows[3][3]
    assert rows[4] == ("train", "not_run", 0, None)
    assert spark.table(f"{publish.WAREHOUSE_DATABASE}.fact_claims").count() == before
    assert not Path(f"{work_dir}/r/run_log").exists()


def test_each_folder_answers_with_its_own_rows(spark, sf001, sf01, work_dir):
    counts = {}
    for name, data in (("a", sf001), ("b", sf01)):
        loaded = publish.warehouse_load(spark, data, f"{work_dir}/{name}").collect()
        counts[name] = next(r.rows for r in loaded if r.table_name == "fact_claims")
    statement = f"SELECT count(*) FROM {publish.WAREHOUSE_DATABASE}.fact_claims"
    files = sorted(Path(work_dir).rglob("*.parquet"))
    for name in ("a", "b", "a"):
        assert publish.query_warehouse(spark, f"{work_dir}/{name}/tables", statement).first()[0] == counts[name]
        assert publish.leading_procedures_by_type(spark, sf001, f"{work_dir}/{name}/tables").count() > 0
    assert sorted(Path(work_dir).rglob("*.parquet")) == files and counts["a"] != counts["b"]
