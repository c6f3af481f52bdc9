"""Raw CSV zone, partitioned Parquet, page landing, warehouse tables, refresh and streaming restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pytest
from compare import assert_same_rows, duckdb_rows, spark_rows

from claimlens import schemas
from claimlens.operators import curate
from claimlens.plans import claims_sql, publish, refresh
from claimlens.sources.rawcsv import read_csv_typed, write_csv
from claimlens.sources.sinks import write_dataset
from claimlens.sources.versions import current_version
from claimlens.streaming import aggregates, landing


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raw_csv_roundtrip_is_lossless(spark, data_root, work_dir, scale):
    d = f"{data_root}/{scale}"
    back = publish.raw_csv_roundtrip(spark, d, f"{work_dir}/raw")
    assert back.schema == schemas.RAW_SCHEMA
    _same(back, spark.read.parquet(f"{d}/raw_claims.parquet"))


def test_csv_columns_are_read_by_name(spark, sf001, work_dir):
    raw = spark.read.parquet(f"{sf001}/raw_claims.parquet")
    write_csv(raw.select(*reversed(raw.columns)), f"{work_dir}/reordered")
    _same(read_csv_typed(spark, f"{work_dir}/reordered", schemas.RAW_SCHEMA), raw)


def test_csv_keeps_awkward_text(spark, work_dir):
    # Made-up values for the test: quotes, commas, padding, leading zeros, empty vs null.
    rows = [('A "B", C', " pad ", "00100", "", None), ("µ≥ text", "3008F", "06", None, "")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    write_csv(df, f"{work_dir}/awkward")
    back = read_csv_typed(spark, f"{work_dir}/awkward", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_partitioned_roundtrip(spark, data_root, work_dir, scale):
    d = f"{data_root}/{scale}"
    back = publish.partitioned_claims_roundtrip(spark, d, work_dir)
    assert_same_rows(back, duckdb_rows(claims_sql.PARTITIONED_CLAIMS_ROUNDTRIP_SQL, d))
    rows = back.count()
    # Writing again replaces the whole dataset, so every row is there once.
    assert publish.partitioned_claims_roundtrip(spark, d, work_dir).count() == rows
    current = current_version(spark, publish.partitioned_path(work_dir))
    folders = [f for f in os.listdir(current) if not f.startswith(("_", "."))]
    assert folders and all(f.startswith("provider_type=") for f in folders)
    for f in folders:
        assert all(g.startswith("state=") for g in os.listdir(os.path.join(current, f)) if not g.startswith((".", "_")))


def _page(offset, minutes, status, body):
    when = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)
    return (offset, 2, when, status, body)


def _record(npi, code, **extra):
    rec = {name: "" for name in schemas.RAW_NAMES}
    rec.update({"Rndrng_NPI": str(npi), "HCPCS_Cd": code, "Place_Of_Srvc": "O"}, **extra)
    return rec


def test_warehouse_load_and_validation(spark, sf001, work_dir):
    counts = {r.table_name: r.rows for r in publish.warehouse_load(spark, sf001, work_dir).collect()}
    for name, n in counts.items():
        assert publish.read_star(spark, work_dir, name).count() == n
    bad = os.path.join(work_dir, "bad_star")
    for name in schemas.STAR_SCHEMAS:
        df = publish.read_star(spark, work_dir, name)
        if name == "dim_procedure":
            df = df.drop("drug_indicator")
        write_dataset(df, os.path.join(bad, name))
    with pytest.raises(ValueError, match="drug_indicator"):
        publish.load_warehouse(spark, bad, os.path.join(work_dir, "tables2"))
    assert spark.table("claims_warehouse.fact_claims").count() == counts["fact_claims"]


def test_refresh_restart_equals_uninterrupted(spark, sf001, work_dir):
    from claimlens.plans import ingest_sql

    whole = refresh.full_refresh(spark, sf001, f"{work_dir}/whole")
    assert_same_rows(spark_rows(whole), duckdb_rows(ingest_sql.FULL_REFRESH_SQL, sf001), ordered=True)
    restarted = refresh.refresh_restart_after_failure(spark, sf001, f"{work_dir}/restarted")
    assert_same_rows(
        spark_rows(restarted), duckdb_rows(ingest_sql.REFRESH_RESTART_AFTER_FAILURE_SQL, sf001), ordered=True
    )
    a = refresh.refreshed_tables(spark, f"{work_dir}/whole")
    b = refresh.refreshed_tables(spark, f"{work_dir}/restarted")
    for name in a:
        _same(a[name], b[name])
    log = spark.read.parquet(f"{work_dir}/restarted/run_log")
    base = spark.read.parquet(f"{sf001}/model_runs.parquet").count()
    assert log.count() == base + 3


def _split_into_files(spark, src, dest, parts, order_col):
    df = spark.read.parquet(src).orderBy(order_col)
    n = df.count()
    rows = df.collect()
    size = -(-n // parts)
    paths = []
    for i in range(parts):
        chunk = spark.createDataFrame(rows[i * size : (i + 1) * size], df.schema)
        path = f"{dest}/part{i}"
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_revenue_stream_restart_matches_batch(spark, sf01, work_dir):
    chunks = _split_into_files(spark, f"{sf01}/raw_claims.parquet", f"{work_dir}/chunks", 3, "Rndrng_NPI")
    source = f"{work_dir}/source"
    os.makedirs(source)
    for chunk in chunks:
        shutil.copytree(chunk, f"{source}/{os.path.basename(chunk)}")
        got = aggregates.running_revenue_by_state(spark, source, f"{work_dir}/state")
    assert_same_rows(got, duckdb_rows(claims_sql.CURATED_REVENUE_BY_STATE_SQL, sf01))


def test_leaderboard_stream_matches_batch(spark, sf01, work_dir):
    from claimlens.plans import runs

    got = aggregates.stream_model_leaderboard(spark, sf01, work_dir)
    _same(got, runs.best_model(spark, sf01))
