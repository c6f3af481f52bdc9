"""Refreshes, landings and logs that stop and start again, and text that breaks lines."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.modeling import models, runlog
from claimlens.operators import curate, star
from claimlens.plans import refresh
from claimlens.sources.paged_api import end_of_pages
from claimlens.sources.rawcsv import read_csv_typed, write_csv

T0 = dt.datetime(2026, 1, 1)


def _pages(spark, *responses):
    # Made-up responses: (offset, minutes after T0, body).
    rows = [(o, 100, T0 + dt.timedelta(minutes=m), 200, body) for o, m, body in responses]
    return spark.createDataFrame(rows, schemas.CLAIM_PAGES_SCHEMA)


def _record(name, **more):
    return {"Rndrng_NPI": "1", "HCPCS_Cd": name, "Place_Of_Srvc": "O"} | more


def test_line_breaks_survive_the_raw_zone(spark, work_dir):
    rows = [(1, "a\nb"), (2, "a\rb"), (3, 'a\r\n"b"'), (4, None), (5, "")]
    df = spark.createDataFrame(rows, "id bigint, text string")
    write_csv(df, f"{work_dir}/csv")
    assert sorted(map(tuple, read_csv_typed(spark, f"{work_dir}/csv", df.schema).collect())) == rows


@pytest.mark.parametrize("full", [{0, 1, 2}, {0, 5}, set(), set(range(40)) - {16}, set(range(64)) - {16, 32}, {0, 32}])
def test_end_of_pages_lies_behind_every_page(full):
    assert end_of_pages(lambda page: page not in full) > max(full, default=0)


def test_run_log_survives_a_failed_first_write_and_a_repeated_append(spark, work_dir):
    log = f"{work_dir}/log"
    spark.sparkContext._jvm.java.io.File(log).mkdirs()
    run = runlog.RunRecord("e", "m", T0, T0, 0.5, 1.0, 1.0, 8, 2, "uri", run_id="0" * 32)
    seed = spark.createDataFrame([], schemas.RUN_LOG_SCHEMA)
    runlog.append_runs(spark, runlog.open_run_log(spark, log, seed), [run])
    runlog.append_runs(spark, log, [run])
    assert runlog.read_run_log(spark, log).count() == 1


def test_refresh_goes_on_in_a_session_without_its_tables_and_repeats(spark, work_dir, monkeypatch):
    # Stub stages: only which of them run is tested here.
    ran = []
    stages = {name: lambda name=name: ran.append(name) or 1 for name in refresh.STAGES}
    monkeypatch.setattr(refresh, "_stage_actions", lambda *args: stages)
    monkeypatch.setattr(refresh.publish, "attach_warehouse", lambda *args: ran.append("attach"))
    refresh.run_refresh(spark, "", work_dir, stop_after="load")
    assert refresh.run_refresh(spark, "", work_dir).count() == 1
    assert ran == ["ingest", "curate", "load", "attach", "train"]
    assert refresh.run_refresh(spark, "", work_dir).count() == 4

    def fail():
        raise ValueError("no space")

    stages["curate"] = fail
    result = refresh.run_refresh(spark, "", work_dir, retry_delay_s=0).collect()
    assert [r.status for r in result] == ["succeeded", "failed"]
    assert "no space" in [r.error for r in spark.read.schema(refresh.STATE_SCHEMA).parquet(f"{work_dir}/state").collect()]


def test_validity_keeps_nan_next_to_a_bad_value(spark, work_dir):
    rows = [(-1.0, 1.0, 20), (float("nan"), 1.0, 20)]
    spark.createDataFrame(rows, "avg_submitted_charge double, total_services double, total_beneficiaries int").coalesce(
        1
    ).write.parquet(f"{work_dir}/t")
    assert spark.read.parquet(f"{work_dir}/t").where(curate.validity_condition()).count() == 1


def test_boosting_adds_every_tree_at_the_learning_rate(spark):
    rows = spark.range(200).select(*(F.rand(i).alias(c) for i, c in enumerate([*schemas.FEATURES, schemas.LABEL])))
    model = models.fit("gradient_boosting", rows, trees=3)
    assert list(models.final_stage(model).treeWeights) == [1.0, 0.05, 0.05, 0.05]
    assert len(models.stage_rmse(model, rows)) == 3


def test_hot_provider_is_split_over_tasks(spark, work_dir):
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        hot = spark.range(0, 60000, 1, 8).withColumn("provider_id", F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")))
        fact = hot.select("provider_id", *(F.rand(i).alias(c) for i, c in enumerate(schemas.FACT_NAMES) if c != "provider_id"))
        fact.select("provider_id").distinct().select(
            "provider_id", *(F.lit("x").alias(c) for c in schemas.PROVIDER_ATTRIBUTES)
        ).write.parquet(f"{work_dir}/dim")
        joined = star.fact_with_provider(fact, spark.read.parquet(f"{work_dir}/dim"))
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
