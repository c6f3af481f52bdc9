"""Physical plans: pushdown, pruning, no join for dimension-credited reports, partition pruning."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimlens import schemas
from claimlens.plans import claims, publish


def _plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_validity_filter_reaches_the_scan(spark, sf01):
    plan = _plan(claims.curated_claims(spark, sf01))
    pushed = plan.split("PushedFilters: [")[1].split("\n")[0]
    for wanted in ("IsNotNull(Avg_Sbmtd_Chrg)", "IsNotNull(Tot_Srvcs)", "IsNotNull(Tot_Benes)", "GreaterThanOrEqual(Tot_Benes,11)"):
        assert wanted in pushed


def test_report_reads_only_needed_columns(spark, sf01):
    plan = _plan(claims.revenue_by_state(spark, sf01))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "HCPCS_Desc" not in read_schema and "Rndrng_Prvdr_Zip5" not in read_schema
    assert "Avg_Mdcr_Pymt_Amt" in read_schema


def test_dimension_credited_reports_scan_once_without_join(spark, sf01):
    plan = _plan(claims.revenue_by_provider_type(spark, sf01))
    physical = plan.split("\n\n")[0]
    assert physical.count("Scan parquet") == 1, physical
    assert "Join" not in plan
    assert "TakeOrderedAndProject" in plan


def test_partitioned_read_prunes_folders(spark, sf001, work_dir):
    publish.partitioned_claims_roundtrip(spark, sf001, work_dir)
    from claimlens.sources.sinks import read_partitioned

    df = read_partitioned(spark, publish.partitioned_path(work_dir), schemas.CURATED_SCHEMA)
    plan = _plan(df.where(F.col("state") == "CA"))
    assert "PartitionFilters: [isnotnull(state" in plan
