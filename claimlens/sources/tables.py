"""Load the pipeline's input tables from a data folder.

Each table is one Parquet dataset named ``<name>.parquet`` under the folder.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimlens import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw claims in the declared 28-column layout, whatever the file's column order."""
    df = read_table(spark, data_dir, "raw_claims")
    return conform(df, schemas.RAW_SCHEMA)


def read_claim_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "claim_pages"), schemas.CLAIM_PAGES_SCHEMA)


def read_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(read_table(spark, data_dir, "model_runs"), schemas.RUN_LOG_SCHEMA)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns by name, in declared order, cast to declared types.

    Raises ``ValueError`` naming any declared column the input lacks, instead
    of silently filling it with nulls.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks declared columns: {missing}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
