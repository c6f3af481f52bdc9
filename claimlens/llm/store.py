"""Intermediate tables of a job, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimlens.session import new_work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and return a reader of it.

    Later steps then start from files that survive a lost executor, and Spark
    knows their size when it picks a join.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
