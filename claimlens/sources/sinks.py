"""Parquet and JSON outputs of the pipeline.

Datasets are written as new versions under a root folder (see
``claimlens.sources.versions``): each write replaces the dataset for every
reader at the moment it commits, and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.sources.versions import current_version, new_version


def write_dataset(df: DataFrame, root: str) -> str:
    """Write ``df`` as the new current version of the Parquet dataset at ``root``."""
    path = new_version(root)
    df.write.parquet(path)
    return path


def read_dataset(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(current_version(spark, root))


def write_partitioned(df: DataFrame, root: str, keys: list[str]) -> str:
    """Write a new version of the dataset at ``root``, one folder per combination of ``keys``.

    The ``rebalance`` hint shuffles by the keys so each folder gets few,
    well-sized files, while AQE splits a hot key combination over several
    tasks instead of handing it to one. The new version holds the whole
    dataset and replaces the previous one for readers.
    """
    path = new_version(root)
    df.hint("rebalance", *keys).write.partitionBy(*keys).parquet(path)
    return path


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read the current version of a partitioned dataset under a declared schema, in declared order.

    Declaring the schema keeps folder values as strings (no type inference
    of values such as ``06``); an empty or null key reads back as null.
    """
    return spark.read.schema(schema).parquet(current_version(spark, root)).select(*schema.fieldNames())


def write_json_array(df: DataFrame, record_col: str, order_col: str, root: str) -> str:
    """Write the rows' JSON records, ordered by ``order_col``, as one JSON array file.

    Meant for small published feeds (a top-k list): the array is assembled
    by one aggregate over the already limited rows.
    """
    ordered = F.transform(F.array_sort(F.collect_list(F.struct(order_col, record_col))), lambda s: s[record_col])
    body = df.select(F.concat(F.lit("["), F.array_join(ordered, ","), F.lit("]")).alias("value"))
    path = new_version(root)
    body.coalesce(1).write.text(path)
    return path
