"""File-system checks through Hadoop's FileSystem API, so they work on any store Spark reads."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def is_dir(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def sub_folders(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the folders directly under ``path`` that start with ``prefix``, sorted."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def stamp(spark: SparkSession, path: str) -> tuple:
    """Identity of the data at ``path``: absolute path, total size, file count and modification time."""
    hpath, fs = _fs(spark, path)
    summary = fs.getContentSummary(hpath)
    return (os.path.abspath(path), summary.getLength(), summary.getFileCount(), fs.getFileStatus(hpath).getModificationTime())
