"""Versioned output folders: replace a dataset without deleting anything.

Every write of a dataset goes to a new folder ``<root>/v=<utc time>-<id>``
that this run creates, with Spark's default error-if-exists mode. Spark
writes ``_SUCCESS`` only when the job commits, so a version is complete
exactly when that marker is present. Readers take the newest complete
version, which is how a dataset is "replaced": the new version becomes
current at the moment its write commits, readers never see a half-written
one, and no earlier files are removed by the job. Retention of old
versions is left to the storage's own lifecycle rules.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import SparkSession

from claimlens.sources.files import exists, sub_folders


def new_version(root: str) -> str:
    """A folder name for a new version under ``root``; later versions sort after earlier ones."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return os.path.join(root, f"v={stamp}-{uuid.uuid4().hex[:12]}")


def complete_children(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``root`` starting with ``prefix`` that hold ``_SUCCESS``, sorted."""
    return [n for n in sub_folders(spark, root, prefix) if exists(spark, os.path.join(root, n, "_SUCCESS"))]


def current_version(spark: SparkSession, root: str) -> str:
    """The newest complete version under ``root``; raises when there is none."""
    versions = complete_children(spark, root, "v=")
    if not versions:
        raise FileNotFoundError(f"no complete version under {root}")
    return os.path.join(root, versions[-1])


def new_attempt(root: str, batch_id: int) -> str:
    """A fresh folder for one attempt at writing micro-batch ``batch_id`` under ``root``.

    A batch replayed after a failure writes a new attempt instead of
    replacing the earlier one; every complete attempt of a batch holds the
    same rows, because a micro-batch's input is fixed by the stream's
    offset log.
    """
    return os.path.join(root, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}")


def complete_batches(spark: SparkSession, root: str) -> list[str]:
    """One complete attempt folder per micro-batch under ``root``."""
    chosen = []
    for name in sub_folders(spark, root, "batch_id="):
        folder = os.path.join(root, name)
        attempts = complete_children(spark, folder, "attempt=")
        if attempts:
            chosen.append(os.path.join(folder, attempts[-1]))
    return chosen
