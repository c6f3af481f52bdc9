"""Spark session settings for running the jobs, and the shared work folder.

Jobs that write (landing, publishing, warehouse tables, models, streaming
checkpoints) put their files under a work folder on shared storage. By
default it lives under the cluster's ``spark.checkpoint.dir``, so every
executor sees it and it survives the loss of any one machine.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings suited to the jobs at any scale. AQE re-plans joins from measured
# sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "claimlens", master: str | None = None, **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for work files.

    ``spark.checkpoint.dir`` when the cluster names one (or a checkpoint
    folder set on the context); otherwise a ``_claimlens_work`` folder in the
    session's table warehouse, which is shared storage wherever tables are.
    Never a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_claimlens_work")
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), "claimlens", f"{purpose}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(checkpoint_root(spark), "rdd-checkpoints"))
