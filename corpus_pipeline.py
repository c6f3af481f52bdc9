"""Prepare a table of documents for training a language model.

Toxic documents go first, then exact and near copies; secrets in what is left
are masked, and the rest is packed into training sequences. Every stage reads
what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.exact_dedup import drop_exact_copies
from claimlens.llm.near_dedup import drop_near_copies
from claimlens.llm.packing import pack
from claimlens.llm.secret_scan import redact, samples_from, train_models
from claimlens.llm.store import saved
from claimlens.llm.toxicity import drop_toxic, train
from claimlens.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what a classifier trained on the labelled documents rejects."""
    return drop_toxic(docs, train(docs, read_table(spark, data_dir, "labels")))


def remove_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs."""
    return drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    masked = redact(docs, train_models(samples_from(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in sequences of 2048, related documents together."""
    return pack(docs, "word_bpe_49k.json", end_id=1)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each one's result is written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
