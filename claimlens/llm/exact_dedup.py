"""Exact deduplication with a two-pass Bloom filter.

The first pass puts two bit positions of every text's digest into a Bloom
filter that remembers which positions were hit at least twice. The second
pass tests every row against it: a row with a position that was hit once has
no copy and goes straight through. Only the others are grouped by digest,
which settles exactly who is a copy, so a false positive costs a little
shuffling and never a row.

Defined cases: a null text counts as the empty text, and empty texts are
copies of each other; of equal texts the row with the largest id stays; rows
that repeat both id and text are copies too, and one of them stays; a null id
ranks below every other. Further columns are carried along and never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.store import saved
from claimlens.sources.tables import read_table

BITS_PER_ROW = 32
SEGMENT_BITS = 1 << 22
# 64 MB: the most that is broadcast. With more rows than that serves, more of
# them pass as possible copies and are grouped; the result is the same.
MAX_SEGMENTS = 128


def text_digest(text: str = "text") -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")), 256)


def _positions(digest: pd.Series, bits: int) -> np.ndarray:
    """Two filter positions for each hex digest: its first two 64-bit words, reduced to the filter's size."""
    raw = np.frombuffer(bytes.fromhex("".join(digest.str[:32])), dtype=">u8").reshape(-1, 2)
    return (raw % np.uint64(bits)).astype(np.int64)


def repeated_bits(digests: DataFrame, rows: int) -> np.ndarray:
    """Pass one: a bitmap of the positions that two or more rows hit.

    Each task sends its positions, four bytes each, to the segments of the
    bitmap they fall in; a segment is half a megabyte whatever the input.
    """
    segments = min(MAX_SEGMENTS, -(-max(rows, 1) * BITS_PER_ROW // SEGMENT_BITS))
    bits = segments * SEGMENT_BITS

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            at = _positions(batch["digest"], bits)
            # A row whose two positions coincide hits that position once.
            at = np.sort(np.concatenate([at[:, 0], at[at[:, 0] != at[:, 1], 1]]))
            cuts = np.searchsorted(at, np.arange(0, bits + 1, SEGMENT_BITS))
            parts = [(at[a:b] % SEGMENT_BITS).astype("<u4").tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pd.DataFrame({"segment": np.arange(segments), "hits": parts})

    def merge(key: tuple, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(SEGMENT_BITS, dtype=np.uint8)
        for part in rows:
            for hit in part["hits"]:
                at, times = np.unique(np.frombuffer(hit, dtype="<u4"), return_counts=True)
                seen[at] = np.minimum(seen[at] + np.minimum(times, 2), 2)
        yield pd.DataFrame({"segment": [key[0]], "bitmap": [np.packbits(seen == 2).tobytes()]})

    merged = (
        digests.select("digest")
        .mapInPandas(hits, "segment long, hits binary")
        .groupBy("segment")
        .applyInPandas(merge, "segment long, bitmap binary")
    )
    bitmap = np.zeros(bits // 8, dtype=np.uint8)
    for row in merged.toLocalIterator():
        start = row["segment"] * SEGMENT_BITS // 8
        bitmap[start : start + SEGMENT_BITS // 8] = np.frombuffer(row["bitmap"], dtype=np.uint8)
    return bitmap


def possible_copy(spark: SparkSession, bitmap: np.ndarray):
    """Pass two: a column function that is false for digests that certainly occur once."""
    shared = spark.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def test(digest: pd.Series) -> pd.Series:
        if digest.empty:
            return pd.Series([], dtype=bool)
        bits = shared.value
        at = _positions(digest, len(bits) * 8)
        return pd.Series(((bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1))

    return test


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    digests = saved(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest")), "text-digests")
    test = possible_copy(docs.sparkSession, repeated_bits(digests, digests.count()))
    flagged = saved(digests.withColumn("maybe", test("digest")), "flagged-digests")
    maybe = flagged.where("maybe").select("id", "digest")
    groups = saved(
        maybe.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")), "copy-groups"
    )
    columns = [
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    ]
    single = flagged.where("not maybe").withColumns({"keep_id": F.col("id"), "group_size": F.lit(1).cast("long")})
    return maybe.join(groups, "digest").select(columns).unionByName(single.select(columns))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without its exact copies; rows without a possible copy are not shuffled."""
    mark, flag = "__digest", "__maybe"
    digests = saved(docs.select(text_digest(text_col).alias("digest")), "text-digests")
    test = possible_copy(docs.sparkSession, repeated_bits(digests, digests.count()))
    marked = docs.withColumn(mark, text_digest(text_col)).withColumn(flag, test(mark))
    maybe = marked.where(flag)
    keep = saved(
        maybe.groupBy(F.col(mark).alias("__text")).agg(F.max(id_col).alias("__keep")), "copies-to-keep"
    )
    same = (F.col(mark) == F.col("__text")) & F.col(id_col).eqNullSafe(F.col("__keep"))
    stay = maybe.join(keep, same, "left_semi").dropDuplicates([mark, id_col])
    return marked.where(~F.col(flag)).unionByName(stay).drop(mark, flag)


def documents_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every text of the documents table."""
    return exact_copies(read_table(spark, data_dir, "documents"))
