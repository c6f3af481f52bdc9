"""Pack documents into training sequences together with their lexical neighbours.

Documents get places by the landmarks that they resemble most, are ordered by
place and dealt out in ranges. A task walks through its range in shards of
about ``SHARD_TOKENS`` tokens and builds a BM25 inverted index over each. The
first unused document is the seed of a window; the index returns its unused
neighbours, best first, and those that fit fill the window. When none fits,
the best one is cut and its rest is the seed of the next window.

Windows run on from shard to shard, so only a task's last one can be short. It
is cut into sequences whose lengths are powers of two, which need no padding.

Defined cases: null counts as the empty text; every document ends with
``end_id``, so an empty one still has a piece; equal texts are neighbours like
any others; ids must not be null; further columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.bpe import PART, read_definition, word_encoder
from claimlens.llm.landmarks import K1, B, Landmarks, sample_texts, term_counts
from claimlens.llm.store import saved
from claimlens.llm.words import small_batches
from claimlens.sources.tables import read_table

WINDOW = 2048
# A shard has at most so many tokens (or one longer document) and documents.
SHARD_TOKENS, SHARD_DOCS = 1 << 19, 1 << 12
# Tokens of a task's range: 16 MB of ids.
TASK_TOKENS = 1 << 22


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``id``, its ``place`` among the others, the token count ``n`` and ``ids``."""
    context, text = docs.sparkSession.sparkContext, read_definition(tokenizer)
    known = [np.frombuffer(x, dtype="<u4") for x in word_encoder(text).encode(sample_texts(docs))]
    definition, landmarks = context.broadcast(text), context.broadcast(Landmarks(known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in small_batches(batches, size=PART):
            ids = [x + end for x in encoder.encode(batch.column("text").to_pylist())]
            places = landmarks.value.places([np.frombuffer(x, dtype="<u4") for x in ids])
            yield pa.record_batch(
                {
                    "id": batch.column("id").cast(pa.int64()),
                    "place": pa.array(places, pa.int64()),
                    "n": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary()),
                }
            )

    return docs.mapInArrow(run, "id long, place long, n long, ids binary")


class Index:
    """BM25 over the token ids of one shard. Tokens in half of the documents or more carry no weight."""

    def __init__(self, docs: list[np.ndarray]) -> None:
        lengths = np.array([len(x) for x in docs])
        terms, self.doc, tf = term_counts(docs)
        _, first, df = np.unique(terms, return_index=True, return_counts=True)
        idf = np.log((len(docs) - df + 0.5) / (df + 0.5)).clip(0)
        self.weight = np.repeat(idf, df) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[self.doc] / lengths.mean()))
        useful = np.flatnonzero((np.repeat(idf, df) > 0) & (np.repeat(df, df) > 1))
        # For each document, where the postings of its terms begin and end.
        by_doc = useful[np.argsort(self.doc[useful], kind="stable")]
        begin, size = np.repeat(first, df), np.repeat(df, df)
        self.begin, self.size = begin[by_doc], size[by_doc]
        self.bounds = np.searchsorted(self.doc[by_doc], np.arange(len(docs) + 1))
        self.n = len(docs)

    def scores(self, seed: int) -> np.ndarray:
        """Score of every document of the shard for the seed's distinct terms."""
        own = slice(self.bounds[seed], self.bounds[seed + 1])
        begin, size = self.begin[own], self.size[own]
        at = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
        return np.bincount(self.doc[at], weights=self.weight[at], minlength=self.n)


class Packer:
    """Fills windows with pieces (document, start, ids, tokens of the document)."""

    def __init__(self, window: int) -> None:
        self.window, self.pieces, self.used = window, [], 0

    def put(self, doc: int, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Append a document, cut at window ends; give the windows that this fills."""
        start = 0
        while start < len(ids):
            part = ids[start : start + self.window - self.used]
            self.pieces.append((doc, start, part, len(ids)))
            self.used, start = self.used + len(part), start + len(part)
            if self.used == self.window:
                yield self.pieces
                self.pieces, self.used = [], 0

    def shard(self, docs: list[tuple[int, np.ndarray]]) -> Iterator[list[tuple]]:
        index, lengths = Index([ids for _, ids in docs]), np.array([len(ids) for _, ids in docs])
        unused = np.ones(len(docs), dtype=bool)
        seed = None
        while unused.any():
            if seed is None or not self.used:
                seed = int(unused.argmax())
                unused[seed] = False
                yield from self.put(*docs[seed])
            scores, seed = index.scores(seed) if self.used else None, None
            while self.used and unused.any():
                fits = unused & (lengths <= self.window - self.used)
                cut = not fits.any()
                best = int(np.where(unused if cut else fits, scores, -1.0).argmax())
                unused[best] = False
                yield from self.put(*docs[best])
                if cut:
                    seed = best
                    break

    def rest(self) -> Iterator[list[tuple]]:
        """The last window in sequences of 1024, 512, ... tokens, as its length has it in binary."""
        pieces, left = self.pieces, self.used
        while left:
            size = 1 << (left.bit_length() - 1)
            sequence, room = [], size
            while room:
                doc, start, ids, total = pieces[0]
                sequence.append((doc, start, ids[:room], total))
                pieces = pieces[1:] if len(ids) <= room else [(doc, start + room, ids[room:], total), *pieces[1:]]
                room -= min(room, len(ids))
            left -= size
            yield sequence


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: document, ``start`` in it, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` there."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tokens = saved(tokenized(texts, tokenizer, end_id), "tokenized")
    total = tokens.agg(F.sum("n")).first()[0] or 0

    def rows(sequences: Iterator[list[tuple]], counter: Iterator[int]) -> Iterator[pa.RecordBatch]:
        for sequence in sequences:
            number, offset, out = next(counter), 0, []
            for doc, start, ids, tokens in sequence:
                out.append((doc, start, ids.tobytes(), tokens, number, offset))
                offset += len(ids)
            yield from out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        packer, counter = Packer(window), iter(range(first, first + (1 << 40)))
        names = ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

        def table(found: Iterator[list[tuple]]) -> Iterator[pa.RecordBatch]:
            columns = list(zip(*rows(found, counter)))
            if columns:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in small_batches(batches, "ids", SHARD_TOKENS * 4):
            for at in range(0, batch.num_rows, SHARD_DOCS):
                part = batch.slice(at, SHARD_DOCS)
                ids = [np.frombuffer(x, dtype="<u4") for x in part.column("ids").to_pylist()]
                yield from table(packer.shard(list(zip(part.column("id").to_pylist(), ids))))
        yield from table(packer.rest())

    schema = "id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    place = ["place", "id"]
    dealt = tokens.repartitionByRange(max(1, -(-total // TASK_TOKENS)), *place).sortWithinPartitions(*place)
    return dealt.select("id", "ids").mapInArrow(run, schema).withColumnRenamed("id", id_col)


def documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece."""
    pieces = pack(read_table(spark, data_dir, "documents"), "word_bpe_49k.json", end_id=1)
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
