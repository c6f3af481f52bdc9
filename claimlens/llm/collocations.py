"""Phrases whose words occur together far more often than their parts would let expect.

Each word is taken once, with the words that follow it in its piece of text. Only
these longest windows are counted. Every shorter phrase is the beginning of some
of them, so a rollup over the counts gives its number too, without another pass
over the words.

Most windows are unique, and no phrase can be frequent that holds a rare pair of
neighbours. So pairs are counted first, by a short hash, and a window ends
before the first pair that is surely rare. Pairs with the same hash are counted
together, which can only keep a window too long; the counts stay exact.

A phrase is cut in two at each of its borders, and its weakest cut gives the
score ``a * a / (l * r)`` in millionths: ``a`` counts the phrase, ``l`` and ``r``
count the two parts. Phrases that mostly occur inside a longer one are dropped.

Words are compared exactly after A-Z in lower case; punctuation and line breaks
end a piece. Counts are per language, and repeated rows count each time.
Defined cases: a null language is ``und``; null and empty texts have no words;
ties go by the phrase's count, then by the phrase in UTF-8 byte order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.llm.store import saved
from claimlens.llm.words import BASE, PIECE, WordHasher, mix, small_batches
from claimlens.sources.tables import read_table

LONGEST = 3
LEAST = 10
# A phrase goes if a longer one holds at least this share of its occurrences.
PERCENT_INSIDE = 50
TOP = 2000
# Parts in which a language's phrases are ranked before the last ranking.
SALTS = 64
# Size of the bitmap of frequent pairs.
BITS_PER_PAIR = 16
PIECE_ENDS = b".,;:!?\n\v\f\r"
# A-Z in lower case, one kind of blank, and one kind of end for pieces.
PLAIN = bytes(ord("\n") if byte in PIECE_ENDS else ord(" ") if byte == ord("\t") else byte for byte in range(256)).lower()


def _words(n: int) -> list[str]:
    return [f"w{k}" for k in range(1, n + 1)]


class Neighbours(NamedTuple):
    """Words of some texts of one language: ``data`` from ``starts`` to ``ends``, one blank apart within a piece.

    ``pairs`` hashes each word with the next one, and ``joined`` says whether both are in the same piece.
    """

    lang: str
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pairs: np.ndarray
    joined: np.ndarray


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[Neighbours]:
    """The words of all texts in batches of ``lang`` and ``text``."""
    hasher = WordHasher()
    for batch in small_batches(batches):
        by_lang = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            by_lang[lang].append((text or "").encode("utf-8", "replace"))
        for lang, texts in by_lang.items():
            blob, at = b"\n".join([*texts, b""]).translate(PLAIN), 0
            while b"  " in blob:
                blob = blob.replace(b"  ", b" ")
            while at < len(blob):
                to = blob.find(b"\n", at + PIECE) + 1 or len(blob)
                starts, hashes = hasher.piece(blob[at:to])
                data, at = np.frombuffer(blob[at:to], dtype=np.uint8), to
                if len(starts):
                    blank = (data == ord(" ")) | (data == ord("\n"))
                    ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
                    piece = np.cumsum(data == ord("\n"))[starts]
                    both = mix(hashes[:-1, 0] * np.uint64(BASE) + hashes[1:, 0] + np.uint64(crc32(lang.encode())))
                    yield Neighbours(lang, data, starts, ends, (both >> np.uint64(32)).astype(np.uint32), piece[1:] == piece[:-1])


def frequent_pairs(docs: DataFrame, least: int) -> np.ndarray:
    """A bitmap in which every pair of neighbours that occurs ``least`` times has its bit set, by its hash.

    It takes two bytes for each such pair, 8 KB at least. At most one in ``BITS_PER_PAIR`` other pairs has a set bit too.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in neighbours(batches):
            yield pa.record_batch({"pair": found.pairs[found.joined].view(np.int32)})

    counts = docs.mapInArrow(pairs, "pair int").groupBy("pair").agg(F.count("*").alias("f"))
    frequent = counts.where(F.col("f") >= least).select("pair").toArrow()["pair"].to_numpy().view(np.uint32)
    bitmap = np.zeros(max(1 << 13, len(frequent) * BITS_PER_PAIR // 8), dtype=np.uint8)
    bits = frequent % np.uint64(8 * len(bitmap))
    np.bitwise_or.at(bitmap, bits >> np.uint64(3), np.left_shift(1, bits & np.uint64(7), dtype=np.uint8, casting="unsafe"))
    return bitmap


def frequent_windows(docs: DataFrame, n: int, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``window`` and how often it was seen, ``f``, in parts still to be added up.

    Each word begins one window, of up to ``n`` words with blanks between, that ends with its piece or before the
    first pair that is surely rare.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    bitmap = frequent_pairs(docs, least)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data, starts, ends, pairs, joined in neighbours(batches):
            bits = pairs % np.uint64(8 * len(bitmap))
            frequent = joined & ((bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1)
            last, goes_on = np.arange(len(starts)), np.ones(len(starts), dtype=bool)
            for k in range(n - 1):
                goes_on &= np.concatenate([frequent[k:], np.zeros(k + 1, dtype=bool)])[: len(starts)]
                last += goes_on
            sizes = ends[last] - starts
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            text = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
            strings = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text))
            window, f = strings.value_counts().flatten()
            yield pa.record_batch({"lang": pa.repeat(lang, len(f)), "window": window, "f": f})

    return docs.mapInArrow(windows, "lang string, window string, f long")


def phrase_counts(docs: DataFrame, n: int, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``phrase`` (an array of words) and ``f`` for every phrase of up to ``n`` words that occurs ``least`` times.

    The empty phrase has the number of all words.
    """
    names = _words(n - 1)
    every = frequent_windows(docs, n, least, text_col, lang_col)
    every = every.groupBy("lang", "window").agg(F.sum("f").alias("f"))
    words = F.split("window", " ")
    # As one condition, it stays behind the count, whose shuffle then serves both uses.
    full = F.when(F.col("f") >= least, F.size(words)) == n
    longest = every.where(full).select("lang", words.alias("phrase"), "f")

    # All other phrases are shorter, so the last word of a full window is left out. That of a rare beginning is of
    # no further use either, and without it few rows are left to roll up.
    first = every.groupBy("lang", F.substring_index("window", " ", n - 1).alias("window")).agg(F.sum("f").alias("f"))
    first = first.select("lang", "f", *(F.get(words, F.lit(k)).alias(name) for k, name in enumerate(names)))
    first = first.withColumn(names[-1], F.when(F.col("f") >= least, F.col(names[-1])))
    sums = first.rollup("lang", *names).agg(F.sum("f").alias("f"), F.grouping_id().alias("rolled"))
    # One bit for each column that is rolled up, the last word's first.
    size = F.lit(n - 1) - F.length(F.regexp_replace(F.bin("rolled"), "0", ""))
    shorter = sums.where("lang is not null").select("lang", F.slice(F.array(*names), F.lit(1), size).alias("phrase"), "f")
    whole = shorter.where(~F.exists("phrase", F.isnull) & ((F.size("phrase") == 0) | (F.col("f") >= least)))
    return longest.unionByName(whole)


def score(a: str, left: str, right: str) -> Column:
    """``a * a / (left * right)`` in millionths, rounded down. Exact: the products have up to 37 digits."""
    a, left, right = (f"cast({x} as decimal(15,0))" for x in (a, left, right))
    return F.expr(f"(cast(1000000 as decimal(7,0)) * {a} * {a}) div ({left} * {right})")


def collocations(
    docs: DataFrame,
    longest: int = LONGEST,
    least: int = LEAST,
    top: int = TOP,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The best ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``."""
    counts = saved(phrase_counts(docs, longest, least, text_col, lang_col), "phrases")
    found = counts.where(F.size("phrase") > 1).withColumnRenamed("f", "a")

    # Parts of a phrase occur as often as the phrase at least, so none is missing in the counts.
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.withColumns(
        {"left": F.slice("phrase", F.lit(1), F.col("k")), "right": F.slice("phrase", F.col("k") + 1, F.size("phrase"))}
    )
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    weakest = F.min(F.struct(score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest)

    inner = F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), m -> transform(sequence(1, size(phrase) - m + 1), i -> slice(phrase, i, m))))"
    )
    inside = found.where(F.size("phrase") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < PERCENT_INSIDE * F.col("a"))
    )

    flat = kept.select("lang", F.array_join("phrase", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    leading = flat.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    totals = counts.where(F.size("phrase") == 0).select("lang", F.col("f").alias("n"))
    best = ranked.where(F.col("rank") <= top).join(totals, "lang")
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def documents_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading phrases of two or three words of each language among all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
