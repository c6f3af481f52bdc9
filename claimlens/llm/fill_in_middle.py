"""Fill-in-the-middle: move a stretch from inside a text to its end, so that a model learns to fill gaps.

A text is cut after two random numbers of units: characters, words or lines.
The bytes of many texts form one sequence of classes, which tell where a
character, word or line begins, and a wavelet matrix over it counts a class up
to any byte. Sums of such ranks give the units before a byte, and bisection on
them finds both cuts of all texts at once.

The outputs are ``<P>prefix<S>suffix<M>middle`` (form ``psm``),
``<S>suffix<P>prefix<M>middle`` (``spm``) or the text as it is (``plain``).
Draws depend on ``seed`` and the document's id alone, so a repeated run gives
the same outputs.

Defined cases: null counts as the empty text, which stays plain, as does a text
that holds a marker already; blanks before the first word belong to the prefix;
a null id draws like an empty one; equal rows give equal outputs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.words import BLANKS, small_batches
from claimlens.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT, SPM_PERCENT = 10, 20
# Classes: 0 for a further byte of a character, else 1 for its first byte, 2 more if a word begins, 4 more if a line does.
BITS = 3
UNITS = {"characters": (1, 3, 5, 7), "words": (3, 7), "lines": (5, 7)}
# Bytes of text indexed at a time.
PART = 1 << 20
SCHEMA = "id long, form string, n_units long, prefix_units long, middle_units long, output string"


class WaveletMatrix:
    """Counts any symbol of a sequence up to any position in one step per bit."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.count_nonzero(~ones), np.concatenate([[0], np.cumsum(ones, dtype=np.int32)])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before each of the positions ``ends``."""
        begins = np.zeros_like(ends)
        for bit, zeros, ones in self.levels:
            if symbol >> bit & 1:
                begins, ends = zeros + ones[begins], zeros + ones[ends]
            else:
                begins, ends = begins - ones[begins], ends - ones[ends]
        return ends - begins


def classes(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The class of each byte; texts begin at ``starts``."""
    code = np.frombuffer(data, dtype=np.uint8)
    blank = np.isin(code, np.frombuffer(BLANKS, dtype=np.uint8))
    after_blank, after_line = np.roll(blank, 1), np.roll(code == ord("\n"), 1)
    after_blank[starts[starts < len(code)]] = after_line[starts[starts < len(code)]] = True
    first = (code & 0xC0) != 0x80
    return (first * (1 + 2 * (after_blank & ~blank) + 4 * after_line)).astype(np.uint8)


class Cutter:
    """Finds places in several texts, lying one after the other, by their number of units."""

    def __init__(self, texts: list[bytes], units: str) -> None:
        self.bounds = np.cumsum([0, *map(len, texts)])
        self.matrix = WaveletMatrix(classes(b"".join(texts), self.bounds[:-1]), BITS)
        self.symbols = UNITS[units]
        self.before = self.count(self.bounds)
        self.n = np.diff(self.before)

    def count(self, places: np.ndarray) -> np.ndarray:
        """Units that begin before each place."""
        return sum(self.matrix.rank(symbol, places) for symbol in self.symbols)

    def after(self, units: np.ndarray) -> np.ndarray:
        """The last place in each text before which no more than ``units`` begin, as bytes from the text's start."""
        low, high = self.bounds[:-1], self.bounds[1:]
        while (low < high).any():
            half = (low + high + 1) // 2
            fits = self.count(half) - self.before[:-1] <= units
            low, high = np.where(fits, half, low), np.where(fits, high, half - 1)
        return low - self.bounds[:-1]


def _draws(seed: str, id_col: Column) -> list[Column]:
    """Four numbers of 32 bits each, the same for an id in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(
    docs: DataFrame, seed: str = "1", units: str = "characters", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, ``form``, the units of the text, its prefix and its middle (null if plain), and ``output``."""
    text, draws = F.coalesce(text_col, F.lit("")), _draws(seed, F.col(id_col))
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (draws[2] % 100 >= 100 - PLAIN_PERCENT)
    form = F.when(plain, "plain").when(draws[3] % 100 < SPM_PERCENT, "spm").otherwise("psm")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
        for batch in small_batches(batches, size=PART):
            texts, forms = batch.column("text").cast(pa.binary()).to_pylist(), batch.column("form").to_pylist()
            cutter = Cutter(texts, units)
            one, other = (batch.column(name).to_numpy() % (cutter.n + 1) for name in ("one", "other"))
            first, second = np.minimum(one, other), np.maximum(one, other)
            outputs = []
            for whole, form, a, b in zip(texts, forms, cutter.after(first).tolist(), cutter.after(second).tolist()):
                if form == "psm":
                    whole = b"".join([p, whole[:a], s, whole[b:], m, whole[a:b]])
                elif form == "spm":
                    whole = b"".join([s, whole[b:], p, whole[:a], m, whole[a:b]])
                outputs.append(whole)
            left_plain = np.array([form == "plain" for form in forms], dtype=bool)
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "form": batch.column("form"),
                    "n_units": pa.array(cutter.n, pa.int64()),
                    "prefix_units": pa.array(first, pa.int64(), mask=left_plain),
                    "middle_units": pa.array(second - first, pa.int64(), mask=left_plain),
                    "output": pa.array(outputs, pa.binary()).cast(pa.string()),
                }
            )

    columns = [F.col(id_col).cast("long").alias("id"), text.alias("text"), form.alias("form")]
    return docs.select(*columns, draws[0].alias("one"), draws[1].alias("other")).mapInArrow(run, SCHEMA)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(part[1], part[3], part[2]))
        .when(form == "spm", F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )


def documents_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form and cuts of all documents, with digests of the output and of the text rebuilt from it."""
    moved = fill_in_middle(read_table(spark, data_dir, "documents"))
    return moved.select(
        F.col("id").alias("doc_id"),
        F.col("n_units").alias("n"),
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
