"""Hashes of the words of many texts at once, computed on their UTF-8 bytes.

A word is a maximal run of characters other than the ASCII blanks (space and
U+0009 to U+000D), with A-Z in lower case. Hashes have 64 bits and depend on
the word alone, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b" \t\n\v\f\r"
LOWER = bytes(range(256)).lower()
IS_BLANK = bytes(byte in BLANKS for byte in range(256))
# Bytes hashed at a time. A piece ends at a blank, so only a word longer than
# this makes a larger one.
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """``hashes`` of all words in order; text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class WordHasher:
    """Polynomial hash of every word of a piece from one running sum over its bytes.

    With ``prefixes``, each word also gives a hash of its first bytes for each
    length there; a shorter word gives the hash of the whole word.
    """

    def __init__(self, prefixes: tuple[int, ...] = ()) -> None:
        self.prefixes = prefixes
        self._grow(PIECE + 4096)

    def __reduce__(self) -> tuple:
        return WordHasher, (self.prefixes,)

    def _grow(self, n: int) -> None:
        self.up = _powers(BASE, n)
        self.down = _powers(pow(BASE, -1, 1 << 64), n)

    def piece(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start of each word in ``data``, and its hashes in one column for the word and each prefix."""
        if len(data) >= len(self.up):
            self._grow(len(data))
        blank = np.frombuffer(data.translate(IS_BLANK), dtype=np.int8)
        edges = np.diff(blank, prepend=1, append=1)
        starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((np.frombuffer(data.translate(LOWER), dtype=np.uint8) + np.uint64(1)) * self.up[: len(data)], out=total[1:])
        hashes = [
            mix((total[end] - total[starts]) * self.down[starts] + (end - starts).astype(np.uint64))
            for end in (ends, *(np.minimum(starts + k, ends) for k in self.prefixes))
        ]
        return starts, np.stack(hashes, axis=1)

    def __call__(self, texts: list[str | None]) -> Words:
        """Words of ``texts``; a null text has none. Hashes are a vector, or a matrix with prefixes."""
        data = [(text or "").encode("utf-8", "replace") for text in texts]
        ends = np.cumsum([len(x) + 1 for x in data], dtype=np.int64)
        blob = b" ".join(data) + b" "
        starts, hashes, at = [np.zeros(0, dtype=np.int64)], [np.zeros((0, 1 + len(self.prefixes)), dtype=np.uint64)], 0
        while at < len(blob):
            to = at + PIECE
            while to < len(blob) and blob[to - 1] not in BLANKS:
                to += 1
            first, found = self.piece(blob[at:to])
            starts.append(first + at)
            hashes.append(found)
            at = to
        bounds = np.searchsorted(np.concatenate(starts), np.concatenate([[0], ends]))
        found = np.concatenate(hashes)
        return Words(found if self.prefixes else found[:, 0], bounds)


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    hashes = words.hashes
    runs = np.zeros(max(0, len(hashes) - width + 1), dtype=np.uint64)
    for k in range(width):
        runs = runs * np.uint64(BASE) + hashes[k : k + len(runs)]
    runs = mix(runs + np.uint64(width))
    sets = []
    for start, end in zip(words.bounds, words.bounds[1:]):
        if end - start >= width:
            found = np.sort(runs[start : end - width + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        else:
            short = np.full(int(end > start), end - start, dtype=np.uint64)
            for word in hashes[start:end]:
                short = mix(short * np.uint64(BASE) + word)
            sets.append(short)
    return sets


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``size`` bytes of text, or a single longer one."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        block = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(lengths)] if len(lengths) else []
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_parts(texts: list[str | None], size: int = 1 << 20) -> Iterator[list[str | None]]:
    """Cut a list of texts so that each part holds about ``size`` characters, or a single longer one."""
    part, held = [], 0
    for text in texts:
        if part and held + len(text or "") > size:
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text or "")
    if part:
        yield part
