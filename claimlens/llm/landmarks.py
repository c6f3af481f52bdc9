"""Places for documents, such that lexically similar ones lie side by side.

A bounded sample of texts serves as landmarks. Every document is scored
against all of them by BM25, and its place is made of the ``NEAREST`` that
score highest, in order. Documents that see the same landmarks first are
neighbours; equal texts always share a place. The work for a document does not
depend on how many others there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75
# Landmarks wanted, and the most bytes of text that one may have. No more than twice as many are ever gathered: 2 MB.
LANDMARKS, LONGEST = 256, 4096
NEAREST = 3
# Documents scored at a time.
TOGETHER = 512
# Terms in more than this share of the landmarks are scored as a product of dense matrices, the others by postings.
DENSE = 1 / 16


def term_counts(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term, document and count of each distinct term of each document, by term."""
    owner = np.repeat(np.arange(len(docs), dtype=np.int64), [len(x) for x in docs])
    pairs, tf = np.unique(np.concatenate(docs).astype(np.int64) * len(docs) + owner, return_counts=True)
    return *np.divmod(pairs, len(docs)), tf


def sample_texts(docs: DataFrame) -> list[str]:
    """Distinct texts of moderate length, chosen by their content alone, so a text with many copies comes once at most."""
    step = max(1, docs.count() // LANDMARKS)
    order = F.xxhash64("text")
    chosen = docs.where(F.octet_length("text").between(1, LONGEST) & (F.pmod(order, F.lit(step)) == 0))
    return [r.text for r in chosen.select("text").distinct().orderBy(order, "text").limit(2 * LANDMARKS).collect()]


class Landmarks:
    """Inverted index over the token ids of the landmarks. Terms in half of them or more carry no weight."""

    def __init__(self, docs: list[np.ndarray]) -> None:
        docs = [x for x in docs if len(x)]
        self.n = len(docs)
        if not docs:
            return
        self.mean_length = np.mean([len(x) for x in docs])
        term, owner, _ = term_counts(docs)
        df = np.bincount(term)
        idf = np.log((self.n - df + 0.5) / (df + 0.5)).clip(0)
        # Each landmark has length one; else those with most terms would be everybody's nearest.
        norm = np.sqrt(np.bincount(owner, idf[term] ** 2, self.n)).clip(1e-9)
        weight = (idf[term] / norm[owner]).astype("f4")
        dense = (idf > 0) & (df > DENSE * self.n)
        self.column = np.where(dense, np.cumsum(dense) - 1, -1)
        self.matrix = np.zeros((dense.sum(), self.n), dtype="f4")
        self.matrix[self.column[term[dense[term]]], owner[dense[term]]] = weight[dense[term]]
        rare = ~dense[term] & (weight > 0)
        self.owner, self.weight = owner[rare], weight[rare]
        self.bounds = np.searchsorted(term[rare], np.arange(len(df) + 1))

    def scores(self, docs: list[np.ndarray]) -> np.ndarray:
        """BM25 score of each document (row) for each landmark (column)."""
        term, doc, tf = term_counts(docs)
        known = term < len(self.column)
        term, doc, tf = term[known], doc[known], tf[known]
        lengths = np.array([len(x) for x in docs])
        weight = (tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[doc] / self.mean_length))).astype("f4")
        column = self.column[term]
        common, rare = column >= 0, column < 0
        counts = np.zeros((len(docs), len(self.matrix)), dtype="f4")
        counts[doc[common], column[common]] = weight[common]
        first = self.bounds[term[rare]]
        size = self.bounds[term[rare] + 1] - first
        at = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
        cell = self.owner[at] + np.repeat(doc[rare] * self.n, size)
        value = self.weight[at] * np.repeat(weight[rare], size)
        return counts @ self.matrix + np.bincount(cell, value, len(docs) * self.n).reshape(-1, self.n).astype("f4")

    def places(self, docs: list[np.ndarray]) -> np.ndarray:
        """One number for each document; -1 if it shares no weighty term with any landmark."""
        found = np.full(len(docs), -1, dtype=np.int64)
        for start in range(0, len(docs) if self.n else 0, TOGETHER):
            scores = self.scores(docs[start : start + TOGETHER])
            rows, place = np.arange(len(scores)), np.zeros(len(scores), dtype=np.int64)
            some = scores.max(axis=1) > 0
            for _ in range(NEAREST):
                best = scores.argmax(axis=1)
                place = place * self.n + best
                scores[rows, best] = -1
            found[start : start + TOGETHER] = np.where(some, place, -1)
        return found
