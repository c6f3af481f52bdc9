"""Language identification with error-correcting output codes.

Each language has a codeword of bits. A binary classifier over hashed byte
n-grams predicts each bit: it knows how much more frequent an n-gram is in the
languages whose codeword has the bit than in the others. The text's language
is the one whose codeword costs least, each bit weighing as much as its
classifier separates the languages. If the runner-up costs almost the same,
the row is flagged as ambiguous.

Counts for training are summed in Spark over at most about ``SAMPLE``
documents of each language. Defined cases: a null text or one without a letter
is ``und``, with score 0; null labels teach nothing; without any label every
text is ``und``; equal costs go to the language that sorts first; further
columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.words import LOWER, text_parts
from claimlens.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 1 << 13
SAMPLE = 2000
MOST_BITS = 31
AMBIGUOUS = 0.7


def profile(text: str) -> np.ndarray:
    """Counts of the text's two- and three-byte sequences by bucket."""
    data = np.frombuffer(b"  %b " % text.encode("utf-8", "replace").translate(LOWER), dtype=np.uint8).astype(np.uint32)
    pairs = data[:-1] << 8 | data[1:]
    grams = np.concatenate([pairs[1:], (pairs[:-1] << 8 | data[2:]) + np.uint32(1 << 24)])
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=BUCKETS)


def codewords(n: int) -> np.ndarray:
    """A row of +1 and -1 for each of ``n`` classes.

    Up to five classes get every way of dividing them in two, the code with the
    largest distance. More get the best of many random codes of ``MOST_BITS``.
    """
    if n <= 5:
        columns = [(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(columns, dtype=np.int64).reshape(-1, n).T
    random = np.random.RandomState(3)
    codes = [np.where(random.rand(n, MOST_BITS) < 0.5, -1, 1) for _ in range(500)]
    # The closest two rows have the largest product.
    return min(codes, key=lambda code: (code @ code.T - 2 * MOST_BITS * np.eye(n)).max())


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Shares of the languages in each text's total likelihood, from the loss of each codeword."""
        margins = np.array([(x @ self.weights) / x.sum() for x in map(profile, texts)]).reshape(-1, len(self.trust))
        loss = np.log1p(np.exp(-4 * (margins / np.maximum(self.trust, 1e-9))[:, None, :] * self.codes[None]))
        cost = (loss * self.trust).sum(axis=2) / max(self.trust.sum(), 1e-9) * len(self.trust)
        share = np.exp(cost.min(axis=1, keepdims=True) - cost)
        return cost, share / share.sum(axis=1, keepdims=True)


def fit(counts: dict[str, np.ndarray]) -> Model:
    """Classifiers of all bits from the n-gram counts of each language."""
    languages = sorted(counts)
    shares = np.array([(counts[x] + 0.5) / (counts[x] + 0.5).sum() for x in languages]).reshape(-1, BUCKETS)
    codes = codewords(len(languages)) if len(languages) > 1 else np.zeros((len(languages), 0), dtype=np.int64)
    weights = np.zeros((BUCKETS, codes.shape[1]))
    trust = np.zeros(codes.shape[1])
    for bit, code in enumerate(codes.T):
        ratio = np.log(shares[code == 1].mean(axis=0)) - np.log(shares[code == -1].mean(axis=0))
        typical = shares @ ratio
        # The cut lies midway between the closest languages of both sides.
        ratio -= (typical[code == 1].min() + typical[code == -1].max()) / 2
        weights[:, bit] = ratio
        trust[bit] = max(0.0, (typical[code == 1].min() - typical[code == -1].max()) / 2)
    return Model(languages, codes, weights, trust)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = SAMPLE) -> Model:
    """Learn every language of ``lang_col``; the driver receives one row of counts for each task and language."""
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    sizes = known.groupBy("lang").agg((F.lit(most) / F.count("*")).alias("share"))
    some = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                found = profile(text)
                # Long texts count as much as a page, so that none outweighs the rest.
                total[lang] = total.get(lang, 0) + found * min(1.0, 5000 / found.sum())
        yield pd.DataFrame({"lang": list(total), "counts": [x.tolist() for x in total.values()]})

    counts = some.select("lang", "text").mapInPandas(count, "lang string, counts array<double>")
    summed = counts.select("lang", F.posexplode("counts").alias("bucket", "n")).groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found: dict[str, np.ndarray] = {}
    for lang, bucket, n in summed.collect():
        found.setdefault(lang, np.zeros(BUCKETS))[bucket] = n
    return fit(found)


def with_language(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score`` from 0 to 1 and the flag ``ambiguous``."""
    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [model.decode(part)[1] for part in text_parts(texts.tolist())]
            share = np.concatenate([np.zeros((0, len(model.languages))), *parts])
            best = share.argmax(axis=1)
            yield pd.DataFrame(
                {
                    "lang_pred": np.array(model.languages, dtype=object)[best],
                    "score": share.max(axis=1),
                    "ambiguous": share.max(axis=1) < AMBIGUOUS,
                }
            )

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "ambiguous": F.lit(True)})
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("__found", predict(F.coalesce(F.col(text_col), F.lit(""))))
    return found.withColumns(
        {
            "lang_pred": F.when(lettered, F.col("__found.lang_pred")).otherwise(UNKNOWN),
            "score": F.when(lettered, F.col("__found.score")).otherwise(0.0),
            "ambiguous": ~lettered | F.col("__found.ambiguous"),
        }
    ).drop("__found")


def documents_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document; a fifth, by a checksum of the id, is held out of the training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out))
    found = with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
