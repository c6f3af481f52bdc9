"""Toxicity scores from a convolutional text classifier trained in numpy.

A word's embedding is the sum of the vectors of its hash and of the hashes of
its first letters, so an unseen form of a known stem is recognised. Filters of
one, two and three words slide over the whole text, the maximum of each stays,
and a logistic layer turns the maxima into a probability. Thresholds are
calibrated for each language, told from its most common words, and scores are
scaled so that every language's threshold becomes ``CUT``.

Training takes every labelled document. Tasks count, learn and measure on their
own share; counts are added up, and after each round over the texts the next one
starts from the mean of what the tasks learned. Defined cases: null counts as the empty text, which gets the score of a text without
any signal; null labels are left out; without labels of both kinds every score
is 0; repeated rows score alike; ids are carried along and never read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.store import saved
from claimlens.llm.words import WordHasher, Words, text_parts
from claimlens.sources.tables import read_table

CUT = 0.3
BUCKETS = 1 << 18
PREFIXES = (4, 5, 6)
DIM, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
EPOCHS, RATE = 4, 0.05
# A text whose error is smaller teaches nothing more.
SETTLED = 0.02
# Thresholds to choose from.
STEPS = np.linspace(0.05, 0.95, 19)

# Common short words that tell the languages apart.
COMMON_WORDS = {
    "en": "the of and to in is that it for was with from this",
    "de": "der die das und den von mit ist zu dem ein nicht auf",
    "fr": "le les la et des du un une est dans que pour par sur",
    "es": "el los las y de que la en un una por con se del no",
}


class TextCnn:
    """Embeddings, filters by width and the logistic layer; ``fit`` trains them, ``scores`` applies them."""

    def __init__(self, seed: int = 5) -> None:
        random = np.random.RandomState(seed)
        self.hasher = WordHasher(PREFIXES)
        self.vectors = np.zeros((BUCKETS, DIM), dtype=np.float32)
        self.filters = [random.normal(0, 0.1, (width, DIM, FILTERS)).astype(np.float32) for width in WIDTHS]
        for taps in self.filters:
            taps[0, 0] = np.abs(taps[0, 0]) + 1
        self.out = np.full(len(WIDTHS) * FILTERS, 0.1, dtype=np.float32)
        self.bias = np.float32(-3)
        self.cuts = np.full(len(COMMON_WORDS) + 1, 0.5)

    def features(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bucket ids of every word, bounds of the texts, and each text's language."""
        words = self.hasher(texts)
        ids = (words.hashes % np.uint64(BUCKETS)).astype(np.int32)
        return ids, words.bounds, self.languages(words)

    def languages(self, words: Words) -> np.ndarray:
        """Number of the language whose common words are most frequent; the last number if none occurs."""
        votes = []
        for common in COMMON_WORDS.values():
            known = np.sort(self.hasher([common]).hashes[:, 0])
            at = np.searchsorted(known, words.hashes[:, 0]).clip(0, len(known) - 1)
            votes.append(np.diff(np.concatenate([[0], np.cumsum(known[at] == words.hashes[:, 0])])[words.bounds]))
        votes = np.array(votes)
        return np.where(votes.max(axis=0) > 0, votes.argmax(axis=0), len(COMMON_WORDS))

    def _maxima(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For one text, every filter's maximum, at least 0, and where it stands."""
        # Blank rows on both sides let wide filters see a text's first and last words.
        edge = np.zeros((max(WIDTHS) - 1, DIM), dtype=np.float32)
        embedded = np.concatenate([edge, self.vectors[ids].sum(axis=1), edge])
        values, places = [], []
        for taps in self.filters:
            n = len(embedded) - len(taps) + 1
            seen = sum(embedded[k : k + n] @ tap for k, tap in enumerate(taps))
            at = seen.argmax(axis=0)
            places.append(at)
            values.append(seen[at, np.arange(FILTERS)])
        return np.maximum(np.concatenate(values), 0), np.concatenate(places)

    def probabilities(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        pooled = np.array([self._maxima(ids[a:b])[0] for a, b in zip(bounds, bounds[1:])]).reshape(-1, len(self.out))
        return 1 / (1 + np.exp(-(pooled @ self.out + self.bias).astype(np.float64)))

    def parameters(self) -> np.ndarray:
        """Everything that is learned from single texts, in rows of ``DIM`` numbers; the first are the buckets' vectors."""
        rest = np.concatenate([*(taps.ravel() for taps in self.filters), self.out, [self.bias]])
        rest = np.pad(rest, (0, -len(rest) % DIM)).reshape(-1, DIM)
        return np.concatenate([self.vectors, rest]).astype(np.float32)

    def set_parameters(self, found: np.ndarray) -> None:
        self.vectors, rest = found[:BUCKETS].astype(np.float32), found[BUCKETS:].astype(np.float32).ravel()
        for number, taps in enumerate(self.filters):
            self.filters[number], rest = rest[: taps.size].reshape(taps.shape).copy(), rest[taps.size :]
        self.out, self.bias = rest[: len(self.out)].copy(), rest[len(self.out)]

    @staticmethod
    def counts(ids: np.ndarray, bounds: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """Texts of either label that have each bucket; the last row counts all texts."""
        seen = np.zeros((BUCKETS + 1, 2))
        for label, a, b in zip(toxic, bounds, bounds[1:]):
            seen[np.unique(ids[a:b]), label] += 1
            seen[BUCKETS, label] += 1
        return seen

    def start(self, counts: np.ndarray) -> None:
        """Begin with the shrunk log-odds of each bucket as the first coordinate of its vector."""
        seen, sizes = counts[:BUCKETS].T, counts[BUCKETS][:, None]
        prior = 10 * seen.sum(axis=0) / max(1, sizes.sum()) + 0.01
        odds = np.log((seen[1] + prior) / (sizes[1] + 10)) - np.log((seen[0] + prior) / (sizes[0] + 10))
        self.vectors[:, 0] = odds.clip(-1, 4) * (seen.sum(axis=0) > 0)

    def know_nothing(self) -> TextCnn:
        """Without texts of both labels, nothing is toxic."""
        self.bias, self.out[:] = np.float32(-30), 0
        return self

    def _step(self, ids: np.ndarray, label: int, rate: float) -> None:
        """One text's gradient; through the maxima it reaches only the words that made them."""
        pooled, places = self._maxima(ids)
        error = np.float32(1 / (1 + np.exp(-float(pooled @ self.out + self.bias))) - label)
        if abs(error) < SETTLED:
            return
        back = error * self.out * (pooled > 0)
        self.out -= rate * (error * pooled + 1e-4 * self.out)
        self.bias -= rate * error
        edge = max(WIDTHS) - 1
        for number, taps in enumerate(self.filters):
            for f in np.flatnonzero(back[number * FILTERS : (number + 1) * FILTERS]):
                slope = back[number * FILTERS + f]
                for k in range(len(taps)):
                    word = places[number * FILTERS + f] + k - edge
                    if 0 <= word < len(ids):
                        vector = self.vectors[ids[word]].sum(axis=0)
                        self.vectors[ids[word]] -= rate * slope * taps[k, :, f]
                        taps[k, :, f] -= rate * slope * vector

    def learn(self, ids: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, epoch: int, random: np.random.RandomState) -> None:
        """Take one step for each text, in random order."""
        for i in random.permutation(len(toxic)):
            self._step(ids[bounds[i] : bounds[i + 1]], int(toxic[i]), RATE / (1 + epoch))

    def fit(self, texts: list[str | None], labels: list[int]) -> TextCnn:
        """Learn from texts at hand; ``train`` does the same for a table."""
        toxic = np.array(labels, dtype=np.int64)
        if len(set(labels)) < 2:
            return self.know_nothing()
        # In parts, since hashes take several times the room of bucket ids.
        found = [self.features(part) for part in text_parts(texts)]
        ids, languages = (np.concatenate([part[k] for part in found]) for k in (0, 2))
        bounds = np.cumsum(np.concatenate([[0], *(np.diff(part[1]) for part in found)]))
        # Every fifth text is kept out of the training to set the thresholds.
        learn = np.flatnonzero(np.arange(len(toxic)) % 5 > 0)
        parts = [ids[bounds[i] : bounds[i + 1]] for i in learn]
        taught = np.concatenate(parts), np.cumsum([0, *map(len, parts)]), toxic[learn]
        self.start(self.counts(*taught))
        random = np.random.RandomState(11)
        for epoch in range(EPOCHS):
            self.learn(*taught, epoch, random)
        held = np.arange(len(toxic)) % 5 == 0
        self.calibrate(self.tally(self.probabilities(ids, bounds)[held], toxic[held], languages[held]))
        return self

    @staticmethod
    def tally(found: np.ndarray, toxic: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """Texts by language, label and how many of ``STEPS`` their probability reaches."""
        counts = np.zeros((len(COMMON_WORDS) + 1, 2, len(STEPS) + 1))
        np.add.at(counts, (languages, toxic, np.searchsorted(STEPS, found, side="right")), 1)
        return counts

    def calibrate(self, tally: np.ndarray) -> None:
        """For each language, the threshold with the best F1; all texts together where a label is rare."""
        for language, own in enumerate(tally):
            if own.sum(axis=1).min() < 20:
                own = tally.sum(axis=0)
            # Texts of either label that reach each step.
            clean, hit = own[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:]
            f1 = 2 * hit / np.maximum(1, clean + hit + own[1].sum())
            self.cuts[language] = np.median(STEPS[f1 >= f1.max() - 1e-9])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        ids, bounds, languages = self.features(texts)
        found, cut = self.probabilities(ids, bounds), self.cuts[languages]
        return np.where(found < cut, CUT * found / cut, CUT + (1 - CUT) * (found - cut) / (1 - cut))


Part = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _summed(rows: DataFrame, model: TextCnn, work: Callable[[Iterator[Part]], np.ndarray], shape: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Sum over all tasks of the matrix that ``work`` makes of a task's texts, and how many tasks changed each row of it.

    ``work`` gets bucket ids, bounds, labels and languages of some texts at a time.
    """
    columns = [f"c{k}" for k in range(shape[1])]

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[Part]:
        for batch in batches:
            toxic, at = batch["toxic"].to_numpy(dtype=np.int64), 0
            for texts in text_parts(batch["text"].tolist()):
                ids, bounds, languages = model.features(texts)
                yield ids, bounds, toxic[at : at + len(texts)], languages
                at += len(texts)

    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = work(parts(batches))
        at = np.flatnonzero(found.any(axis=1))
        yield pd.DataFrame(found[at].astype(np.float64), columns=columns).assign(place=at, tasks=1.0)

    names = [*columns, "tasks"]
    made = rows.select("text", "toxic").mapInPandas(task, ", ".join(f"{c} double" for c in columns) + ", place long, tasks double")
    sums = made.groupBy("place").agg(*[F.sum(c).alias(c) for c in names]).toArrow()
    total = np.zeros((shape[0], len(names)))
    total[sums["place"].to_numpy()] = np.stack([sums[c].to_numpy() for c in names], axis=1)
    return total[:, :-1], total[:, -1:]


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> TextCnn:
    """A classifier of the texts of ``docs``, learned from all that ``labels`` (id, ``toxic``) covers."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.where("toxic in (0, 1)").select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    # A fifth of the texts is kept out of the training to set the thresholds.
    held = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(5)) == 0
    # Labels may be as many as texts, so neither side is sent whole to every task.
    rows = saved(texts.join(known.hint("merge"), "id").select("text", "toxic", held.alias("held")), "labelled")
    model = TextCnn()
    if rows.select("toxic").distinct().count() < 2:
        return model.know_nothing()
    taught = rows.where("not held")

    def count(parts: Iterator[Part]) -> np.ndarray:
        return sum((model.counts(*part[:3]) for part in parts), np.zeros((BUCKETS + 1, 2)))

    def learn(parts: Iterator[Part]) -> np.ndarray:
        before, random = model.parameters(), np.random.RandomState(11 + epoch)
        for part in parts:
            model.learn(*part[:3], epoch, random)
        return model.parameters() - before

    def measure(parts: Iterator[Part]) -> np.ndarray:
        tallies = (model.tally(model.probabilities(ids, bounds), toxic, languages) for ids, bounds, toxic, languages in parts)
        return sum(tallies, np.zeros(tally_shape)).reshape(-1, tally_shape[-1])

    model.start(_summed(taught, model, count, (BUCKETS + 1, 2))[0])
    for epoch in range(EPOCHS):
        now = model.parameters()
        change, tasks = _summed(taught, model, learn, now.shape)
        model.set_parameters(now + change / np.maximum(tasks, 1))
    tally_shape = (len(COMMON_WORDS) + 1, 2, len(STEPS) + 1)
    tally, _ = _summed(rows.where("held"), model, measure, (tally_shape[0] * 2, tally_shape[2]))
    model.calibrate(tally.reshape(tally_shape))
    return model


def with_toxicity(docs: DataFrame, model: TextCnn, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text; ``CUT`` and more means toxic."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([np.zeros(0), *(model.scores(part) for part in text_parts(texts.tolist()))]))

    return docs.withColumn(score_col, score(text_col))


def drop_toxic(docs: DataFrame, model: TextCnn, text_col: str = "text") -> DataFrame:
    """``docs`` whose score is below ``CUT``."""
    return with_toxicity(docs, model, text_col, "__toxicity").where(F.col("__toxicity") < CUT).drop("__toxicity")


def documents_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the documents, by a checksum of the id, is held out of the training."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs, labels.where(~held_out))
    scored = with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
