"""An interpolated modified Kneser-Ney language model of word pairs.

Spark counts words and then pairs of words over the whole training corpus. A
task sums what it has seen before it sends anything, so a frequent word
arrives once per task. Both counts end up as sorted arrays of hashes in the
shared folder, in shards by hash; workers map them into memory to score texts.

The probability of a word after another is its discounted count plus what the
discounts leave, spread by how many different words each word follows; that
distribution is discounted the same way and shares with all unknown words.

Words have A-Z in lower case and end at ASCII blanks; every text ends with one
end token. Defined cases: null counts as the empty text, which is one end
token; unknown words have a count of 0; an empty corpus gives every token the
same probability; repeated rows are counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.arrays import map_array, packed, summed, unpacked, write_array
from claimlens.llm.store import saved
from claimlens.llm.words import WordHasher, text_parts
from claimlens.session import new_work_dir
from claimlens.sources.tables import read_table

END = np.uint64(0x5851F42D4C957F2D)
# Tokens for each shard of the model.
SHARD_TOKENS = 1 << 22
BLOCKS = "shard long, keys binary, counts binary"
# Characters scored or counted at a time.
PART = 1 << 22


def token_hashes(hasher: WordHasher, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's end token included, and where the end tokens stand."""
    words = hasher(texts)
    ends = words.bounds[1:] + np.arange(len(texts))
    hashes = np.full(len(words.hashes) + len(texts), END, dtype=np.uint64)
    hashes[np.delete(np.arange(len(hashes)), ends)] = words.hashes
    return hashes, ends


class Discounts(NamedTuple):
    """What modified Kneser-Ney takes off counts of 1, 2, and 3 or more."""

    one: float
    two: float
    more: float

    @classmethod
    def of(cls, n: np.ndarray) -> Discounts:
        """From how many things were counted once, twice, three and four times."""
        if not all(n[:4]):
            return cls(0.5, 0.75, 0.9)
        y = n[0] / (n[0] + 2 * n[1])
        return cls(*(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)))

    def off(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0.0, *self])[np.minimum(counts, 3)]


def times_seen(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5].tolist()


class Vocabulary(NamedTuple):
    """Words by hash. A word's id is its place among all hashes in order."""

    folder: str
    starts: np.ndarray
    tokens: int

    @property
    def size(self) -> int:
        return int(self.starts[-1])

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(len(self.starts) - 1)) >> np.uint64(32)

    def find(self, hashes: np.ndarray, maps: dict) -> tuple[np.ndarray, np.ndarray]:
        """Id and count of every hash; unknown ones have the id ``size`` and the count 0."""
        wanted, back = np.unique(hashes, return_inverse=True)
        ids, counts = np.full(len(wanted), self.size, dtype=np.int64), np.zeros(len(wanted), dtype=np.int64)
        cuts = np.searchsorted(self.shard_of(wanted), np.arange(len(self.starts)))
        for shard in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[shard], cuts[shard + 1])
            keys, values = (mapped(maps, f"{self.folder}/{name}-{shard}", kind) for name, kind in (("words", "<u8"), ("counts", "<u8")))
            if len(keys):
                at = np.searchsorted(keys, wanted[own]).clip(0, len(keys) - 1)
                hit = keys[at] == wanted[own]
                ids[own] = np.where(hit, at + self.starts[shard], self.size)
                counts[own] = np.where(hit, values[at], 0)
        return ids[back], counts[back]


def mapped(maps: dict, uri: str, dtype: str) -> np.ndarray:
    if uri not in maps:
        maps[uri] = map_array(uri, dtype)
    return maps[uri]


def _blocks(keys: np.ndarray, counts: np.ndarray, shards: np.ndarray) -> pd.DataFrame:
    """A row for each shard that sorted keys fall into."""
    names, first = np.unique(shards, return_index=True)
    spans = list(zip(first, [*first[1:], len(keys)]))
    return pd.DataFrame(
        {
            "shard": names.astype(np.int64),
            "keys": [packed(keys[a:b]) for a, b in spans],
            "counts": [counts[a:b].astype("<u8").tobytes() for a, b in spans],
        }
    )


def _merged(rows: Iterator[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the blocks of one shard, a few at a time."""
    keys, counts = [], []
    for part in rows:
        keys += map(unpacked, part["keys"])
        counts += [np.frombuffer(x, dtype="<u8") for x in part["counts"]]
        if len(keys) > 64:
            keys, counts = ([x] for x in summed(keys, counts))
    return summed(keys, counts)


def _counted(texts: DataFrame, keys_of, shard_of) -> DataFrame:
    """Count what ``keys_of`` finds in the texts, summed within each task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, maps, keys, counts, held = WordHasher(), {}, [], [], 0
        for batch in batches:
            for part in text_parts(batch["text"].tolist(), PART):
                found, n = np.unique(keys_of(part, hasher, maps), return_counts=True)
                keys.append(found)
                counts.append(n)
                held += len(found)
                if held > 4 * SHARD_TOKENS:
                    every, number = summed(keys, counts)
                    yield _blocks(every, number, shard_of(every))
                    keys, counts, held = [], [], 0
        every, number = summed(keys, counts)
        yield _blocks(every, number, shard_of(every))

    return texts.mapInPandas(run, BLOCKS)


def count_words(texts: DataFrame, folder: str) -> Vocabulary:
    size = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    shards = 1 + size // (6 * SHARD_TOKENS)
    vocabulary = Vocabulary(folder, np.zeros(shards + 1, dtype=np.int64), 0)

    def merge(key: tuple, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts = _merged(rows)
        write_array(f"{folder}/words-{key[0]}", keys.astype("<u8"))
        write_array(f"{folder}/counts-{key[0]}", counts.astype("<u8"))
        yield pd.DataFrame({"shard": [key[0]], "size": [len(keys)], "tokens": [int(counts.sum())]})

    counted = _counted(texts, lambda part, hasher, maps: token_hashes(hasher, part)[0], vocabulary.shard_of)
    sizes = np.zeros(shards, dtype=np.int64)
    tokens = 0
    for shard, size, n in counted.groupBy("shard").applyInPandas(merge, "shard long, size long, tokens long").collect():
        sizes[shard], tokens = size, tokens + n
    return Vocabulary(folder, np.concatenate([[0], np.cumsum(sizes)]), tokens)


def pairs_of(ids: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Key of each token with the one before it; a text's first token follows the start, whose id is ``size + 1``."""
    before = np.concatenate([[size + 1], ids[:-1]])
    before[ends[:-1] + 1] = size + 1
    return before.astype(np.uint64) * np.uint64(size + 2) + ids.astype(np.uint64)


class Model(NamedTuple):
    vocabulary: Vocabulary
    width: int
    pair_discounts: Discounts
    word_discounts: Discounts
    followed: int
    spare: float

    def log_probabilities(self, ids: np.ndarray, ends: np.ndarray, maps: dict) -> np.ndarray:
        """log10 probability of each token after the one before it."""
        size, folder = self.vocabulary.size, self.vocabulary.folder
        if not size:
            return np.full(len(ids), -1.0)
        wanted, back = np.unique(pairs_of(ids, ends, size), return_inverse=True)
        first, second = np.divmod(wanted, np.uint64(size + 2))
        first, second = first.astype(np.int64), second.astype(np.int64)
        seen, left, context = np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted)), np.zeros(len(wanted))
        cuts = np.searchsorted(first // self.width, np.arange(size // self.width + 3))
        for shard in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[shard], cuts[shard + 1])
            keys, values = mapped(maps, f"{folder}/pairs-{shard}", "<u8"), mapped(maps, f"{folder}/pair-counts-{shard}", "<u8")
            if len(keys):
                at = np.searchsorted(keys, wanted[own]).clip(0, len(keys) - 1)
                seen[own] = np.where(keys[at] == wanted[own], values[at], 0)
                kinds = mapped(maps, f"{folder}/contexts-{shard}", "<u8").reshape(-1, 4)[first[own] % self.width]
                context[own], left[own] = kinds[:, 0], kinds[:, 1:] @ np.array(self.pair_discounts)
        follows = np.zeros(len(wanted), dtype=np.int64)
        order = np.argsort(second, kind="stable")
        cuts = np.searchsorted(second[order] // self.width, np.arange(size // self.width + 3))
        for shard in np.flatnonzero(np.diff(cuts)):
            own = order[cuts[shard] : cuts[shard + 1]]
            known = mapped(maps, f"{folder}/follows-{shard}", "<u8")
            follows[own] = known[second[own] % self.width] if len(known) else 0
        lower = (follows - self.word_discounts.off(follows)) / self.followed + self.spare / (size + 1)
        known = np.maximum(context, 1)
        share = np.where(context > 0, (seen - self.pair_discounts.off(seen)) / known + left / known * lower, lower)
        return np.log10(share)[back]


def train(docs: DataFrame, text_col: str = "text") -> Model:
    """Count all of ``docs`` and write the model to the shared folder."""
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    folder = new_work_dir(docs.sparkSession, "kneser-ney")
    vocabulary = count_words(texts, folder)
    size = vocabulary.size
    width = max(1, -(-(size + 2) // (len(vocabulary.starts) - 1)))

    def keys_of(part: list, hasher: WordHasher, maps: dict) -> np.ndarray:
        hashes, ends = token_hashes(hasher, part)
        return pairs_of(vocabulary.find(hashes, maps)[0], ends, size)

    def context_shard(keys: np.ndarray) -> np.ndarray:
        return keys // np.uint64((size + 2) * width)

    def merge_pairs(key: tuple, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Write a shard of pairs; send on how many of its contexts each word follows."""
        keys, counts = _merged(rows)
        context, word = np.divmod(keys, np.uint64(size + 2))
        kinds = np.zeros((width, 4), dtype="<u8")
        at = (context % np.uint64(width)).astype(np.int64)
        kinds[:, 0] = np.bincount(at, weights=counts, minlength=width)
        for kind in (1, 2, 3):
            kinds[:, kind] = np.bincount(at[np.minimum(counts, 3) == kind], minlength=width)
        for name, array in (("pairs", keys.astype("<u8")), ("pair-counts", counts.astype("<u8")), ("contexts", kinds)):
            write_array(f"{folder}/{name}-{key[0]}", array)
        words, n = np.unique(word, return_counts=True)
        yield _blocks(words, n, words // np.uint64(width)).assign(seen=None)
        yield pd.DataFrame({"shard": [-1], "keys": [b""], "counts": [b""], "seen": [times_seen(counts)]})

    def merge_words(key: tuple, rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, counts = _merged(rows)
        follows = np.zeros(width, dtype="<u8")
        follows[(words % np.uint64(width)).astype(np.int64)] = counts
        write_array(f"{folder}/follows-{key[0]}", follows)
        more = int((counts > 2).sum())
        yield pd.DataFrame({"total": [int(counts.sum())], "seen": [times_seen(counts)], "more": [more]})

    pairs = _counted(texts, keys_of, context_shard).groupBy("shard").applyInPandas(merge_pairs, BLOCKS + ", seen array<long>")
    pairs = saved(pairs, "word-contexts")
    seen = np.array([row["seen"] for row in pairs.where("shard < 0").select("seen").collect()] or [[0] * 4]).sum(axis=0)
    words = pairs.where("shard >= 0").select("shard", "keys", "counts").groupBy("shard")
    rows = words.applyInPandas(merge_words, "total long, seen array<long>, more long").collect()
    kinds = np.array([row["seen"] for row in rows] or [[0] * 4]).sum(axis=0)
    followed = max(1, sum(row["total"] for row in rows))
    off = Discounts.of(kinds)
    spare = (off.one * kinds[0] + off.two * kinds[1] + off.more * sum(row["more"] for row in rows)) / followed
    return Model(vocabulary, width, Discounts.of(seen), off, followed, spare)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``n_tokens``, ``n_known``, ``base_score`` of smoothed single words, and ``score``, both log10."""
    vocabulary = model.vocabulary

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, maps = WordHasher(), {}
        for batch in batches:
            done = 0
            for part in text_parts(batch["text"].tolist(), PART):
                hashes, ends = token_hashes(hasher, part)
                ids, counts = vocabulary.find(hashes, maps)
                starts = np.concatenate([[0], ends[:-1] + 1])
                single = np.log10((counts + 1) / (vocabulary.tokens + vocabulary.size + 1))
                yield pd.DataFrame(
                    {
                        "id": batch["id"].iloc[done : done + len(part)].to_numpy(),
                        "n_tokens": np.diff(ends, prepend=-1),
                        "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                        "base_score": np.add.reduceat(single, starts),
                        "score": np.add.reduceat(model.log_probabilities(ids, ends, maps), starts),
                    }
                )
                done += len(part)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_tokens long, n_known long, base_score double, score double"
    return texts.mapInPandas(run, schema).withColumnRenamed("id", id_col)


def perplexity(score: Column, n_tokens: Column) -> Column:
    return F.pow(F.lit(10.0), -score / n_tokens)


def documents_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of those not held out, a seventh by a checksum of the id."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = train(docs.where(~held_out))
    return score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
