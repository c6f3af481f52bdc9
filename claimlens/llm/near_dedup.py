"""Near-duplicate detection with b-bit MinHash, confirmed on whole shingle sets.

Each document becomes the set of its runs of five words. Of the minima of
``HASHES`` permutations of that set, groups of ``ROWS`` make band keys, and
the lowest bit of every minimum goes into a packed signature. Documents that
share a band key are candidates; counting equal bits of two signatures and
correcting for chance agreement estimates their similarity, and pairs that
may reach the threshold are compared on their full sets.

Candidates are not expanded into all pairs. Equal sets are merged first. In
each bucket every document is compared with up to three heads, which joins
groups of copies at a few comparisons a member. Only documents that remain
outside their bucket's largest component are then compared with the rest of
the bucket, and of those pairs a join keeps just the ones whose signatures
allow a link. At similarity 0.85 a pair misses all ``BANDS`` buckets with
probability 4e-7; at 0.8 it is 5e-5.

Defined cases: a null text and a text without words have an empty set and
are linked with nothing; fewer than five words make one shingle of the whole
sequence; ids must be unique and not null; further columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.components import connected_components
from claimlens.llm.store import saved
from claimlens.llm.words import WordHasher, mix, shingle_sets, small_batches
from claimlens.sources.tables import read_table

WIDTH = 5
THRESHOLD = 0.8
BANDS, ROWS = 25, 5
HASHES = 1024
# About four standard deviations of the estimate from HASHES one-bit minima.
SLACK = 0.07
# The members of a bucket are first compared with its heads: for each mask, the id that is least when combined
# with it by exclusive or. That is the smallest id, and two from elsewhere in the range.
HEADS = (0, 0x5555555555555555, 0x3333333333333333)
# Ids sent to every task when the sets of candidates are built: 8 MB. More go through a shuffle.
MOST_IDS_SENT = 1_000_000


def minima(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Minimum of each permutation (an odd factor modulo 2**32) over the set."""
    least = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 512):
        np.minimum(least, (factors[:, None] * values[None, at : at + 512]).min(axis=1), out=least)
    return least


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``id``, ``n_shingles``, a digest of the set, its band keys and its packed signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        factors = np.random.RandomState(7).randint(0, 1 << 31, HASHES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
        for batch in small_batches(batches):
            sets = shingle_sets(hasher(batch.column("text").to_pylist()), width)
            least = np.array([minima(x, factors) for x in sets]).reshape(-1, HASHES)
            mixed = mix(least.astype(np.uint64))
            keys = np.zeros((len(sets), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                keys = mix(keys * np.uint64(31) + mixed[:, row * BANDS : (row + 1) * BANDS])
            bits = np.packbits((mixed & np.uint64(1)).astype(np.uint8), axis=1).view("<i8")
            digests = [np.stack([x.sum(), mix(x).sum()]).tobytes() for x in sets]
            yield pa.record_batch(
                {
                    "id": batch.column("id").cast(pa.int64()),
                    "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "keys": pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                    "bits": pa.array(list(bits), pa.list_(pa.int64())),
                }
            )

    schema = "id long, n_shingles long, digest binary, keys array<long>, bits array<long>"
    return docs.select("id", "text").mapInArrow(run, schema)


def similarity(a: str, b: str) -> Column:
    """Estimated similarity of two signatures: the share of equal bits, less what chance gives."""
    differ = F.expr(" + ".join(f"bit_count({a}[{i}] ^ {b}[{i}])" for i in range(HASHES // 64)))
    return 1 - 2 * differ / HASHES


def shingle_tables(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """``id`` and the whole ``shingles`` set of the documents in ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in small_batches(batches):
            sets = shingle_sets(hasher(batch.column("text").to_pylist()), width)
            lists = pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))
            yield pa.record_batch({"id": batch.column("id").cast(pa.int64()), "shingles": lists})

    wanted = F.broadcast(ids) if ids.count() <= MOST_IDS_SENT else ids
    return docs.join(wanted, "id", "left_semi").select("id", "text").mapInArrow(run, "id long, shingles array<long>")


def confirmed(docs: DataFrame, pairs: DataFrame, width: int, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets reach the threshold."""
    if pairs.isEmpty():
        return pairs
    ids = saved(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "candidate-ids")
    sets = saved(shingle_tables(docs, ids, width), "candidate-sets")
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b"
    )
    shared = F.size(F.array_intersect("x", "y"))
    whole = F.size("x") + F.size("y") - shared
    percent = round(threshold * 100)
    return saved(both.where(100 * shared.cast("long") >= percent * whole.cast("long")).select("a", "b"), "links")


def may_link(threshold: float) -> Column:
    """Whether the sizes and signatures of the rows ``x`` and ``y`` allow a link."""
    sizes = F.least("x.n_shingles", "y.n_shingles") >= threshold * F.greatest("x.n_shingles", "y.n_shingles")
    return sizes & (similarity("x.bits", "y.bits") >= threshold - SLACK)


def apart_in_bucket(members: DataFrame) -> DataFrame:
    """Members of each bucket that are outside ``main``, the component with most members there."""
    parts = members.groupBy("key", "component_id").count()
    largest = parts.groupBy("key").agg(F.max(F.struct("count", "component_id")).alias("most"), F.count("*").alias("parts"))
    main = saved(largest.where("parts > 1").select("key", F.col("most.component_id").alias("main")), "bucket-components")
    return saved(members.join(main, "key").where("component_id <> main"), "apart-members")


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = WIDTH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    A component is everything reachable over pairs whose sets overlap by the
    threshold (in whole hundredths) of their union; its smallest id stays.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketch = saved(sketches(docs, width), "sketches")
    full = sketch.where("n_shingles > 0")
    classes = full.groupBy("digest", "n_shingles").agg(F.min(F.struct("id", "keys", "bits")).alias("first"))
    first = saved(classes.select("digest", "n_shingles", "first.*"), "distinct-sets")

    slots = first.select("id", F.explode("keys").alias("key"))
    heads = [F.min(F.col("id").bitwiseXOR(F.lit(mask))).bitwiseXOR(F.lit(mask)) for mask in HEADS]
    buckets = slots.groupBy("key").agg(F.count("*").alias("n"), F.array_distinct(F.array(*heads)).alias("heads"))
    buckets = saved(buckets.where("n > 1").drop("n"), "buckets")
    signatures = first.select("id", "n_shingles", "bits")
    members = saved(slots.join(buckets, "key").join(first.drop("digest"), "id"), "bucket-members")

    star = members.select("id", "n_shingles", "bits", F.explode("heads").alias("head")).where("id <> head").distinct()
    near = star.alias("x").join(signatures.alias("y"), (F.col("x.head") == F.col("y.id")) & may_link(threshold))
    pairs = saved(near.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")), "head-pairs")
    known = connected_components(confirmed(docs, pairs, width, threshold))

    placed = members.drop("heads").join(known, "id", "left")
    members = saved(placed.withColumn("component_id", F.coalesce("component_id", "id")), "bucket-members")
    x, y = apart_in_bucket(members).alias("x"), members.alias("y")
    others = (F.col("x.key") == F.col("y.key")) & (F.col("x.component_id") != F.col("y.component_id"))
    # A pair comes once: from the least key that both have, and from the larger id if both are outside the main component.
    one_side = (F.col("y.component_id") == F.col("x.main")) | (F.col("x.id") > F.col("y.id"))
    one_bucket = F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key")
    rest = x.join(y, others & one_side & may_link(threshold) & one_bucket)
    rest = rest.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
    found = confirmed(docs, saved(rest, "other-pairs"), width, threshold)
    stars = known.select(F.col("id").alias("a"), F.col("component_id").alias("b"))
    joined = known if found.isEmpty() else connected_components(stars.unionByName(found))
    of_class = saved(
        first.join(joined, "id", "left").select("digest", "n_shingles", F.coalesce("component_id", "id").alias("component_id")),
        "class-components",
    )
    return (
        sketch.select("id", "n_shingles", "digest")
        .join(of_class, ["digest", "n_shingles"], "left")
        .withColumn("component_id", F.coalesce("component_id", "id"))
        .select(
            F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
        )
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document, the one of the smallest id, for each group of near copies."""
    copies = saved(near_copies(docs, id_col, text_col, **options).where("not kept").select(id_col), "near-copies")
    if copies.count() <= MOST_IDS_SENT:
        copies = F.broadcast(copies)
    return docs.join(copies, id_col, "left_anti").select(docs.columns)


def documents_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents, linked from a similarity of 0.85."""
    return near_copies(read_table(spark, data_dir, "documents"), threshold=0.85)
