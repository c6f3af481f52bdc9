"""Fingerprints that compare documents of very unequal length.

Every run of five words is hashed, and all hashes below a fixed fraction of
the hash range stay. A long document therefore keeps more of them, the sketch
of two texts together is the union of their sketches, and the share of one
sketch found in another estimates how much of the text the other contains.
The smallest hash always stays, so a short text has a sketch too. Everything
is DataFrame expressions.

Defined cases: null counts as the empty text; a text without words has an
empty fingerprint; fewer than five words make one shingle; equal texts have
equal fingerprints; two empty fingerprints are alike (1), one alone is unlike
(0); ids must be unique and not null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.sources.tables import read_table

WIDTH = 5
FRACTION = 1 / 8


def _threshold(fraction: float) -> int:
    """The largest hash that a sketch of this fraction always keeps."""
    return -(1 << 63) + int(fraction * (1 << 64)) - 1


def fingerprint(text: Column, width: int = WIDTH, fraction: float = FRACTION) -> Column:
    """Sorted distinct hashes of the text's shingles that fall below ``fraction`` of the range."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    below = _threshold(fraction)

    def sketch(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(1)))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, width)))
        kept = lambda h: F.array_union(F.array(F.array_min(h)), F.filter(h, lambda x: x <= below))
        return F.transform(F.array(hashes), kept)[0]

    # One-element arrays bind a value to a name, so it is computed once.
    found = F.transform(F.array(words), lambda w: F.when(F.size(w) > 0, F.array_sort(sketch(w))))[0]
    return F.coalesce(found, F.array().cast("array<bigint>"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles among all shingles of two texts."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(part: Column, whole: Column, fraction: float = FRACTION) -> Column:
    """Estimated share of the shingles of ``part`` that occur in ``whole``; both sketches were made with ``fraction``.

    Only hashes below the threshold count, as ``whole`` keeps all of its own
    there. A short text may have none, and the estimate is then null. A text
    without words is contained in every other.
    """
    low = F.filter(part, lambda x: x <= _threshold(fraction))
    share = F.when(F.size(low) > 0, F.size(F.array_intersect(low, whole)) / F.size(low))
    return F.when(F.size(part) == 0, 1.0).otherwise(share)


def as_text(sketch: Column) -> Column:
    return F.array_join(F.transform(sketch, F.hex), "")


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller id; the smallest is followed by the largest.

    Rows are dealt into ranges of ids of about equal size and looked up inside
    each. The largest row of a range also goes to the range above it, whose
    last row it follows.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)] or [0.5]
    cuts = docs.agg(F.percentile_approx(id_col, shares, 10_000)).first()[0]
    if not cuts:
        return docs.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    edges = F.array(*(F.lit(x) for x in sorted(set(cuts))))
    at = F.size(F.filter(edges, lambda x: F.col(id_col) > x))
    tops = docs.groupBy(at.alias("at")).agg(F.max(id_col).alias("top")).orderBy("at").collect()
    above = {row["top"]: tops[(k + 1) % len(tops)]["at"] for k, row in enumerate(tops)}
    place = lambda where, guest: F.struct(where.alias("at"), F.lit(guest).alias("guest"))
    second = F.create_map(*(F.lit(x) for pair in above.items() for x in pair))[F.col(id_col)]
    places = F.when(F.col(id_col).isin(list(above)), F.array(place(at, False), place(second, True))).otherwise(
        F.array(place(at, False))
    )
    order = Window.partitionBy("__place.at").orderBy("__place.guest", F.desc(id_col))
    dealt = docs.withColumn("__place", F.explode(places))
    followed = dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return followed.where("not __place.guest").drop("__place")


def documents_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy whose second half comes from the next document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs.withColumn("sketch", fingerprint(F.col("text"))), "doc_id", ["text", "sketch"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)
    )
    pairs = pairs.withColumn("edited", edited).withColumn("edited_sketch", fingerprint(F.col("edited")))
    return pairs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )
