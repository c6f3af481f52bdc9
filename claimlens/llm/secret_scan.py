"""Find credentials in text by patterns and by how random a string looks.

Three patterns find assigned passwords and keys, access key ids and long hex
strings. Two first-order Markov models over characters, one of random strings
and one of ordinary identifiers, judge every other long run of key characters:
where the mean log-likelihood ratio of its character pairs is above a
threshold, the run is a secret too. All of it is DataFrame expressions; the
trained model is a table of fixed size inside the query.

Spans count code points from 0 with an exclusive end. Defined cases: a null
text counts as empty; matches of one kind never overlap, those of different
kinds may; repeated rows give equal results; a model trained without samples
of either kind finds nothing; further columns are never read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KEY_RUN = r"[A-Za-z0-9+/_=-]{20,}"
LEAST_ASSIGNED = 6
KINDS = ("assign", "access", "hex", "random")

# Characters "!" to "~": a row and a column of the model for each.
FIRST, SIZE = 33, 94
LEAST_RATIO = 0.7
SAMPLE_DOCS = 20_000
RANDOM_STRINGS = 2_000
# Ordinary identifiers and words, for texts that have few of their own.
COMMON = (
    "application_configuration authentication-required background_color command_line_arguments communication"
    " connection_timeout created_timestamp customer_information data_directory description development-environment"
    " documentation environment_variables experimental_features getElementById government implementation"
    " international-relations javascript_framework maximum_number_of_connections mother-in-law notification_preferences"
    " organization_identifier performance_measurement processing_instructions question_and_answer requestAnimationFrame"
    " responsibilities search_results_page state-of-the-art subscription_management temperature_measurement"
    " transportation understanding university_department very-well-known window_background_width yesterday_afternoon"
    " acknowledgement advertisement biographical championship characteristics circumstances comfortable comprehensive"
    " congratulations consequently demonstration encyclopedia entertainment establishment extraordinary headquarters"
    " independently infrastructure knowledgeable manufacturing mathematical neighbourhood nevertheless opportunities"
    " psychological qualifications recommendations representatives simultaneously straightforward technological"
    " Geschwindigkeit Verantwortung Wissenschaft aujourd_hui environnement gouvernement desarrollo investigaciones"
)
RULES = " ".join(mark * 40 for mark in "-=_/+")
# So often each of them counts, as words recur in running text.
COMMON_COUNT = 20
NO_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, pattern: str, kind: int, wanted) -> Column:
    """Spans of the matches of ``pattern`` that ``wanted`` accepts.

    The text between matches has known lengths, so each match starts at the
    sum of what precedes it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(NO_SPANS).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        spans = F.when(wanted(pair["match"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    spans = F.aggregate(pairs, start, add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(NO_SPANS))


def _any(match: Column) -> Column:
    return F.lit(True)


def _long_value(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGN, 2)) >= LEAST_ASSIGNED


def train_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters, from rows of ``value`` and ``is_secret``.

    Spark counts the pairs; only the ``SIZE`` x ``SIZE`` counts for each label
    reach the driver.
    """
    codes = F.transform(F.split("value", ""), lambda c: F.ascii(c) - FIRST)
    pairs = F.zip_with(
        F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    )
    counts = (
        samples.where(F.length("value") > 1)
        .select("is_secret", F.explode(pairs).alias("pair"))
        .where(f"pair.a between 0 and {SIZE - 1} and pair.b between 0 and {SIZE - 1}")
        .groupBy("is_secret", "pair.a", "pair.b")
        .count()
    )
    seen = {True: {}, False: {}}
    for is_secret, a, b, n in counts.collect():
        seen[is_secret][a, b] = n
    if not seen[True] or not seen[False]:
        return [-1.0] * SIZE**2

    def log_share(label: bool) -> list[float]:
        rows = [sum(seen[label].get((a, b), 0) for b in range(SIZE)) for a in range(SIZE)]
        # Half a count for every pair that a sample lacks.
        return [
            math.log((seen[label].get((a, b), 0) + 0.5) / (rows[a] + 0.5 * SIZE)) for a in range(SIZE) for b in range(SIZE)
        ]

    return [secret - plain for secret, plain in zip(log_share(True), log_share(False))]


def looks_random(value: Column, model: list[float], least: float = LEAST_RATIO) -> Column:
    """Whether the mean log-likelihood ratio of the value's character pairs is above ``least``."""
    table = F.expr(f"array({','.join(f'{x:.4f}D' for x in model)})")
    code = lambda i: F.ascii(F.substring(value, i, F.lit(1))) - FIRST
    pairs = F.sequence(F.lit(1), F.length(value) - 1)
    total = F.aggregate(pairs, F.lit(0.0), lambda s, i: s + F.element_at(table, code(i) * SIZE + code(i + 1) + 1))
    return total > least * (F.length(value) - 1)


def spans_of(text: Column, model: list[float]) -> Column:
    """All spans of a text, by start and then by kind."""
    return F.array_sort(
        F.concat(
            _matches(text, ASSIGN, 0, _long_value),
            _matches(text, ACCESS, 1, _any),
            _matches(text, HEX, 2, _any),
            _matches(text, KEY_RUN, 3, lambda match: looks_random(match, model)),
        )
    )


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def scan(docs: DataFrame, model: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, counts and a digest of the pattern matches, and all ``spans``."""
    found = docs.select(id_col, spans_of(F.coalesce(text_col, F.lit("")), model).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        id_col,
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_listed(F.filter("found", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def redact(docs: DataFrame, model: list[float], text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span replaced by ``mark``; overlapping spans become one. A null text stays null."""
    text, spans = F.col(text_col), "__spans"
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = F.concat(state["out"], gap, F.lit(mark))
        out = F.when(span["start"] >= state["at"], fresh).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    clean = F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)
    marked = docs.withColumn(spans, spans_of(F.coalesce(text, F.lit("")), model))
    return marked.withColumn(text_col, clean).select(docs.columns)


def random_strings(spark: SparkSession, n: int = RANDOM_STRINGS) -> DataFrame:
    """``n`` strings of each usual key alphabet, the same in every run, as column ``value``."""
    digest = F.sha2(F.col("id").cast("string"), 512)
    mixed = F.base64(F.unhex(digest))
    plain = F.regexp_replace(mixed, "[^A-Za-z0-9]", "")
    keys = F.array(mixed, F.translate(mixed, "+/", "-_"), plain, F.upper(plain), F.lower(plain), digest)
    return spark.range(n).select(F.explode(keys).alias("value"))


def samples_from(docs: DataFrame, text_col: str = "text", plain_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Labelled samples: random strings, and ordinary long words of a corpus beside a few common ones.

    The random strings do not come from the corpus, so a key is found whatever
    other keys are there. The words are those of about ``plain_docs`` documents,
    chosen by a hash of their text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    some = texts.where(F.pmod(F.xxhash64("text"), F.lit(max(1, docs.count()))) < plain_docs)
    words = F.regexp_extract_all("text", F.lit(r"\b[A-Za-z_-]{8,}\b"), F.lit(0))
    plain = some.where(~F.col("text").rlike(f"{ACCESS}|{HEX}|{ASSIGN}")).select(F.explode(words).alias("value"))
    forms = F.split(F.concat_ws(" ", F.lit(COMMON), F.upper(F.lit(COMMON)), F.translate(F.lit(COMMON), "_", "/"), F.lit(RULES)), " ")
    common = spark.range(1).select(F.explode(forms).alias("value"))
    common = common.crossJoin(spark.range(COMMON_COUNT)).select("value")
    secrets = random_strings(spark).withColumn("is_secret", F.lit(True))
    return secrets.unionByName(plain.unionByName(common).withColumn("is_secret", F.lit(False)))


def documents_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with models trained on random strings and the documents' own words."""
    docs = read_table(spark, data_dir, "documents")
    return scan(docs, train_models(samples_from(docs)))
