"""Corpus operators against plain Python on small made-up texts, odd rows included."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.llm import (
    bpe,
    exact_dedup,
    fingerprints,
    kneser_ney,
    landmarks,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    secret_scan,
    toxicity,
)
from claimlens.llm.words import WordHasher

SCHEMA = "doc_id bigint, text string, lang string, id bigint, digest string, score string, found string"
WORDS = "one two three four five six seven eight nine ten eleven twelve".split()


def _long(seed: int, n: int = 200) -> str:
    random = np.random.RandomState(seed)
    return " ".join(WORDS[i] + str(random.randint(30)) for i in random.randint(0, len(WORDS), n))


# Made up for the test: copies, near copies, nulls, blanks, a very long text and a made-up key.
TEXTS = [
    None, "", "   ", "word", "word", "two words", _long(1), _long(1), _long(1) + " tail", _long(2), _long(3, 60_000),
    "à  la  carte   \n\n don't<|endoftext|> \t 12 中文 👍", 'token = "0f9a8b7c6d5e4f3a2b1c0d9e"', "12 34 --",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 3 else "en", 7, "d", "s", "f") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


def _operators(spark):
    labels = "doc_id bigint, toxic int"
    return {
        "exact": exact_dedup.exact_copies,
        "exact_drop": exact_dedup.drop_exact_copies,
        "near": near_dedup.near_copies,
        "near_drop": near_dedup.drop_near_copies,
        "secrets": lambda d: secret_scan.scan(d, secret_scan.train_models(secret_scan.samples_from(d))),
        "redact": lambda d: secret_scan.redact(d, secret_scan.train_models(secret_scan.samples_from(d))),
        "bpe": lambda d: bpe.decode(bpe.encode(d, "byte_bpe_50k.json"), "byte_bpe_50k.json"),
        "packing": lambda d: packing.pack(d, "word_bpe_49k.json", 1),
        "language": lambda d: language_id.with_language(d, language_id.train(d)),
        "toxicity": lambda d: toxicity.drop_toxic(d, toxicity.train(d, spark.createDataFrame([], labels))),
        "model": lambda d: kneser_ney.score(d, kneser_ney.train(d)),
        "next": lambda d: fingerprints.with_next(d, "doc_id", ["text"]),
        "lines": lambda d: line_dedup.drop_site_boilerplate(d, "doc_id", "lang"),
    }


@pytest.mark.parametrize("name", list(_operators(None)))
def test_an_empty_table_gives_an_empty_result(spark, name):
    assert _operators(spark)[name](spark.createDataFrame([], SCHEMA)).count() == 0


def test_exact_copies(docs):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_copies(docs).collect()}
    for i, text in enumerate(TEXTS):
        same = [k for k, other in enumerate(TEXTS) if (other or "") == (text or "")]
        assert got[i] == (max(same), len(same), i == max(same))
    kept = exact_dedup.drop_exact_copies(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in got if got[i][2])
    assert kept.columns == docs.columns


def test_near_copies(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_copies(docs).collect()}
    sets = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    for i, own in enumerate(sets):
        linked = [k for k, other in enumerate(sets) if own and 100 * len(own & other) >= 80 * len(own | other)]
        assert got[i] == (len(own), min(linked, default=i))


def test_a_large_group_of_near_copies_is_one_component(spark):
    words = _long(5, 300).split()
    rows = [(i, " ".join([*words[: i % 280], f"new{i}", *words[i % 280 + 1 :]])) for i in range(400)]
    got = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert [r.component_id for r in got.select("component_id").distinct().collect()] == [0]


def test_secrets_are_found_and_masked(docs):
    model = secret_scan.train_models(secret_scan.samples_from(docs))
    found = {r.doc_id: r for r in secret_scan.scan(docs, model).collect()}
    assert (found[12].n_assign, found[12].n_hex) == (1, 1) and found[12].spans.startswith("assign:0:33,hex:9:33")
    assert all(r.n_assign + r.n_access + r.n_hex == 0 for i, r in found.items() if i != 12)
    masked = {r.doc_id: r.text for r in secret_scan.redact(docs, model).collect()}
    assert masked[12] == '[secret]"' and masked[0] is None and masked[10] == TEXTS[10]


def test_encoding_equals_the_library_and_decodes(docs):
    got = bpe.decode(bpe.encode(docs, "byte_bpe_50k.json"), "byte_bpe_50k.json").collect()
    whole = Tokenizer.from_str(bpe.read_definition("byte_bpe_50k.json"))
    for row in got:
        text = TEXTS[row.id] or ""
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        assert row.text == text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_forgotten_fragments_are_encoded_again(monkeypatch, name):
    monkeypatch.setattr(bpe, "REMEMBERED", 5)
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 5)
    monkeypatch.setattr(bpe, "TOGETHER", 3)
    definition = bpe.read_definition(name)
    by_word = name.startswith("word")
    encoder = bpe.WordEncoder(definition) if by_word else bpe.forced_boundary_encoder(definition)
    whole = Tokenizer.from_str(definition)
    for text in [_long(1, 20), _long(2, 20), TEXTS[11], _long(1, 20), "", _long(2, 20)] * 2:
        ids = encoder.encode([text])[0]
        assert np.frombuffer(ids, dtype="<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        assert len(encoder if by_word else encoder.known) <= 5 + 20 + len(TEXTS[11])


def test_words_are_encoded_as_the_library_does():
    # Texts made up for the test from parts that meet in every order.
    parts = ["Word", "ab", "\u00c9t\u00e9", "e\u0301", "\u00df", "\u0130", "\u03a3", "7", "'s", "'", "'LL", ".", "!?", "<", "\u0338", "_", "\u201c"]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>", " ", "\n", "\u00a0", "\u4e2d", "\U0001f600", "\u0308", "x" * 90]
    definition = bpe.read_definition("word_bpe_49k.json")
    encoder, whole = bpe.WordEncoder(definition), Tokenizer.from_str(definition)
    random = np.random.RandomState(3)
    for text in ["".join(random.choice(parts, random.randint(1, 9))) for _ in range(20_000)]:
        ids = np.frombuffer(encoder.encode([text])[0], dtype="<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, text


def test_packing_places_every_token_once_without_padding(docs):
    rows = packing.pack(docs, "word_bpe_49k.json", end_id=1).collect()
    whole = Tokenizer.from_str(bpe.read_definition("word_bpe_49k.json"))
    for i, text in enumerate(TEXTS):
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        ids = np.frombuffer(b"".join(ids for _, ids in pieces), dtype="<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
    for number in {r.sequence_id for r in rows}:
        own = sorted((r.offset, len(r.ids) // 4) for r in rows if r.sequence_id == number)
        length = sum(n for _, n in own)
        assert [at for at, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        assert length <= 2048 and length & (length - 1) == 0


def test_neighbours_share_a_window():
    topics = [np.arange(300) + 1000 * k for k in range(8)]
    docs = [(i, topics[i % 8][i // 8 :: 2]) for i in range(32)]
    windows = list(packing.Packer(299).shard(docs))
    same = [len({doc % 8 for doc, *_ in window}) for window in windows]
    assert set(same) == {1}


def test_landmark_scores_equal_a_plain_computation():
    random = np.random.RandomState(4)
    docs = [np.append(random.randint(0, 400, 50), 1000 + 20 * (i % 40) + random.randint(0, 20, 15)) for i in range(240)]
    marks, tf = landmarks.Landmarks(docs[:80]), np.array([np.bincount(x, minlength=1800) for x in docs])
    df = (tf[:80] > 0).sum(axis=0)
    idf = np.where(df > 0, np.log((80 - df + 0.5) / (df + 0.5)).clip(0), 0)
    weight = (tf[:80] > 0) * idf
    weight = weight / np.linalg.norm(weight, axis=1, keepdims=True)
    expected = (tf * 2.2 / (tf + 1.2)) @ weight.T
    assert np.allclose(marks.scores(docs), expected, rtol=1e-4)
    first = marks.places(docs) // marks.n ** (landmarks.NEAREST - 1)
    assert (first == expected.argmax(axis=1)).mean() > 0.99
    assert marks.places([np.zeros(0, "<u4"), np.array([5000])]).tolist() == [-1, -1]
    assert landmarks.Landmarks([]).places(docs[:2]).tolist() == [-1, -1]


def test_documents_of_a_topic_get_places_side_by_side(spark):
    # 40 made-up topics with words of their own, dealt out in turn; every third document is one text.
    random = np.random.RandomState(4)
    word = lambda topic: "common%d" % random.randint(50) if random.rand() < 0.5 else f"{'abcdefgh'[topic % 8]}{'ijklm'[topic // 8]}{random.randint(9)}q"
    texts = ["one text of many copies" if i % 3 == 0 else " ".join(word(i % 40) for _ in range(60)) for i in range(1200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    rows = packing.tokenized(docs, "word_bpe_49k.json", 1).orderBy("place", "id").collect()
    assert len({r.place for r in rows if r.id % 3 == 0}) == 1
    topics = [r.id % 40 for r in rows if r.id % 3]
    assert np.mean([a == b for a, b in zip(topics, topics[1:])]) > 0.8


def test_language_of_held_out_text(spark):
    sound = {"aa": "the of and ing tion", "bb": "der die und ung keit", "cc": "les des est eux que", "dd": "los que y ción ar"}
    random = np.random.RandomState(1)
    text = lambda lang, n: " ".join(random.choice(sound[lang].split(), n))
    rows = [(i, text(lang, 30), lang) for i, lang in enumerate(list(sound) * 30)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    asked = [(i, text(lang, 8), lang) for i, lang in enumerate(list(sound) * 10)] + [(99, None, "und"), (98, "12 --", "und")]
    got = language_id.with_language(spark.createDataFrame(asked, "doc_id bigint, text string, lang string"), model)
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got.collect())


def test_codewords_are_apart():
    for n in (2, 4, 5, 12):
        code = language_id.codewords(n)
        apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
        assert len(code) == n and min(apart) >= (1 if n == 2 else 4)


def test_toxicity_of_held_out_text():
    random = np.random.RandomState(2)
    # "vilex" and "badoz" are made-up insults for the test; they take any ending.
    insult = lambda: random.choice(["vilex", "badoz"]) + random.choice(["", "on", "er", "a", "ish"])
    clean = lambda: [random.choice(WORDS) + random.choice(WORDS) for _ in range(random.randint(5, 80))]
    texts, labels = [], []
    for i in range(1200):
        words = clean()
        if i % 3 == 0:
            words.insert(random.randint(len(words)), insult())
        texts.append(" ".join(words))
        labels.append(int(i % 3 == 0))
    model = toxicity.TextCnn().fit(texts[:900], labels[:900])
    found = model.scores(texts[900:]) >= toxicity.CUT
    assert (found == np.array(labels[900:], dtype=bool)).mean() > 0.97
    assert model.scores([None, ""]).tolist() == model.scores(["", None]).tolist()


def test_toxicity_learns_from_every_labelled_text(spark, monkeypatch):
    taught = []
    start = toxicity.TextCnn.start
    monkeypatch.setattr(toxicity.TextCnn, "start", lambda model, counts: (taught.append(counts[-1]), start(model, counts))[1])
    # "vilex" is a made-up insult for the test.
    text = F.concat(F.lit("one two "), F.when(F.col("doc_id") % 2 == 1, "vilex").otherwise("three"), F.lit(" four"))
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id").withColumn("text", text)
    model = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    assert sum(taught[0]) == pytest.approx(16_000, rel=0.02)
    assert (model.scores(["one vilex", "one three"]) >= toxicity.CUT).tolist() == [True, False]


def test_language_model_sums_to_one_and_counts_exactly(spark):
    texts = ["a b a b c", "a b d", "b a", "", None, "c c c a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    model = kneser_ney.train(docs)
    assert (model.vocabulary.tokens, model.vocabulary.size) == (20, 5)
    for first in ("a", "c", "unknown"):
        asked = [f"{first} {word}" for word in ("a", "b", "c", "d", "unknown")] + [first]
        hashes, ends = kneser_ney.token_hashes(WordHasher(), asked)
        ids, _ = model.vocabulary.find(hashes, {})
        found = 10 ** model.log_probabilities(ids, ends, {})
        assert sum(found[end - 1] for end in ends[:-1]) + found[-1] == pytest.approx(1)
    row = kneser_ney.score(docs, model).where("doc_id = 1").first()
    assert row.base_score == pytest.approx(np.log10([6 / 26, 5 / 26, 2 / 26, 7 / 26]).sum())


def test_fingerprints_compare_unequal_documents(docs):
    part, whole = " ".join(TEXTS[10].split()[:3000]), TEXTS[10]
    pair = docs.limit(1).select(fingerprints.fingerprint(F.lit(part)).alias("a"), fingerprints.fingerprint(F.lit(whole)).alias("b"))
    row = pair.select(fingerprints.containment(F.col("a"), F.col("b")).alias("c"), fingerprints.likeness(F.col("a"), F.col("b")).alias("l")).first()
    assert row.c == 1 and row.l == pytest.approx(0.05, abs=0.02)
    follows = {r.doc_id: r.next_doc_id for r in fingerprints.with_next(docs, "doc_id", ["doc_id"]).collect()}
    assert follows == {i: (i - 1) % len(TEXTS) for i in range(len(TEXTS))}


def test_short_passages_are_contained_or_unknown(spark):
    words = [f"w{k}" for k in range(2000)]
    passages = [" ".join(words[k : k + 12]) for k in range(0, 1200, 12)]
    rows = spark.createDataFrame([(p, " ".join(words)) for p in [*passages, "", "words from elsewhere " * 40]], "part string, whole string")
    sketches = rows.select("part", *(fingerprints.fingerprint(F.col(c)).alias(c[0]) for c in ("part", "whole")))
    found = {r.part: r.c for r in sketches.select("part", fingerprints.containment(F.col("p"), F.col("w")).alias("c")).collect()}
    assert {found[p] for p in passages} == {1.0, None} and found[""] == 1
    assert found["words from elsewhere " * 40] in (0.0, None)


def test_lines_that_a_site_repeats_go(spark):
    pages = [(i, "big" if i < 20 else f"small{i}", f"Menu\nstory {i}\nMenu\nold tale" if i < 3 else f"Menu\nstory {i}") for i in range(24)]
    rows = spark.createDataFrame([*pages, (99, None, "Menu"), (98, "big", None)], "page_id bigint, host string, text string")
    got = {r.page_id: (r.text, r.n_dropped) for r in line_dedup.drop_site_boilerplate(rows).collect()}
    assert got[0] == ("story 0\nold tale", 2) and got[19] == ("story 19", 1)
    assert got[22] == ("Menu\nstory 22", 0) and got[99] == ("Menu", 0) and got[98] == ("", 0)
    page = "<style>p{}</style><P>a &lt; b<br>c</p><!-- x --><script>var t='</p>'</script>\n<b>d</b>e"
    text = spark.range(1).select(line_dedup.lines_of(line_dedup.page_text(F.lit(page)))).first()[0]
    assert text == ["a < b", "c", "de"]


def test_lines_that_take_turns_on_a_site_go(spark):
    # Ten advertisements on a tenth of 300 pages each; article lines are on one page, or on the four copies of it.
    text = lambda i: f"ad {i % 10}\nstory {i}\ntale {i // 4}"
    rows = spark.createDataFrame([(i, "big", text(i)) for i in range(300)], "page_id bigint, host string, text string")
    got = {r.page_id: (r.text, r.n_dropped) for r in line_dedup.drop_site_boilerplate(rows).collect()}
    assert got == {i: (f"story {i}\ntale {i // 4}", 1) for i in range(300)}


@pytest.mark.parametrize("copies", [5, 20, 50])
def test_an_article_on_many_pages_of_a_site_stays(spark, copies):
    # A made-up article of eight lines on some of 100 pages, each with a menu, one of ten advertisements and a date.
    article = [f"line {k}" for k in range(8)]
    own = lambda i: article if i < copies else [f"story {i} {k}" for k in range(8)]
    text = lambda i: "\n".join(["menu", f"ad {i % 10}", f"date {i}", *own(i)])
    rows = spark.createDataFrame([(i, "big", text(i)) for i in range(100)], "page_id bigint, host string, text string")
    got = {r.page_id: r.text.split("\n") for r in line_dedup.drop_site_boilerplate(rows).collect()}
    assert all(got[i][-9:] == [f"date {i}", *own(i)] and "menu" not in got[i] for i in range(100))
    if copies < 50:
        assert not any(line.startswith("ad ") for lines in got.values() for line in lines)


def test_a_random_key_is_found_without_others_beside_it(spark):
    # Keys made up for the test.
    keys = ["q7Zt/Kx2+Lw9VbR4mYc8NdE1sHgU", "Xk3vQ9pLz7RtB2nWm5JyC8dF", "hq3x9zk2vw7jt5rb8mnc4pyd"]
    words = ["internationalization_settings", "well-known-representatives", "usr/local/share/documentation"]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(keys + words)], "doc_id bigint, text string")
    for own in (docs, docs.where("doc_id = 0")):
        model = secret_scan.train_models(secret_scan.samples_from(own))
        found = {r.doc_id: r.spans for r in secret_scan.scan(docs, model).collect()}
        assert found == {i: f"random:0:{len(x)}" if i < 3 else "" for i, x in enumerate(keys + words)}
