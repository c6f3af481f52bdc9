"""Stream encoding, fill-in-the-middle and collocations against plain Python on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from claimlens.llm import collocations, fill_in_middle, transducer
from claimlens.llm.bpe import read_definition

SCHEMA = "doc_id bigint, text string, lang string, id bigint, output string, form string, f long"
PHRASES = ["new york city", "New York", "of the", "state of the art", "the", "a b a b a b a", "é ü", "york city"]


def _made_up(seed: int) -> list[str | None]:
    """Texts made up for the test: prose with frequent phrases, odd characters, markers, long runs, nothing."""
    draw = random.Random(seed)
    prose = [draw.choice([" ", ", ", ".\n", "  ", "\t"]).join(draw.choices(PHRASES, k=draw.randint(1, 30))) for _ in range(80)]
    odd = ["".join(chr(draw.choice([draw.randrange(32, 0x250), draw.randrange(0x4E00, 0x33479)])) for _ in range(20)) for _ in range(40)]
    odd = [text.encode("utf-8", "ignore").decode() for text in odd]
    return [None, "", " ", "\n\n", "x", "<P>", "a<S>b<|endoftext|>", "-" * 5000, "ab " * 30_000, *prose, *prose[:5], *odd]


TEXTS = _made_up(1)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, [None, "en", "fr"][i % 3], 7, "o", "f", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def library():
    ranks = transducer.read_ranks(read_definition("byte_bpe_50k.tiktoken"))
    return tiktoken.Encoding("plain", pat_str=transducer.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_the_transducer_gives_the_ids_of_the_library(docs, library):
    ids = transducer.encode(docs, "byte_bpe_50k.tiktoken")
    back = transducer.decode(ids, "byte_bpe_50k.tiktoken").collect()
    assert len(back) == len(TEXTS)
    assert sorted(back) == sorted(transducer.encode(docs, "byte_bpe_50k.tiktoken", decoded=True).collect())
    for row in back:
        assert row.ids == library.encode_ordinary(TEXTS[row.id] or "")
        assert row.text == (TEXTS[row.id] or "")


def test_a_full_machine_starts_afresh_and_keeps_its_results(library, monkeypatch):
    monkeypatch.setattr(transducer, "MOST_STATES", 50)
    ranks = transducer.read_ranks(read_definition("byte_bpe_50k.tiktoken"))
    encoder = transducer.Encoder(transducer.Merges(ranks), transducer.PATTERN)
    for text in TEXTS[9:60]:
        assert np.frombuffer(encoder(text), dtype="<i4").tolist() == library.encode_ordinary(text)


def test_every_latin_character_is_split_as_the_library_does(library):
    ranks = transducer.read_ranks(read_definition("byte_bpe_50k.tiktoken"))
    encoder = transducer.Encoder(transducer.Merges(ranks), transducer.PATTERN)
    every, draw = [chr(k) for k in range(256)], random.Random(2)
    for text in [*("".join(f"{a}{b}a{b} {a}" for b in every) for a in every), *("".join(draw.choices(every, k=300)) for _ in range(300))]:
        assert np.frombuffer(encoder(text), dtype="<i4").tolist() == library.encode_ordinary(text)


def test_stream_decoding_joins_characters_cut_between_blocks():
    data = "né 中文 👍".encode()
    blocks = [data[k : k + 1] for k in range(len(data))]
    assert "".join(transducer.stream_text(blocks)) == data.decode()
    assert "".join(transducer.stream_text([data[:-1]])) == data[:-1].decode("utf-8", "replace")


def _expected_form(doc: int, text: str) -> tuple:
    digest = sha256(f"1:{doc}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_fill_in_middle_cuts_where_plain_python_does(docs):
    moved = fill_in_middle.fill_in_middle(docs)
    rows = moved.select("*", fill_in_middle.restored(F.col("output"), F.col("form")).alias("back")).collect()
    assert len(rows) == len(TEXTS) and {row.form for row in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = TEXTS[row.id] or ""
        assert (row.form, row.prefix_units, row.middle_units, row.output) == _expected_form(row.id, text)
        assert row.n_units == len(text) and row.back == text


@pytest.mark.parametrize(("units", "begins"), [("words", r"(?<![ \t\n])[^ \t\n]+"), ("lines", r"[^\n]*\n|[^\n]+$")])
def test_fill_in_middle_cuts_between_words_and_lines(docs, units, begins):
    rows = fill_in_middle.fill_in_middle(docs, units=units).where("form <> 'plain'").collect()
    assert rows
    for row in rows:
        text = TEXTS[row.id]
        prefix = re.split("<P>|<S>|<M>", row.output)[1 if row.form == "psm" else 2]
        count = len(text.split()) if units == "words" else len(re.findall(begins, text))
        inside = len(prefix.split()) if units == "words" else len(re.findall(begins, prefix))
        assert (row.n_units, row.prefix_units) == (count, inside)


def _expected_phrases(rows: list[tuple], longest: int, least: int, top: int) -> list[tuple]:
    found = []
    for lang in {lang or "und" for _, lang in rows}:
        f, n = Counter(), 0
        for text, _ in (row for row in rows if (row[1] or "und") == lang):
            lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
            for words in (re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n-\r]", lower)):
                n += len(words)
                f.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and f" {' '.join(p)} " in f" {' '.join(q)} " and 2 * b >= a for q, b in candidates.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


@pytest.mark.parametrize(("longest", "least", "top"), [(3, 10, 2000), (4, 3, 5), (2, 1, 50)])
def test_collocations(docs, longest, least, top):
    got = sorted(map(tuple, collocations.collocations(docs, longest, least, top).collect()))
    expected = _expected_phrases([(text, [None, "en", "fr"][i % 3]) for i, text in enumerate(TEXTS)], longest, least, top)
    assert expected and got == expected


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 987_654_321_012_345, 987_654_321_012_399, 999_999_999_999_989
    row = spark.sql(f"select {a} a, {left} l, {right} r").select(collocations.score("a", "l", "r").alias("s")).first()
    assert row.s == 10**6 * a * a // (left * right)


def test_an_empty_table_gives_an_empty_result(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert transducer.decode(transducer.encode(empty, "byte_bpe_50k.tiktoken"), "byte_bpe_50k.tiktoken").count() == 0
    assert fill_in_middle.fill_in_middle(empty).count() == 0
    assert collocations.collocations(empty).count() == 0


def test_windows_end_before_rare_pairs(spark):
    # Words made up for the test: one phrase occurs twelve times, each time before a word of its own.
    rows = [("en", f"of the same Unique{i} other{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = collocations.frequent_windows(docs, 3, 10).groupBy("window").agg(F.sum("f"))
    want = {"of the same": 12, "the same": 12, "same": 12} | {f"{w}{i}": 1 for i in range(12) for w in ("unique", "other")}
    assert dict(map(tuple, found.collect())) == want
