"""Byte-pair encoding by forced boundaries, and decoding.

Some pairs of bytes never stand next to each other inside any token of a
vocabulary, so no merge can cross them. Where such a pair is the end of a word
followed by a blank, the text splits into fragments that can be encoded one by
one and put together again: the ids are those of the whole text. Fragments
repeat a lot, so each worker encodes a fragment once and looks it up from
then on.

Ids travel as little-endian unsigned 32-bit numbers in a binary column.
Defined cases: null counts as the empty text and has no ids; the strings of
special tokens become those tokens, as the tokenizers library does it.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.llm.words import BLANKS, small_batches
from claimlens.sources.tables import read_table

# Fragments in each half of a worker's memory, some 150 bytes each.
REMEMBERED = 150_000
# The same for words, and the longest one that is remembered.
REMEMBERED_WORDS, LONGEST_WORD = 300_000, 64
# Unknown fragments encoded as one text: enough to share its fixed cost, few enough to stay in the processor's cache.
TOGETHER = 100
# Bytes of text encoded at a time; the library needs some 100 times as much for it.
PART = 1 << 20


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def token_bytes(definition: str) -> dict[int, bytes]:
    """The bytes that each id of a byte-level tokenizer decodes to."""
    spec, alphabet = json.loads(definition), byte_alphabet()
    tokens = {i: token for token, i in spec["model"]["vocab"].items()}
    tokens |= {added["id"]: added["content"] for added in spec["added_tokens"]}
    return {i: bytes(alphabet[c] for c in token) for i, token in tokens.items()}


def loose_ends(tokens: dict[int, bytes]) -> bytes:
    """Bytes, blanks aside, that some token has right before a blank. After all others a blank marks a certain cut."""
    pairs = {pair for token in tokens.values() for pair in zip(token, token[1:])}
    return bytes(sorted({a for a, b in pairs if b in BLANKS and a not in BLANKS}))


class FragmentEncoder:
    """Encodes texts by looking up fragments; unknown ones are encoded together, once.

    When ``known`` is full it becomes ``older``, and only what is met again
    moves back, so frequent fragments stay and rare ones are forgotten.
    """

    def __init__(self, definition: str, cut, loose: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cut = cut
        self.loose = loose + BLANKS
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _learn(self, fragments: list[bytes]) -> None:
        """Encode fragments as one text and tell their ids apart by where each token starts."""
        texts = [fragment.decode() for fragment in fragments]
        encoded = self.tokenizer.encode("".join(texts), add_special_tokens=False)
        ids = np.array(encoded.ids, dtype="<u4")
        at = np.fromiter((start for start, _ in encoded.offsets), dtype=np.int64, count=len(ids))
        ends = np.cumsum([len(text) for text in texts])
        cuts = np.searchsorted(at, ends).tolist()
        for fragment, start, end in zip(fragments, [0, *cuts], cuts):
            self.known[fragment] = ids[start:end].tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        cut = [self.cut((text or "").encode("utf-8", "replace")) for text in texts]
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        missing = set().union(*cut).difference(self.known)
        self.known |= {x: self.older[x] for x in missing.intersection(self.older)}
        new = sorted(missing.difference(self.older))
        # These have a certain cut on both sides in whatever order they are joined.
        safe = [x for x in new if x[0] in BLANKS and x[-1] not in self.loose]
        for at in range(0, len(safe), TOGETHER):
            self._learn(safe[at : at + TOGETHER])
        for fragment in set(new).difference(safe):
            self._learn([fragment])
        return [b"".join(map(self.known.__getitem__, parts)) for parts in cut]


class WordEncoder(dict):
    """Encodes texts for a tokenizer that ignores case and drops blanks, which thus mark certain cuts.

    Punctuation after an ASCII letter is a certain cut too. Holds the ids of each
    word met; one of Latin letters alone is a single piece for the merges, so it
    goes straight to the model. When the memory is full it becomes ``older``, and
    only what is met again moves back.
    """

    # ASCII punctuation other than the apostrophe, which may begin a piece with letters.
    MARKS = re.compile(rb"(?<=[a-z])[!-&(-/:-@\[-`{-~]+")
    # Lower-case letters of ASCII and Latin-1 in UTF-8.
    LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
    PROBES = ("Word", "words, ... and more!?", "Caf\u00e9s")

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = {byte: char for char, byte in byte_alphabet().items()}
        self.older: dict[bytes, bytes] = {}
        whole = [self._whole(text.encode()) for text in self.PROBES]
        if self.encode(list(self.PROBES)) != whole:
            raise ValueError("not a tokenizer that ignores case, drops blanks and parts letters from punctuation")

    def _whole(self, word: bytes) -> bytes:
        return array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if self.LETTERS.fullmatch(word):
                piece = word.decode() if word.isascii() else word.decode("latin-1").translate(self.letters)
                ids = array("I", [token.id for token in self.model.tokenize(piece)]).tobytes()
            else:
                ids = self._whole(word)
        if len(word) <= LONGEST_WORD:
            self[word] = ids
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        found = []
        for text in texts:
            if len(self) > REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            data = (text or "").encode("utf-8", "replace")
            # The strings of special tokens must stay as they are.
            if b"<|" not in data:
                data = self.MARKS.sub(rb" \g<0>", data.lower())
            found.append(b"".join(map(self.__getitem__, data.split())))
        return found


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """A worker keeps its encoder from task to task."""
    return WordEncoder(definition)


@lru_cache(maxsize=1)
def forced_boundary_encoder(definition: str) -> FragmentEncoder:
    """An encoder of a byte-level vocabulary that cuts where a word ends, unless with a loose end. A worker keeps it from task to task."""
    loose = loose_ends(token_bytes(definition))
    blank, word = b"[%b]" % BLANKS, b"[^%b]" % BLANKS
    further = b"(?:(?<=[%b])%b+%b*)*" % (re.escape(loose), blank, word) if loose else b""
    cut = re.compile(b"%b*%b+%b|%b+" % (blank, word, further, blank))
    return FragmentEncoder(definition, cut.findall, loose)


def read_definition(tokenizer: str) -> str:
    """Text of a tokenizer file: a path, or the name of a file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``ids`` of every whole text under a byte-level tokenizer of the tokenizers library."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = forced_boundary_encoder(definition.value)
        for batch in small_batches(batches, size=PART):
            ids = encoder.encode(batch.column("text").to_pylist())
            yield pa.record_batch({"id": batch.column("id").cast(pa.int64()), "ids": pa.array(ids, pa.binary())})

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, "id long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add the ``text`` that ``ids`` stand for; bytes that are no UTF-8 become U+FFFD."""
    definition = encoded.sparkSession.sparkContext.broadcast(read_definition(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_bytes(definition.value)
        for batch in small_batches(batches, "ids"):
            texts = [
                b"".join(map(known.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")
                for ids in batch.column("ids").to_pylist()
            ]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("id", "ids").mapInArrow(run, "id long, ids binary, text string")


def documents_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    tokenizer = "byte_bpe_50k.json"
    back = decode(encode(read_table(spark, data_dir, "documents"), tokenizer), tokenizer)
    return back.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
