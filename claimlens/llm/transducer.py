"""Byte-level byte-pair encoding by a finite-state transducer, and decoding as a stream.

A text is split by the vocabulary's pattern, and each piece is read byte by
byte. Two tokens can stand side by side exactly if no merge crosses the border
between them at the time when merges build them; a row of tokens whose
neighbours all can is the encoding. A state knows from which borders the bytes
read so far may go on, and a move names the token that ends at the byte, should
a border follow. Once no token can reach across a border, the tokens before it
are certain and emitted. States and moves are made when a text first needs them,
so the machine grows with the texts' variety, not with their length; a full
machine starts afresh.

The time for a piece grows with its length alone, however long it is. Every
token must be one that merges can build, as in a trained vocabulary.

Defined cases: null counts as the empty text and has no ids; the strings of
special tokens are ordinary text; bytes that are no UTF-8 decode to U+FFFD.
"""

from __future__ import annotations

import base64
import codecs
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.bpe import read_definition
from claimlens.llm.words import small_batches
from claimlens.sources.tables import read_table

# The vocabulary's split pattern: short endings, letters, digits, other characters, blanks.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters and digits of Unicode 17. Vocabularies are split by Unicode 16, where they are neither.
NEW_CHARACTERS = regex.compile(
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1"
    "\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee"
    "\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f"
    "\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6"
    "\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2"
    "\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
UNASSIGNED = "\u0378"
# Letters, numbers and blanks up to U+00FF.
LATIN = {r"\p{L}": "A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff", r"\p{N}": "0-9\xb2\xb3\xb9\xbc-\xbe", r"\s": "\t-\r \x85\xa0"}
# States of a worker's machine, about 1 kB each, and pieces whose ids it remembers.
MOST_STATES = 250_000
REMEMBERED = 250_000
# Bytes of text encoded at a time.
PART = 1 << 20
# Tokens decoded at a time.
STEP = 4096
NEVER = 1 << 40


def read_ranks(lines: str) -> dict[bytes, int]:
    """Ids by token from the text of a rank file: a token in base 64 and its id per line."""
    return {base64.b64decode(token): int(i) for token, i in map(str.split, lines.splitlines())}


class Part(NamedTuple):
    """A part of a token while merges build it, with the ranks of the merges that make it and use it up."""

    part: bytes
    made: int
    used: int


class Merges:
    """What a vocabulary's merges say about the borders between tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        # For the beginning of each token, the first parts that all tokens with this beginning have.
        self.openings: dict[bytes, dict[bytes, Part]] = {}
        for token in ranks:
            first = {x.part: x for x in self.parts(token)[0]}
            for k in range(1, len(token)):
                common = self.openings.setdefault(token[:k], first)
                self.openings[token[:k]] = {x: min(common[x], first[x]) for x in common if x in first}

    def parts(self, token: bytes) -> tuple[list[Part], list[Part]]:
        """The first parts of a token, one after the other, and its last parts."""
        parts, first, last = [token[k : k + 1] for k in range(len(token))], [], []
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if at == 0:
                first.append(Part(parts[0], first[-1].used if first else -1, rank))
            if at == len(parts) - 2:
                last.append(Part(parts[-1], last[-1].used if last else -1, rank))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        whole = Part(token, first[-1].used if first else -1, NEVER)
        return [*first, whole], [*last, whole]

    def crossed(self, last: Iterable[Part], first: Iterable[Part]) -> bool:
        """Whether a merge crosses the border between these parts. Of equal merges the leftmost comes first."""
        for a, a_made, a_used in last:
            for b, b_made, b_used in first:
                rank = self.ranks.get(a + b, NEVER)
                when = max(rank, a_made, b_made)
                if when < a_used and when <= b_used and when < NEVER:
                    return True
        return False


class State(dict):
    """Moves by byte: the next state, and the token that ends there if a border follows.

    ``paths`` are the ways to go on: the bytes read of an unfinished token, and
    the token before it. ``certain`` says that only the border just reached is left.
    """

    __slots__ = ("machine", "paths", "certain")

    def __init__(self, machine: Transducer, paths: tuple[tuple[bytes, bytes], ...]) -> None:
        self.machine, self.paths, self.certain = machine, paths, len(paths) == 1

    def __missing__(self, byte: int) -> tuple[State, bytes]:
        self[byte] = move = self.machine.move(self, bytes([byte]))
        return move


class Transducer:
    def __init__(self, merges: Merges) -> None:
        self.merges = merges
        self.parts = lru_cache(maxsize=1 << 14)(merges.parts)
        self.fits = lru_cache(maxsize=1 << 17)(self._fits)
        self.opens = lru_cache(maxsize=1 << 17)(self._opens)
        self.restart()

    def restart(self) -> None:
        self.states: dict[tuple, State] = {}
        self.start = self.state(((b"", b""),))

    def state(self, paths: tuple) -> State:
        if paths not in self.states:
            self.states[paths] = State(self, paths)
        return self.states[paths]

    def _fits(self, before: bytes, token: bytes) -> bool:
        return not before or not self.merges.crossed(self.parts(before)[1], self.parts(token)[0])

    def _opens(self, before: bytes, beginning: bytes) -> bool:
        """Whether a token with this beginning may follow; false only if none can."""
        return not before or not self.merges.crossed(self.parts(before)[1], self.merges.openings[beginning].values())

    def move(self, state: State, byte: bytes) -> tuple[State, bytes]:
        paths, complete = [], None
        for beginning, before in state.paths:
            spelled = beginning + byte
            if spelled in self.merges.openings and self.opens(before, spelled):
                paths.append((spelled, before))
            if complete is None and spelled in self.merges.ranks and self.fits(before, spelled):
                complete = spelled
        return self.state((*paths, (b"", complete))), complete

    def encode(self, data: bytes) -> list[int]:
        """Ids of one piece, emitted as soon as they are certain."""
        state, ends, ids = self.start, [], []
        for byte in data:
            state, token = state[byte]
            ends.append(token)
            if state.certain:
                ids += self.ids(ends)
                ends = []
        return ids + self.ids(ends)

    def ids(self, ends: list[bytes]) -> list[int]:
        """Go back from the last border, token by token."""
        ids, at = [], len(ends)
        while at:
            token = ends[at - 1]
            ids.append(self.merges.ranks[token])
            at -= len(token)
        return ids[::-1]


def latin_pattern(pattern: str) -> str:
    """``pattern`` for texts up to U+00FF, its character classes spelled out: ``re`` splits by it several times as fast."""
    for name, members in LATIN.items():
        inside = re.compile(r"\[[^\]]*\]|" + re.escape(name))
        pattern = inside.sub(lambda x: x[0].replace(name, members) if x[0][0] == "[" else f"[{members}]", pattern)
    return pattern.replace(r"\S", "[^%s]" % LATIN[r"\s"])


class Encoder:
    """Splits texts and runs the pieces through a transducer; frequent pieces are remembered."""

    def __init__(self, merges: Merges, pattern: str) -> None:
        self.machine = Transducer(merges)
        self.split = regex.compile(pattern)
        simple = latin_pattern(pattern)
        self.split_latin = self.split if r"\p" in simple else re.compile(simple)
        self.piece = lru_cache(maxsize=REMEMBERED)(self._piece)

    def _piece(self, piece: str) -> bytes:
        if len(self.machine.states) > MOST_STATES:
            self.machine.restart()
        return array("i", self.machine.encode(piece.encode("utf-8", "replace"))).tobytes()

    def pieces(self, text: str) -> list[str]:
        if len(text.encode("latin-1", "ignore")) == len(text):
            return self.split_latin.findall(text)
        if not NEW_CHARACTERS.search(text):
            return self.split.findall(text)
        return [text[slice(*found.span())] for found in self.split.finditer(NEW_CHARACTERS.sub(UNASSIGNED, text))]

    def __call__(self, text: str | None) -> bytes:
        """Ids as 32-bit numbers."""
        return b"".join(map(self.piece, self.pieces(text or "")))


@lru_cache(maxsize=1)
def worker_encoder(merges: Merges, pattern: str) -> Encoder:
    """A worker keeps its machine and the pieces it remembers from task to task."""
    return Encoder(merges, pattern)


def stream_text(blocks: Iterable[bytes]) -> Iterator[str]:
    """Text of successive blocks of bytes. A character that a block leaves incomplete comes with the next one."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for block in blocks:
        yield decoder.decode(block)
    yield decoder.decode(b"", final=True)


def encoded_batches(batches: Iterator[pa.RecordBatch], merges: Merges, pattern: str) -> Iterator[pa.RecordBatch]:
    """``id`` and ``ids`` for batches of ``id`` and ``text``."""
    encoder = worker_encoder(merges, pattern)
    for batch in small_batches(batches, size=PART):
        ids = [encoder(text) for text in batch.column("text").to_pylist()]
        bounds = np.cumsum([0, *map(len, ids)]) // 4
        values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
        column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
        yield pa.record_batch({"id": batch.column("id").cast(pa.int64()), "ids": column})


def with_text(batches: Iterable[pa.RecordBatch], tokens: dict[int, bytes]) -> Iterator[pa.RecordBatch]:
    """Add the ``text`` that ``ids`` stand for."""

    def text(ids: np.ndarray) -> str:
        steps = (ids[k : k + STEP].tolist() for k in range(0, len(ids), STEP))
        return "".join(stream_text(b"".join(map(tokens.__getitem__, step)) for step in steps))

    for batch in batches:
        texts = [text(ids.values.to_numpy()) for ids in batch.column("ids")]
        yield batch.append_column("text", pa.array(texts, pa.string()))


def encode(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = PATTERN,
    id_col: str = "doc_id",
    text_col: str = "text",
    decoded: bool = False,
) -> DataFrame:
    """``id`` and the array ``ids`` of every whole text.

    With ``decoded``, also the ``text`` that the ids stand for, made in the same
    pass: a check of the round trip that moves no ids between processes.
    """
    compiled = docs.sparkSession.sparkContext.broadcast(Merges(read_ranks(read_definition(ranks_file))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = compiled.value
        ids = encoded_batches(batches, merges, pattern)
        yield from with_text(ids, {i: token for token, i in merges.ranks.items()}) if decoded else ids

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, "id long, ids array<int>" + ", text string" * decoded)


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add the ``text`` that ``ids`` stand for."""
    definition = encoded.sparkSession.sparkContext.broadcast(read_definition(ranks_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from with_text(batches, {i: token for token, i in read_ranks(definition.value).items()})

    return encoded.select("id", "ids").mapInArrow(run, "id long, ids array<int>, text string")


def documents_transduced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    back = encode(read_table(spark, data_dir, "documents"), "byte_bpe_50k.tiktoken", decoded=True)
    return back.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
