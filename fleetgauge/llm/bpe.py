"""Byte-pair encoding and decoding with a tokenization automaton.

The merges of a byte-level BPE vocabulary are compiled, in order of rank, into
one deterministic automaton over tokens: it accepts exactly the token
sequences that BPE produces, and its state is the last token read.  It starts
with one state per byte and an arc between any two.  The gadget of a merge
``u v -> w`` removes the arc ``u -> v`` and adds a state ``w`` that is entered
from wherever ``u`` is entered and left wherever ``v`` is left.  A gadget
copies whole rows of arcs, so the arcs are kept factored: each token stores
its two parts and its rank, and ``Automaton.arc`` replays the few gadgets that
concern one pair.  Looked-up arcs are kept in a table.

A word has one accepted path.  ``Automaton.encode_word`` searches for it: it
takes the longest token that an arc leads to and, where no path leads on, goes
back and tries a shorter one.  Decoding emits the label of each arc, the
token's bytes.

A null text has no tokens (an empty id list) and decodes to the empty text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.batches import in_small_batches

PRE_TOKENS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Remembered(dict):
    """Results of ``compute`` by argument; it starts afresh when full, which bounds memory and not results."""

    def __init__(self, compute: Callable, size: int):
        self.compute, self.size = compute, size

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.size:
            self.clear()
        self[key] = value
        return value


class Labels:
    """The bytes of each token, side by side: all that decoding needs."""

    def __init__(self, label: dict[int, bytes]):
        labels = [label.get(i, b"") for i in range(max(label) + 1)]
        self.joined = np.frombuffer(b"".join(labels), np.uint8)
        self.size = np.array([*map(len, labels)])
        self.start = self.size.cumsum() - self.size

    def decode(self, ids: bytes | None) -> str:
        """The labels of all arcs, joined; bytes that are no valid UTF-8 become replacement characters."""
        if not ids:
            return ""
        tokens = np.frombuffer(ids, "<u4")
        size = self.size[tokens]
        ends = size.cumsum()
        at = np.arange(ends[-1]) + np.repeat(self.start[tokens] - ends + size, size)
        return self.joined[at].tobytes().decode("utf-8", "replace")


PREPARED = {"arcs", "words", "chunks", "pre_tokens", "splitter"}


class Automaton:
    """Compiled merges of one vocabulary; ``encode`` works on one text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        byte_of, vocab = byte_alphabet(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = {bytes(map(byte_of.__getitem__, s)): i for s, i in vocab.items() if s not in self.special}
        label = {i: b for b, i in ids.items()} | {i: s.encode() for s, i in self.special.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank = dict.fromkeys(label, -1)
        self.merged: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            u, v = pair.split(" ") if isinstance(pair, str) else pair
            w, u, v = vocab[u + v], vocab[u], vocab[v]
            self.parts[w], self.rank[w], self.merged[u, v] = (u, v), rank, rank
        self.starts = {b[:n]: -1 for b in ids for n in range(1, len(b))} | ids
        self.labels = Labels(label)
        self._prepare()

    def _prepare(self) -> None:
        self.arcs = Remembered(lambda pair: self.arc(*pair), 200_000)
        self.words = Remembered(lambda word: np.array(self.encode_word(word.encode()), "<u4").tobytes(), 100_000)
        self.chunks = Remembered(lambda chunk: self.encode_chunk(" " + chunk), 400_000)
        self.pre_tokens = regex.compile(PRE_TOKENS)
        self.splitter = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in PREPARED}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def arc(self, x: int, y: int) -> bool:
        """Whether token ``y`` may follow token ``x``: true unless a gadget removed the arc."""
        before = len(self.merged)
        while True:
            if self.merged.get((x, y), before) < before:
                return False
            if self.rank[x] < 0 and self.rank[y] < 0:
                return True
            if self.rank[y] >= self.rank[x]:  # y's gadget copied the arcs into its left part, after its own removal
                before, y = self.rank[y] + 1, self.parts[y][0]
            else:  # x's gadget copied the arcs out of its right part, before its own removal
                before, x = self.rank[x], self.parts[x][1]

    def encode_word(self, word: bytes) -> list[int]:
        """The only accepted path over ``word``: longest arcs first, and no position is left twice."""
        starts, arcs, path, dead = self.starts, self.arcs, [], set()
        position, end, previous, most = 0, 0, None, len(word)
        while position < len(word):
            found, end = None, position + 1
            while end <= most:
                token = starts.get(word[position:end], -2)
                if token == -2:
                    break
                if token >= 0 and end not in dead and (previous is None or arcs[previous, token]):
                    found = token, end
                end += 1
            if found:
                path.append((previous, position, found[1]))
                (previous, position), most = found, len(word)
            else:  # no path leads on from here: take the arc before back and try a shorter one
                dead.add(position)
                previous, position, most = path.pop()
                most -= 1
        return [t for t, _, _ in path[1:]] + [previous] * bool(path)

    def encode_chunk(self, chunk: str) -> bytes:
        return b"".join(map(self.words.__getitem__, self.pre_tokens.findall(chunk)))

    def encode(self, text: str | None) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if self.splitter and self.splitter.search(text):
            return b"".join(
                np.array([self.special[s]], "<u4").tobytes() if s in self.special else self.encode(s)
                for s in self.splitter.split(text) if s
            )
        # A space before a visible character always begins a pre-token, so texts may be cut there.
        first, *rest = SPACE_BEFORE_VISIBLE.split(text) if SPACE_RUN.search(text) else text.split(" ")
        return self.encode_chunk(first) + b"".join(map(self.chunks.__getitem__, rest))


SPACE_RUN = re.compile(r" (?:\s|\Z)")
SPACE_BEFORE_VISIBLE = re.compile(r" (?=\S)")


class Tokenizer:
    """Column functions for one vocabulary file (the JSON format of the tokenizers library).

    The file is read where the job is submitted and sent to the executors once;
    a vocabulary is a few MB at most, whatever the corpus.
    """

    def __init__(self, spark, path: str):
        with open(path, encoding="utf-8") as f:
            automaton = Automaton(f.read())
        self.labels = spark.sparkContext.broadcast(automaton.labels)
        self.automaton = spark.sparkContext.broadcast(automaton)

    def encode(self, text: Column | str) -> Column:
        """Token ids as binary: little-endian unsigned 32-bit integers, four bytes a token."""
        automaton = self.automaton

        @F.arrow_udf("binary")
        def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array([automaton.value.encode(t.as_py()) for t in batch], pa.binary())

        return encoded(text)

    def decode(self, ids: Column | str) -> Column:
        labels = self.labels

        @F.arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield pa.array([labels.value.decode(t.as_py()) for t in batch], pa.string())

        return decoded(ids)


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``docs`` with ``token_ids`` (see ``Tokenizer.encode``) and ``n_tokens``; both replace columns of that name."""
    return in_small_batches(docs).withColumn("token_ids", tokenizer.encode("text")).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long")
    )


def decode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``docs`` with ``text`` decoded from ``token_ids``."""
    return in_small_batches(docs).withColumn("text", tokenizer.decode("token_ids"))
