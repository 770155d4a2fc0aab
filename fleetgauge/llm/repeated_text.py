"""Removes long passages that occur more than once, anywhere in the corpus, byte by byte.

Every string of ``LENGTH`` bytes that starts at two places is to go.  Sorting
all suffixes of a corpus is out of reach, so the texts are first cut into runs:
the anchor of a string is the least hash among the ``GRAM``-byte pieces in it,
and successive strings with one anchor form a run.  Equal strings have equal
anchors, wherever they stand.

* A run that occurs again as a whole repeats all its strings.  Counting run
  hashes settles almost everything.
* Different runs with the same anchor may share some strings, as at the ends
  of a copied passage.  Their suffixes are sorted by a mergesort that compares
  two of them in logarithmic time: a binary search over polynomial prefix
  hashes finds how far they agree.  Neighbours that agree in ``LENGTH`` bytes
  are then compared byte by byte.
* An anchor with very many different runs, as a popular passage makes them, is
  no group: Spark counts its strings by two hashes, that of the string and that
  of the anchor in it.

Runs of an anchor that holds a large part of all runs are dealt to ``SALTS`` tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgauge.llm.batches import in_small_batches
from fleetgauge.session import cut_lineage

LENGTH = 400
GRAM = 200
GROUP_RUNS = 1000
SORTED_BYTES = 1 << 18
SORTED_SUFFIXES = 1 << 16
HOT_KEYS = 1000
SALTS = 64
BASE = 0x9E3779B97F4A7C15
POSITION = np.uint64((1 << 31) - 1)


class Hashes:
    """Prefix hashes of a byte string; ``of`` gives the hash of any of its substrings in constant time."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data) + 1
        if len(Hashes.powers) < n:
            Hashes.powers, Hashes.inverses = (self._powers(b, 2 * n) for b in (BASE, pow(BASE, -1, 1 << 64)))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * self.powers[: n - 1], out=self.sums[1:])

    def same(self, start: np.ndarray, end: np.ndarray, gap: np.ndarray) -> np.ndarray:
        """Whether the bytes from ``start`` to ``end`` have the hash of those ``gap`` further on."""
        one, other = self.sums[end] - self.sums[start], self.sums[end + gap] - self.sums[start + gap]
        return one * self.inverses[start] == other * self.inverses[start + gap]

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = (self.sums[end] - self.sums[start]) * self.inverses[start]
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return out ^ (out >> np.uint64(32))


def least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values."""
    out, reach = values, 1
    while 2 * reach <= width:
        out, reach = np.minimum(out[:-reach], out[reach:]), 2 * reach
    n = len(values) - width + 1
    return np.minimum(out[:n], out[width - reach : width - reach + n])


def runs_of(data: bytes) -> tuple[np.ndarray, ...]:
    """First start, number of starts, anchor hash and whole hash of the runs of one text."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4
    hashes, at = Hashes(data), np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    anchor = least_ahead(grams & ~POSITION | at.astype(np.uint64), LENGTH - GRAM + 1) & POSITION
    first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
    count = np.diff(first, append=len(anchor))
    whole = hashes.of(first, first + count - 1 + LENGTH)
    return first, count, grams[anchor[first].astype(np.int64)].view(np.int64), whole.view(np.int64)


RUN = T.StructType().add("first", T.LongType()).add("starts", T.LongType()).add("anchor", T.LongType()).add("whole", T.LongType())
PIECE = T.StructType().add("anchor", T.LongType()).add("kinds", T.LongType()).add("first", T.LongType()).add("piece", T.BinaryType())
STRETCH = T.StructType().add("first", T.LongType()).add("past", T.LongType())


def lists(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Array:
    """One list of structs for each part."""
    columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*parts)]
    offsets = np.concatenate([[0], np.cumsum([len(p[0]) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, names))


@F.arrow_udf(T.ArrayType(RUN))
def cut_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield lists([runs_of((t.as_py() or "").encode()) for t in batch], RUN.names)


def stretches(repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and past byte of what the strings with a true entry cover."""
    edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=np.int8(0), append=np.int8(0)))
    return edges[::2], edges[1::2] + LENGTH - 1


class Suffixes:
    """Suffixes of some joined pieces, compared by their first ``LENGTH`` bytes."""

    def __init__(self, joined: bytes):
        self.data, self.hashes = np.frombuffer(joined, np.uint8), Hashes(joined)
        at = np.arange(len(joined) - LENGTH + 1)
        self.whole = self.hashes.of(at, at + LENGTH)

    def common_length(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``one`` and ``other`` share at their beginning: a binary search over prefix hashes."""
        length = np.where(self.whole[one] == self.whole[other], LENGTH, 0)
        differ = np.flatnonzero(length == 0)
        one, other = one[differ], other[differ]
        begin, gap = one.copy(), other - one
        for step in 1 << np.arange(LENGTH.bit_length())[::-1]:
            end = np.minimum(begin + step, one + LENGTH)
            begin = np.where(self.hashes.same(begin, end, gap), end, begin)
        length[differ] = begin - one
        return length

    def sort(self, starts: np.ndarray, part: np.ndarray) -> np.ndarray:
        """``starts`` with the suffixes of each ``part`` (ascending) in order.

        A mergesort: each pass finds the place of every suffix in the sorted
        neighbour block by binary search, for all blocks of all parts at once.
        """
        index, first, past = np.arange(len(part)), np.searchsorted(part, part), np.searchsorted(part, part, "right")
        width = 1
        while width < (past - first).max(initial=0):
            block = (index - first) // width
            own, is_right = first + block * width, block % 2 == 1
            begin = np.minimum(np.where(is_right, own - width, own + width), past)
            low, high = begin.copy(), np.minimum(begin + width, past)
            while len(at := np.flatnonzero(low < high)):
                middle = (low[at] + high[at]) // 2
                one, other = starts[middle], starts[at]
                shared = self.common_length(one, other)
                end = np.minimum(shared, LENGTH - 1)
                precedes = np.where(shared == LENGTH, is_right[at], self.data[one + end] < self.data[other + end])
                low[at], high[at] = np.where(precedes, middle + 1, low[at]), np.where(precedes, high[at], middle)
            merged = np.empty_like(starts)
            merged[np.minimum(own, begin) + index - own + low - begin] = starts
            starts, width = merged, 2 * width
        return starts


def shared_strings(pieces: list[bytes], group: np.ndarray, anchor: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Stretches of each piece whose strings occur again in the pieces of its group, which share one anchor hash.

    Equal strings hold their anchor at the same place, so only suffixes that
    begin equally far before it are sorted with each other, for some distances
    at a time: all at once would take many times the memory of the pieces.
    """
    joined, sizes = b"".join(pieces), np.array([*map(len, pieces)])
    suffixes, begins = Suffixes(joined), sizes.cumsum() - sizes
    grams = begins[:, None] + np.arange(LENGTH - GRAM + 1)
    anchors = begins + (suffixes.hashes.of(grams, grams + GRAM).view(np.int64) == anchor[:, None]).argmax(axis=1)
    counts = sizes - LENGTH + 1
    strings = np.lib.stride_tricks.sliding_window_view(suffixes.data, LENGTH)
    repeated = np.zeros(len(joined), bool)
    for distances in np.array_split(np.arange(LENGTH - GRAM + 1), 1 + len(joined) // SORTED_SUFFIXES):
        places = anchors - distances[:, None]
        far, piece = np.nonzero((places >= begins) & (places < begins + counts))
        part = far * (group[-1] + 1) + group[piece]
        starts = suffixes.sort(places[far, piece], part)
        pairs = np.flatnonzero(part[1:] == part[:-1])
        pairs = pairs[suffixes.common_length(starts[pairs], starts[pairs + 1]) == LENGTH]
        for some in np.array_split(pairs, 1 + len(pairs) // 10_000):
            one, other = starts[some], starts[some + 1]
            same = (strings[one] == strings[other]).all(axis=1)
            repeated[one[same]] = repeated[other[same]] = True
    return [stretches(repeated[b : b + n]) for b, n in zip(begins, counts)]


@F.arrow_udf(T.ArrayType(T.ArrayType(STRETCH)))
def shared_in_group(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """``shared_strings`` of each group; small groups are sorted together."""
    for groups, anchors in batches:
        sizes, pieces, found = np.diff(groups.offsets), groups.flatten(), []
        group = np.repeat(np.arange(len(groups)), sizes)
        anchor = anchors.to_numpy()[group]
        turn = (pc.binary_length(pieces).to_numpy().cumsum(dtype=np.int64) // SORTED_BYTES)[sizes.cumsum() - 1][group]
        for some in np.split(np.arange(len(pieces)), np.flatnonzero(np.diff(turn)) + 1):
            found += shared_strings(pieces.take(some).to_pylist(), group[some] - group[some[0]], anchor[some])
        yield pa.ListArray.from_arrays(np.concatenate([[0], sizes.cumsum()]).astype(np.int32), lists(found, STRETCH.names))


@F.arrow_udf(T.BinaryType())
def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Texts compressed for their way through a shuffle."""
    compressor = zstandard.ZstdCompressor(3)
    for batch in batches:
        yield pa.array([compressor.compress((t.as_py() or "").encode()) for t in batch], pa.binary())


@F.arrow_udf(T.ArrayType(PIECE))
def cut_pieces(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The bytes of each run of a packed text."""
    kind = pa.struct([("anchor", pa.int64()), ("kinds", pa.int64()), ("first", pa.int64()), ("piece", pa.binary())])
    for texts, runs in batches:
        out = []
        for text, own in zip(texts, runs.to_pylist()):
            data = zstandard.decompress(text.as_py())
            out.append([
                {"anchor": r["anchor"], "kinds": r["kinds"], "first": r["first"], "piece": data[r["first"] : r["first"] + r["starts"] + LENGTH - 1]}
                for r in own
            ])
        yield pa.array(out, pa.list_(kind))


@F.arrow_udf(T.ArrayType(T.LongType()))
def string_hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        out = []
        for piece in batch:
            at = np.arange(len(piece.as_py()) - LENGTH + 1)
            out.append(Hashes(piece.as_py()).of(at, at + LENGTH).view(np.int64))
        yield pa.array(out, pa.list_(pa.int64()))


def hot_anchors(anchors: DataFrame) -> DataFrame:
    """Anchors that hold more than one in ``HOT_KEYS`` of the runs, so fewer than that, with the tasks to deal each one to."""
    total = anchors.agg(F.sum("n")).first()[0] or 0
    return F.broadcast(anchors.where(F.col("n") * HOT_KEYS > total).select("anchor", F.lit(SALTS).alias("salts")))


def salted(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """``rows`` with a copy for every ``salt`` of their anchor."""
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("salts", F.lit(1)).cast("long") - 1))
    return rows.join(hot, "anchor", "left").withColumn("salt", salts).drop("salts")


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``key``, ``first`` and ``past`` of stretches that repeated strings cover; ``docs`` has ``key`` and ``text``."""
    runs, place = docs.select("key", F.explode(cut_runs("text")).alias("run")).select("key", "run.*"), F.xxhash64("key", "first")
    again = cut_lineage(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"))
    hot = hot_anchors(again)
    runs = runs.join(hot, "anchor", "left").withColumn("salt", F.pmod(place, F.coalesce("salts", F.lit(1)))).drop("salts")
    runs = cut_lineage(runs.join(salted(again.select("anchor"), hot), ["anchor", "salt"]))
    counts = runs.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("example"))
    kinds = counts.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    marked = counts.join(kinds, "anchor", "left").where("copies > 1 OR kinds > 1")
    runs = runs.join(salted(marked, hot), ["anchor", "whole", "salt"]).withColumn("example", F.col("example") == place)
    whole = runs.where("copies > 1").select("key", "first", (F.col("first") + F.col("starts") + LENGTH - 1).alias("past"))

    wanted = runs.where("kinds > 1 AND example").groupBy("key").agg(F.collect_list(F.struct("anchor", "kinds", "first", "starts")).alias("runs"))
    pieces = docs.select("key", packed("text").alias("text")).join(wanted, "key")
    pieces = cut_lineage(pieces.select("key", F.explode(cut_pieces("text", "runs")).alias("run")).select("key", "run.*"))

    groups = pieces.where(F.col("kinds") <= GROUP_RUNS).groupBy("anchor").agg(F.collect_list(F.struct("key", "first", "piece")).alias("runs"))
    shared = groups.select(F.explode(F.arrays_zip("runs", shared_in_group("runs.piece", "anchor").alias("found"))).alias("run"))
    shared = shared.select("run.runs.key", F.col("run.runs.first").alias("begin"), F.explode("run.found").alias("found"))
    shared = shared.select("key", (F.col("begin") + F.col("found.first")).alias("first"), (F.col("begin") + F.col("found.past")).alias("past"))

    popular = pieces.where(F.col("kinds") > GROUP_RUNS).select("key", "first", "anchor", F.posexplode(string_hashes("piece")).alias("at", "hash"))
    popular = popular.select("key", (F.col("first") + F.col("at")).alias("first"), "hash", "anchor")
    often = popular.groupBy("hash", "anchor").agg(F.count("*").alias("n")).where("n > 1").select("hash", "anchor")
    counted = popular.join(often, ["hash", "anchor"]).select("key", "first", (F.col("first") + LENGTH).alias("past"))
    return whole.union(shared).union(counted)


@F.arrow_udf(T.StructType().add("kept", T.BinaryType()).add("n_bytes", T.LongType()).add("n_removed", T.LongType()).add("n_spans", T.LongType()))
def without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """A packed text without the bytes that any stretch covers."""
    kind = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
    for texts, found in batches:
        out = []
        for text, spans in zip(texts.to_pylist(), found.to_pylist()):
            data, kept, past, n_spans = zstandard.decompress(text), [], 0, 0
            for span in sorted(spans or (), key=lambda s: s["first"]):
                if span["first"] > past or not n_spans:
                    kept.append(data[past : span["first"]])
                    n_spans += 1
                past = max(past, span["past"])
            kept = b"".join([*kept, data[past:]])
            out.append({"kept": kept, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": n_spans})
        yield pa.array(out, kind)


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed stretches) and ``kept``, the bytes left.

    ``kept`` is binary, since a stretch may end inside a character.  Every
    occurrence goes, the first one too.  Null and empty texts have no bytes.
    Rows that repeat an id and its text are copies of each other.
    """
    docs = in_small_batches(docs).select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    found = repeated_stretches(docs.select("key", "text")).groupBy("key").agg(F.collect_set(F.struct("first", "past")).alias("found"))
    docs = docs.select("key", "doc_id", packed("text").alias("text")).join(found, "key", "left")
    return docs.select("doc_id", without("text", "found").alias("left")).select("doc_id", "left.n_bytes", "left.n_removed", "left.n_spans", "left.kept")
