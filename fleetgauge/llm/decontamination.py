"""Benchmark decontamination: finds benchmark passages in documents by Wu-Manber search over words.

The searched strings are the word windows of all benchmark items.  For strings
of ``m`` words, a table tells by a block of two words how far the search may
move on without missing an occurrence; most blocks stand in no string and skip
``m - 1`` words at once.  Where the shift is zero, the block is the end of some
strings: its bucket lists them, and direct comparison confirms an occurrence.
All stretches of a batch of texts are searched side by side with numpy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.batches import in_small_batches

WINDOW_WORDS = 13
BLOCK_BYTES = 8_000_000
"""Benchmark text that is broadcast at once; a larger benchmark is searched for in several blocks."""
BATCH_BYTES = 2_000_000
TABLE_BITS = 20
BASE = 0x9E3779B97F4A7C15
IS_WORD = np.array([0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])


class Words:
    """The words of several texts in one array of codes; a code is a polynomial hash of the word's bytes."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, texts: list[str | None]):
        self.raw = b" ".join([(t or "").encode() for t in texts]).lower() + b" "  # bytes lower only A to Z
        data = np.frombuffer(self.raw, np.uint8)
        edges = np.flatnonzero(np.diff(IS_WORD[data].view(np.int8), prepend=np.int8(0)))
        self.starts, self.ends = edges[::2], edges[1::2]
        size = np.array([len((t or "").encode()) + 1 for t in texts], np.int64)
        self.first = np.searchsorted(self.starts, np.concatenate([[0], size.cumsum()]))
        if len(Words.powers) < len(data):
            Words.powers = self._powers(BASE, len(data))
            Words.inverses = self._powers(pow(BASE, -1, 1 << 64), len(data))
        sums = (data * self.powers[: len(data)]).cumsum(dtype=np.uint64)
        codes = (sums[self.ends - 1] - sums[self.starts] + data[self.starts] * self.powers[self.starts]) * self.inverses[self.starts]
        self.codes = codes ^ (codes >> np.uint64(32))

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        out = np.full(max(n, BATCH_BYTES), base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    def window(self, last: int, size: int) -> list[bytes]:
        """The words themselves."""
        at = slice(last - size + 1, last + 1)
        return [self.raw[s:e] for s, e in zip(self.starts[at], self.ends[at])]


def blocks(codes: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` words that end at ``last``."""
    out = np.zeros(len(last), np.uint64)
    for i in range(size):
        out = (out ^ codes[last - size + 1 + i]) * np.uint64(BASE)
    return out


class Matcher:
    """Wu-Manber tables for strings of one length in words; ``items`` has the item ids of each string."""

    def __init__(self, strings: dict[tuple[bytes, ...], set[str]]):
        self.strings, self.items = [*strings], [*strings.values()]
        self.size = len(self.strings[0])
        self.block = min(2, self.size)
        self.most = self.size - self.block + 1
        self.codes = Words([" ".join(w.decode() for w in s) for s in self.strings]).codes.reshape(-1, self.size)
        flat, first = self.codes.ravel(), np.arange(len(self.strings)) * self.size
        self.shift = np.full(1 << TABLE_BITS, self.most, np.int8)
        for last in range(self.block - 1, self.size):
            np.minimum.at(self.shift, self.entry(blocks(flat, first + last, self.block)), self.size - 1 - last)
        ends = blocks(flat, first + self.size - 1, self.block)
        self.by_end = ends.argsort(kind="stable")
        self.ends = ends[self.by_end]

    @staticmethod
    def entry(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, words: Words) -> Iterator[tuple[int, int]]:
        """The last word and the string of every occurrence."""
        at = np.arange(self.size - 1, len(words.codes), self.most)
        until = np.minimum(at + self.most, len(words.codes))
        while len(at):
            hashes = blocks(words.codes, at, self.block)
            step = self.shift[self.entry(hashes)]
            yield from self.confirm(words, at[step == 0], hashes[step == 0])
            at = at + np.maximum(step, 1)
            at, until = at[at < until], until[at < until]

    def confirm(self, words: Words, last: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
        here, past = np.searchsorted(self.ends, ends), np.searchsorted(self.ends, ends, "right")
        while len(last := last[here < past]):
            here, past = here[here < past], past[here < past]
            string = self.by_end[here]
            same = np.ones(len(last), bool)
            for i in range(self.size):
                same &= words.codes[last - i] == self.codes[string, self.size - 1 - i]
            for end, s in zip(last[same].tolist(), string[same].tolist()):
                if (*words.window(end, self.size),) == self.strings[s]:
                    yield end, s
            here = here + 1


def compile_matchers(items: list[tuple[object, str | None]], window_words: int = WINDOW_WORDS) -> list[Matcher]:
    """Tables for the windows of ``items`` (id, text); an item of fewer words is one window, one without words none."""
    strings: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = Words([text])
        size = min(window_words, len(words.codes))
        for last in range(size - 1, len(words.codes)) if size else ():
            strings[size][*words.window(last, size)].add(str(item))
    return [Matcher(s) for s in strings.values()]


def occurrences(text: Column | str, matchers) -> Column:
    """``n_words``, the ``items`` found, and the ``hits``: stretches [first, past) of words inside occurrences."""
    stretch = pa.struct([("first", pa.int64()), ("past", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("hits", pa.list_(stretch))])

    def search(texts: list[str | None]) -> list[dict]:
        words = Words(texts)
        found = [{"n_words": int(n), "items": set(), "hits": []} for n in np.diff(words.first)]
        for m in matchers.value:
            for last, string in m.find(words):
                text_no = int(np.searchsorted(words.first, last, "right")) - 1
                if (first := last - m.size + 1) >= words.first[text_no]:  # else it spans two texts
                    own = found[text_no]
                    own["items"] |= m.items[string]
                    own["hits"].append((first - int(words.first[text_no]), last + 1 - int(words.first[text_no])))
        for own in found:
            own["items"], own["hits"] = sorted(own["items"]), [{"first": a, "past": b} for a, b in own["hits"]]
        return found

    @F.arrow_udf("struct<n_words:bigint,items:array<string>,hits:array<struct<first:bigint,past:bigint>>>")
    def found_in(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out, texts, size = [], [], 0
            for text in batch:
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= BATCH_BYTES:
                    out += search(texts)
                    texts, size = [], 0
            yield pa.array(out + search(texts) if texts else out, kind)

    return found_in(text)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` and ``contaminated``.

    ``items`` are the ids, as sorted strings, of the ``benchmark`` items
    (``item_id``, ``text``) with a window in the text.  A text is contaminated
    if a twentieth of its words or more are hit.  Null and empty texts have no
    words and no hits; an empty benchmark hits nothing.  New columns replace
    those of the same name.
    """
    spark = in_small_batches(docs).sparkSession
    n = 1 + int(benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    found = []
    for i in range(n):
        rows = benchmark.where(part == i).select("item_id", "text").collect()
        matchers = spark.sparkContext.broadcast(compile_matchers([tuple(r) for r in rows], window_words))
        found.append(occurrences("text", matchers))
    names = [f"_found{i}_{len(docs.columns)}" for i in range(n)]
    out = docs.withColumns(dict(zip(names, found)))
    every = lambda field: F.flatten(F.array(*(F.col(c)[field] for c in names)))
    covered = F.aggregate(
        F.array_sort(every("hits")),
        F.struct(F.lit(0).cast("long").alias("past"), F.lit(0).cast("long").alias("n")),
        lambda a, h: F.struct(
            F.greatest(a["past"], h["past"]).alias("past"),
            (a["n"] + F.greatest(F.lit(0).cast("long"), h["past"] - F.greatest(a["past"], h["first"]))).alias("n"),
        ),
    )["n"]
    out = out.withColumns({"n_words": F.col(names[0])["n_words"], "n_hit": covered, "items": F.array_sort(F.array_distinct(every("items")))})
    return out.withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words")).drop(*names)
