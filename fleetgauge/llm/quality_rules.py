"""Rule-based quality filter: a short-circuit cascade ordered by what the rules cost and reject.

Each rule rejects a text by one cheap statistic.  Every rule is timed on a
sample, and the cascade then asks the rule that rejects most per second
first; a text leaves at its first rejection, and statistics that several
rules use are computed once.  The order changes the cost only: a text is kept
when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import cached_property
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.batches import in_small_batches

WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
LETTERS = b"abcdefghijklmnopqrstuvwxyz"


class TextFacts:
    """Statistics of one text, each computed when a rule first asks for it; a null text has no words."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def raw(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    def count_of(self, characters: bytes) -> int:
        return len(self.raw) - len(self.raw.translate(None, characters))

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text) - self.count_of(BLANKS)

    @cached_property
    def n_symbols(self) -> int:
        return self.count_of(SYMBOLS)

    @cached_property
    def capital_share(self) -> float:
        """Capitals among the letters a to z."""
        capitals, small = self.count_of(LETTERS.upper()), self.count_of(LETTERS)
        return capitals / max(1, capitals + small)

    @cached_property
    def n_stutters(self) -> int:
        """Words equal to the word before them."""
        return sum(map(eq, self.words, self.words[1:]))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.raw.split(b"\n") if line.split()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside windows of eight words that occur twice or more in the text."""
        n = self.n_words - WINDOW_WORDS + 1
        if n < 2:
            return 0
        codes = np.fromiter(map(hash, self.words), np.int64, self.n_words).view(np.uint64)
        windows = np.zeros(n, np.uint64)
        for i in range(WINDOW_WORDS):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
        order = windows.argsort(kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        repeated = np.zeros(n, bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        depth = np.zeros(self.n_words + 1, np.int64)
        depth[:n] += repeated
        depth[WINDOW_WORDS : WINDOW_WORDS + n] -= repeated
        return int(np.count_nonzero(depth.cumsum() > 0))


class Rule(NamedTuple):
    name: str
    rejects: Callable[[TextFacts], bool]


BASE_RULES = (
    Rule("few_words", lambda t: t.n_words < 20),
    Rule("repeated_windows", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("capitals", lambda t: t.capital_share > 0.4),
    Rule("stutter", lambda t: 5 * t.n_stutters > t.n_words),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words),
)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 1000) -> tuple[Rule, ...]:
    """``rules`` by rejections per second on a sample of about ``sample_rows`` texts, most first.

    Texts are drawn from the whole table and tried where they lie; only a row of
    figures per rule reaches the driver.  A rule that rejects
    nothing in the sample goes last, cheaper ones first.
    """

    def tried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = sum(bool(rule.rejects(TextFacts(t))) for t in texts)
                yield pa.RecordBatch.from_pydict({"rule": [i], "rejected": [rejected], "s": [time.perf_counter() - began]})

    sample = docs.select("text").sample(fraction=min(1.0, sample_rows / max(1, docs.count())), seed=3)
    figures = sample.mapInArrow(tried, "rule long, rejected long, s double").groupBy("rule").agg(
        (F.sum("rejected") / F.sum("s")).alias("gain"), F.sum("s").alias("s")
    )
    found = {r.rule: (-r.gain, r.s) for r in figures.collect()}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: found.get(i, (0, 0))))


def judged(text: Column | str, rules: tuple[Rule, ...], measures: tuple[str, ...] = ()) -> Column:
    """A struct: ``kept``, false if any rule rejects the text, then the ``measures`` asked for."""
    fields = pa.struct([("kept", pa.bool_()), *((m, pa.int64()) for m in measures)])

    @F.arrow_udf("struct<" + ",".join(["kept:boolean", *(f"{m}:bigint" for m in measures)]) + ">")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for value in batch:
                facts = TextFacts(value.as_py())
                out.append(
                    {"kept": not any(r.rejects(facts) for r in rules)} | {m: getattr(facts, m) for m in measures}
                )
            yield pa.array(out, fields)

    return judge(text)


def apply_rules(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, measures: tuple[str, ...] = (), sample_rows: int = 1000
) -> DataFrame:
    """``docs`` with ``kept`` and the measures asked for; these replace columns of the same names.

    Null and empty texts have no words, so ``few_words`` rejects them.
    """
    cascade = order_rules(docs, rules, sample_rows)
    verdict = "_verdict"
    while verdict in docs.columns:
        verdict += "_"
    found = in_small_batches(docs).withColumn(verdict, judged("text", cascade, measures))
    return found.withColumns({c: F.col(verdict)[c] for c in ("kept", *measures)}).drop(verdict)
