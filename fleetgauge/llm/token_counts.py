"""Token counts that follow edits without encoding the whole text again.

A text is held as short segments cut where a pre-token begins whatever stands
around it, under a tree of sums of characters and tokens.  An edit descends to
the segments it touches, encodes only these, with a neighbour where the cut
between them no longer holds, and updates the sums above.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.batches import in_small_batches
from fleetgauge.llm.bpe import Automaton, Tokenizer

SEGMENT_CHARS = 400
SEGMENT = re.compile(r"(?s).{%d,}?\S(?= \S)|.+" % SEGMENT_CHARS)


class CountedText:
    """One text with its token count; ``encoded`` is the number of characters encoded so far."""

    def __init__(self, text: str, automaton: Automaton):
        self.automaton, self.encoded = automaton, 0
        self._build(SEGMENT.findall(text))

    def _build(self, segments: list[str]) -> None:
        """A complete binary tree: node ``i`` has the children ``2 i`` and ``2 i + 1``, the leaves are the segments."""
        self.leaves = 1 << max(0, len(segments) - 1).bit_length()
        self.segments = segments + [""] * (self.leaves - len(segments))
        self.sums = np.zeros((2 * self.leaves, 2), np.int64)
        self.sums[self.leaves : self.leaves + len(segments)] = [self._measure(s) for s in segments] or np.zeros((0, 2))
        width = self.leaves
        while width > 1:
            self.sums[width // 2 : width] = self.sums[width : 2 * width].reshape(-1, 2, 2).sum(axis=1)
            width //= 2

    def _measure(self, segment: str) -> tuple[int, int]:
        self.encoded += len(segment)
        return len(segment), len(self.automaton.encode(segment)) // 4

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, 1])

    @property
    def text(self) -> str:
        return "".join(self.segments)

    def _leaf(self, position: int) -> tuple[int, int]:
        """The segment that holds ``position``, and the position in it."""
        node = 1
        while node < self.leaves:
            node *= 2
            if position >= self.sums[node, 0] and self.sums[node + 1, 0]:
                position -= int(self.sums[node, 0])
                node += 1
        return node - self.leaves, position

    def _set(self, leaf: int, segment: str) -> None:
        self.segments[leaf] = segment
        node = leaf + self.leaves
        change = np.array(self._measure(segment)) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end`` (exclusive); positions past the text mean its end."""
        size = int(self.sums[1, 0])
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        (first, at), (last, until) = self._leaf(start), self._leaf(end)
        joined = self.segments[first][:at] + new + self.segments[last][until:]
        for leaf in range(first + 1, last + 1):
            self._set(leaf, "")
        before, after = self._beside(first, -1), self._beside(last, 1)
        if after is not None and not (joined and self._parts(joined, self.segments[after])):
            joined += self.segments[after]
            self._set(after, "")
        if before is not None and not (joined and self._parts(self.segments[before], joined)):
            self._set(first, "")
            first, joined = before, self.segments[before] + joined
        self._set(first, joined)
        if len(joined) > 20 * SEGMENT_CHARS and len(parts := SEGMENT.findall(joined)) > 1:
            self._build([*filter(None, self.segments[:first]), *parts, *filter(None, self.segments[first + 1 :])])

    def _beside(self, leaf: int, step: int) -> int | None:
        """The nearest segment with text on one side."""
        leaf += step
        while 0 <= leaf < self.leaves and not self.segments[leaf]:
            leaf += step
        return leaf if 0 <= leaf < self.leaves else None

    @staticmethod
    def _parts(left: str, right: str) -> bool:
        """Whether a pre-token begins between the two: a single space before a visible character."""
        return not left[-1].isspace() and right[0] == " " and not right[1:2].isspace() and len(right) > 1


def recounted(text: Column | str, edits: Column | str, tokenizer: Tokenizer) -> Column:
    """A struct of token counts ``before`` and ``after`` the edits, and the characters ``encoded`` for the edits."""
    kind = pa.struct([("before", pa.int64()), ("after", pa.int64()), ("encoded", pa.int64())])
    automaton = tokenizer.automaton

    @F.arrow_udf("struct<before:bigint,after:bigint,encoded:bigint>")
    def recount(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, changes in batches:
            out = []
            for text, own in zip(texts.to_pylist(), changes.to_pylist()):
                counted = CountedText(text or "", automaton.value)
                before, encoded = counted.n_tokens, counted.encoded
                for e in own or ():
                    if e and e["start"] is not None and e["end"] is not None:
                        counted.edit(e["start"], e["end"], e["text"] or "")
                out.append({"before": before, "after": counted.n_tokens, "encoded": counted.encoded - encoded})
            yield pa.array(out, kind)

    return recount(text, edits)


def count_edited(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``docs`` with ``n_tokens_before``, ``n_tokens`` and ``n_encoded``, which replace columns of those names.

    ``edits`` is an array of ``start``, ``end`` (code points, end exclusive)
    and ``text``, applied one after another, each to the text that the ones
    before it left.  A null text is empty, a null ``text`` of an edit deletes,
    and edits without positions are skipped.
    """
    counts = "_counts"
    while counts in docs.columns:
        counts += "_"
    found = in_small_batches(docs).withColumn(counts, recounted("text", "edits", tokenizer))
    names = {"n_tokens_before": "before", "n_tokens": "after", "n_encoded": "encoded"}
    return found.withColumns({name: F.col(counts)[field] for name, field in names.items()}).drop(counts)
