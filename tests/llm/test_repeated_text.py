"""Removal of repeated passages against a scan of all strings."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import repeated_text
from fleetgauge.llm.batches import BYTES, in_small_batches
from test_pipeline_parts import ODD, table, words


def brute(texts: list[str | None]) -> list[tuple[int, int, int, bytes]]:
    size, data = repeated_text.LENGTH, [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        gone, past = bytearray(len(d)), 0
        for i in range(len(d) - size + 1):
            if seen[d[i : i + size]] > 1:
                gone[max(i, past) : i + size] = b"\1" * (i + size - max(i, past))
                past = i + size
        spans = sum(b and not a for a, b in zip(b"\0" + gone, gone))
        out.append((len(d), sum(gone), spans, bytes(c for c, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("group_runs", [1000, 1], ids=["sorted groups", "popular anchors"])
def test_removes_what_a_scan_of_all_strings_finds(spark, monkeypatch, group_runs):
    monkeypatch.setattr(repeated_text, "GROUP_RUNS", group_runs)
    letters = random.Random(6)
    text = lambda n: "".join(letters.choices("abcdefgh é", k=n))
    passages = [text(n) for n in (370, 399, 400, 450, 700, 2500)]
    texts = [text(letters.randrange(300)) + letters.choice(passages) + text(letters.randrange(500)) + letters.choice(passages) for _ in range(60)]
    texts += [t for t in ODD if len(t or "") < 20_000] + ["ab" * 350, "x" * 900, "xyz" * 20, passages[3], text(399)]
    near = list(texts[0])
    near[len(near) // 2] = "#"
    texts.append("".join(near))
    rows = repeated_text.remove_repeated(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == brute(texts)


def test_suffixes_are_sorted_by_their_first_bytes_within_each_part():
    letters, size = random.Random(7), repeated_text.LENGTH
    passage = "".join(letters.choices("ab", k=size + 90))
    joined = "".join(passage[letters.randrange(60) :] + letters.choice("abc") for _ in range(12)).encode() + b"\xff" * size
    starts = np.array(letters.sample(range(len(joined) - size), 700))
    part = np.sort(np.array(letters.choices([0, 3, 4], k=699) + [9]))
    found = repeated_text.Suffixes(joined).sort(starts, part)
    for p in set(part.tolist()):
        assert found[part == p].tolist() == sorted(starts[part == p].tolist(), key=lambda i: joined[i : i + size])


def test_sorting_a_large_group_takes_a_bounded_multiple_of_its_size():
    letters, size = random.Random(8), repeated_text.GRAM
    before, anchor, after = (letters.randbytes(size) for _ in range(3))
    cuts = [(letters.randrange(size), letters.randrange(size)) for _ in range(800)]
    pieces = [letters.randbytes(size - a) + before[size - a :] + anchor + after[:b] + letters.randbytes(size - b) for a, b in cuts]
    gram = repeated_text.Hashes(anchor).of(np.array([0]), np.array([size])).view(np.int64)
    tracemalloc.start()
    found = repeated_text.shared_strings(pieces, np.zeros(len(pieces), np.int64), np.repeat(gram, len(pieces)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    seen = Counter(p[i : i + 2 * size] for p in pieces for i in range(size + 1))
    for piece, (first, past) in zip(pieces, found):
        starts = [i for a, b in zip(first, past) for i in range(a, b - 2 * size + 1)]
        assert starts == [i for i in range(size + 1) if seen[piece[i : i + 2 * size]] > 1]
    assert peak < 100 * sum(map(len, pieces))


def test_batches_of_long_texts_are_small(spark):
    @F.arrow_udf("long")
    def batch_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([batch.nbytes] * len(batch), pa.int64())

    docs = in_small_batches(spark.range(0, 200, 1, 1).select(F.expr("repeat('x', 100000)").alias("text")))
    assert docs.select(batch_bytes("text").alias("n")).agg(F.max("n")).first()[0] < 2 * BYTES


def test_empty_table(spark):
    assert repeated_text.remove_repeated(table(spark, ["x"]).where("doc_id < 0")).count() == 0
