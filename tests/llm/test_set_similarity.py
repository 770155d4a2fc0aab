"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from fleetgauge.llm import set_similarity
from test_pipeline_parts import ODD, table


def shingles(text: str | None) -> set[tuple]:
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()


def brute(texts: list[str | None]) -> list[tuple[int, int]]:
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def edited(words: list[str], share: float, draw: random.Random) -> str:
    return " ".join(str(draw.randrange(10**6)) if draw.random() < share else w for w in words)


@pytest.mark.parametrize("limits", [(5000, 1 << 22), (3, 700)], ids=["whole groups", "split groups"])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, limits):
    monkeypatch.setattr(set_similarity, "LIST_TEXTS", limits[0])
    monkeypatch.setattr(set_similarity, "TASK_SHINGLES", limits[1])
    draw = random.Random(12)
    texts = list(ODD)
    passage = [f"w{i}" for i in range(60)]
    for family in range(12):
        words = [str(draw.randrange(10**6)) for _ in range(draw.choice([3, 8, 40, 150]))] + passage * (family % 2)
        texts += [edited(words, share, draw) for share in (0, 0, 0.01, 0.02, 0.03, 0.04, 0.05, 0.05, 0.06)]
    texts += ["one two", "One  TWO", "two one", "É one two", "é one two"]
    rows = set_similarity.similar_groups(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == brute(texts)


def test_empty_table_and_missing_ids(spark):
    assert set_similarity.similar_groups(table(spark, ["x"]).where("doc_id < 0")).count() == 0
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "e f"), (None, None)], "doc_id long, text string")
    rows = set_similarity.similar_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in rows) == [(0, 0, 0), (0, 2, 4), (4, 1, 4), (4, 2, 4)]
