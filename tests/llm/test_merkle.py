"""The manifest against a tree built level by level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf int, root string, tree string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    texts = [None if v is None else str(v) for v in row[:5]]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The top, and for each leaf the siblings on its way up."""
    level, under, siblings = digests, [[i] for i in range(len(digests))], [[] for _ in digests]
    while len(level) > 1:
        runs = [range(i, min(i + 2, len(level))) for i in range(0, len(level), 2)]
        for run in runs:
            for i in run:
                for below in under[i]:
                    siblings[below] += [level[j] for j in run if j != i]
        under = [[x for i in run for x in under[i]] for run in runs]
        level = [digest(*(level[i] for i in run)) for run in runs]
    return level[0], siblings


def expected(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([x[2] for x in sorted(groups[lang])]) for lang in order]
    root, above = tree([top for top, _ in trees])
    return sorted(
        (x[2], top, root, digest(*siblings, *over))
        for lang, (top, proofs), over in zip(order, trees, above)
        for x, siblings in zip(sorted(groups[lang]), proofs)
    )


@pytest.mark.parametrize("band", [12, 2], ids=["one band", "many bands"])
def test_manifest_equals_a_tree_built_level_by_level(spark, band):
    langs = ["en"] * 7 + ["de", None, "", "é"]
    rows = [(i % 61, "own", langs[i % 11], i, f"text {i}") for i in range(83)]
    rows += [(None, None, None, None, None), (5, None, "en", 1, ""), (5, None, "en", 1, ""), (7, "a", "fr", -3, "漢" * 9000)]
    docs = spark.createDataFrame([(*row, 1, "r", "t") for row in rows], SCHEMA)
    found = merkle.build_manifest(docs, extra={"was": F.col("n_chars")}, band=band)
    found = found.withColumn("folded", merkle.folded_root("leaf", "proof")).withColumn("siblings", merkle.siblings_digest("proof")).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.siblings) for r in found) == expected(rows)
    assert all(r.folded == r.root for r in found)
    changed = spark.createDataFrame([("0" * 64, found[0].proof)], "leaf string, proof array<string>")
    assert changed.select(merkle.folded_root("leaf", "proof")).first()[0] != found[0].root


def test_single_row_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, "en", 4, "tide", 1, "", "")], SCHEMA)
    row = merkle.build_manifest(docs).first()
    assert row.leaf == row.subroot == row.root == leaf((1, None, "en", 4, "tide")) and row.proof == []
    assert merkle.build_manifest(docs.where("doc_id > 1")).count() == 0
