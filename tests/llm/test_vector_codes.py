"""Vector codes against plain rounds that compare every entry."""

from __future__ import annotations

import math
import random

import numpy as np

from fleetgauge.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, x int"


def plain(vectors: list[list[float]], entries: int, rounds: int) -> tuple[list[tuple], list]:
    x = [[[math.floor(v * 1024) for v in row[i : i + len(row) // 4]] for i in range(0, len(row), len(row) // 4)] for row in vectors]
    books = [[row[p] for row in x[:entries]] for p in range(4)]

    def assign() -> list[list[tuple[int, int]]]:
        return [[min((sum((a - b) ** 2 for a, b in zip(row[p], entry)), i) for i, entry in enumerate(books[p])) for p in range(4)] for row in x]

    for _ in range(rounds):
        chosen = assign()
        for p in range(4):
            for i in range(len(books[p])):
                members = [row[p] for row, c in zip(x, chosen) if c[p][1] == i]
                if members:
                    books[p][i] = [sum(column) // len(members) for column in zip(*members)]
    return [([i for _, i in c], sum(d for d, _ in c)) for c in assign()], books


def table(spark, vectors):
    return spark.createDataFrame([(i, v, i % 3 or None, "own", 1) for i, v in enumerate(vectors)], SCHEMA)


def test_codes_equal_plain_rounds(spark):
    draw = random.Random(13)
    near = [[draw.choice([-0.5, 0.0, 0.25, 3.0]) + draw.randint(-3, 3) / 1024 for _ in range(8)] for _ in range(150)]
    vectors = near + near[:20] + [[0.0] * 8] * 9 + [[40000.0] * 8, [-90000.5] * 8]
    odd = [None, [None] * 8, [1.0] * 7 + [float("nan")], [float("-inf")] * 8, [], [1.0] * 12]
    for rounds in (0, 1, 4):
        codes, books = vector_codes.compress(table(spark, vectors + odd), entries=16, rounds=rounds)
        rows = codes.orderBy("vec_id").collect()
        expected, entries = plain([[float(np.float32(x)) for x in v] for v in vectors], 16, rounds)
        assert [(list(r.code), r.error) for r in rows] == expected
        assert books.tolist() == entries
    restored = vector_codes.restore(codes, books).orderBy("vec_id").first()
    assert restored.vector == [x / 1024 for p, i in enumerate(restored.code) for x in entries[p][i]]


def test_few_vectors_and_empty_table(spark):
    codes, books = vector_codes.compress(table(spark, [[0.5] * 6, [0.25] * 6]))
    assert [list(r.code) for r in codes.orderBy("vec_id").collect()] == [[0] * 4, [1, 1, 1, 0]] and books.shape == (4, 2, 2)
    codes, books = vector_codes.compress(table(spark, [None, None]))
    assert codes.count() == 0 and books.size == 0
