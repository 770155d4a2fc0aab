"""Compression of vectors to short codes, learned with active-entry Lloyd rounds in whole numbers.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in that part's codebook.  Every round assigns all parts and then
moves each entry to the mean of its parts.  Each part keeps its entry and the
exact distance to it between rounds.  While that entry did not move, none of
the other unmoved entries can have come closer, so only the moved ones are
compared with the stored distance; a part whose entry moved compares them all.

Spark holds the vectors and adds up the sums of each entry; the driver sees the
codebooks alone, whose size is fixed.  All arithmetic is exact, so neither the
order of rows nor a repeated task changes a code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgauge.session import cut_lineage

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1 << 27  # components beyond it are cut off, so that squared distances fit 64 bits

STATE = "vec_id long, label string, x array<int>, entries array<int>, distances array<long>"
Codebooks = np.ndarray  # part, entry, component


def whole_numbers(vector: Column) -> Column:
    """The components times ``SCALE``, rounded down; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    return F.when(finite, scaled)


def nearest(parts: np.ndarray, entries: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``, the number and exact squared distance of the nearest entry, the lower number if tied."""
    most = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    kind = np.float64 if 4 * most * most * parts.shape[1] < 1 << 53 else np.int64  # both are exact; floats are faster
    a, b = parts.astype(kind), entries.astype(kind)
    distances = (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
    best = distances.argmin(1)  # the first of equals, and numbers ascend
    return numbers[best], distances[np.arange(len(a)), best].astype(np.int64)


def reassign(parts: np.ndarray, entry: np.ndarray, distance: np.ndarray, codebook: np.ndarray, moved: np.ndarray) -> None:
    """Update ``entry`` and ``distance`` in place after the entries flagged in ``moved`` have changed."""
    lost, active = moved[entry], np.flatnonzero(moved)
    if lost.any():
        entry[lost], distance[lost] = nearest(parts[lost], codebook, np.arange(len(codebook)))
    if len(active) and not lost.all():
        kept = np.flatnonzero(~lost)
        rival, away = nearest(parts[kept], codebook[active], active)
        closer = (away < distance[kept]) | ((away == distance[kept]) & (rival < entry[kept]))
        entry[kept[closer]], distance[kept[closer]] = rival[closer], away[closer]


def assignment(codebooks: Codebooks, moved: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that reassigns the parts of every vector."""

    def matrix(column: pa.Array, kind: type) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x, entries, distances = matrix(batch["x"], np.int64), matrix(batch["entries"], np.int64), matrix(batch["distances"], np.int64)
            for i, part in enumerate(np.split(x, len(codebooks), axis=1)):
                entry, distance = entries[:, i].copy(), distances[:, i].copy()
                reassign(part, entry, distance, codebooks[i], moved[i])
                entries[:, i], distances[:, i] = entry, distance
            offsets = pa.array(np.arange(len(x) + 1) * len(codebooks), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v.ravel(), t)) for v, t in ((entries, pa.int32()), (distances, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["x"], *lists], batch.schema.names)

    return task


def moved_entries(state: DataFrame, codebooks: Codebooks) -> Codebooks:
    """The codebooks with each entry at the mean of its parts, rounded down; entries without parts stay."""
    parts, width = len(codebooks), codebooks.shape[2]
    pieces = [F.struct(F.lit(i).alias("part"), F.col("entries")[i].alias("entry"), F.slice("x", i * width + 1, width).alias("x")) for i in range(parts)]
    sums = state.select(F.explode(F.array(*pieces)).alias("p")).groupBy("p.part", "p.entry").agg(
        F.count("*").alias("n"), F.array(*(F.sum(F.col("p.x")[j].cast("long")) for j in range(width))).alias("total"))
    after = codebooks.copy()
    for row in sums.collect():  # one row for each entry
        after[row.part, row.entry] = [total // row.n for total in row.total]
    return after


def compress(vectors: DataFrame, vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """``vec_id``, ``label``, ``code`` (an entry number for each part) and ``error`` (squared distance) of each vector, and the codebooks.

    Codebooks start from the vectors with the least ids.  Left out are vectors
    that are null, hold null or non-finite components, or have another length
    than the first one.  A length that ``parts`` does not divide is filled up
    with zeros.  Rows that repeat an id keep a code each; rows without an id come
    last in the order.  An empty table gives no codes and empty codebooks.
    """
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), whole_numbers(F.col(vector)).alias("x"))
    kept = kept.where("size(x) > 0")
    first = [row.x for row in kept.orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).collect()]
    length = len(first[0]) if first else parts
    width = -(-length // parts)
    start = [x + [0] * (width * parts - length) for x in first if len(x) == length]
    codebooks = np.array(start, np.int64).reshape(len(start), parts, width).transpose(1, 0, 2).copy()
    filled = F.concat("x", F.array_repeat(F.lit(0), width * parts - length))
    state = kept.where(F.size("x") == length).select(
        "vec_id", "label", filled.alias("x"), F.array_repeat(F.lit(0), parts).alias("entries"), F.array_repeat(F.lit(0).cast("long"), parts).alias("distances"))
    moved = np.ones(codebooks.shape[:2], bool)
    for turn in range(rounds + 1):
        state = cut_lineage(state.mapInArrow(assignment(codebooks, moved), STATE))
        if turn < rounds:
            before, codebooks = codebooks, moved_entries(state, codebooks)
            moved = (before != codebooks).any(2)
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda a, b: a + b)
    return state.select("vec_id", "label", F.col("entries").alias("code"), error.alias("error")), codebooks


def restore(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """``codes`` with the ``vector`` that each code stands for."""
    table = F.lit((codebooks / SCALE).tolist())
    pieces = F.transform("code", lambda entry, part: F.element_at(F.element_at(table, part + 1), entry + 1))
    return codes.withColumn("vector", F.flatten(pieces))
