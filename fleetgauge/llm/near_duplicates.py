"""SimHash near-duplicates: fingerprints of word shingles, linked through BK-trees.

Texts with equal fingerprints are one entry.  Two fingerprints of 64 bits that
differ in at most ``RADIUS`` bits agree in all but ``RADIUS`` of its blocks, so
each fingerprint is sent to one shard for every choice of blocks that may
agree.  A shard builds a BK-tree: a node's children are keyed by their Hamming
distance to it, and a search follows only the edges that the radius allows.

The trees of all shards together grow with the corpus, so they are not
broadcast; a shard's tree meets exactly the fingerprints that can have
neighbours in it.  Shards beyond ``TREE_SIZE`` entries, as a family of very
many near copies makes them, are linked by another exact way: two fingerprints
at distance two or less share a value at distance one or less from both.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from fleetgauge.llm.batches import in_small_batches
from fleetgauge.llm.components import connected_components
from fleetgauge.session import cut_lineage

RADIUS = 2
BLOCKS = 4
SHINGLE_WORDS = 3
SEED = 42
TREE_SIZE = 1000


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text: a bit is set if over half of the shingle hashes have it."""
    words = (text or "").encode().lower().split()  # bytes lower only A to Z and split at ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.fromiter(map(len, words), np.int64, len(words)).cumsum() + np.arange(len(words))
    n = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    shingles = map(joined.__getitem__, map(slice, starts, ends[-n:].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", n)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


@F.arrow_udf(T.LongType())
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([simhash(text.as_py()) for text in batch], pa.int64())


class BKTree:
    """Fingerprints by Hamming distance: each child hangs on the edge of its distance to the parent."""

    def __init__(self) -> None:
        self.edges: dict[int, dict[int, int]] = {}
        self.root: int | None = None

    def add(self, value: int) -> list[int]:
        """Insert ``value`` and return the earlier values within the radius."""
        if self.root is None:
            self.root, self.edges[value] = value, {}
            return []
        near, pending = [], [self.root]
        while pending:
            node = pending.pop()
            distance, edges = (node ^ value).bit_count(), self.edges[node]
            if distance <= RADIUS:
                near.append(node)
            pending += [edges[d] for d in range(distance - RADIUS, distance + RADIUS + 1) if d in edges]
        node = self.root
        while (child := self.edges[node].get((node ^ value).bit_count())) is not None:
            node = child
        self.edges[node][(node ^ value).bit_count()] = value
        self.edges[value] = {}
        return near


def linked(values: list[int]) -> list[tuple[int, int]]:
    """Links that join the values within the radius of each other: one for each value that has an earlier neighbour group."""
    tree, group = BKTree(), {v: v for v in values}

    def top(v: int) -> int:
        while group[v] != v:
            group[v] = v = group[group[v]]
        return v

    links = []
    for value in values:
        for other in tree.add(value & 0xFFFFFFFFFFFFFFFF):
            a, b = top(value), top(other - (1 << 64) if other >> 63 else other)
            if a != b:
                group[max(a, b)] = min(a, b)
                links.append((max(a, b), min(a, b)))
    return links


@F.arrow_udf(T.ArrayType(T.StructType().add("a", T.LongType()).add("b", T.LongType())))
def tree_links(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    pair = pa.struct([("a", pa.int64()), ("b", pa.int64())])
    for batch in batches:
        yield pa.array([[{"a": a, "b": b} for a, b in linked(v.as_py())] for v in batch], pa.list_(pair))


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints ``print`` within the radius of each other."""
    width = 64 // BLOCKS
    block = [F.shiftrightunsigned("print", i * width).bitwiseAND((1 << width) - 1) for i in range(BLOCKS)]
    shards = [F.struct(F.lit(i).alias("choice"), *(block[j].alias(f"block{k}") for k, j in enumerate(kept)))
              for i, kept in enumerate(combinations(range(BLOCKS), BLOCKS - RADIUS))]
    entries = prints.select("print", F.explode(F.array(*shards)).alias("shard"))
    entries = entries.join(entries.groupBy("shard").agg(F.count("*").alias("size")).where("size > 1"), "shard")
    small = entries.where(F.col("size") <= TREE_SIZE).groupBy("shard").agg(F.collect_list("print").alias("prints"))
    by_tree = small.select(F.explode(tree_links("prints")).alias("link")).select("link.a", "link.b")
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.col("print").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    around = entries.where(F.col("size") > TREE_SIZE).select("print").distinct()
    around = around.select("print", F.explode(F.concat(F.array("print"), flips)).alias("between"))
    met = around.groupBy("between").agg(F.collect_list("print").alias("near")).where(F.size("near") > 1)  # 65 at most
    by_middle = met.select(F.explode("near").alias("a"), F.array_min("near").alias("b")).where("a <> b")
    return by_tree.union(by_middle)


def near_duplicate_groups(docs: DataFrame, *carried: Column) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``, the least id among all documents reachable over links.

    Null and empty texts have fingerprint zero and are linked like any other.
    Rows that repeat an id are returned as often; a row without an id gets its
    group's least id, or null if no member has one.  ``carried`` columns are
    returned as well, with ``root``, which names the group whatever its ids are.
    """
    prints = cut_lineage(in_small_batches(docs).select("doc_id", fingerprint("text").alias("print"), *carried))
    entries = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(entries))
    rooted = entries.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(least, "root").select("print", "component_id", "root")
    found = prints.join(groups, "print")
    return found if carried else found.select("doc_id", "print", "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: one row of each group stays, that with the least id.

    Rows are told apart by id and text, so another text under a removed row's id
    stays where it belongs to another group.  Rows without an id come last.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.md5(F.coalesce("text", F.lit(""))).alias("text"))
    kept = near_duplicate_groups(docs, row.alias("row")).groupBy("root").agg(F.min("row").alias("row")).select("row")
    name = "_row"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, row).join(kept.withColumnRenamed("row", name), name, "left_semi").dropDuplicates([name]).drop(name)
