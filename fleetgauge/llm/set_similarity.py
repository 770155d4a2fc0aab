"""Near-duplicates by the share of common word shingles, found through an inverted join of MinHash signatures.

1. A text's set of shingles gives a signature of ``COORDINATES`` minima.  Two
   sets agree in each coordinate with a probability equal to their similarity,
   so texts to be linked agree in at least ``MATCHES`` coordinates, but for
   fewer than one pair in a million at the least similarity.
2. Texts are posted under their coordinate-value pairs, the rarest pairs first.
   Two signatures with ``MATCHES`` pairs in common share one within the first
   ``COORDINATES - MATCHES + 1`` of that order (the prefix), so only these are
   posted, and pairs that a large part of the corpus has are hardly ever used.
3. Within a list, collisions over all coordinates are counted.  Texts already
   reached are skipped, so a family of copies costs about one comparison each.
4. The candidate families of step 3 are compared on their full sets, again
   skipping texts that are already linked.

Texts with equal sets are one entry throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest, xxh64_intdigest

from fleetgauge.llm.batches import in_small_batches
from fleetgauge.llm.components import connected_components
from fleetgauge.session import cut_lineage

SHINGLE_WORDS = 3
PERCENT = 85
COORDINATES = 32
MATCHES = 16
FREQUENT = 10_000  # a pair is frequent if more than one in so many texts has it, so at most COORDINATES times as many are
LIST_TEXTS = 5_000
TASK_SHINGLES = 1 << 22

_draw = np.random.default_rng(85)
FACTORS = _draw.integers(0, 1 << 63, COORDINATES, np.uint64) * 2 + 1
WORD_FACTORS = _draw.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * 2 + 1


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a text of fewer words has one, a text without words none."""
    words = (text or "").encode().lower().split()  # bytes lower only A to Z and split at ASCII white space
    hashes = np.fromiter(map(xxh64_intdigest, words, repeat(0)), np.uint64, len(words))
    size = min(len(words), SHINGLE_WORDS)
    shingles = np.zeros(max(len(words) - size + 1, 0) if words else 0, np.uint64)
    for i in range(size):
        shingles += hashes[i : len(shingles) + i] * WORD_FACTORS[i]
    return np.unique(shingles)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each coordinate's hash function."""
    least = np.full(COORDINATES, 0xFFFFFFFF, np.uint64)
    for start in range(0, len(shingles), 4096):
        mixed = np.multiply.outer(FACTORS, shingles[start : start + 4096])
        np.minimum(least, (mixed >> np.uint64(32)).min(axis=1), out=least)
    return least


ENTRY = T.StructType().add("n_shingles", T.LongType()).add("node", T.BinaryType()).add("pairs", T.ArrayType(T.LongType())).add("marks", T.BinaryType())


@F.arrow_udf(ENTRY)
def describe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Size and digest of the set, its coordinate-value pairs, and the last byte of each value."""
    places = np.arange(COORDINATES, dtype=np.uint64) << np.uint64(32)
    for batch in batches:
        sets = [shingle_set(text.as_py()) for text in batch]
        values = np.array([signature(s) for s in sets], np.uint64).reshape(-1, COORDINATES)
        offsets = pa.array(np.arange(len(sets) + 1) * COORDINATES, pa.int32())
        yield pa.StructArray.from_arrays([
            pa.array([len(s) for s in sets], pa.int64()), pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            pa.ListArray.from_arrays(offsets, pa.array((values | places).astype(np.int64).ravel())),
            pa.array([row.tobytes() for row in values.astype(np.uint8)], pa.binary()),
        ], ENTRY.names)


def reached(marks: np.ndarray, confirm: Callable[[int, np.ndarray], np.ndarray] = lambda i, near: near) -> list[tuple[int, int]]:
    """Links that connect rows with enough equal marks, if ``confirm`` keeps them; rows once reached are skipped."""
    links, left = [], np.arange(len(marks))
    while len(left):
        pending, left = [left[0]], left[1:]
        while pending and len(left):
            i = pending.pop()
            near = confirm(i, left[(marks[left] == marks[i]).sum(axis=1) >= MATCHES])
            if len(near):
                links += [(i, j) for j in near]
                pending += near.tolist()
                left = np.setdiff1d(left, near, assume_unique=True)
    return links


LINKS = T.ArrayType(T.StructType().add("a", T.BinaryType()).add("b", T.BinaryType()))


@F.arrow_udf(LINKS)
def collisions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Links within each list of texts that share a coordinate-value pair."""
    kind = pa.list_(pa.struct([("a", pa.binary()), ("b", pa.binary())]))
    for batch in batches:
        found = []
        for members in batch:
            nodes, marks = members.values.field("node").to_pylist(), members.values.field("marks").to_pylist()
            rows = np.frombuffer(b"".join(marks), np.uint8).reshape(-1, COORDINATES)
            found.append([{"a": nodes[i], "b": nodes[j]} for i, j in reached(rows)])
        yield pa.array(found, kind)


def prefix(frequent: dict[int, int]) -> Callable:
    """The pairs to post a text under: its rarest, by an order that is the same for all texts."""
    keys = np.array(sorted(frequent), np.int64)
    counts = np.array([frequent[k] for k in keys.tolist()], np.int64)

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def chosen(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        posted = COORDINATES - MATCHES + 1
        for batch in batches:
            pairs = batch.flatten().to_numpy().reshape(-1, COORDINATES)
            weight = np.zeros_like(pairs)
            if len(keys):
                at = np.searchsorted(keys, pairs).clip(max=len(keys) - 1)
                weight = np.where(keys[at] == pairs, counts[at], 0)
            order = np.lexsort((pairs, weight), axis=1)[:, :posted]
            kept = np.take_along_axis(pairs, order, axis=1)
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(pairs) + 1) * posted, pa.int32()), pa.array(kept.ravel()))

    return chosen


def candidate_links(entries: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all entries whose signatures agree in ``MATCHES`` coordinates or more."""
    limit = max(100, entries.count() // FREQUENT)
    counts = entries.select(F.explode("pairs").alias("pair")).groupBy("pair").count().where(F.col("count") > limit)
    posting = prefix({row["pair"]: row["count"] for row in counts.collect()})
    posted = entries.select("node", "marks", F.explode(posting("pairs")).alias("pair"))
    lists = posted.groupBy("pair").agg(F.count("*").alias("size"), F.min("node").alias("hub")).where("size > 1")
    found = posted.join(lists, "pair")
    short = found.where(F.col("size") <= LIST_TEXTS).groupBy("pair").agg(F.collect_list(F.struct("node", "marks")).alias("members"))
    # A text posted under such a pair has no rarer ones to be found by: nearly all of it is common text, so all are candidates.
    long = found.where((F.col("size") > LIST_TEXTS) & (F.col("node") != F.col("hub"))).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return short.select(F.explode(collisions("members")).alias("link")).select("link.a", "link.b").union(long)


def compare_sets(texts: pa.Table) -> pa.Table:
    """Links between the texts of one group whose sets are similar enough."""
    nodes = texts["node"].to_pylist()
    sets = [shingle_set(text) for text in texts["text"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    ends = sizes.cumsum()
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    members = np.split(ids, ends[:-1])
    present = np.zeros(ids.max() + 1, bool)

    def confirm(i: int, near: np.ndarray) -> np.ndarray:
        if not len(near):
            return near
        present[members[i]] = True
        common = np.array([np.count_nonzero(present[members[j]]) for j in near])
        present[members[i]] = False
        return near[100 * common >= PERCENT * (sizes[i] + sizes[near] - common)]

    marks = np.array([signature(s) for s in sets]).astype(np.uint8)
    links = reached(marks, confirm)
    return pa.table({"a": pa.array([nodes[i] for i, _ in links], pa.binary()), "b": pa.array([nodes[j] for _, j in links], pa.binary())})


def confirmed_links(docs: DataFrame, entries: DataFrame, families: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar sets within the candidate ``families`` (``node``, ``root``).

    A family with more shingles than a task should hold is cut into blocks,
    and each task compares two of them.
    """
    families = families.union(families.select(F.col("root").alias("node"), "root").distinct())
    families = families.join(entries.select("node", "text_key", "n_shingles"), "node")
    sizes = families.groupBy("root").agg(F.ceil(F.sum("n_shingles") / TASK_SHINGLES).alias("blocks"))
    block, other = F.pmod(F.xxhash64("node"), "blocks"), F.explode(F.expr("sequence(0, blocks - 1)"))
    members = families.join(sizes, "root").select("text_key", "node", "root", block.alias("block"), other.alias("other"))
    members = members.select("text_key", "node", "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    texts = docs.groupBy(F.md5("text").alias("text_key")).agg(F.first("text").alias("text"))
    return texts.join(members, "text_key").groupBy("root", "low", "high").applyInArrow(
        lambda group: compare_sets(group.select(["node", "text"])), "a binary, b binary")


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id among all documents reachable over links.

    Documents are linked if their common shingles are at least ``PERCENT``
    percent of those that either has.  Null and empty texts have no shingles
    and are linked with nothing.  Rows that repeat an id are returned as often;
    a row without an id gets its group's least id, or null if no member has one.
    """
    rows = in_small_batches(docs).select("doc_id", F.md5("text").alias("text_key"), describe("text").alias("set"))
    rows = cut_lineage(rows.select("doc_id", "text_key", "set.*"))
    entries = rows.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key"), F.min("n_shingles").alias("n_shingles"),
        F.first("pairs").alias("pairs"), F.first("marks").alias("marks"))
    entries = cut_lineage(entries)
    families = connected_components(candidate_links(entries))
    roots = connected_components(confirmed_links(docs, entries, families))
    rooted = entries.select("node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(least, "root").select("node", "component_id")
    found = rows.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
