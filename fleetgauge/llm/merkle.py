"""Merkle manifest of a text corpus: one digest for the whole table, and a proof for every row.

Rows are the leaves of one tree for each group (a language); the group roots
are the leaves of a last tree, whose top is the root of the manifest.

Digests travel by time-forward processing.  Every node has a label, its level
and its place there, and a node's digest is a message to the parent's label.  A
priority queue hands the messages over in label order, so that each node meets
the digests of its children when its turn comes.  The reversed sweep sends each
child its parent's proof.  Levels are cut into bands: inside a band a task
sweeps one subtree with a queue in memory, and between bands Spark's shuffle
and sort by tree and place are the queue's external part.  So no task holds
more than one subtree of ``ARITY ** BAND`` leaves, however large a group is.
"""

from __future__ import annotations

from collections import deque
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetgauge.session import cut_lineage

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BAND = 12
ARITY = 2  # a power of two
NODE = "*"  # stands for the node's own digest in the steps of its proof

MESSAGE = T.StructType().add("tree", T.StringType()).add("place", T.LongType())


def leaf_digest(fields: list[Column | str]) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [F.col(f).cast("string") if isinstance(f, str) else f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def sweep_up(digests: list[str], height: int) -> tuple[str, list[list[str]]]:
    """The digest at the top of a subtree, and the digests of every run of siblings in label order."""
    queue = [(0, place, digest) for place, digest in enumerate(digests)]
    runs = []
    while queue[0][0] < height:
        level, parent, run = queue[0][0], queue[0][1] // ARITY, []
        while queue and (queue[0][0], queue[0][1] // ARITY) == (level, parent):
            run.append(heappop(queue)[2])
        runs.append(run)
        heappush(queue, (level + 1, parent, sha256("".join(run).encode()).hexdigest()))
    return queue[0][2], runs


def sweep_down(runs: list[list[str]], proof: str) -> list[str]:
    """The proofs of a subtree's leaves, given that of its top; labels fall, so messages leave in the order they came."""
    messages = deque([proof])
    for run in reversed(runs):
        above = messages.popleft()
        for i in reversed(range(len(run))):
            step = "".join([*run[:i], NODE, *run[i + 1:]])
            messages.append(f"{step},{above}" if above else step)
    return list(reversed(messages))


def _height(total: int, band: int) -> int:
    """Levels from a subtree's leaves to its top: a whole band, or less if the tree ends within it."""
    levels = 0
    while levels < band and total > 1:
        total, levels = -(-total // ARITY), levels + 1
    return levels


def _top(nodes: pa.Table, band: int) -> pa.Table:
    nodes = nodes.sort_by("place")
    total = nodes["total"][0].as_py()
    digest, _ = sweep_up(nodes["digest"].to_pylist(), _height(total, band))
    above = {"tree": nodes["tree"][0].as_py(), "place": nodes["part"][0].as_py(), "total": -(-total // ARITY**band)}
    return pa.Table.from_pylist([above | {"digest": digest}])


def _deliver(nodes: pa.Table, above: pa.Table, band: int) -> pa.Table:
    nodes = nodes.sort_by("place")
    _, runs = sweep_up(nodes["digest"].to_pylist(), _height(nodes["total"][0].as_py(), band))
    proofs = pa.array(sweep_down(runs, above["proof"][0].as_py()), pa.string())
    nodes = nodes.append_column("proof", proofs)
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.array([above[name][0].as_py()] * len(nodes), pa.string()))
    return nodes


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` from 0 among those of the same ``tree``, and the tree's ``total``.

    Rows are sorted over the whole cluster, so a tree may span many tasks; each
    task's rows are numbered from where the task before it ends.
    """
    order = ["tree", *order, "copy"]  # equal rows would all meet in one task without the last one
    rows = rows.withColumn("copy", F.monotonically_increasing_id())
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id())
    rows = cut_lineage(rows.drop("copy")).withColumn("task", F.shiftright("row", 33))
    tasks = rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return rows.join(tasks, ["tree", "task"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "task", "shift")


def _climb(nodes: DataFrame, band: int) -> list[DataFrame]:
    """``nodes`` and the tops of their subtrees, band by band, up to one node a tree."""
    levels = [nodes]
    schema = T.StructType([*MESSAGE, T.StructField("total", T.LongType()), T.StructField("digest", T.StringType())])
    while (levels[-1].agg(F.max("total")).first()[0] or 1) > 1:
        below = levels[-1].select("tree", "place", "total", "digest", _part(band))
        levels.append(cut_lineage(below.groupBy("tree", "part").applyInArrow(lambda nodes: _top(nodes, band), schema)))
    return levels


def _part(band: int) -> Column:
    """The subtree that a node belongs to, which is also the place of its top."""
    return F.shiftright("place", band * (ARITY - 1).bit_length()).alias("part")


def _descend(levels: list[DataFrame], proofs: DataFrame, band: int) -> DataFrame:
    """The first of ``levels`` with ``proof``, ``subroot`` and ``root``, given those of its trees' tops."""
    for nodes in reversed(levels[:-1]):
        nodes = nodes.select("*", _part(band))
        schema = T.StructType([*nodes.schema, *(T.StructField(n, T.StringType()) for n in ("proof", "subroot", "root"))])
        above = proofs.select("tree", F.col("place").alias("part"), "proof", "subroot", "root")
        both = nodes.groupBy("tree", "part").cogroup(above.groupBy("tree", "part"))
        proofs = both.applyInArrow(lambda n, a: _deliver(n, a, band), schema).drop("part")
    return proofs


def build_manifest(docs: DataFrame, group: str = "lang", order: str = "doc_id", fields: tuple[str, ...] = FIELDS,
                   extra: dict[str, Column] | None = None, band: int = BAND) -> DataFrame:
    """One row for each row of ``docs``: ``order``, ``leaf``, ``subroot``, ``root``, ``proof`` and the ``extra`` columns.

    Leaves of a group ascend by ``order``, nulls first; rows that share it
    ascend by digest.  Rows without a group form a tree of their own, the first
    one.  ``proof`` lists, from the leaf to the root, what each node above is
    the digest of, with ``*`` in place of the digest below.  Other columns of
    ``docs`` are ignored, and an empty table has an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null sorts before the empty text
    kept = [c.alias(f"extra_{name}") for name, c in (extra or {}).items()]
    leaves = docs.select(tree.alias("tree"), F.col(order).alias("key"), leaf_digest(list(fields)).alias("digest"), *kept)
    levels = _climb(_placed(cut_lineage(leaves), ["key", "digest"]), band)
    tops = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    groups = _climb(_placed(tops, ["group"]), band)
    root = groups[-1].select("tree", "place", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    if len(groups) == 1:  # a single group's root is the root
        above = groups[0].select("group", F.lit("").alias("proof"), "digest", F.col("digest").alias("root"))
    else:
        above = _descend(groups, root, band)
    above = cut_lineage(above.select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root"))
    found = _descend(levels, above, band) if len(levels) > 1 else levels[0].join(above.drop("place"), "tree")
    steps = F.filter(F.split("proof", ","), lambda step: step != "")
    named = [F.col(f"extra_{name}").alias(name) for name in extra or {}]
    return found.select(F.col("key").alias(order), F.col("digest").alias("leaf"), "subroot", "root", steps.alias("proof"), *named)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof; it differs from the manifest's if the row was changed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.replace(step, F.lit(NODE), digest), 256))


def siblings_digest(proof: Column | str) -> Column:
    """Digest of all siblings on the way from the leaf to the root."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(NODE), F.lit("")), 256)
