"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node reachable, of each node in ``links`` (``a``, ``b``) other than the roots.

    Alternates two steps that hang nodes on the least node known near them:
    first the larger neighbours of each node, then the node with its smaller
    neighbours.  Long chains shrink by a constant factor each time, so the
    rounds grow with the logarithm of the longest path.  Least nodes come from
    grouped minima, so a node with very many links is no large group.  Every
    round is checkpointed.
    """
    links = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links, seen = cut_lineage(links.where("node > root").distinct()), None
    while (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != seen:
        seen = state
        links = cut_lineage(_hang_smaller(_hang_larger(links)))
    return links


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    return both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.select("node", F.col("least").alias("root"))).distinct()
