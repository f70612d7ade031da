"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Edges for each task of a round.
EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges(a, b)`` is connected to, as ``node, root``.

    Each round links the larger neighbours of a node to the smallest one
    around it, then its smaller neighbours, until nothing changes: every node
    then hangs on its root.  Rounds grow with the logarithm of the longest
    path.  Each round is checkpointed, so a lost executor repeats one round.
    A round has as many tasks as its edges need, however many partitions
    shuffles have, so a small graph leaves few files behind.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = links.distinct().checkpoint(), None
    while (now := _fingerprint(links)) != before:
        before, tasks = now, now[0] // EDGES_PER_TASK + 1
        links = links.coalesce(tasks)
        both = links.union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(near, "a").where("b > a").select("b", "low")
        links = larger.toDF("a", "b").where("a <> b").coalesce(tasks).distinct().coalesce(tasks)
        near = links.groupBy("a").agg(F.min("b").alias("low"))
        smaller = links.join(near, "a").select("b", "low").union(near.select("a", "low"))
        links = smaller.toDF("a", "b").where("a <> b").coalesce(tasks).distinct().coalesce(tasks).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
