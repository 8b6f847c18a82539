"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns node, component.

    `edges` has columns a and b of one orderable type; null ends, loops and repeated edges do no
    harm. Nodes without an edge to another node are absent from the result.

    Every round points all larger neighbours of a node at its smallest neighbour, then does the
    same with the smaller ones, until each component is a star around its smallest node. Both
    halves are joins and minimums by node, so a node with very many neighbours is split like any
    other skewed join side. Rounds are checkpointed: a lost executor costs one round at most.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = _state(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.union(links.select("a", "b").join(least, "a").select("a", F.col("low").alias("b")))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least)
        links = small.where("a <> b").distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    """Number and checksum of the links, equal only for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
