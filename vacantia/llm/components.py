"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacantia.session import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select(F.col("b"), F.col("a")))


def _hook(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of every node to the smallest node next to it.

    ``larger``: moves the neighbours above the node; otherwise those below it
    and the node itself. Neither step changes which nodes are connected.
    """
    around = _both_ways(links) if larger else links
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = around.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b); root is the component's smallest node.

    Alternates two steps that pull links towards the smallest node nearby
    until nothing moves, which takes a number of rounds that grows with the
    logarithm of the longest chain. Each round is checkpointed. Links with a
    null end and links from a node to itself are ignored.
    """
    ends = links.select("a", "b").where("a != b")
    links = materialize(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b").distinct())
        before = state
        links = materialize(_hook(_hook(links, larger=True), larger=False))
