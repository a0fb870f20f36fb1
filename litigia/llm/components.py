"""Connected components of links between rows, as joins over stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b); component is the smallest id reachable.

    Each round hangs every neighbour of a node on the smallest one it
    knows, first the larger neighbours, then the smaller ones, which keeps
    components apart and together and needs a number of rounds that grows
    with the logarithm of the longest chain. A round's links are
    checkpointed, so a lost executor costs one round at most. Links may
    repeat, stand in either direction or join an id to itself; ids that
    stand in no link are not returned, and without links the result is empty.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    before, state = None, _state(edges)
    while state != before:
        ways = _both_ways(edges)
        least = ways.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("near"))
        larger = ways.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("near").alias("b"))
        # a node without smaller neighbours is its own smallest; its links then stay as they are
        large = larger.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("near"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("near").alias("b"))
        edges = small.where("a <> b").unionByName(lowest.withColumnRenamed("near", "b")).distinct().checkpoint()
        before, state = state, _state(edges)
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
