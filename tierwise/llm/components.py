"""Connected components of a large set of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.storage import cut_lineage


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _contract(links: DataFrame, neighbours: DataFrame, keep) -> DataFrame:
    """Link each neighbour of a node to the smallest of the node and its neighbours."""
    least = (neighbours.groupBy("a").agg(F.min("b").alias("m"))
             .select("a", F.least("a", "m").alias("m")))
    moved = neighbours.join(least, "a").filter(keep).select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.select("a", F.col("m").alias("b"))
    return moved.union(own).filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked node: columns ``id`` and ``component``.

    ``links`` has two long columns, ``a`` and ``b``. Nodes without a link to another
    node are left out. Each round links larger neighbours, then smaller ones, to the
    smallest node beside them; it ends when a round changes nothing. Minima are taken
    before rows are shuffled, so a node with very many links is no single task's work.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a != b").distinct(), "links")
    before = None
    while True:
        stamp = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if stamp == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = stamp
        large = _contract(links, _both_ways(links), F.col("b") > F.col("a"))
        large = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        links = cut_lineage(_contract(large, large, F.col("b") != F.col("m")), "links")
