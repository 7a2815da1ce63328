"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotbreak.llm.common import stored


def _linked_to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them, the node itself included.

    With ``larger_only`` the larger neighbours are moved, else the node and its smaller ones.
    The smallest neighbour comes from an aggregate joined back, so that a node with very many
    neighbours can be split over tasks.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger_only else both.filter("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = near.join(least, "a").filter("b > a" if larger_only else "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (moved if larger_only else moved.union(least)).filter("a <> b")


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``links`` (two long columns); root is the smallest node it reaches.

    Alternates the two star operations, storing the links after each round, until they no longer
    change; the number of rounds grows with the logarithm of the longest chain. Nodes without a
    link are not listed.
    """
    a, b = links.columns
    links = stored(links.select(F.least(a, b).alias("b"), F.greatest(a, b).alias("a")).filter("a <> b").distinct()
                   .select("a", "b"), "links")
    before = None
    while True:
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before or not now[0]:
            break
        before = now
        links = stored(_linked_to_smallest(_linked_to_smallest(links, True), False).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
