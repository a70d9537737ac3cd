"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Connect each node's neighbours to the smallest node among it and them.

    The large star moves only neighbours above the node, the small star the
    others, so no node ever gains more than the edges it passes on.
    """
    both = edges if not large else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m"))
    lowest = lowest.select("a", F.least("a", "m").alias("m"))
    moved = both.join(lowest, "a")
    if large:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            lowest.select("a", F.col("m").alias("b"))
        )
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every node of an undirected link table; the root is its smallest node.

    The number of passes grows with the logarithm of the longest chain; each
    pass is stored, so a lost executor costs one pass at most. Links of a node
    to itself and links with NULL ends are ignored.
    """
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = stored(links.where("a != b").distinct(), "links")
    before = None
    while True:
        links = stored(_star(_star(links, large=True), large=False), "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.hash("a", "b"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", F.col("b").alias("root")).distinct()
            )
        before = now
