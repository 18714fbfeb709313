"""Connected components of an edge table by star contraction.

Each round runs two steps.  The large star links every neighbour greater than
a node to the least node around it; the small star does the same for the
neighbours that are not greater.  Both keep components whole and pull them
towards stars, so a chain settles in a number of rounds that grows with the
logarithm of its length.  The steps use grouped minimums and plain joins:
partial aggregates take care of hubs, adaptive execution splits their joins,
and no neighbour list is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_least(links: DataFrame) -> DataFrame:
    """``links`` (node, near) with the least node of each neighbourhood."""
    least = links.groupBy("node").agg(F.min("near").alias("least"))
    return links.join(least.select("node", F.least("node", "least").alias("least")), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("a").alias("near"))
    )
    starred = _towards_least(both).filter(F.col("near") > F.col("node"))
    return starred.select(F.col("near").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the greater node ``a`` to the lesser ``b``."""
    starred = _towards_least(edges.select(F.col("a").alias("node"), F.col("b").alias("near")))
    moved = starred.filter(F.col("near") != F.col("least")).select(F.col("near").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(starred.select(F.col("node").alias("a"), F.col("least").alias("b"))).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Row count and order-free digest, to tell whether a round changed anything."""
    digest = F.xxhash64("a", "b")
    return tuple(
        edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.shiftright(digest, 24))).first()
    )


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component``: the least node reachable from each node of ``edges``.

    Edges have no direction.  Edges with a null end are ignored and an edge
    from a node to itself only makes the node appear.  Nodes without an edge
    are not in the result.  An empty table gives an empty result.
    """
    ends = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a IS NOT NULL AND b IS NOT NULL")
    ends = ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    loops = ends.filter("a = b").select(F.col("a").alias("node"))
    stars = ends.filter("a != b")
    before = _signature(stars)
    while before[0]:
        stars = _small_star(_large_star(stars)).checkpoint()
        after = _signature(stars)
        if after == before:
            break
        before = after
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component"))
    )
    alone = loops.join(members, "node", "left_anti").select("node", F.col("node").alias("component"))
    return members.unionByName(alone).distinct()
