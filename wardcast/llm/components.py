"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from wardcast.llm.common import stored


def _nearest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = _nearest(both)
    joined = both.join(least, "a").where("b > a")
    return joined.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_nearest(edges), "a")
    others = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return joined.select("a", F.col("least").alias("b")).union(others).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node that its links reach.

    `links` has two bigint columns; the order in a pair, repeated pairs and loops do not
    matter, and pairs with a null are left out. Returns (node, component) for each node
    other than the smallest of its component; an empty table gives an empty one.

    Alternates two star steps that only use grouped minima and joins, so that no
    component is ever gathered in one place. Each round is written to the shared folder.
    """
    x, y = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where(x.isNotNull() & y.isNotNull() & (x != y))
    edges = stored(edges.distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        edges = stored(_small_star(_large_star(edges)), "links")
