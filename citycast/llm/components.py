"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citycast.llm.store import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("to"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("to"))
    return (down.join(least, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
            .union(least.select("a", F.col("to").alias("b"))).filter("a <> b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges(a, b)``.

    Alternates two star steps until every component is a star around its
    smallest node. Each step is an aggregation and a join; no node's neighbours
    are gathered in one place.
    """
    mark = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = stored(edges.filter("a <> b").distinct(), "edges")
    before, now = None, mark(edges)
    while now != before:
        edges = stored(_small_star(_large_star(edges)).distinct(), "edges")
        before, now = now, mark(edges)
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select("b", "b").distinct())
