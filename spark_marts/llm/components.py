"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (``node``, ``component``) for every node of ``links``; ``component`` is its group's smallest node.

    Links are rewired to smaller nodes until every node points at the smallest of its
    group, in a number of rounds that grows with the logarithm of the longest chain. A
    round takes the smallest neighbour of each node by a pre-aggregated minimum and joins
    it back, so a node with very many links is never gathered in one task. Loops and
    repeated links are harmless; an empty table gives an empty table.
    """
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    pairs = written(pairs, "links")
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        pairs = _rewire(both, both.where("v > u"))
        pairs = written(_rewire(pairs, pairs), "links")
        now = tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        pairs.select("v", "v").distinct())


def _rewire(around: DataFrame, moved: DataFrame) -> DataFrame:
    """Point each ``v`` of ``moved``, and ``u`` itself, at the smallest node next to ``u``."""
    least = around.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("m"))
    return (moved.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v")))
            .where("u != v").distinct())
