"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of ``links (a, b)``; the component is its smallest id.

    Each round points all neighbours of a node at the smallest one, first for
    larger neighbours, then for smaller ones, until all edges lead straight to
    the smallest node. The number of rounds grows with the logarithm of the
    longest path, and minima are taken before the shuffle.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        moved = large.join(least, "a")
        small = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
        edges = small.where("a != b").distinct().checkpoint()
        figures = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if figures == state:
            break
        state = figures
    return edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).union(edges.select("b", "b").distinct())
