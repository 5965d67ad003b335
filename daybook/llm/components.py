"""Connected components of an undirected graph kept as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _edges(pairs: DataFrame) -> DataFrame:
    return pairs.where("u <> v").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour above a node is tied to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _edges(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its neighbours below it are tied to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    return _edges(down.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .union(least.select("u", F.col("m").alias("v"))))


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges``, whose two columns are its ends.

    ``component`` is the smallest node reachable. Alternating large and small
    stars shrink every component to a star in a number of rounds that grows with
    the logarithm of its size; a node of high degree is aggregated before the
    shuffle and its edges can be split over tasks. Self-loops are ignored.
    """
    u, v = edges.columns
    now = stored(_edges(edges.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v"))), "edges")
    state = None
    while True:
        now = stored(_small_star(_large_star(now)), "edges")
        found = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if found == state or not found[0]:
            break
        state = found
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .union(now.select("v", "v").distinct())
