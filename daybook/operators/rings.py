"""Rings of a directed graph: groups of nodes that can all reach each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import checkpoint_root


def _settle(state: DataFrame, steps: DataFrame, value: str) -> DataFrame:
    """Lower every node's ``value`` to the least one among the nodes that lead to it by ``steps`` (``a`` to ``b``)."""
    total = None
    while True:
        told = steps.join(state.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), value)
        state = state.unionByName(told).groupBy("node").agg(F.min(value).alias(value)).checkpoint()
        now = state.agg(F.sum(F.col(value).cast("decimal(38,0)"))).first()[0]
        if now == total:
            return state
        total = now


def rings(edges: DataFrame) -> DataFrame:
    """``node`` and ``ring`` (its smallest node) for every node that can reach another one and be reached from it.

    The two columns of ``edges`` are where an edge begins and ends, as whole numbers. Nodes that nothing
    leads to, or that lead nowhere, are in no ring and are peeled off first. Each remaining node then learns the
    smallest node that leads to it. Those that lead back to that node form its ring; the others go on
    among themselves. Nodes are reduced before each shuffle, and every step is checkpointed.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    left = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct().checkpoint()
    found: list[DataFrame] = []
    count = left.count()
    while count:
        peeled = left.join(left.select(F.col("b").alias("a")).distinct(), "a", "left_semi") \
            .join(left.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a", "b").checkpoint()
        size = peeled.count()
        # Long tails lose one node a time, which is not worth a pass once little else is peeled off.
        shrinks, left, count = size < 0.9 * count, peeled, size
        if shrinks or not count:
            continue
        nodes = left.select(F.col("a").alias("node")).union(left.select("b")).distinct()
        first = _settle(nodes.withColumn("ring", F.col("node")), left, "ring")
        ends = left.join(first.select(F.col("node").alias("a"), F.col("ring").alias("_a")), "a") \
            .join(first.select(F.col("node").alias("b"), F.col("ring").alias("_b")), "b")
        left = ends.where("_a = _b").select("a", "b").checkpoint()
        back = left.select(F.col("b").alias("a"), F.col("a").alias("b"))
        # 0 marks a node that leads back to the first one of its kind.
        led = _settle(first.select("node", (F.col("node") != F.col("ring")).cast("int").alias("away")), back, "away")
        ring = led.where("away = 0").join(first, "node").select("node", "ring").checkpoint()
        found.append(ring)
        done = ring.select(F.col("node").alias("a"))
        left = left.join(done, "a", "left_anti").join(done.withColumnRenamed("a", "b"), "b", "left_anti") \
            .select("a", "b").checkpoint()
        count = left.count()
    if not found:
        return edges.select(F.col(a).alias("node"), F.col(a).alias("ring")).limit(0)
    every = reduce(DataFrame.unionByName, found)
    return every.join(every.where("node <> ring").select("ring").distinct(), "ring", "left_semi").select("node", "ring")


def ring_accounts(invitations: DataFrame) -> DataFrame:
    """Accounts that invited each other in a circle, with what they sent and earned inside of it.

    ``invitations`` has ``referrer_id``, ``invitee_id``, ``status`` and ``reward``; only those taken up
    (status 1 or 2) count.
    """
    taken = invitations.where("status IN (1, 2) AND invitee_id IS NOT NULL AND referrer_id <> invitee_id")
    pairs = taken.groupBy("referrer_id", "invitee_id").agg(F.count("*").alias("sent"), F.sum("reward").alias("reward"))
    members = rings(pairs.select("referrer_id", "invitee_id"))
    sizes = members.groupBy("ring").agg(F.count("*").alias("accounts"))
    inside = pairs.join(members.select(F.col("node").alias("referrer_id"), "ring"), "referrer_id") \
        .join(members.select(F.col("node").alias("invitee_id"), "ring"), ["invitee_id", "ring"])
    return inside.groupBy("referrer_id", "ring").agg(F.sum("sent").alias("sent"), F.sum("reward").alias("reward")) \
        .join(sizes, "ring").select(F.col("referrer_id").alias("user_id"), F.col("ring").alias("ring_id"), "accounts",
                                    "sent", F.col("reward").cast("long").alias("reward"))
