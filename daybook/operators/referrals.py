"""Referral analytics: leaderboard and invitation chains.

Chains are resolved by pointer jumping: every round joins each unresolved
invitee with its current ancestor's own pointer, doubling the distance
covered, so a chain of length L needs about log2(L) rounds.  Each round's
state is checkpointed to the shared checkpoint folder to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daybook.session import checkpoint_root


def leaderboard(rows: DataFrame, k: int = 20) -> DataFrame:
    """Referrers ranked by activated, then registered invitations, then smaller id."""
    per = rows.groupBy("referrer_id").agg(
        F.count(F.lit(1)).alias("invitations"), F.count_if(F.col("status") == 1).alias("registered"),
        F.count_if(F.col("status") == 2).alias("activated"))
    w = Window.orderBy(F.desc("activated"), F.desc("registered"), F.asc("referrer_id"))
    # A global top-k: Spark keeps the k best rows of every partition before
    # the single final sort, so only k x partitions rows meet in one task.
    top = per.orderBy(F.desc("activated"), F.desc("registered"), F.asc("referrer_id")).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "referrer_id", "invitations",
                      "registered", "activated")


def invitee_parents(rows: DataFrame) -> DataFrame:
    """Each invitee's parent: referrer of its earliest row (NULL created_at last, then smallest line_no).

    Input: typed referral rows; only rows with status 1 or 2 and an invitee count.
    """
    ok = rows.where(F.col("status").isin(1, 2) & F.col("invitee_id").isNotNull())
    first = F.min(F.struct(F.col("created_at").isNull().alias("_late"), "created_at", "line_no",
                           "referrer_id", "status")).alias("_first")
    return ok.groupBy(F.col("invitee_id").alias("user_id")).agg(first).select(
        "user_id", F.col("_first.referrer_id").alias("parent_id"), F.col("_first.status").alias("parent_status"))


def chain_roots(parents: DataFrame) -> DataFrame:
    """Root referrer and depth of every invitee; NULL for walks that meet a cycle.

    ``parents``: ``user_id, parent_id`` with one row per invitee.  Only rows
    still walking take part in a round's join; the one-row-per-key side lets
    adaptive execution split a popular ancestor's rows over several tasks.
    """
    checkpoint_root(parents.sparkSession)
    edges = parents.select("user_id", "parent_id")
    invitees = edges.select(F.col("user_id").alias("anc"), F.lit(True).alias("_inv"))
    # State: the ancestor ``anc`` reached after ``depth`` steps; ``open`` while it is an invitee.
    state = edges.select("user_id", F.col("parent_id").alias("anc"), F.lit(1).alias("depth"))
    state = state.join(invitees, "anc", "left").select(
        "user_id", "anc", "depth", F.col("_inv").isNotNull().alias("open")).checkpoint()
    total = state.count()
    resolved = state.where(~F.col("open")).count()
    while resolved < total:
        walking = state.where(F.col("open"))
        jump = state.select(F.col("user_id").alias("anc"), F.col("anc").alias("_anc2"),
                            F.col("depth").alias("_depth2"), F.col("open").alias("_open2"))
        stepped = walking.join(jump, "anc", "inner").select(
            "user_id", F.col("_anc2").alias("anc"), (F.col("depth") + F.col("_depth2")).alias("depth"),
            F.col("_open2").alias("open"))
        state = state.where(~F.col("open")).unionByName(stepped).checkpoint()
        now_resolved = state.where(~F.col("open")).count()
        if now_resolved == resolved:
            break
        resolved = now_resolved
    return state.join(edges, "user_id").select(
        "user_id", "parent_id",
        F.when(~F.col("open"), F.col("anc")).alias("root_id"),
        F.when(~F.col("open"), F.col("depth")).cast("int").alias("depth"))


def tree_sizes(roots: DataFrame, parents: DataFrame) -> DataFrame:
    """Per root: descendants, deepest level, direct invitees and activated parent rows."""
    tagged = roots.where(F.col("root_id").isNotNull()).join(parents.select("user_id", "parent_status"), "user_id")
    return tagged.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("descendants"), F.max("depth").cast("int").alias("max_depth"),
        F.count_if(F.col("depth") == 1).alias("direct"),
        F.count_if(F.col("parent_status") == 2).alias("activated"))
