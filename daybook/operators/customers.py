"""What is known of an account: its value as a buyer, its orders and its invitations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.commerce import is_paid
from daybook.operators.ranks import rows_below


def distinct_orders(shop_orders: DataFrame) -> DataFrame:
    """Orders without exact copies, with the fields that reports on accounts read; a NULL fee counts 0."""
    return shop_orders.select("id", "buyer_id", "seller_id", "status", "created_at", "fee").distinct() \
        .withColumn("fee", F.coalesce("fee", F.lit(0)))


def value_scores(shop_orders: DataFrame) -> DataFrame:
    """Recency, frequency and money scores from 1 to 5 for every paying buyer.

    A score grows with the share of buyers who are strictly worse, so equal values score alike.
    """
    paid = distinct_orders(shop_orders).where(is_paid(F.col("status")))
    buyers = paid.groupBy("buyer_id").agg(
        F.to_date(F.max("created_at")).alias("last_day"), F.count("*").alias("orders"),
        F.sum("fee").cast("long").alias("money"))
    totals = F.broadcast(buyers.agg(F.max("last_day").alias("end"), F.count("*").alias("buyers")))
    scored = buyers.join(totals)
    for column, name in (("last_day", "recency_score"), ("orders", "frequency_score"), ("money", "money_score")):
        worse = rows_below(buyers, column).withColumnRenamed("below", f"_{name}")
        scored = scored.join(worse, column).withColumn(
            name, (1 + F.floor(5 * F.col(f"_{name}") / F.col("buyers"))).cast("int"))
    return scored.select("buyer_id", F.datediff("end", "last_day").alias("days_since"), "orders", "money",
                         "recency_score", "frequency_score", "money_score")


def overview(users: DataFrame, profiles: DataFrame, shop_orders: DataFrame, invitations: DataFrame) -> DataFrame:
    """One row for each account, with its channel, purchases, sales and invitations.

    ``users`` and ``invitations`` hold one row for each id. Every table is reduced to a row
    for each account before it is joined, so a busy seller or inviter is one row there.
    """
    orders = distinct_orders(shop_orders)
    paid_fee = F.sum(F.when(is_paid(F.col("status")), F.col("fee")).otherwise(0)).cast("long")
    parts = [
        profiles.groupBy("user_id").agg(F.max_by("channel", "line_no").alias("channel")),
        orders.groupBy(F.col("buyer_id").alias("user_id")).agg(
            F.count("*").alias("orders"), F.count_if(is_paid(F.col("status"))).alias("paid_orders"),
            paid_fee.alias("paid_money"), F.max("created_at").cast("timestamp_ntz").alias("last_order_at")),
        orders.groupBy(F.col("seller_id").alias("user_id")).agg(paid_fee.alias("sold_money")),
        invitations.groupBy(F.col("referrer_id").alias("user_id")).agg(
            F.count("*").alias("invited"), F.count_if(F.col("status") == 2).alias("activated")),
        invitations.where("invitee_id IS NOT NULL").groupBy(F.col("invitee_id").alias("user_id")).agg(
            F.min_by("referrer_id", F.struct(F.col("created_at").isNull(), "created_at", "id")).alias("invited_by"))]
    wide = users.select(F.col("id").alias("user_id"), "status", "type", "created_at")
    for part in parts:
        wide = wide.join(part, "user_id", "left")
    return wide.fillna(0, ["orders", "paid_orders", "paid_money", "sold_money", "invited", "activated"])


def invitation_returns(invitations: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Money that invited accounts spent against rewards paid, by month and type of the invitation.

    ``invitations`` holds one row for each id, with ``reward``. An account is credited to its
    earliest invitation, and each of its later paid orders to that one alone.
    """
    sent = invitations.where("created_at IS NOT NULL").withColumn("month", F.date_format("created_at", "yyyy-MM"))
    first = F.min_by(F.struct("month", "type", "created_at"), F.struct("created_at", "id"))
    credited = sent.where("invitee_id IS NOT NULL").groupBy("invitee_id").agg(first.alias("by")) \
        .select("invitee_id", "by.*")
    orders = distinct_orders(shop_orders).where(is_paid(F.col("status"))).select(
        F.col("buyer_id").alias("invitee_id"), F.col("created_at").alias("ordered_at"), "fee")
    spent = orders.join(credited, "invitee_id").where("ordered_at >= created_at").groupBy("invitee_id").agg(
        F.count("*").alias("orders"), F.sum("fee").alias("money"))
    returns = credited.join(spent, "invitee_id", "left").groupBy("month", "type").agg(
        F.count("*").alias("invitees"), F.count("orders").alias("buyers"), F.sum("orders").alias("orders"),
        F.sum("money").cast("long").alias("money"))
    rows = sent.groupBy("month", "type").agg(F.count("*").alias("invitations"), F.sum("reward").cast("long").alias("reward"))
    return rows.join(returns, ["month", "type"], "left").fillna(0).select(
        "month", "type", "invitations", "invitees", "buyers", "orders", "money", "reward")
