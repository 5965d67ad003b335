"""Buyer analytics: channel split, first purchase, cohorts and repeat buying."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.commerce import channel_group, is_paid


def paid_items(items: DataFrame) -> DataFrame:
    """Paid item rows with a creation time."""
    return items.where(F.col("created_at").isNotNull() & is_paid(F.col("status")))


def buyer_channels(profiles: DataFrame) -> DataFrame:
    """Each user's channel group from their latest profile row (largest line_no); NULL if out of range."""
    latest = profiles.groupBy("user_id").agg(F.max_by("channel", "line_no").alias("channel"))
    return latest.select(F.col("user_id").alias("buyer_id"),
                         channel_group(F.col("channel"), strict=False).alias("channel_group"))


def sales_by_buyer_channel(items: DataFrame, profiles: DataFrame) -> DataFrame:
    """Paid sales per day and buyer channel group (NULL: no or out-of-range profile).

    Profiles and buyers both grow with the user base, so the join is a
    shuffle join; aggregating items to (day, buyer, order) first makes the
    join side as small as the number of distinct buyer-orders per day.
    Orders and buyers are counted in their own two-level aggregations, so an
    order whose items name different buyers is still counted once.
    """
    paid = paid_items(items).withColumn("day", F.to_date("created_at"))
    per_order = paid.groupBy("day", "buyer_id", "order_id").agg(F.sum("fee").alias("fee"))
    tagged = per_order.join(buyer_channels(profiles), "buyer_id", "left")
    orders = (tagged.groupBy("day", "channel_group", "order_id").agg(F.sum("fee").alias("fee"))
              .groupBy("day", "channel_group").agg(F.sum("fee").cast("bigint").alias("deal"),
                                                    F.count(F.lit(1)).alias("deal_order")))
    buyers = (tagged.select("day", "channel_group", "buyer_id").distinct()
              .groupBy("day", "channel_group").agg(F.count(F.lit(1)).alias("buyers")))
    same = (orders["day"] == buyers["day"]) & orders["channel_group"].eqNullSafe(buyers["channel_group"])
    return orders.join(buyers, same, "inner").select(
        orders["day"], orders["channel_group"], "deal", "deal_order", "buyers")


def buyer_first_purchase(items: DataFrame, latest_users: DataFrame) -> DataFrame:
    """Per buyer: first paid time, paid orders, sign-up time and days from sign-up to first purchase."""
    paid = paid_items(items)
    per_order = paid.groupBy("buyer_id", "order_id").agg(F.min("created_at").alias("first_at"))
    per_buyer = per_order.groupBy("buyer_id").agg(
        F.min("first_at").alias("first_paid_at"), F.count(F.lit(1)).alias("paid_orders"))
    signups = latest_users.select(F.col("id").alias("buyer_id"), F.col("created_at").alias("signup_at"))
    joined = per_buyer.join(signups, "buyer_id", "left")
    return joined.select(
        "buyer_id", "first_paid_at", "paid_orders", "signup_at",
        F.datediff(F.to_date("first_paid_at"), F.to_date("signup_at")).cast("int").alias("days_to_first"))


def _month(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM")


def monthly_cohort_retention(items: DataFrame, max_offset: int = 5) -> DataFrame:
    """Share of each first-purchase cohort paying again 0..``max_offset`` months later.

    Work is bounded by (buyers x active months): buyers are reduced to their
    active months first, and cohorts are a per-buyer minimum.
    """
    paid = paid_items(items)
    active = paid.select("buyer_id", F.trunc(F.to_date("created_at"), "month").alias("month")).distinct()
    cohorts = active.groupBy("buyer_id").agg(F.min("month").alias("cohort"))
    # The last month with paid rows is one scalar, fetched once.
    last_month = active.agg(F.max("month")).first()[0]
    offsets = active.join(cohorts, "buyer_id").select(
        "buyer_id", "cohort", F.months_between("month", "cohort").cast("int").alias("month_offset"))
    counts = (offsets.where(F.col("month_offset").between(0, max_offset))
              .groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active_buyers")))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_buyers"))
    # Every (cohort, offset) up to the last month with paid rows, also with no active buyer.
    grid = sizes.select("cohort", "cohort_buyers", F.explode(F.sequence(F.lit(0), F.lit(max_offset))).alias("month_offset"))
    grid = grid.where(F.add_months("cohort", F.col("month_offset")) <= F.lit(last_month))
    out = grid.join(counts, ["cohort", "month_offset"], "left")
    active_buyers = F.coalesce(F.col("active_buyers"), F.lit(0)).cast("bigint")
    return out.select(_month(F.col("cohort")).alias("cohort"), F.col("month_offset").cast("int").alias("month_offset"),
                      "cohort_buyers", active_buyers.alias("active_buyers"),
                      (active_buyers / F.col("cohort_buyers")).alias("share"))


def repeat_buyer_share(items: DataFrame) -> DataFrame:
    """Per month: paying buyers, buyers with two or more paid orders, and their share."""
    paid = paid_items(items).withColumn("month", _month(F.col("created_at")))
    per_buyer = (paid.groupBy("month", "buyer_id", "order_id").agg(F.count(F.lit(1)).alias("_n"))
                 .groupBy("month", "buyer_id").agg(F.count(F.lit(1)).alias("orders")))
    return per_buyer.groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("orders") >= 2).alias("repeat_buyers")).select(
        "month", "buyers", "repeat_buyers", (F.col("repeat_buyers") / F.col("buyers")).alias("share"))
