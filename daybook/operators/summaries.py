"""The three daily summaries (sales, referrals, user growth) and their backfills.

Every function takes typed, well-formed rows and returns the summary rows;
reading and writing live in ``daybook.plans``.  Distinct order counts are
computed in two aggregation levels (per order, then per day), which replaces
the expensive ``Expand`` of several ``count(distinct)`` with plain partial
aggregates and splits a hot day over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daybook.functions.commerce import (
    channel_group, created_by_end_of, created_on, day_of_month, is_paid, year_month)

SALES_COLUMNS = ["year_month", "day", "gmv", "gross_order", "gross_item", "deal", "per_order",
                 "deal_order", "deal_item"]
REFERRAL_COLUMNS = ["year_month", "day", "type", "total", "registered", "activated"]
USER_GROWTH_COLUMNS = ["year_month", "day", "channel", "total", "net_increase"]


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("bigint"))


def _order_level(items: DataFrame, keys: list[str]) -> DataFrame:
    """One row per (keys, order_id): money, units, paid money and units, paid flag."""
    paid = is_paid(F.col("status"))
    return items.groupBy(*keys, "order_id").agg(
        F.sum("fee").alias("gmv"),
        F.sum("quantity").alias("gross_item"),
        F.sum(F.when(paid, F.col("fee"))).alias("deal"),
        F.sum(F.when(paid, F.col("quantity"))).alias("deal_item"),
        F.max(paid.cast("int")).alias("paid_order"))


def sales_measures(items: DataFrame, keys: list[str]) -> DataFrame:
    """gmv, gross_order, gross_item, deal, deal_order, deal_item per ``keys``.

    ``items`` needs ``order_id``, ``fee``, ``quantity``, ``status`` and the key
    columns.  With no keys the result is exactly one row, also for no input.
    """
    orders = _order_level(items, keys)
    measures = [
        _zero(F.sum("gmv")).alias("gmv"),
        F.count(F.lit(1)).alias("gross_order"),
        _zero(F.sum("gross_item")).alias("gross_item"),
        _zero(F.sum("deal")).alias("deal"),
        _zero(F.sum("paid_order")).alias("deal_order"),
        _zero(F.sum("deal_item")).alias("deal_item"),
    ]
    return orders.groupBy(*keys).agg(*measures) if keys else orders.agg(*measures)


def per_order(deal: Column, deal_order: Column) -> Column:
    """Paid money per paid order, truncated toward zero; NULL without paid orders."""
    return F.when(deal_order != 0, F.expr("deal div deal_order"))


def _sales_row_columns(day: Column) -> list[Column]:
    return [year_month(day).alias("year_month"), day_of_month(day).alias("day"),
            "gmv", "gross_order", "gross_item", "deal",
            per_order(F.col("deal"), F.col("deal_order")).cast("bigint").alias("per_order"),
            "deal_order", "deal_item"]


def sales_summary(items: DataFrame, day: dt.date) -> DataFrame:
    """The sales summary row of one report day (always exactly one row)."""
    todays = items.where(created_on(F.col("created_at"), day))
    return sales_measures(todays, []).select(*_sales_row_columns(F.lit(day)))


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (column ``day_date``)."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day")))
                                 .alias("day_date"))


def sales_summary_range(items: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Sales summary rows for every calendar day of ``[start, end]``, empty days included."""
    spark = items.sparkSession
    in_range = items.where((F.col("created_at") >= F.lit(f"{start} 00:00:00").cast("timestamp_ntz"))
                           & created_by_end_of(F.col("created_at"), end))
    daily = sales_measures(in_range.withColumn("day_date", F.to_date("created_at")), ["day_date"])
    # The calendar holds one row per day of the range: its size is bounded by
    # the range, never by the data, so broadcasting it is safe.
    days = F.broadcast(calendar(spark, start, end))
    joined = days.join(daily, "day_date", "left")
    filled = joined.select("day_date", *[_zero(F.col(c)).alias(c) for c in
                                         ["gmv", "gross_order", "gross_item", "deal", "deal_order", "deal_item"]])
    return filled.select(*_sales_row_columns(F.col("day_date")))


def referral_measures(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys, "type").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == 1).alias("registered"),
        F.count_if(F.col("status") == 2).alias("activated"))


def referral_summary(rows: DataFrame, day: dt.date) -> DataFrame:
    """One row per invitation type created on ``day``: total, registered, activated."""
    todays = rows.where(created_on(F.col("created_at"), day))
    return referral_measures(todays, []).select(
        F.lit(int(day.strftime("%Y%m"))).alias("year_month"), F.lit(day.day).alias("day"),
        "type", "total", "registered", "activated")


def referral_summary_range(rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Referral summary rows of every day in ``[start, end]`` (days without lines give none)."""
    in_range = rows.where((F.col("created_at") >= F.lit(f"{start} 00:00:00").cast("timestamp_ntz"))
                          & created_by_end_of(F.col("created_at"), end))
    daily = referral_measures(in_range.withColumn("day_date", F.to_date("created_at")), ["day_date"])
    return daily.select(year_month(F.col("day_date")).alias("year_month"),
                        day_of_month(F.col("day_date")).alias("day"),
                        "type", "total", "registered", "activated")


def user_pairs(users: DataFrame, profiles: DataFrame, profile_key: str = "user_id") -> DataFrame:
    """Active users paired with their profiles, tagged with the channel group.

    ``profile_key`` is ``user_id`` (the profile's owner) or ``id`` (the
    profile's own id, the legacy pairing).  Both sides grow with
    the user base, so the join is left to a shuffle join with AQE skew
    handling.  An out-of-range channel on a pair fails the job.
    """
    active = users.where(F.col("status") == 1).select(F.col("id").alias("_uid"), "created_at")
    prof = profiles.select(F.col(profile_key).alias("_pkey"), "channel")
    pairs = active.join(prof, active["_uid"] == prof["_pkey"], "inner")
    # The group is computed behind a one-row generator: filters that later
    # steps imply on it (e.g. "channel is not null" from a join) cannot be
    # pushed below the pairing, so the range check only ever sees pairs.
    record = F.struct("created_at", channel_group(F.col("channel")).alias("channel"))
    return pairs.select(F.inline(F.array(record)))


def user_growth(pairs: DataFrame, day: dt.date) -> DataFrame:
    """Cumulative and new pairs per channel group on ``day``; every group among pairs appears."""
    counted = pairs.groupBy("channel").agg(
        F.count_if(created_by_end_of(F.col("created_at"), day)).alias("total"),
        F.count_if(created_on(F.col("created_at"), day)).alias("net_increase"))
    return counted.select(F.lit(int(day.strftime("%Y%m"))).alias("year_month"), F.lit(day.day).alias("day"),
                          "channel", "total", "net_increase")


def user_growth_range(pairs: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """User growth rows of every day in ``[start, end]`` for every group among pairs.

    New pairs are counted per (group, day) and turned into running totals with
    a window over at most (groups x days) rows, so the work after the first
    aggregation is bounded by the calendar, not by the user base.
    """
    per_day = pairs.groupBy("channel", F.to_date("created_at").alias("day_date")).agg(
        F.count(F.lit(1)).alias("new_pairs"))
    groups = per_day.select("channel").distinct()
    # Pairs created before the range only feed the opening total.
    opening = per_day.where(F.col("day_date") < F.lit(start)).groupBy("channel").agg(
        F.sum("new_pairs").alias("opening"))
    # One row per group and calendar day: (number of groups) x (days in range).
    grid = groups.select("channel", F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day")))
                         .alias("day_date"))
    daily = grid.join(per_day, ["channel", "day_date"], "left").join(opening, "channel", "left")
    running = Window.partitionBy("channel").orderBy("day_date").rowsBetween(Window.unboundedPreceding, 0)
    new = _zero(F.col("new_pairs"))
    return daily.select(
        year_month(F.col("day_date")).alias("year_month"), day_of_month(F.col("day_date")).alias("day"),
        "channel",
        (_zero(F.col("opening")) + F.sum(new).over(running)).alias("total"),
        new.alias("net_increase"))
