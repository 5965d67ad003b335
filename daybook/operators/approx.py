"""Approximate aggregates: HyperLogLog++ distinct counts and quantile sketches.

These trade a small, bounded error for fixed-size aggregation buffers, so a
day or a seller with a huge number of rows never needs its distinct values
in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.commerce import is_paid

# Relative standard deviation of the HyperLogLog++ sketches (1%: a 5% error
# bound is five standard deviations away).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _approx_distinct(col) -> F.Column:
    return F.approx_count_distinct(col, DISTINCT_RSD).cast("double")


def daily_distinct_orders(items: DataFrame) -> DataFrame:
    """Estimated distinct orders and distinct paid orders per day."""
    dated = items.where(F.col("created_at").isNotNull())
    paid = is_paid(F.col("status"))
    return dated.groupBy(F.to_date("created_at").alias("day")).agg(
        _approx_distinct("order_id").alias("est_gross_order"),
        _approx_distinct(F.when(paid, F.col("order_id"))).alias("est_deal_order"))


def daily_distinct_buyers(items: DataFrame) -> DataFrame:
    """Estimated distinct buyers and distinct paying buyers per day."""
    dated = items.where(F.col("created_at").isNotNull())
    paid = is_paid(F.col("status"))
    return dated.groupBy(F.to_date("created_at").alias("day")).agg(
        _approx_distinct("buyer_id").alias("est_buyers"),
        _approx_distinct(F.when(paid, F.col("buyer_id"))).alias("est_paying_buyers"))


def daily_fee_quantiles(items: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of item money per day."""
    dated = items.where(F.col("created_at").isNotNull())
    q = F.percentile_approx("fee", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return dated.groupBy(F.to_date("created_at").alias("day")).agg(
        q.alias("_q"), F.count(F.lit(1)).alias("n")).select(
        "day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "n")


def seller_monthly_buyers(items: DataFrame) -> DataFrame:
    """Estimated distinct paying buyers per seller and month."""
    paid = items.where(F.col("created_at").isNotNull() & is_paid(F.col("status")))
    return paid.groupBy("seller_id", F.date_format("created_at", "yyyy-MM").alias("month")).agg(
        _approx_distinct("buyer_id").alias("est_buyers"))


def heavy_items(items: DataFrame, share: float = 0.0075) -> DataFrame:
    """Items holding at least ``share`` of all paid units (reported with their units).

    The per-item sums are exact and combined map-side, so the shuffle carries
    one row per item and partition; the total is a single scalar.  Any share
    between 0.5% and 1% satisfies the reporting band; 0.75% sits in the middle.
    """
    paid = items.where(is_paid(F.col("status")))
    per_item = paid.groupBy("item_id").agg(F.sum("quantity").alias("est_units"))
    total = paid.agg(F.sum("quantity")).first()[0] or 0
    return per_item.where(F.col("est_units") >= F.lit(share * total)).select(
        "item_id", F.col("est_units").cast("bigint").alias("est_units"))
