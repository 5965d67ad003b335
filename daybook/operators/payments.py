"""Payment analytics: channels per day, duplicate callbacks, reconciliation with orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.commerce import PAID_ORDER_STATUSES


def normalised_channel(channel) -> F.Column:
    """Gateway channel name without outer white space, lower-cased."""
    return F.lower(F.regexp_replace(channel, r"(?U)^\s+|\s+$", ""))


def first_success_per_pay_no(pays: DataFrame) -> DataFrame:
    """Successful payments with a paid time, one per gateway number (smallest id)."""
    ok = pays.where((F.col("status") == 1) & F.col("paid_at").isNotNull())
    return ok.groupBy("pay_no").agg(F.min_by(F.struct("id", "paid_at", "channel", "amount"), "id").alias("p")).select(
        "pay_no", "p.*")


def payment_channel_daily(pays: DataFrame) -> DataFrame:
    """Successful payments and money per day of paid_at and channel, each pay_no once."""
    kept = first_success_per_pay_no(pays)
    return kept.groupBy(F.to_date("paid_at").alias("day"), normalised_channel(F.col("channel")).alias("channel")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))


def duplicate_payment_callbacks(pays: DataFrame) -> DataFrame:
    """Gateway numbers recorded as successful two or more times, with the extra money."""
    ok = pays.where(F.col("status") == 1)
    grouped = ok.groupBy("pay_no").agg(
        F.count(F.lit(1)).alias("copies"), F.min("order_id").alias("order_id"),
        F.array_sort(F.collect_list("id")).alias("ids"), F.sum("amount").alias("_total"),
        F.min_by("amount", "id").alias("_first"))
    return grouped.where(F.col("copies") >= 2).select(
        "pay_no", "order_id", "copies", "ids", (F.col("_total") - F.col("_first")).alias("extra_amount"))


def payment_reconciliation(orders: DataFrame, pays: DataFrame) -> DataFrame:
    """Orders whose paid status disagrees with successful payment records."""
    order_rows = orders.select(F.col("id").alias("order_id"), "status", "pay_type").distinct()
    success = (pays.where(F.col("status") == 1).groupBy("order_id")
               .agg(F.count_distinct("pay_no").alias("payments")))
    joined = order_rows.join(success, "order_id", "left")
    payments = F.coalesce(F.col("payments"), F.lit(0)).cast("bigint")
    paid = F.col("status").isin(*PAID_ORDER_STATUSES)
    kind = (F.when(paid & (payments == 0), F.lit("paid_without_payment"))
            .when(~paid & (payments > 0), F.lit("payment_without_paid")))
    return joined.select("order_id", "status", "pay_type", payments.alias("payments"), kind.alias("kind")).where(
        F.col("kind").isNotNull())


def callback_latency(pays: DataFrame) -> DataFrame:
    """Gateway callbacks per day of payment creation and channel.

    For every payment attempt the callbacks are exploded from ``notifies``;
    per (day, channel): attempts, attempts with callbacks, callbacks, attempts
    whose callbacks include a SUCCESS code, and the median and 90th percentile
    of whole seconds from the attempt's creation to its first SUCCESS
    callback (quantile sketch with 1/10000 rank error).
    """
    calls = pays.select("id", "created_at", "channel", F.explode_outer("notifies").alias("n"))
    per_attempt = calls.groupBy("id", "created_at", "channel").agg(
        F.count("n").alias("callbacks"),
        F.min(F.when(F.col("n.code") == "SUCCESS", F.col("n.at"))).alias("first_success"))
    seconds = F.timestamp_diff("SECOND", F.col("created_at"), F.col("first_success"))
    return per_attempt.groupBy(F.to_date("created_at").alias("day"),
                               normalised_channel(F.col("channel")).alias("channel")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("callbacks") > 0).alias("attempts_with_callbacks"),
        F.sum("callbacks").cast("bigint").alias("callbacks"),
        F.count("first_success").alias("succeeded"),
        F.percentile_approx(seconds, 0.5, 10_000).alias("p50_seconds_to_success"),
        F.percentile_approx(seconds, 0.9, 10_000).alias("p90_seconds_to_success"))
