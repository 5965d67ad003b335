"""Analytics jobs over the dumps and catalog tables; each returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.operators import approx as A
from daybook.operators import buyers as B
from daybook.operators import payments as P
from daybook.operators import referrals as RF
from daybook.operators import sales as SL
from daybook.plans.dumps import item_latest_records, typed_rows, user_latest_records
from daybook.sources import dumps as D
from daybook.sources.tables import read_table


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_rows(read_table(spark, tables_dir, "item_lines"), "item_lines")


def _referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_rows(read_table(spark, tables_dir, "referral_lines"), "referral_lines")


def run_order_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order: lines, units, gross and paid money, paid flag."""
    return SL.order_rollup(_items(spark, tables_dir))


def run_seller_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales summary measures per seller and day."""
    rows = D.read_dump(read_table(spark, tables_dir, "item_lines"), D.ITEMS, D.SELLER_SALES_FIELDS)
    return SL.seller_daily_sales(rows)


def run_top_sellers_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each day's top ``k`` sellers by paid money."""
    return SL.top_sellers_daily(_items(spark, tables_dir), k)


def run_top_items_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each day's top ``k`` items by paid units."""
    return SL.top_items_daily(_items(spark, tables_dir), k)


def run_hourly_sales_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per clock hour over the whole span."""
    return SL.hourly_sales_curve(_items(spark, tables_dir))


def run_order_fee_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose money disagrees with the money of their current items."""
    latest = item_latest_records(read_table(spark, tables_dir, "item_lines"))
    return SL.order_fee_reconciliation(latest, read_table(spark, tables_dir, "shop_orders"))


def run_sales_by_buyer_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid sales per day and buyer sign-up channel group."""
    profiles = typed_rows(read_table(spark, tables_dir, "profile_lines"), "profile_lines")
    return B.sales_by_buyer_channel(_items(spark, tables_dir), profiles)


def run_buyer_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First paid purchase, paid orders and days since sign-up per buyer."""
    users = user_latest_records(read_table(spark, tables_dir, "user_lines"))
    return B.buyer_first_purchase(_items(spark, tables_dir), users)


def run_monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts and how many buyers paid again later."""
    return B.monthly_cohort_retention(_items(spark, tables_dir))


def run_repeat_buyer_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of paying buyers with two or more paid orders."""
    return B.repeat_buyer_share(_items(spark, tables_dir))


def run_payment_channel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful payments per day and channel, each gateway number once."""
    return P.payment_channel_daily(read_table(spark, tables_dir, "order_pays"))


def run_duplicate_payment_callbacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway numbers recorded as successful more than once."""
    return P.duplicate_payment_callbacks(read_table(spark, tables_dir, "order_pays"))


def run_payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose paid status disagrees with the payment records."""
    return P.payment_reconciliation(read_table(spark, tables_dir, "shop_orders"),
                                    read_table(spark, tables_dir, "order_pays"))


def run_referral_leaderboard(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` referrers by activated invitations."""
    return RF.leaderboard(_referrals(spark, tables_dir), k)


def run_referral_chain_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root referrer and chain length of every invited user."""
    return RF.chain_roots(RF.invitee_parents(_referrals(spark, tables_dir)))


def run_referral_tree_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and depth of each root referrer's invitation tree."""
    parents = RF.invitee_parents(_referrals(spark, tables_dir))
    return RF.tree_sizes(RF.chain_roots(parents), parents)


def run_approx_daily_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated daily gross and paid order counts."""
    rows = D.read_dump(read_table(spark, tables_dir, "item_lines"), D.ITEMS, D.SALES_FIELDS)
    return A.daily_distinct_orders(rows)


def run_approx_daily_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated daily distinct buyers and paying buyers."""
    return A.daily_distinct_buyers(_items(spark, tables_dir))


def run_approx_fee_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily median, p90 and p99 of item money."""
    return A.daily_fee_quantiles(_items(spark, tables_dir))


def run_approx_heavy_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items with a large share of all paid units."""
    return A.heavy_items(_items(spark, tables_dir))


def run_approx_seller_monthly_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct paying buyers per seller and month."""
    return A.seller_monthly_buyers(_items(spark, tables_dir))


def run_refund_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's paid money whose items were later cancelled or refunded."""
    return SL.refund_rate_daily(_items(spark, tables_dir))


def run_payment_callback_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gateway callbacks and time to a successful callback per day and channel."""
    return P.callback_latency(read_table(spark, tables_dir, "order_pays"))
