"""Sales analytics over typed order items: rollups, rankings, curves, reconciliation.

Distinct order counts use two aggregation levels (per order, then per group)
with map-side partial aggregation, so a hot seller, item or day is combined
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daybook.functions.commerce import is_paid
from daybook.operators.summaries import sales_measures


def _paid() -> Column:
    return is_paid(F.col("status"))


def order_rollup(items: DataFrame) -> DataFrame:
    """One row per order: lines, units, gmv, paid money, paid flag, first created_at."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("fee"), F.lit(0)).cast("bigint").alias("gmv"),
        F.coalesce(F.sum(F.when(_paid(), F.col("fee"))), F.lit(0)).cast("bigint").alias("deal"),
        F.max(_paid()).alias("paid"),
        F.min("created_at").alias("first_created_at"))


def seller_daily_sales(items: DataFrame) -> DataFrame:
    """Sales summary measures per day and seller."""
    dated = items.where(F.col("created_at").isNotNull()).withColumn("day", F.to_date("created_at"))
    return sales_measures(dated, ["day", "seller_id"]).select(
        "day", "seller_id", "gmv", "gross_order", "gross_item", "deal", "deal_order", "deal_item")


def _top_k(ranked_input: DataFrame, partition: str, order: list[Column], k: int, columns: list[str]) -> DataFrame:
    """Rows ranked 1..k per ``partition``; the filter on row_number lets Spark
    keep only the top k per partition before the window's shuffle."""
    w = Window.partitionBy(partition).orderBy(*order)
    ranked = ranked_input.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(partition, "rank", *columns)


def top_sellers_daily(items: DataFrame, k: int = 10) -> DataFrame:
    """Per day, sellers ranked by paid money (ties: smaller seller_id)."""
    paid = items.where(F.col("created_at").isNotNull() & _paid()).withColumn("day", F.to_date("created_at"))
    per_order = paid.groupBy("day", "seller_id", "order_id").agg(F.sum("fee").alias("fee"))
    per_seller = per_order.groupBy("day", "seller_id").agg(
        F.sum("fee").alias("deal"), F.count(F.lit(1)).alias("deal_order"))
    return _top_k(per_seller, "day", [F.desc("deal"), F.asc("seller_id")], k,
                  ["seller_id", "deal", "deal_order"]).withColumn("rank", F.col("rank").cast("int")).select(
        "day", "rank", "seller_id", "deal", "deal_order")


def top_items_daily(items: DataFrame, k: int = 10) -> DataFrame:
    """Per day, items ranked by paid units (ties: smaller item_id)."""
    paid = items.where(F.col("created_at").isNotNull() & _paid()).withColumn("day", F.to_date("created_at"))
    per_item = paid.groupBy("day", "item_id").agg(
        F.sum("quantity").alias("units"), F.sum("fee").alias("deal"))
    return _top_k(per_item, "day", [F.desc("units"), F.asc("item_id")], k, ["item_id", "units", "deal"]).select(
        "day", F.col("rank").cast("int").alias("rank"), "item_id", "units", "deal")


def hourly_sales_curve(items: DataFrame) -> DataFrame:
    """Per clock hour: gmv, paid money, distinct orders and distinct paid orders."""
    dated = items.where(F.col("created_at").isNotNull()).withColumn(
        "hour_start", F.date_trunc("hour", F.col("created_at")).cast("timestamp_ntz"))
    per_order = dated.groupBy("hour_start", "order_id").agg(
        F.sum("fee").alias("gmv"), F.sum(F.when(_paid(), F.col("fee"))).alias("deal"),
        F.max(_paid().cast("int")).alias("paid_order"))
    return per_order.groupBy("hour_start").agg(
        F.coalesce(F.sum("gmv"), F.lit(0)).cast("bigint").alias("gmv"),
        F.coalesce(F.sum("deal"), F.lit(0)).cast("bigint").alias("deal"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("paid_order"), F.lit(0)).cast("bigint").alias("paid_orders"))


def order_fee_reconciliation(latest_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose money disagrees with their items (or that lack items or an order row).

    ``orders`` may hold exact duplicate rows; they count once.
    """
    item_fee = latest_items.groupBy("order_id").agg(F.sum("fee").alias("item_fee"), F.max(F.lit(True)).alias("_has_items"))
    order_rows = orders.select(F.col("id").alias("order_id"), F.col("fee").alias("order_fee"), "delivery_fee").distinct()
    order_rows = order_rows.withColumn("_has_order", F.lit(True))
    both = order_rows.join(item_fee, "order_id", "full_outer")
    kind = (F.when(F.col("_has_items").isNull(), F.lit("no_items"))
            .when(F.col("_has_order").isNull(), F.lit("no_order"))
            .when(F.col("order_fee").isNull(), F.lit("fee_missing"))
            .when(~F.col("order_fee").eqNullSafe(F.col("item_fee") + F.col("delivery_fee")), F.lit("fee_differs")))
    return both.select("order_id", "order_fee", "item_fee", "delivery_fee", kind.alias("kind")).where(
        F.col("kind").isNotNull())


# Statuses of paid items that were cancelled or refunded after payment.
REFUNDED_STATUSES = (-1, -2, -3)


def refund_rate_daily(items: DataFrame) -> DataFrame:
    """Per created day: paid money, money of paid items later cancelled or refunded, and its share."""
    paid = items.where(F.col("created_at").isNotNull() & _paid())
    refunded = F.col("status").isin(*REFUNDED_STATUSES)
    per_day = paid.groupBy(F.to_date("created_at").alias("day")).agg(
        F.sum("fee").alias("deal"), F.coalesce(F.sum(F.when(refunded, F.col("fee"))), F.lit(0)).alias("refunded"),
        F.count(F.lit(1)).alias("paid_lines"), F.count_if(refunded).alias("refunded_lines"))
    return per_day.select("day", F.col("deal").cast("bigint").alias("deal"),
                          F.col("refunded").cast("bigint").alias("refunded"), "paid_lines", "refunded_lines",
                          F.when(F.col("deal") != 0, F.col("refunded") / F.col("deal")).alias("refund_share"))
