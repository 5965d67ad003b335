"""Items that are paid for together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items of one order that are paired at a time. A larger order is paired in parts, by several tasks.
PART_ITEMS = 100


def pairs_in_orders(held: DataFrame, part_items: int = PART_ITEMS) -> DataFrame:
    """``first, second, orders_together`` for items with ``first < second`` in a common order.

    ``held`` has one row for each order and item (``order_id, item_id``).
    """
    sizes = held.groupBy("order_id").agg(F.count("*").alias("_size")).where("_size > 1")
    part = F.pmod(F.xxhash64("item_id"), F.ceil(F.col("_size") / part_items))
    parts = held.join(sizes, "order_id").groupBy("order_id", part.alias("part")) \
        .agg(F.collect_list("item_id").alias("items"))
    one = parts.select("order_id", F.col("part").alias("a"), F.col("items").alias("items_a"))
    two = parts.select("order_id", F.col("part").alias("b"), F.col("items").alias("items_b"))
    met = one.join(two, "order_id").where("a <= b").select("a", "b", F.explode("items_a").alias("x"), "items_b")
    both = met.select("a", "b", "x", F.explode("items_b").alias("y")).where("a < b OR x < y")
    return both.groupBy(F.least("x", "y").alias("first"), F.greatest("x", "y").alias("second")) \
        .agg(F.count("*").alias("orders_together"))


def bought_together(items: DataFrame, k: int = 5, part_items: int = PART_ITEMS) -> DataFrame:
    """Each item's ``k`` most frequent companions among paid order items (``order_id, item_id``).

    ``confidence`` is the share of the item's orders that hold the companion; ``lift`` compares
    it with the companion's share of all orders and is the same in both directions.
    """
    held = items.select("order_id", "item_id").distinct()
    of_item = held.groupBy("item_id").agg(F.count("*").alias("orders"))
    pairs = pairs_in_orders(held, part_items)
    both = pairs.select(F.col("first").alias("item_id"), F.col("second").alias("with_item_id"), "orders_together") \
        .unionByName(pairs.select(F.col("second").alias("item_id"), F.col("first").alias("with_item_id"), "orders_together"))
    all_orders = held.select("order_id").distinct().agg(F.count("*").cast("double").alias("all_orders"))
    known = both.join(of_item, "item_id").join(
        of_item.select(F.col("item_id").alias("with_item_id"), F.col("orders").alias("with_orders")), "with_item_id")
    best = Window.partitionBy("item_id").orderBy(F.desc("orders_together"), "with_orders", "with_item_id")
    top = known.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return top.join(F.broadcast(all_orders)).select(
        "item_id", "rank", "with_item_id", "orders_together",
        (F.col("orders_together") / F.col("orders")).alias("confidence"),
        (F.col("orders_together") * F.col("all_orders") / (F.col("orders") * F.col("with_orders"))).alias("lift"))
