"""Everything that happened to an order, in order of time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Events that carry the same time follow each other like this.
EVENTS = ("created", "attempt", "callback", "paid", "delivered")


def order_timeline(orders: DataFrame, pays: DataFrame, deliveries: DataFrame, tasks: int | None = None) -> DataFrame:
    """Numbered events of each order: ``order_id``, ``step``, ``at``, ``event``, ``detail``.

    ``orders`` has ``id``, ``created_at`` and ``paid_at`` (exact copies count once), ``pays`` the
    payment attempts with their gateway callbacks in ``notifies``, ``deliveries`` an ``order_id``,
    item ``id`` and ``delivered_at``. Records of other orders are ignored, and so are events without a time.
    Events are sorted by as many ``tasks``, or by the session's usual number.
    """
    def dealt(rows: DataFrame, order: str = "order_id") -> DataFrame:
        return rows.repartition(tasks, order) if tasks else rows

    def events(rows: DataFrame, order: str, name: str, at: Column, detail: Column) -> DataFrame:
        return rows.select(F.col(order).alias("order_id"), F.lit(EVENTS.index(name)).alias("_nth"),
                           at.cast("timestamp_ntz").alias("at"), detail.cast("string").alias("detail"))

    orders = dealt(orders.select("id", "created_at", "paid_at"), "id").distinct()
    callbacks = pays.select("order_id", F.inline("notifies"))
    channel = F.lower(F.regexp_replace("channel", r"(?U)^\s+|\s+$", ""))
    of_others = dealt(
        events(pays, "order_id", "attempt", F.col("created_at"), channel)
        .unionByName(events(callbacks, "order_id", "callback", F.col("at"), F.col("code")))
        .unionByName(events(deliveries, "order_id", "delivered", F.col("delivered_at"), F.col("id")))) \
        .join(orders.select(F.col("id").alias("order_id")).distinct(), "order_id", "left_semi")
    every = events(orders, "id", "created", F.col("created_at"), F.lit(None)) \
        .unionByName(events(orders, "id", "paid", F.col("paid_at"), F.lit(None))) \
        .unionByName(of_others).where("at IS NOT NULL")
    steps = Window.partitionBy("order_id").orderBy("at", "_nth", F.asc_nulls_last("detail"))
    return dealt(every).select("order_id", F.row_number().over(steps).alias("step"), "at",
                        F.element_at(F.array(*map(F.lit, EVENTS)), F.col("_nth") + 1).alias("event"), "detail")
