"""Facts as they were known at a moment in the past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def known_before(rows: DataFrame, key: str, at: str, settled: str, won: Column) -> DataFrame:
    """``rows`` with ``prior`` and ``prior_won``: others of the same ``key`` settled before the row's ``at``.

    Settlements are summed up by day; only those of the same day are put in order of time. A
    busy key is thus spread over its days instead of being sorted by one task.
    """
    day = F.to_date("_time").alias("_day")
    asked = rows.withColumn("_time", F.col(at)).select("*", day)
    done = rows.select(key, F.col(settled).alias("_time"), won.cast("int").alias("_won")).select("*", day)
    of_days = done.groupBy(key, "_day").agg(F.count("*").alias("_n"), F.sum("_won").alias("_w"))
    days = of_days.unionByName(asked.select(key, "_day").distinct().select(
        "*", F.lit(0).cast("long").alias("_n"), F.lit(0).cast("long").alias("_w")))
    days = days.groupBy(key, "_day").agg(F.sum("_n").alias("_n"), F.sum("_w").alias("_w"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "_day", F.sum("_n").over(earlier).alias("_n"), F.sum("_w").over(earlier).alias("_w"))
    # At the same instant the question comes first: only what was settled before it counts.
    events = asked.withColumn("_settles", F.lit(0)).withColumn("_won", F.lit(0)) \
        .unionByName(done.withColumn("_settles", F.lit(1)), allowMissingColumns=True)
    today = Window.partitionBy(key, "_day").orderBy("_time", "_settles").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.withColumn("_today", F.sum("_settles").over(today)).withColumn(
        "_today_won", F.sum("_won").over(today)).where("_settles = 0")
    both = counted.join(days, [key, "_day"])
    return both.withColumn("prior", F.coalesce("_n", F.lit(0)) + F.col("_today")) \
        .withColumn("prior_won", F.coalesce("_w", F.lit(0)) + F.col("_today_won")) \
        .select(*rows.columns, "prior", "prior_won")
