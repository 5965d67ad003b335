"""Exact ranks and quantiles without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import work_dir


def rows_below(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` with ``below``, the number of rows that have a smaller one.

    Equal values are counted together, then dealt to tasks by range. Each range is summed up
    by its own task; what lies below a whole range is added from one row for each range.
    """
    spark = df.sparkSession
    path = work_dir(spark, "value-counts")
    counts = df.groupBy(column).agg(F.count("*").alias("_n")).repartitionByRange(column)
    # Ranges are drawn from a sample, so they are written down before two steps rely on them.
    counts.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.parquet(path)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("_range").agg(F.sum("_n").alias("_all")) \
        .select("_range", F.coalesce(F.sum("_all").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_range").orderBy(column).rowsBetween(Window.unboundedPreceding, -1)
    return counts.join(F.broadcast(ranges), "_range").select(
        column, (F.col("_before") + F.coalesce(F.sum("_n").over(inside), F.lit(0))).alias("below"))


def group_quantiles(df: DataFrame, keys: list[str], column: str, **shares: tuple[int, int]) -> DataFrame:
    """Per group the smallest value that at least a share of its rows do not exceed.

    ``shares`` names the results; ``median=(1, 2)`` is one half. Rows without a value do not
    count. A group is sorted by its distinct values, of which a busy one has far fewer than rows.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(*keys, column).agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*keys)
    upto = group.orderBy(column).rowsBetween(Window.unboundedPreceding, 0)
    sums = counts.select(*keys, column, F.sum("_n").over(upto).alias("_upto"), F.sum("_n").over(group).alias("_all"))
    return sums.groupBy(*keys).agg(*[
        F.min(F.when(F.col("_upto") * parts >= F.col("_all") * part, F.col(column))).alias(name)
        for name, (part, parts) in shares.items()])
