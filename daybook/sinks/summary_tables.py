"""Summary tables: a few rows for each day, in Parquet partitioned by month.

Replacing days writes the table's next version from the current one, which takes
one small file a month. The stored days stay readable until that version is finished,
also if the report fails. Reading a month names the ``year_month`` partition, so only
that month's folder is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.sinks import versions

PARTITION_COLUMNS = ["year_month", "day"]

SALES_SCHEMA = T.StructType([
    T.StructField("gmv", T.LongType()), T.StructField("gross_order", T.LongType()),
    T.StructField("gross_item", T.LongType()), T.StructField("deal", T.LongType()),
    T.StructField("per_order", T.LongType()), T.StructField("deal_order", T.LongType()),
    T.StructField("deal_item", T.LongType()),
    T.StructField("year_month", T.IntegerType()), T.StructField("day", T.IntegerType())])
REFERRAL_SCHEMA = T.StructType([
    T.StructField("type", T.IntegerType()), T.StructField("total", T.LongType()),
    T.StructField("registered", T.LongType()), T.StructField("activated", T.LongType()),
    T.StructField("year_month", T.IntegerType()), T.StructField("day", T.IntegerType())])
USER_GROWTH_SCHEMA = T.StructType([
    T.StructField("channel", T.IntegerType()), T.StructField("total", T.LongType()),
    T.StructField("net_increase", T.LongType()),
    T.StructField("year_month", T.IntegerType()), T.StructField("day", T.IntegerType())])


def _replace(rows: DataFrame, path: str) -> None:
    # The whole table has a few rows a day, so a month is one file and one task.
    versions.replace(rows.repartition("year_month"), path, "year_month")


def _stored(rows: DataFrame, path: str) -> DataFrame | None:
    if versions.latest(rows.sparkSession, path) is None:
        return None
    return versions.read(rows.sparkSession, path, rows.schema).select(*rows.columns)


def write_days(rows: DataFrame, path: str) -> None:
    """Upsert whole days: each (year_month, day) present in ``rows`` is replaced."""
    old = _stored(rows, path)
    if old is not None:
        both = old.withColumn("_new", F.lit(0)).unionByName(rows.withColumn("_new", F.lit(1)))
        of_day = Window.partitionBy(*PARTITION_COLUMNS)
        rows = both.withColumn("_last", F.max("_new").over(of_day)).where("_new = _last").drop("_new", "_last")
    _replace(rows, path)


def replace_day(rows: DataFrame, path: str, day: dt.date) -> None:
    """Replace one day with ``rows``, which may be empty; other days stay."""
    old = _stored(rows, path)
    if old is not None:
        this = (F.col("year_month") == day.year * 100 + day.month) & (F.col("day") == day.day)
        rows = old.where(~this).unionByName(rows)
    _replace(rows, path)


def read_table(spark: SparkSession, path: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    """The whole summary table with its declared types, columns in report order."""
    return versions.read(spark, path, schema).select(*columns)


def read_day(spark: SparkSession, path: str, schema: T.StructType, columns: list[str], day: dt.date) -> DataFrame:
    ym = day.year * 100 + day.month
    return read_table(spark, path, schema, columns).where(
        (F.col("year_month") == ym) & (F.col("day") == day.day))


def read_month(spark: SparkSession, path: str, schema: T.StructType, columns: list[str],
               year_month: int) -> DataFrame:
    """One month, newest day first, reading only that month's partitions."""
    return (read_table(spark, path, schema, columns)
            .where(F.col("year_month") == int(year_month)).orderBy(F.desc("day")))
