"""Tables upserted by key: the row of the later export wins, then the larger version column.

The table is partitioned into hash buckets of the key.  An upsert reads only
the buckets its updates fall into, merges them with the updates, stages the
result and replaces exactly those buckets with a dynamic partition
overwrite, so the cost follows the touched buckets, not the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sinks.layout import balanced_by_values

BUCKETS = 64


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def read_keyed(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def upsert_by_key(spark: SparkSession, updates: DataFrame, path: str, key: str, version: str, stage: str,
                  exported_at: dt.datetime | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Merge one export's ``updates`` into the table at ``path``.

    Per ``key`` the row of the latest export wins, whatever its ``version``,
    since line numbers start again with each export; within an export the
    larger ``version`` wins. ``exported_at`` defaults to now.
    """
    columns = updates.columns
    exported = F.lit((exported_at or dt.datetime.now()).isoformat(" ")).cast("timestamp_ntz")
    upd = updates.withColumn("exported_at", exported).withColumn("bucket", _bucket(key, buckets))
    try:
        current = spark.read.parquet(path)
    except Exception as exc:  # the first load has no table yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        current = None
    merged = upd
    if current is not None:
        # At most ``buckets`` values: the buckets this batch of updates touches.
        touched = [r.bucket for r in upd.select("bucket").distinct().collect()]
        both = current.where(F.col("bucket").isin(*touched)).select(*columns, "exported_at", "bucket").unionByName(upd)
        rest = [c for c in columns if c != key] + ["exported_at"]
        newest = F.max_by(F.struct(*rest), F.struct("exported_at", version))
        merged = both.groupBy(key, "bucket").agg(newest.alias("_r")).select(
            key, *[F.col(f"_r.{c}").alias(c) for c in rest], "bucket")
    if current is None:
        # First load: nothing is read from the table, so it is written directly.
        balanced_by_values(merged, "bucket").write.mode("errorifexists").partitionBy("bucket").parquet(path)
        return read_keyed(spark, path, columns)
    balanced_by_values(merged, "bucket").write.mode("overwrite").partitionBy("bucket").parquet(stage)
    (spark.read.parquet(stage).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))
    return read_keyed(spark, path, columns)
