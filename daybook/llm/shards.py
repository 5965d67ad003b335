"""Random shards of equal row counts by a two-pass external shuffle.

The first pass scatters the rows into buckets that fit in a task's memory, by a
seeded hash. The second pass shuffles each bucket with Fisher and Yates' algorithm
(Spark's ``shuffle``) and writes it. Buckets one after another form one random
order of all rows, which is cut into shards whose counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.session import work_dir
from daybook.sources.tables import read_table

BUCKET_BYTES = 12 << 20


def write_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 7, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write ``docs`` as Parquet folders ``shard=0`` .. ``shard=<shards - 1>`` below ``path``.

    A written row has ``slot``, its place in the shard counted from 0 without gaps,
    and ``record`` with all columns of the input, so no name can clash. ``docs`` has
    ``doc_id`` and ``text``, and columns that can be ordered. Null texts and repeated
    rows are rows like any other; an empty table writes no shard. The same rows and
    arguments give the same shards. A single row larger than ``bucket_bytes`` still
    has to fit in memory.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    total = docs.agg(F.coalesce(F.sum(F.octet_length(text) + 64), F.lit(0)), F.count("*")).first()
    buckets = max(1, -(-total[0] // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).alias("bucket")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = docs.select(bucket).groupBy("bucket").count() \
        .select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    scattered = docs.select(bucket, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")) \
        .repartition(buckets, "bucket")
    # Sorting first makes the shuffled order independent of the order of arrival.
    filled = scattered.groupBy("bucket").agg(F.sort_array(F.collect_list("record")).alias("records")) \
        .join(starts, "bucket").sortWithinPartitions("bucket")
    shuffled = filled.select("start", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))
    rank = F.col("start") + F.col("place")
    small, larger = divmod(total[1], shards)  # the first shards hold one row more
    edge = larger * (small + 1)
    first = rank < edge
    shard = F.when(first, F.floor(rank / (small + 1))).otherwise(larger + F.floor((rank - edge) / max(small, 1)))
    slot = F.when(first, rank % (small + 1)).otherwise((rank - edge) % max(small, 1))
    shuffled.select(shard.cast("int").alias("shard"), slot.cast("long").alias("slot"), "record") \
        .write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, docs: DataFrame) -> DataFrame:
    """The rows written by :func:`write_shards` from ``docs``: ``shard``, ``slot`` and ``record``."""
    record = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record")).schema
    return spark.read.schema(record.add("slot", "long").add("shard", "integer")).parquet(path)


def run_shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents into eight shuffled shards and list where each one went."""
    docs = read_table(spark, tables_dir, "documents")
    path = work_dir(spark, "shards")
    write_shards(docs, path)
    text = F.coalesce(F.col("record.text"), F.lit(""))
    return read_shards(spark, path, docs).select(
        F.col("record.doc_id").alias("doc_id"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
