"""The stored-SQL result store and its run log.

The store is a Parquet table partitioned by (job_id, datetime), registered in
the session catalog over a caller-chosen location.  Replacing one job's run
day is a static ``INSERT OVERWRITE ... PARTITION``, which clears the
partition even when the new result is empty and leaves every other partition
untouched.  Rows carry ``written_at`` and ``ttl``; readers see only rows whose
lifetime has not run out, so purging expired rows never changes what they see.
A purge writes the store's next version; until that is finished, the old one stays.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.sinks import versions
from daybook.sinks.layout import by_partition_values

STORE_COLUMNS = ["job_id", "datetime", "rowid", "result", "written_at", "ttl"]
STORE_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("datetime", T.StringType()),
    T.StructField("rowid", T.StringType()), T.StructField("result", T.StringType()),
    T.StructField("written_at", T.TimestampNTZType()), T.StructField("ttl", T.IntegerType())])
RUN_LOG_SCHEMA = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()), T.StructField("time_cost", T.LongType()),
    T.StructField("exec_stat", T.IntegerType())])
# Default lifetime of stored rows: 30 days, in seconds.
DEFAULT_TTL = 2_592_000
ERROR_ROWID = "1"
_DAY = re.compile(r"\d{4}-\d{2}-\d{2}")


def _literal(value: str) -> str:
    """A Spark SQL string literal for a partition value."""
    if any(ord(c) < 32 for c in value):
        raise ValueError(f"control characters are not allowed in partition values: {value!r}")
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def alive(rows: DataFrame, now: dt.datetime) -> DataFrame:
    """Rows still alive at ``now``: written at t with ttl s, visible while now < t + s."""
    expires = F.timestamp_add("SECOND", F.col("ttl"), F.col("written_at"))
    return rows.where(F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz") < expires)


class ResultStore:
    """A result store at ``path``, usable from any session of the application."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        folder = versions.latest(spark, path)
        if folder is None:
            folder = versions.replace(spark.createDataFrame([], STORE_SCHEMA), path, "job_id", "datetime")
        self._open(folder)

    def _open(self, folder: str) -> None:
        spark = self.spark
        self.table = "daybook_results_" + hashlib.sha1(folder.encode()).hexdigest()[:12]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (rowid STRING, result STRING, written_at TIMESTAMP_NTZ, "
            f"ttl INT, job_id STRING, datetime STRING) USING parquet PARTITIONED BY (job_id, datetime) "
            f"LOCATION {_literal(folder)}")
        spark.sql(f"ALTER TABLE {self.table} RECOVER PARTITIONS")

    def read(self) -> DataFrame:
        """Every stored row, expired ones included."""
        return self.spark.table(self.table).select(*STORE_COLUMNS)

    def read_alive(self, now: dt.datetime) -> DataFrame:
        return alive(self.read(), now)

    def load(self, rows: DataFrame) -> None:
        """Replace the (job_id, datetime) partitions present in ``rows`` with them."""
        view = f"{self.table}_load"
        # One task per partition writes one file per (job, day).
        (by_partition_values(rows, "job_id", "datetime")
         .select("rowid", "result", "written_at", "ttl", "job_id", "datetime").createOrReplaceTempView(view))
        previous = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.table} PARTITION (job_id, datetime) SELECT * FROM {view}")
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)

    def replace(self, job_id: str, day: str, rows: DataFrame) -> None:
        """Replace one job's rows for one run day; an empty ``rows`` clears them.

        ``rows`` has ``rowid, result, written_at, ttl``.
        """
        if not _DAY.fullmatch(day):
            raise ValueError(f"run day must be yyyy-MM-dd: {day!r}")
        view = f"{self.table}_new"
        rows.select("rowid", "result", "written_at", "ttl").createOrReplaceTempView(view)
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.table} PARTITION (job_id = {_literal(job_id)}, "
                       f"datetime = {_literal(day)}) SELECT * FROM {view}")

    def purge(self, now: dt.datetime) -> None:
        """Make a version of the store that holds only rows alive at ``now`` the current one.

        Whoever reads meanwhile sees the old version or the new one; a purge that
        fails changes nothing. Nothing is written when no row has expired, so a
        second purge with the same ``now`` changes nothing either.
        """
        rows = self.read()
        if alive(rows, now).count() == rows.count():
            return
        self._open(versions.replace(by_partition_values(alive(rows, now), "job_id", "datetime"), self.path,
                                    "job_id", "datetime"))


class RunLog:
    """Append-only log of stored-SQL runs; the latest run per job is its status."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, runs: list[tuple[str, dt.datetime, int, int, int]]) -> None:
        """Append ``(job_id, finished_at, seq, time_cost, exec_stat)`` rows."""
        if runs:
            self.spark.createDataFrame(runs, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.path)
        except Exception as exc:  # nothing logged yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)


def latest_status(runs: DataFrame) -> DataFrame:
    """Per job: the exec_stat and time_cost of its latest run (by finished_at, then seq)."""
    if "seq" not in runs.columns:
        runs = runs.withColumn("seq", F.lit(0).cast("bigint"))
    last = F.max_by(F.struct("exec_stat", "time_cost"), F.struct("finished_at", "seq"))
    return runs.groupBy("job_id").agg(last.alias("_l")).select(
        "job_id", F.col("_l.exec_stat").cast("int").alias("last_exec_stat"),
        F.col("_l.time_cost").cast("bigint").alias("last_time_cost"))


def latest_runs(runs: DataFrame) -> DataFrame:
    """Per job: finished_at of its latest run with that run's time_cost and exec_stat."""
    last = F.max_by(F.struct("finished_at", "time_cost", "exec_stat"), "finished_at")
    return runs.groupBy("job_id").agg(last.alias("_l")).select(
        "job_id", F.col("_l.finished_at").alias("finished_at"), F.col("_l.time_cost").alias("time_cost"),
        F.col("_l.exec_stat").alias("exec_stat"))
