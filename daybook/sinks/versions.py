"""Tables that are replaced as a whole.

Every version of a table is a folder of its own below the table's path. Spark marks a
folder as finished when the whole write has been committed, and readers take the latest
finished one. A write that fails, or is cut off, therefore leaves the table as it was,
and a report that is still reading goes on with the version it began with.

A table has one writer at a time. A run removes versions that it wrote itself once newer
ones have replaced them; those of earlier runs stay until the storage's own lifecycle rules
or an operator removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Versions of this run that stay readable besides the current one.
KEPT = 3
_written: dict[str, list[str]] = {}


def _folders(spark: SparkSession, path: str, pattern: str) -> list:
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    return [status.getPath() for status in files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(root, pattern)) or []]


def latest(spark: SparkSession, path: str, kind: str = "version") -> str | None:
    """The latest finished ``<path>/<kind>=...`` folder; only folder names are listed."""
    done = [mark.getParent().toString() for mark in _folders(spark, path, f"{kind}=*/_SUCCESS")]
    return max(done, default=None)


def read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The table's current version."""
    folder = latest(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no finished version of a table below {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(folder)


def replace(rows: DataFrame, path: str, *partition_by: str) -> str:
    """Make ``rows`` the table's next version; they may come from the current one. Returns its folder."""
    spark = rows.sparkSession
    numbers = [int(folder.getName().split("=")[1]) for folder in _folders(spark, path, "version=*")]
    folder = f"{path}/version={max(numbers, default=0) + 1:010d}"
    writer = rows.write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(folder)
    own = _written.setdefault(path, [])
    own.append(folder)
    while len(own) > KEPT + 1:
        old = spark._jvm.org.apache.hadoop.fs.Path(own.pop(0))
        old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
    return folder
