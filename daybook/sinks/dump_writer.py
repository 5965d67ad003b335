"""Writing tables as headerless, comma-separated, backslash-escaped text dumps.

One text line per row; NULL is ``\\N``; in text values each backslash, comma
and line break gets a backslash in front; nothing is quoted; integers are
plain decimal and timestamps ``yyyy-MM-dd HH:mm:ss``.  Rendering is a single
projection, so it runs at scan speed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.dump_text import DATETIME_FORMAT, escape
from daybook.sinks import versions

_PLAIN = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.BooleanType)
_TIMES = (T.TimestampType, T.TimestampNTZType)


def render_field(col: Column, data_type: T.DataType) -> Column:
    """One field's dump text."""
    if isinstance(data_type, _TIMES):
        text = F.date_format(col, DATETIME_FORMAT)
    elif isinstance(data_type, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    elif isinstance(data_type, _PLAIN) or isinstance(data_type, T.StringType):
        text = col.cast("string")
    elif isinstance(data_type, (T.DecimalType, T.DoubleType, T.FloatType)):
        text = col.cast("string")
    else:
        raise TypeError(f"no dump text for {data_type.simpleString()} columns")
    return escape(text)


def render_lines(df: DataFrame) -> DataFrame:
    """``line`` per row: the row's fields in column order, as dump text."""
    fields = [render_field(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(",", *fields).alias("line"))


def write_snapshot(df: DataFrame, root: str, table: str, taken_at: dt.datetime | None = None) -> str:
    """Write a table as a new text snapshot ``<root>/<table>/snapshot=<stamp>``.

    A snapshot folder only gets its files when the whole write commits, so a
    failed table leaves the previous snapshot as the latest one.
    """
    stamp = (taken_at or dt.datetime.now()).strftime("%Y%m%dT%H%M%S%f")
    path = f"{root}/{table}/snapshot={stamp}"
    render_lines(df).write.mode("errorifexists").text(path)
    return path


def read_latest_snapshot(spark, root: str, table: str) -> DataFrame:
    """Lines of the latest committed snapshot of ``table`` (column ``line``), none if the table was empty.

    Only folder names are listed; earlier snapshots are not read.
    """
    latest = versions.latest(spark, f"{root}/{table}", "snapshot")
    if latest is None:
        raise FileNotFoundError(f"no finished snapshot of {table} below {root}")
    return spark.read.option("lineSep", "\n").text(latest).select(F.col("value").alias("line"))
