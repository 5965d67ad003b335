"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import work_dir

#: Tables of up to this many short rows are sent to all executors (tens of MB); more are joined by shuffling.
BROADCAST_ROWS = 1 << 20


def small(df: DataFrame) -> DataFrame:
    """``df``, marked to be sent to all executors if counting shows that it is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The written table cuts the lineage: a lost executor costs the tasks it was
    running, not the stages that led here. ``options`` are those of the Parquet writer.
    """
    path = work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
