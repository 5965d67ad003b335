"""Full snapshots of relational tables over JDBC, read in parallel.

The caller supplies the connection URL and credentials.  The read is split
into ``num_partitions`` ranges of a numeric column, so every executor pulls
its own slice of the table.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?"


def identifier(name: str) -> str:
    """``name`` if it can stand in a query as it is; table names may have a schema in front."""
    if not re.fullmatch(_IDENTIFIER, name):
        raise ValueError(f"not a plain SQL identifier: {name!r}")
    return name


def slice_conditions(column: str, low: int, high: int, slices: int) -> list[str]:
    """Conditions that split a table into ranges of ``column``, none of them wider than another by more than one.

    Every row meets exactly one of them: the outer ranges are open, and the first takes nulls.
    """
    identifier(column)
    slices = max(1, min(slices, high - low + 1))
    if slices == 1:
        return ["1 = 1"]
    cuts = [low + (high - low + 1) * i // slices for i in range(1, slices)]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *inner, f"{column} >= {cuts[-1]}"]


def read_table_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str = "id", num_partitions: int = 64,
                    bounds: tuple[int, int] | None = None, read: Callable[..., DataFrame] | None = None) -> DataFrame:
    """Read a whole table, split on ``partition_column`` into ``num_partitions`` range queries.

    ``bounds`` defaults to the column's min and max, fetched with one small
    query; rows outside the bounds are still read by the first and last slice.
    ``read`` stands in for Spark's JDBC reader.
    """
    read = read or spark.read.jdbc
    identifier(table)
    identifier(partition_column)
    if bounds is None:
        probe = read(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                          f"FROM {table}) bounds", properties=properties)
        lo, hi = probe.select(F.col("lo").cast("long"), F.col("hi").cast("long")).first()
        if lo is None:
            return read(url, table, properties=properties)
        bounds = (lo, hi)
    return read(url, table, predicates=slice_conditions(partition_column, *bounds, num_partitions),
                properties=properties)
