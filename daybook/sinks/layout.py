"""Shaping DataFrames before partitioned writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from daybook.session import parallelism


def by_partition_values(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Hash-distribute rows on the output partition columns before a partitioned write.

    Each output partition is then written by exactly one task (one file per
    partition folder), and the explicit task count keeps adaptive execution
    from merging small outputs into a single task that would create every
    folder one after the other.  Meant for outputs whose rows per partition
    value are bounded (summary rows, partial aggregates, result sets).
    """
    return df.repartition(parallelism(df.sparkSession), *columns)


def balanced_by_values(df: DataFrame, *columns: str) -> DataFrame:
    """Gather rows by the output partition columns, giving large values several tasks.

    For outputs that hold the data itself: adaptive execution merges small
    partition values into one task and cuts a large one (a sales peak, a hot
    bucket) into tasks of the advisory size, each writing a file of its own.
    """
    return df.hint("rebalance", *columns)
