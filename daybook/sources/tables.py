"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))


def register_views(spark: SparkSession, tables_dir: str, names: list[str]) -> None:
    """Expose tables to Spark SQL under their own names."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
