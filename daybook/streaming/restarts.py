"""Proof that a stream that was stopped leaves the same tables as one that was not."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.streaming import jobs as J

_STOP = "stopped on purpose"


class TablesDifferError(AssertionError):
    """A restarted stream left other rows than an uninterrupted one."""


def run_with_stops(stream: Callable[[], DataFrame], store: str, checkpoint: str,
                   stops: Iterable[tuple[int, str]] = ()) -> int:
    """Feed the item tables until all input is processed; returns how often the stream was stopped.

    Each of ``stops`` names a batch and a table: the stream breaks off after that table has
    been written, while the batch is unfinished, and starts again from its checkpoint.
    """
    left, stopped = set(stops), 0

    def written(batch_id: int, table: str) -> None:
        if (batch_id, table) in left:
            left.remove((batch_id, table))
            raise RuntimeError(_STOP)

    while True:
        try:
            J.start_item_tables(stream(), store, checkpoint, written=written).awaitTermination()
            return stopped
        except StreamingQueryException as exc:
            if _STOP not in str(exc):
                raise
            stopped += 1


def item_tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    return {"items": J.read_items(spark, store), "quarantine": J.read_quarantine(spark, store),
            "summary": J.read_sales_summary(spark, store)}


def compare(left: dict[str, DataFrame], right: dict[str, DataFrame]) -> None:
    """Fail unless every table has the same rows, each as often, on both sides."""
    for name, rows in left.items():
        both = rows.withColumn("_surplus", F.lit(1)).unionByName(
            right[name].select(*rows.columns, F.lit(-1).alias("_surplus")))
        if both.groupBy(*rows.columns).agg(F.sum("_surplus").alias("_surplus")).where("_surplus <> 0").count():
            raise TablesDifferError(f"table {name} differs after a restart")


def restart_report(spark: SparkSession, stream: Callable[[], DataFrame], root: str,
                   stops: Iterable[tuple[int, str]]) -> DataFrame:
    """Run the stream with ``stops`` and without, compare all rows, and sum up the restarted run's tables.

    Returns ``table_name, day, rows, fee``.
    """
    stops = list(stops)
    if run_with_stops(stream, f"{root}/restarted", f"{root}/restarted_checkpoint", stops) < len(stops):
        raise ValueError("the stream ended before all stops were reached")
    run_with_stops(stream, f"{root}/whole", f"{root}/whole_checkpoint")
    tables = item_tables(spark, f"{root}/restarted")
    compare(tables, item_tables(spark, f"{root}/whole"))
    none = F.lit(None)
    parts = [
        tables["items"].select(F.lit("items").alias("table_name"), F.to_date("created_at").alias("day"), "fee"),
        tables["quarantine"].select(F.lit("quarantine").alias("table_name"), none.cast("date").alias("day"),
                                    none.cast("long").alias("fee")),
        tables["summary"].select(F.lit("summary").alias("table_name"), F.make_date(
            F.floor(F.col("year_month") / 100).cast("int"), F.col("year_month") % 100, F.col("day")).alias("day"),
            F.col("gmv").alias("fee"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("table_name", "day").agg(
        F.count("*").alias("rows"), F.sum("fee").alias("fee"))
