"""References between tables that lead nowhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dangling(known: dict[str, DataFrame], references: list[tuple[str, DataFrame, dict[str, str]]]) -> DataFrame:
    """Rows of each referring column whose value is no known id.

    ``known`` has a table of one id column for each kind of thing; ``references`` lists a
    table's name, its rows and the kind that each referring column points to. Every value is
    counted first, so that all references together are checked by one join of distinct ids.
    """
    ids = counts = None
    for kind, rows in known.items():
        own = rows.select(F.lit(kind).alias("kind"), F.col(rows.columns[0]).alias("value")).distinct()
        ids = own if ids is None else ids.unionByName(own)
    for name, rows, columns in references:
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("kind"),
                                    F.col(c).cast("long").alias("value")) for c, kind in columns.items()])
        own = rows.select(F.inline(values)).where("value IS NOT NULL").groupBy("column_name", "kind", "value") \
            .agg(F.count("*").alias("n")).withColumn("table_name", F.lit(name))
        counts = own if counts is None else counts.unionByName(own)
    found = counts.join(ids.withColumn("known", F.lit(True)), ["kind", "value"], "left")
    missing = F.col("known").isNull()
    sums = found.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("dangling_rows"),
        F.count_if(missing).alias("missing_ids"))
    every = [(name, column) for name, _, columns in references for column in columns]
    listed = counts.sparkSession.createDataFrame(every, "table_name string, column_name string")
    return listed.join(sums, ["table_name", "column_name"], "left").fillna(0)
