"""What changed between two states of a table or of a stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows that differ between two snapshots of one table: ``key``, ``change``, ``changed_columns``, ``row``.

    ``change`` is 'added', 'removed' or 'changed'. ``changed_columns`` names the unequal columns
    in the table's order (NULL equals NULL) and is NULL unless the row is in both. ``row`` is the
    full new row, NULL for removed ones, so that applying all changes to ``old`` gives ``new``.
    Exact copies of a row count once; ``key`` is otherwise unique and never NULL.
    """
    columns = new.columns
    before, after = (df.select(*columns).distinct().select(key, F.struct(*columns).alias(name))
                     for df, name in ((old, "_old"), (new, "row")))
    both = before.join(after, key, "full_outer")
    unequal = F.filter(F.array(*[F.when(~F.col(f"_old.`{c}`").eqNullSafe(F.col(f"row.`{c}`")), F.lit(c)) for c in columns]),
                       lambda name: name.isNotNull())
    change = F.when(F.col("_old").isNull(), "added").when(F.col("row").isNull(), "removed").otherwise("changed")
    return both.select(key, change.alias("change"), F.when(change == "changed", unequal).alias("changed_columns"), "row") \
        .where("change <> 'changed' OR size(changed_columns) > 0")


def result_changes(stored_results: DataFrame) -> DataFrame:
    """Result texts that stand on another number of rows than in the job's run before.

    A run is all rows of a ``job_id`` and ``datetime``. Runs with an error row (rowid '1') are
    neither compared nor compared with; a job's first good run gives no rows. Texts are counted
    before they are compared, so the order and ids of a result's rows don't matter.
    """
    of_job = Window.partitionBy("job_id").orderBy("datetime")
    runs = stored_results.groupBy("job_id", "datetime").agg(F.max(F.col("rowid") == "1").alias("failed")) \
        .where("NOT coalesce(failed, false)").select(
            "job_id", "datetime", F.lag("datetime").over(of_job).alias("previous_datetime"),
            F.lead("datetime").over(of_job).alias("next_datetime"))
    counts = stored_results.groupBy("job_id", "datetime", "result").agg(F.count("*").alias("n")) \
        .join(runs, ["job_id", "datetime"])
    none = F.lit(0).cast("long")
    now = counts.where("previous_datetime IS NOT NULL").select(
        "job_id", "datetime", "result", "previous_datetime", none.alias("before"), F.col("n").alias("now"))
    before = counts.where("next_datetime IS NOT NULL").select(
        "job_id", F.col("next_datetime").alias("datetime"), "result", F.col("datetime").alias("previous_datetime"),
        F.col("n").alias("before"), none.alias("now"))
    return now.unionByName(before).groupBy("job_id", "datetime", "result", "previous_datetime").agg(
        F.sum("before").alias("rows_before"), F.sum("now").alias("rows_now")).where("rows_before <> rows_now")
