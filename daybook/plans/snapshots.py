"""Table snapshots as text dumps, and the dump round trip."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.dump_text import field, split_raw, valid_datetime, valid_integer
from daybook.session import work_dir
from daybook.sinks.dump_writer import render_lines, write_snapshot
from daybook.sources.jdbc import read_table_jdbc
from daybook.sources.tables import read_table

# The catalog tables snapshotted for the daily reports (nested columns are left out).
SNAPSHOT_TABLES = {"shop_orders": None, "order_pays": ["notifies"]}


def snapshot_source(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    df = read_table(spark, tables_dir, table)
    return df.drop(*(SNAPSHOT_TABLES.get(table) or []))


def snapshot_tables(spark: SparkSession, sources: dict[str, DataFrame], root: str) -> DataFrame:
    """Write every source as a new text snapshot; return ``(table, line)`` of what was written.

    Each table is written on its own, so a failing table leaves its previous
    snapshot in place and does not stop the others; the failures are raised
    together at the end.
    """
    taken_at = dt.datetime.now()
    written, failures = [], []
    for table, df in sources.items():
        try:
            write_snapshot(df, root, table, taken_at)
            # The rendered lines themselves: a value holding a line break
            # would be cut in two by a text reader.
            written.append(render_lines(df).select(F.lit(table).alias("table"), "line"))
        except Exception as exc:  # keep the previous snapshot of this table
            failures.append(f"{table}: {exc}")
    if failures:
        raise RuntimeError("snapshot failed for " + "; ".join(failures))
    out = written[0]
    for part in written[1:]:
        out = out.unionByName(part)
    return out


class SnapshotError(RuntimeError):
    """Some tables could not be copied; their earlier snapshots are still the latest."""


def snapshot_database(spark: SparkSession, url: str, tables: list[str], root: str, properties: dict[str, str],
                      slices: int = 64, read: Callable[..., DataFrame] | None = None) -> list[str]:
    """Copy relational tables into text dumps that the nightly reports read; returns their folders.

    Each of ``tables`` is a name, followed by ``:column`` if another whole-number column than
    ``id`` splits the table. Every slice is read and written by a task of its own, so no row
    passes through the driver. A table that fails keeps its previous snapshot and stops no
    other; :class:`SnapshotError` then names the failed ones.
    """
    taken_at, written, failures = dt.datetime.now(), [], []
    for entry in tables:
        table, _, column = entry.strip().partition(":")
        try:
            rows = read_table_jdbc(spark, url, table, properties, column or "id", slices, read=read)
            written.append(write_snapshot(rows, root, table.rpartition(".")[2], taken_at))
        except Exception as exc:  # told to the caller once the other tables are done
            failures.append(f"{table}: {exc}")
    if failures:
        raise SnapshotError("snapshot failed for " + "; ".join(failures))
    return written


def read_lines_as(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Read dump lines back into ``schema``'s columns (field i is column i).

    Integers must be plain decimals, timestamps ``yyyy-MM-dd HH:mm:ss``; a
    value that does not convert fails the job rather than turning into NULL.
    """
    raw = lines.select(split_raw(F.col("line")).alias("_raw"))
    cols = []
    for i, f in enumerate(schema.fields):
        value = field(F.col("_raw"), i)
        t = f.dataType
        if isinstance(t, (T.LongType, T.IntegerType)):
            name = "bigint" if isinstance(t, T.LongType) else "int"
            ok = value.isNull() | valid_integer(value, name)
            typed = value.try_cast(name)
        elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
            ok = valid_datetime(value)
            typed = value.try_cast("timestamp_ntz")
        else:
            ok = F.lit(True)
            typed = value.cast(t)
        cols.append(F.when(ok, typed).otherwise(F.raise_error(
            F.concat(F.lit(f"bad {f.name} value in dump: "), value))).cast(
            "timestamp_ntz" if isinstance(t, (T.TimestampType, T.TimestampNTZType)) else t).alias(f.name))
    return raw.select(*cols)


def run_table_snapshot_dump(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Snapshot the catalog tables into text dumps; returns every written line with its table."""
    sources = {t: snapshot_source(spark, tables_dir, t) for t in SNAPSHOT_TABLES}
    return snapshot_tables(spark, sources, root or work_dir(spark, "table_snapshot_dump"))


def run_dump_escape_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render the orders table as dump lines and read them back into its own types."""
    orders = read_table(spark, tables_dir, "shop_orders")
    return read_lines_as(render_lines(orders), orders.schema)
