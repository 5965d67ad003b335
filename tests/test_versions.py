"""Replaced tables: what is stored stays readable until the new version is finished."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.operators import summaries as S
from daybook.plans import dumps
from daybook.plans.daily import sales_summary_from_items
from daybook.plans.snapshots import snapshot_tables
from daybook.sinks import summary_tables as T
from daybook.sinks import versions
from daybook.sinks.result_store import ResultStore
from daybook.sources import dumps as D
from tests.conftest import rows

DAY = dt.date(2015, 3, 8)


def _referrals(spark, total: int, day: int = 8):
    return spark.createDataFrame([(1, total, 0, 0, 201503, day)], T.REFERRAL_SCHEMA)


def _broken(df):
    """The same rows, the computation of which fails in a task."""
    return df.withColumn("total", F.when(F.col("total") > 0, F.raise_error(F.lit("made to fail"))).cast("bigint"))


def _read(spark, path):
    return [(r.day, r.total) for r in T.read_table(spark, path, T.REFERRAL_SCHEMA, S.REFERRAL_COLUMNS)
            .orderBy("day").collect()]


def test_failed_report_leaves_the_stored_days(spark, scratch):
    T.write_days(_referrals(spark, 5).union(_referrals(spark, 7, day=9)), scratch)
    for write in (lambda df: T.replace_day(df, scratch, DAY), lambda df: T.write_days(df, scratch)):
        with pytest.raises(Exception, match="made to fail"):
            write(_broken(_referrals(spark, 6)))
        assert _read(spark, scratch) == [(8, 5), (9, 7)]
    T.replace_day(_referrals(spark, 6), scratch, DAY)
    assert _read(spark, scratch) == [(8, 6), (9, 7)]
    T.replace_day(_referrals(spark, 6).where("false"), scratch, DAY)
    assert _read(spark, scratch) == [(9, 7)]


def test_readers_keep_their_version_and_old_ones_of_this_run_go(spark, scratch):
    T.write_days(_referrals(spark, 1), scratch)
    reading = T.read_table(spark, scratch, T.REFERRAL_SCHEMA, S.REFERRAL_COLUMNS)
    for total in range(2, 2 + versions.KEPT):
        T.write_days(_referrals(spark, total), scratch)
    assert [r.total for r in reading.collect()] == [1]
    first = versions.latest(spark, scratch).replace(f"{versions.KEPT + 1:010d}", f"{1:010d}")
    T.write_days(_referrals(spark, 9), scratch)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(first)


def _item(created: str) -> str:
    """A made-up order item line."""
    return ",".join(["1", "2", "3", "4", "5", "6", "name", "700", *["0"] * 7, "1", "1", "1", "0", "\\N", "\\N", created, "x"])


def test_ingest_drops_days_that_left_the_dump(spark, scratch):
    lines = [(1, _item("2015-03-08 10:00:00")), (2, _item("2015-03-09 10:00:00"))]
    both = spark.createDataFrame(lines, "line_no long, line string")
    assert dumps.ingest_dump(spark, both, "item_lines", scratch).count() == 2
    assert dumps.ingest_dump(spark, both.where("line_no = 2"), "item_lines", scratch).count() == 1
    assert sales_summary_from_items(spark, f"{scratch}/item_lines", DAY, scratch).first().gross_item == 0


def test_second_snapshot_replaces_the_first_for_the_reports(spark, scratch):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, name string")
    snapshot_tables(spark, {"t": table}, scratch)
    snapshot_tables(spark, {"t": table.where("id > 1")}, scratch)
    assert rows(D.read_text_dump(spark, f"{scratch}/t")) == [(1, "2,b"), (2, "3,c")]


def test_failed_purge_leaves_the_old_store(spark, scratch, monkeypatch):
    import daybook.sinks.result_store as R

    written = dt.datetime(2015, 6, 1)
    stored = spark.createDataFrame([("j", "2015-06-01", "r1", "{}", written, 10),
                                    ("j", "2015-06-02", "r2", "{}", written, 10_000_000)], R.STORE_SCHEMA)
    store = ResultStore(spark, scratch)
    store.load(stored)
    whole, alive = rows(store.read()), R.alive
    monkeypatch.setattr(R, "alive", lambda df, now: alive(df, now).withColumn(
        "ttl", F.when(F.col("ttl") > 10, F.raise_error(F.lit("made to fail"))).cast("int")))
    with pytest.raises(Exception, match="made to fail"):
        store.purge(dt.datetime(2015, 6, 3))
    assert rows(store.read()) == whole == rows(ResultStore(spark, scratch).read())
    monkeypatch.undo()
    store.purge(dt.datetime(2015, 6, 3))
    assert [r.rowid for r in store.read().collect()] == ["r2"]
    assert [r.rowid for r in ResultStore(spark, scratch).read().collect()] == ["r2"]
