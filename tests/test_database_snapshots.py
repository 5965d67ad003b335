"""Snapshots of relational tables: range queries, dumps that replace each other, failures."""

from __future__ import annotations

import pytest

from daybook.plans.snapshots import SnapshotError, snapshot_database
from daybook.sources import dumps as D
from daybook.sources.jdbc import read_table_jdbc, slice_conditions


@pytest.fixture()
def database(spark):
    """A stand-in for the JDBC reader over temporary views; keeps the queries it was asked."""
    spark.createDataFrame([(i, f"n,{i}") for i in (None, -5, 0, 1, 2, 3, 40, 41, 99)], "id long, name string") \
        .createOrReplaceTempView("people")
    spark.createDataFrame([], "id long, name string").createOrReplaceTempView("nobody")
    asked = []

    def read(url, table, predicates=("1 = 1",), properties=None):
        asked.append((table, list(predicates)))
        parts = [spark.sql(f"SELECT * FROM {table} WHERE {condition}") for condition in predicates]
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.union(part)
        return whole

    return read, asked


def test_ranges_are_even_and_cover_everything():
    assert slice_conditions("id", 1, 100, 4) == [
        "id < 26 OR id IS NULL", "id >= 26 AND id < 51", "id >= 51 AND id < 76", "id >= 76"]
    assert slice_conditions("id", 7, 7, 64) == ["1 = 1"]
    assert len(slice_conditions("id", 1, 3, 64)) == 3
    with pytest.raises(ValueError):
        slice_conditions("id; DROP TABLE people", 1, 100, 4)


@pytest.mark.parametrize("bounds", [None, (1, 40)])
def test_every_row_is_read_by_one_slice(spark, database, bounds):
    read, asked = database
    got = read_table_jdbc(spark, "jdbc:x", "people", {}, num_partitions=5, bounds=bounds, read=read)
    assert sorted(r.name for r in got.collect()) == sorted(r.name for r in spark.table("people").collect())
    assert len(asked[-1][1]) == 5


def test_snapshots_feed_the_dump_reader_and_failures_keep_the_old_one(spark, database, scratch):
    read, _ = database
    assert len(snapshot_database(spark, "jdbc:x", ["people", "nobody"], scratch, {}, 3, read)) == 2
    assert D.read_text_dump(spark, f"{scratch}/people").count() == 9
    assert D.read_text_dump(spark, f"{scratch}/nobody").count() == 0
    with pytest.raises(SnapshotError, match="missing"):
        snapshot_database(spark, "jdbc:x", ["missing", "people:id"], scratch, {}, 3, read)
    assert D.read_text_dump(spark, f"{scratch}/people").count() == 9
