"""A stream stopped inside its batches leaves the tables of an uninterrupted one."""

from __future__ import annotations

import pytest

from daybook.sources import dumps as D
from daybook.streaming.jobs import LINE_SCHEMA
from daybook.streaming.restarts import TablesDifferError, compare, item_tables, restart_report, run_with_stops


def _line(number: int, fee: str = "700") -> str:
    """A made-up order item line."""
    fields = [str(number), str(number // 2), "3", "4", "5", "6", "name", fee, *["0"] * 7, "1", "1", "1", "0", "\\N", "\\N"]
    return ",".join([*fields, f"2015-03-0{1 + number % 3} 10:00:00", "x"])


@pytest.fixture()
def stream(spark, scratch):
    """Three batches of made-up lines; one line has no valid fee, one buyer is no number."""
    for batch in range(3):
        lines = [(n, _line(n)) for n in range(batch * 10, batch * 10 + 10)]
        lines[4] = (lines[4][0], _line(4, "much"))
        lines[5] = (lines[5][0], lines[5][1].replace(",3,4,5,", ",nobody,4,5,"))
        spark.createDataFrame(lines, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    return lambda: spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")


def test_stops_after_every_table_change_nothing(spark, scratch, stream):
    stops = [(0, "items"), (1, "quarantine"), (1, "summary"), (2, "items")]
    report = {(r.table_name, r.day and r.day.day): (r.rows, r.fee) for r in
              restart_report(spark, stream, f"{scratch}/run", stops).collect()}
    assert sum(n for (table, _), (n, _) in report.items() if table == "items") == 24
    assert report["quarantine", None] == (6, None)
    assert sum(fee for (table, _), (_, fee) in report.items() if table == "summary") == 27 * 700


def test_missing_rows_and_stops_are_reported(spark, scratch, stream):
    run_with_stops(stream, f"{scratch}/a", f"{scratch}/a_checkpoint")
    tables = item_tables(spark, f"{scratch}/a")
    compare(tables, tables)
    with pytest.raises(TablesDifferError, match="items"):
        compare(tables, tables | {"items": tables["items"].where("line_no <> 3")})
    with pytest.raises(ValueError, match="before all stops"):
        restart_report(spark, stream, f"{scratch}/b", [(9, "items")])


def test_only_malformed_lines_are_parsed_again_for_the_summary(spark, scratch, stream, monkeypatch):
    again, read = [], D.read_dump
    monkeypatch.setattr(D, "read_dump", lambda lines, *rest: again.append(lines.count()) or read(lines, *rest))
    run_with_stops(stream, f"{scratch}/a", f"{scratch}/a_checkpoint")
    assert again == [2, 2, 2]
