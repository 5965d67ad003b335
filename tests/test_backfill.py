"""Backfills: a restart after a stop writes only the missing days, and each day once."""

from __future__ import annotations

import datetime as dt

from daybook.plans import backfill
from daybook.sources.tables import read_table
from tests.conftest import rows


def test_restart_finishes_the_range_without_rewriting_done_days(spark, data_root, scratch):
    lines = read_table(spark, f"{data_root}/sf0.01", "item_lines")
    start, stop, end = dt.date(2015, 3, 1), dt.date(2015, 3, 10), dt.date(2015, 4, 15)
    # First run stops after 2015-03-10 (as if interrupted).
    backfill.sales_backfill_job(spark, lines, scratch, start, stop)
    # Days that are done keep their rows, also where the dump has changed since.
    later = lines.where("line_no % 2 = 0 OR line NOT LIKE '%2015-03-05%'")
    got = backfill.sales_backfill_job(spark, later, scratch, start, end)
    fresh = backfill.sales_backfill_job(spark, lines, f"{scratch}/fresh", start, end)
    assert rows(got) == rows(fresh)
    assert got.count() == (end - start).days + 1


def test_rerun_replaces_only_its_day_and_is_repeatable(spark, data_root, scratch):
    lines = read_table(spark, f"{data_root}/sf0.01", "item_lines")
    thinned = lines.where("line_no % 3 = 0")
    backfill.sales_backfill_job(spark, thinned, scratch, dt.date(2015, 3, 1), dt.date(2015, 3, 31))
    thin = rows(backfill.sales_backfill_job(spark, thinned, scratch, dt.date(2015, 3, 1), dt.date(2015, 3, 31)))
    first = rows(backfill.rerun_sales_day(spark, lines, scratch, dt.date(2015, 3, 8)))
    assert [r for r in first if r[1] != 8] == [r for r in thin if r[1] != 8]
    second = rows(backfill.rerun_sales_day(spark, lines, scratch, dt.date(2015, 3, 8)))
    assert first == second and len(first) == 31
    full = rows(backfill.sales_backfill_job(spark, lines, f"{scratch}/full", dt.date(2015, 3, 8), dt.date(2015, 3, 8)))
    assert [r for r in first if r[1] == 8] == full


def test_month_read_lists_only_that_month(spark, data_root, scratch):
    from daybook.operators import summaries as S
    from daybook.sinks import summary_tables as T

    lines = read_table(spark, f"{data_root}/sf0.01", "item_lines")
    backfill.sales_backfill_job(spark, lines, scratch, dt.date(2015, 2, 20), dt.date(2015, 3, 10))
    month = T.read_month(spark, f"{scratch}/sales_summary", T.SALES_SCHEMA, S.SALES_COLUMNS, 201503)
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year_month" in plan and "(year_month#" in plan
    assert [r.day for r in month.collect()] == list(range(10, 0, -1))
