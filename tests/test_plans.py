"""Physical plans: one scan, pruned partitions, no Python evaluation, partial top-k."""

from __future__ import annotations

import datetime as dt

from daybook.operators import sales as SL
from daybook.operators import summaries as S
from daybook.plans import daily, dumps
from daybook.sources import dumps as D
from daybook.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_sales_summary_scans_the_dump_once_without_python(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.01", "item_lines")
    plan = _plan(S.sales_summary(D.read_dump(lines, D.ITEMS, D.SALES_FIELDS), dt.date(2015, 3, 8)))
    assert plan.count("FileScan parquet") == 1
    assert not any(node in plan for node in PYTHON_NODES)


def test_typed_items_are_pruned_to_the_report_day(spark, data_root, scratch):
    sample = f"{data_root}/sf0.01"
    # One made-up line is added whose buyer is no number, a field that the report does not read.
    lines = read_table(spark, sample, "item_lines").select("line_no", "line").unionByName(spark.createDataFrame(
        [(0, "1,2,nobody,4,5,6,name,700" + ",x" * 7 + ",3,1,1,0,\\N,\\N,2015-03-08 10:00:00,\\N")],
        "line_no long, line string"))
    dumps.ingest_dump(spark, lines, "item_lines", scratch, D.SALES_FIELDS)
    day = dt.date(2015, 3, 8)
    items = spark.read.parquet(f"{scratch}/item_lines").where("created_day = DATE'2015-03-08'")
    plan = _plan(items)
    assert "PartitionFilters: [isnotnull(created_day" in plan and "2015-03-08" in plan
    from_table = daily.sales_summary_from_items(spark, f"{scratch}/item_lines", day, f"{scratch}/a").collect()
    from_dump = daily.sales_summary_job(spark, lines, day, f"{scratch}/b").collect()
    without = daily.run_daily_sales_summary(spark, sample, day, f"{scratch}/c").collect()
    assert from_table == from_dump and from_dump[0].gmv == without[0].gmv + 700


def test_daily_top_k_limits_before_the_shuffle(spark, data_root):
    items = dumps.typed_rows(read_table(spark, f"{data_root}/sf0.01", "item_lines"), "item_lines")
    plan = _plan(SL.top_items_daily(items, 10))
    assert "WindowGroupLimit" in plan


def test_parse_is_not_repeated_by_later_filters(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.01", "item_lines")
    df = D.read_dump(lines, D.ITEMS, D.SALES_FIELDS).where("created_at >= TIMESTAMP_NTZ'2015-03-08 00:00:00'")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_typed_table_jobs_for_referrals_and_growth(spark, data_root, scratch):
    sample = f"{data_root}/sf0.01"
    for table in ("referral_lines", "user_lines", "profile_lines"):
        dumps.ingest_dump(spark, read_table(spark, sample, table), table, scratch)
    day = dt.date(2015, 3, 8)
    refs = daily.referral_summary_from_invitations(spark, f"{scratch}/referral_lines", day, f"{scratch}/a")
    assert "PartitionFilters" in _plan(spark.read.parquet(f"{scratch}/referral_lines").where(
        "created_day = DATE'2015-03-08'"))
    from_dump = {r.type: r.total for r in daily.run_daily_referral_summary(spark, sample, day, f"{scratch}/b").collect()}
    assert all(r.total <= from_dump[r.type] for r in refs.collect())
    growth = daily.user_growth_from_tables(spark, f"{scratch}/user_lines", f"{scratch}/profile_lines", day,
                                           f"{scratch}/c").collect()
    assert {r.channel for r in growth} == {0, 1}


def test_ingest_quarantine_holds_every_rejected_line_with_its_text(spark, data_root, scratch):
    sample = f"{data_root}/sf0.01"
    lines = read_table(spark, sample, "item_lines")
    typed = dumps.ingest_dump(spark, lines, "item_lines", scratch)
    bad = spark.read.parquet(f"{scratch}/quarantine").where("dump = 'item_lines'")
    assert typed.count() + bad.count() == lines.count()
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {"short", "bad_value"}
    joined = bad.join(lines.withColumnRenamed("line", "original"), "line_no")
    assert joined.where("line = original").count() == bad.count()
    assert typed.join(bad, "line_no", "left_semi").count() == 0
