"""A rerun replaces what an earlier run stored, also when there is nothing left to store."""

from __future__ import annotations

import datetime as dt

from daybook.plans.daily import referral_summary_job
from daybook.sinks.summary_tables import REFERRAL_SCHEMA, read_day

LINES = "line_no long, line string"


def referral(number: int, created: str) -> str:
    """A made-up invitation line."""
    fields = [str(number)] + ["1"] * 8 + ["2", "3", "1", "\\N", created, "x"]
    return ",".join(fields)


def test_day_without_lines_and_clean_dump_clear_old_rows(spark, scratch):
    first = spark.createDataFrame([(1, referral(1, "2015-03-08 10:00:00")), (2, "cut,short"),
                                   (3, referral(2, "2015-03-07 10:00:00"))], LINES)
    assert referral_summary_job(spark, first, "2015-03-07", scratch).count() == 1
    assert referral_summary_job(spark, first, "2015-03-08", scratch).count() == 1
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1
    second = spark.createDataFrame([(1, referral(2, "2015-03-07 10:00:00"))], LINES)
    assert referral_summary_job(spark, second, "2015-03-08", scratch).count() == 0
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 0
    assert read_day(spark, f"{scratch}/referral_summary", REFERRAL_SCHEMA, ["total"], dt.date(2015, 3, 7)).count() == 1
