"""Jobs over the sf0.01 sample compared with DuckDB statements of what they return."""

from __future__ import annotations

import datetime as dt
import math
from functools import partial

import duckdb
import pytest

from daybook.plans import adhoc, analytics, backfill, daily, dumps, reports, snapshots
from daybook.plans import reference_sql as ref

TABLES = ["item_lines", "user_lines", "profile_lines", "referral_lines", "shop_orders", "order_pays",
          "stored_results", "job_runs"]

CASES = {
    "daily_sales_summary": (partial(daily.run_daily_sales_summary, day="2015-03-08"), ref.DAILY_SALES_SUMMARY),
    "daily_referral_summary": (partial(daily.run_daily_referral_summary, day="2015-03-08"), ref.DAILY_REFERRAL_SUMMARY),
    "daily_user_growth": (partial(daily.run_daily_user_growth, day="2015-03-08"), ref.DAILY_USER_GROWTH),
    "daily_user_growth_profile_id_join": (partial(daily.run_daily_user_growth_profile_id_join, day="2015-03-08"),
                                          ref.DAILY_USER_GROWTH_PROFILE_ID_JOIN),
    "parse_item_dump": (dumps.run_parse_item_dump, ref.PARSE_ITEM_DUMP),
    "parse_user_dump": (dumps.run_parse_user_dump, ref.PARSE_USER_DUMP),
    "parse_profile_dump": (dumps.run_parse_profile_dump, ref.PARSE_PROFILE_DUMP),
    "parse_referral_dump": (dumps.run_parse_referral_dump, ref.PARSE_REFERRAL_DUMP),
    "dump_quarantine_report": (dumps.run_dump_quarantine_report, ref.DUMP_QUARANTINE_REPORT),
    "dump_repeated_lines": (dumps.run_dump_repeated_lines, ref.DUMP_REPEATED_LINES),
    "item_latest_records": (dumps.run_item_latest_records, ref.ITEM_LATEST_RECORDS),
    "user_latest_records": (dumps.run_user_latest_records, ref.USER_LATEST_RECORDS),
    "order_item_status_changes": (dumps.run_order_item_status_changes, ref.ORDER_ITEM_STATUS_CHANGES),
    "late_item_days": (dumps.run_late_item_days, ref.LATE_ITEM_DAYS),
    "duplicate_user_emails": (dumps.run_duplicate_user_emails, ref.DUPLICATE_USER_EMAILS),
    "order_rollup": (analytics.run_order_rollup, ref.ORDER_ROLLUP),
    "seller_daily_sales": (analytics.run_seller_daily_sales, ref.SELLER_DAILY_SALES),
    "top_sellers_daily": (analytics.run_top_sellers_daily, ref.TOP_SELLERS_DAILY),
    "top_items_daily": (analytics.run_top_items_daily, ref.TOP_ITEMS_DAILY),
    "hourly_sales_curve": (analytics.run_hourly_sales_curve, ref.HOURLY_SALES_CURVE),
    "order_fee_reconciliation": (analytics.run_order_fee_reconciliation, ref.ORDER_FEE_RECONCILIATION),
    "sales_by_buyer_channel": (analytics.run_sales_by_buyer_channel, ref.SALES_BY_BUYER_CHANNEL),
    "buyer_first_purchase": (analytics.run_buyer_first_purchase, ref.BUYER_FIRST_PURCHASE),
    "monthly_cohort_retention": (analytics.run_monthly_cohort_retention, ref.MONTHLY_COHORT_RETENTION),
    "repeat_buyer_share": (analytics.run_repeat_buyer_share, ref.REPEAT_BUYER_SHARE),
    "payment_channel_daily": (analytics.run_payment_channel_daily, ref.PAYMENT_CHANNEL_DAILY),
    "duplicate_payment_callbacks": (analytics.run_duplicate_payment_callbacks, ref.DUPLICATE_PAYMENT_CALLBACKS),
    "payment_reconciliation": (analytics.run_payment_reconciliation, ref.PAYMENT_RECONCILIATION),
    "referral_leaderboard": (analytics.run_referral_leaderboard, ref.REFERRAL_LEADERBOARD),
    "sales_summary_backfill": (backfill.run_sales_summary_backfill, ref.SALES_SUMMARY_BACKFILL),
    "referral_summary_backfill": (backfill.run_referral_summary_backfill, ref.REFERRAL_SUMMARY_BACKFILL),
    "user_growth_backfill": (backfill.run_user_growth_backfill, ref.USER_GROWTH_BACKFILL),
    "summary_month_read": (backfill.run_summary_month_read, ref.SUMMARY_MONTH_READ),
    "stored_results_alive": (adhoc.run_stored_results_alive, ref.STORED_RESULTS_ALIVE),
    "stored_results_latest_per_job": (adhoc.run_stored_results_latest_per_job, ref.STORED_RESULTS_LATEST_PER_JOB),
    "stored_results_purge": (adhoc.run_stored_results_purge, ref.STORED_RESULTS_PURGE),
    "sql_status_rollup": (reports.run_sql_status_rollup, ref.SQL_STATUS_ROLLUP),
    "sql_top_order_per_buyer": (reports.run_sql_top_order_per_buyer, ref.SQL_TOP_ORDER_PER_BUYER),
    "sql_running_monthly_fee": (reports.run_sql_running_monthly_fee, ref.SQL_RUNNING_MONTHLY_FEE),
    "table_snapshot_dump": (snapshots.run_table_snapshot_dump, ref.TABLE_SNAPSHOT_DUMP),
    "dump_escape_roundtrip": (snapshots.run_dump_escape_roundtrip, ref.DUMP_ESCAPE_ROUNDTRIP),
    "refund_rate_daily": (analytics.run_refund_rate_daily, ref.REFUND_RATE_DAILY),
    "referral_chain_roots": (analytics.run_referral_chain_roots, ref.REFERRAL_CHAIN_ROOTS),
    "referral_tree_sizes": (analytics.run_referral_tree_sizes, ref.REFERRAL_TREE_SIZES),
    # The sample run log has no job with two different runs at its latest instant.
    "job_status_latest": (adhoc.run_job_status_latest, ref.JOB_STATUS_LATEST),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _canon(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def con(sample):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sample}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sample, con, name):
    job, sql = CASES[name]
    got = _canon(tuple(r) for r in job(spark, sample).collect())
    want = _canon(tuple(r) for r in con.sql(sql).fetchall())
    assert got == want
    assert not any(isinstance(x, float) and math.isnan(x) for r in got for x in r)


def test_month_read_is_newest_day_first(spark, sample):
    days = [r.day for r in backfill.run_summary_month_read(spark, sample).collect()]
    assert days == sorted(days, reverse=True) and len(days) == 31


ODD_CASES = ["daily_sales_summary", "daily_user_growth", "parse_item_dump", "parse_referral_dump",
             "dump_quarantine_report", "dump_repeated_lines", "item_latest_records", "order_item_status_changes",
             "late_item_days", "payment_channel_daily", "duplicate_payment_callbacks", "payment_reconciliation",
             "sql_top_order_per_buyer", "referral_chain_roots", "table_snapshot_dump", "dump_escape_roundtrip",
             "sales_by_buyer_channel", "stored_results_latest_per_job"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    import os

    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows sample next to the scale folders")
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    job, sql = CASES[name]
    assert _canon(tuple(r) for r in job(spark, odd).collect()) == _canon(tuple(r) for r in c.sql(sql).fetchall())
