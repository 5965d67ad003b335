"""Backfills and maintenance of the summary tables.

A backfill parses its dump once (quarantining malformed lines), computes the
summary rows of the whole range in one aggregation, checkpoints those rows
(one per day and key, so they are small) and writes them a chunk of days at
a time.  Days already present in the table are skipped, so a restart after a
stop finishes the range and writes each day exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.commerce import to_day
from daybook.operators import summaries as S
from daybook.plans.daily import sales_summary_job
from daybook.sinks.quarantine import write_quarantine
from daybook.session import checkpoint_root, work_dir
from daybook.sinks import summary_tables as T
from daybook.sinks import versions
from daybook.sources import dumps as D
from daybook.sources.tables import read_table

# Days written per commit of a backfill.
CHUNK_DAYS = 31
# The user-growth backfill's default range: the business span of the shop.
GROWTH_START, GROWTH_END = dt.date(2015, 1, 1), dt.date(2015, 6, 30)


def _day_range(rows: DataFrame, start, end) -> tuple[dt.date, dt.date] | None:
    """``(start, end)``; missing ends default to the first / last created day of ``rows``."""
    if start is not None and end is not None:
        return to_day(start), to_day(end)
    lo, hi = rows.agg(F.min("created_at"), F.max("created_at")).first()
    if lo is None:
        return None
    return (to_day(start) if start is not None else lo.date(), to_day(end) if end is not None else hi.date())


def _written_days(spark: SparkSession, path: str, schema) -> set[tuple[int, int]]:
    """(year_month, day) pairs already in the table; empty when there is no table yet."""
    if versions.latest(spark, path) is None:
        return set()
    return {tuple(r) for r in T.read_table(spark, path, schema, ["year_month", "day"]).distinct().collect()}


def _chunks(start: dt.date, end: dt.date, size: int) -> list[tuple[dt.date, dt.date]]:
    out, lo = [], start
    while lo <= end:
        hi = min(end, lo + dt.timedelta(days=size - 1))
        out.append((lo, hi))
        lo = hi + dt.timedelta(days=1)
    return out


def write_range(spark: SparkSession, rows: DataFrame, path: str, schema, start: dt.date, end: dt.date,
                chunk_days: int = CHUNK_DAYS) -> None:
    """Write summary rows chunk by chunk, skipping days the table already holds."""
    checkpoint_root(spark)
    # Summary rows are one per day and key: bounded by the calendar.
    rows = rows.checkpoint()
    done = _written_days(spark, path, schema)
    for lo, hi in _chunks(start, end, chunk_days):
        todo = [d for d in (lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1))
                if (d.year * 100 + d.month, d.day) not in done]
        if not todo:
            continue
        wanted = F.struct(F.col("year_month"), F.col("day")).isin(
            *[F.struct(F.lit(d.year * 100 + d.month), F.lit(d.day)) for d in todo])
        chunk = rows.where(wanted)
        T.write_days(chunk, path)


def _read_range(spark: SparkSession, path: str, schema, columns: list[str], start: dt.date, end: dt.date):
    lo, hi = start.year * 10000 + start.month * 100 + start.day, end.year * 10000 + end.month * 100 + end.day
    key = F.col("year_month") * 100 + F.col("day")
    return T.read_table(spark, path, schema, columns).where((key >= lo) & (key <= hi))


def _parsed_once(spark: SparkSession, lines: DataFrame, dump: D.Dump, fields: list[D.Field], store: str):
    """Parse a dump once, quarantine its malformed lines and keep the typed rows for the caller."""
    parsed = D.parse_lines(lines, dump, fields)
    parsed = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    write_quarantine(parsed, f"{store}/quarantine", dump.table, "backfill")
    return parsed


def sales_backfill_job(spark: SparkSession, item_lines: DataFrame, store: str, start=None, end=None) -> DataFrame:
    """Sales summary rows for every day of ``[start, end]`` into ``<store>/sales_summary``."""
    parsed = _parsed_once(spark, item_lines, D.ITEMS, D.SALES_FIELDS, store)
    try:
        items = D.well_formed(parsed)
        span = _day_range(items, start, end)
        if span is None:
            return spark.createDataFrame([], T.SALES_SCHEMA).select(*S.SALES_COLUMNS)
        lo, hi = span
        path = f"{store}/sales_summary"
        write_range(spark, S.sales_summary_range(items, lo, hi), path, T.SALES_SCHEMA, lo, hi)
    finally:
        parsed.unpersist()
    return _read_range(spark, path, T.SALES_SCHEMA, S.SALES_COLUMNS, lo, hi)


def referral_backfill_job(spark: SparkSession, referral_lines: DataFrame, store: str, start=None, end=None):
    """Referral summary rows for every day of ``[start, end]`` into ``<store>/referral_summary``."""
    parsed = _parsed_once(spark, referral_lines, D.REFERRALS, D.REFERRAL_SUMMARY_FIELDS, store)
    try:
        refs = D.well_formed(parsed)
        span = _day_range(refs, start, end)
        if span is None:
            return spark.createDataFrame([], T.REFERRAL_SCHEMA).select(*S.REFERRAL_COLUMNS)
        lo, hi = span
        path = f"{store}/referral_summary"
        write_range(spark, S.referral_summary_range(refs, lo, hi), path, T.REFERRAL_SCHEMA, lo, hi)
    finally:
        parsed.unpersist()
    return _read_range(spark, path, T.REFERRAL_SCHEMA, S.REFERRAL_COLUMNS, lo, hi)


def user_growth_backfill_job(spark: SparkSession, user_lines: DataFrame, profile_lines: DataFrame, store: str,
                             start=GROWTH_START, end=GROWTH_END) -> DataFrame:
    """Running total and new active users per channel group for every day of the range."""
    start, end = to_day(start), to_day(end)
    users = D.parse_lines(user_lines, D.USERS, D.USER_GROWTH_USER_FIELDS)
    profiles = D.parse_lines(profile_lines, D.PROFILES, D.USER_GROWTH_PROFILE_FIELDS)
    pairs = S.user_pairs(D.well_formed(users), D.well_formed(profiles))
    rows = S.user_growth_range(pairs, start, end)
    path = f"{store}/user_growth"
    write_range(spark, rows, path, T.USER_GROWTH_SCHEMA, start, end)
    return _read_range(spark, path, T.USER_GROWTH_SCHEMA, S.USER_GROWTH_COLUMNS, start, end)


def rerun_sales_day(spark: SparkSession, item_lines: DataFrame, store: str, day) -> DataFrame:
    """Recompute one day of an existing sales summary table; other days stay as they are."""
    sales_summary_job(spark, item_lines, day, store)
    return T.read_table(spark, f"{store}/sales_summary", T.SALES_SCHEMA, S.SALES_COLUMNS)


def run_sales_summary_backfill(spark: SparkSession, tables_dir: str, start=None, end=None,
                               store: str | None = None) -> DataFrame:
    """Sales summary for every day between the first and last created day of the dump."""
    return sales_backfill_job(spark, read_table(spark, tables_dir, "item_lines"),
                              store or work_dir(spark, "sales_summary_backfill"), start, end)


def run_referral_summary_backfill(spark: SparkSession, tables_dir: str, start=None, end=None,
                                  store: str | None = None) -> DataFrame:
    """Referral summary for every day between the first and last created day of the dump."""
    return referral_backfill_job(spark, read_table(spark, tables_dir, "referral_lines"),
                                 store or work_dir(spark, "referral_summary_backfill"), start, end)


def run_user_growth_backfill(spark: SparkSession, tables_dir: str, start=GROWTH_START, end=GROWTH_END,
                             store: str | None = None) -> DataFrame:
    """User growth for every day of the range, running totals included."""
    return user_growth_backfill_job(spark, read_table(spark, tables_dir, "user_lines"),
                                    read_table(spark, tables_dir, "profile_lines"),
                                    store or work_dir(spark, "user_growth_backfill"), start, end)


def run_summary_month_read(spark: SparkSession, tables_dir: str, year_month: int = 201503,
                           store: str | None = None) -> DataFrame:
    """Build the sales summary table for the business span, then read one month newest day first."""
    root = store or work_dir(spark, "summary_month_read")
    sales_backfill_job(spark, read_table(spark, tables_dir, "item_lines"), root, GROWTH_START, GROWTH_END)
    return T.read_month(spark, f"{root}/sales_summary", T.SALES_SCHEMA, S.SALES_COLUMNS, year_month)
