"""The daily summary jobs: sales, referrals and user growth for one report day.

Each job reads its dump(s), sets malformed lines aside in the quarantine,
computes the day's rows and replaces that day's partition of the summary
table.  The dump is scanned once: the parse keeps only the report day's rows
and the malformed lines, which are persisted for the two writes.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.commerce import created_on, to_day, yesterday
from daybook.operators import summaries as S
from daybook.plans.dumps import ingest_dump
from daybook.session import work_dir
from daybook.sinks import summary_tables as T
from daybook.sinks import versions
from daybook.sinks.quarantine import write_quarantine
from daybook.sources import dumps as D
from daybook.sources.tables import read_table


def _day(day) -> dt.date:
    return yesterday() if day is None else to_day(day)


def _parse_for_day(lines: DataFrame, dump: D.Dump, fields: list[D.Field], day: dt.date | None) -> DataFrame:
    """Parsed lines restricted to the malformed ones and (optionally) one day's rows."""
    parsed = D.parse_lines(lines, dump, fields)
    keep = F.col("reason").isNotNull()
    if day is not None:
        keep = keep | created_on(F.col("created_at"), day)
    # Keep the text only for malformed lines: that is all the quarantine needs.
    trimmed = parsed.where(keep).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    return trimmed.persist(StorageLevel.MEMORY_AND_DISK)


def sales_summary_job(spark: SparkSession, item_lines: DataFrame, day, store: str,
                      on_malformed: str = "quarantine") -> DataFrame:
    """Compute one day's sales summary into ``<store>/sales_summary``; quarantine into ``<store>/quarantine``.

    ``on_malformed='fail'`` stops before writing anything when the dump has
    malformed lines, instead of setting them aside.
    """
    day = _day(day)
    parsed = _parse_for_day(item_lines, D.ITEMS, D.SALES_FIELDS, day)
    try:
        if on_malformed == "fail":
            D.require_well_formed(parsed, D.ITEMS.table)
        elif on_malformed != "quarantine":
            raise ValueError(f"on_malformed must be 'quarantine' or 'fail', not {on_malformed!r}")
        write_quarantine(parsed, f"{store}/quarantine", D.ITEMS.table, "sales_summary")
        T.replace_day(S.sales_summary(D.well_formed(parsed), day), f"{store}/sales_summary", day)
    finally:
        parsed.unpersist()
    return T.read_day(spark, f"{store}/sales_summary", T.SALES_SCHEMA, S.SALES_COLUMNS, day)


def referral_summary_job(spark: SparkSession, referral_lines: DataFrame, day, store: str) -> DataFrame:
    """Compute one day's referral rows into ``<store>/referral_summary``.

    A day without invitations leaves no rows, whatever an earlier run stored.
    """
    day = _day(day)
    parsed = _parse_for_day(referral_lines, D.REFERRALS, D.REFERRAL_SUMMARY_FIELDS, day)
    try:
        write_quarantine(parsed, f"{store}/quarantine", D.REFERRALS.table, "referral_summary")
        T.replace_day(S.referral_summary(D.well_formed(parsed), day), f"{store}/referral_summary", day)
    finally:
        parsed.unpersist()
    return T.read_day(spark, f"{store}/referral_summary", T.REFERRAL_SCHEMA, S.REFERRAL_COLUMNS, day)


def user_growth_job(spark: SparkSession, user_lines: DataFrame, profile_lines: DataFrame, day, store: str,
                    profile_key: str = "user_id") -> DataFrame:
    """Compute one day's user growth rows into ``<store>/user_growth``.

    ``profile_key='id'`` reproduces the legacy pairing, which matched users
    with profiles by the profile's own id.
    """
    day = _day(day)
    profile_fields = D.USER_GROWTH_PROFILE_FIELDS if profile_key == "user_id" else D.PROFILE_ID_JOIN_FIELDS
    users = D.parse_lines(user_lines, D.USERS, D.USER_GROWTH_USER_FIELDS)
    profiles = D.parse_lines(profile_lines, D.PROFILES, profile_fields)
    write_quarantine(users, f"{store}/quarantine", D.USERS.table, "user_growth")
    write_quarantine(profiles, f"{store}/quarantine", D.PROFILES.table, "user_growth")
    pairs = S.user_pairs(D.well_formed(users), D.well_formed(profiles), profile_key)
    T.replace_day(S.user_growth(pairs, day), f"{store}/user_growth", day)
    return T.read_day(spark, f"{store}/user_growth", T.USER_GROWTH_SCHEMA, S.USER_GROWTH_COLUMNS, day)


def run_daily_sales_summary(spark: SparkSession, tables_dir: str, day=None, store: str | None = None):
    """Sales summary of ``day`` from ``item_lines``; returns the stored row."""
    return sales_summary_job(spark, read_table(spark, tables_dir, "item_lines"), day,
                             store or work_dir(spark, "daily_sales_summary"))


def run_daily_referral_summary(spark: SparkSession, tables_dir: str, day=None, store: str | None = None):
    """Referral summary of ``day`` from ``referral_lines``; returns the stored rows."""
    return referral_summary_job(spark, read_table(spark, tables_dir, "referral_lines"), day,
                                store or work_dir(spark, "daily_referral_summary"))


def run_daily_user_growth(spark: SparkSession, tables_dir: str, day=None, store: str | None = None):
    """User growth of ``day`` pairing users with profiles on the profile's user_id."""
    return user_growth_job(spark, read_table(spark, tables_dir, "user_lines"),
                           read_table(spark, tables_dir, "profile_lines"), day,
                           store or work_dir(spark, "daily_user_growth"))


def run_daily_user_growth_profile_id_join(spark: SparkSession, tables_dir: str, day=None,
                                          store: str | None = None):
    """User growth with the legacy pairing: profiles matched on their own id."""
    return user_growth_job(spark, read_table(spark, tables_dir, "user_lines"),
                           read_table(spark, tables_dir, "profile_lines"), day,
                           store or work_dir(spark, "daily_user_growth_profile_id_join"), profile_key="id")


def run_nightly_reports(spark: SparkSession, dump_dir: str, day=None, store: str | None = None) -> DataFrame:
    """All three daily reports of ``day`` from a folder of plain text dumps, ``<dump_dir>/<table>``.

    Each report replaces its day below ``store``. Returns one row per report
    row and measure: ``report, year_month, day, group_key, measure, value``,
    where ``group_key`` is the invitation type or the channel group.
    """
    day = _day(day)
    store = store or work_dir(spark, "nightly_reports")
    lines = {table: D.read_text_dump(spark, f"{dump_dir.rstrip('/')}/{table}") for table in D.DUMPS}
    reports = [
        ("sales", None, sales_summary_job(spark, lines["item_lines"], day, store)),
        ("referrals", "type", referral_summary_job(spark, lines["referral_lines"], day, store)),
        ("users", "channel", user_growth_job(spark, lines["user_lines"], lines["profile_lines"], day, store))]
    parts = []
    for name, group, rows in reports:
        measures = [c for c in rows.columns if c not in ("year_month", "day", group)]
        pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("value")) for m in measures])
        key = F.col(group) if group else F.lit(None)
        parts.append(rows.select(F.lit(name).alias("report"), "year_month", "day", key.cast("int").alias("group_key"),
                                 F.inline(pairs)))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def sales_summary_from_items(spark: SparkSession, items_path: str, day, store: str) -> DataFrame:
    """Sales summary of ``day`` from a typed item table kept by created day.

    The scan lists and reads only that day's folder: the production path once
    the dump is ingested, instead of rescanning the whole text dump every day.
    The table must be ingested with the fields of the sales report, so that a
    line counts here whenever it counts in the report from the dump.
    """
    day = _day(day)
    items = versions.read(spark, items_path).where(F.col("created_day") == F.lit(day))
    T.replace_day(S.sales_summary(items, day), f"{store}/sales_summary", day)
    return T.read_day(spark, f"{store}/sales_summary", T.SALES_SCHEMA, S.SALES_COLUMNS, day)


def run_sales_summary_from_items(spark: SparkSession, tables_dir: str, day=None, store: str | None = None):
    """Ingest the item dump once, then report ``day`` from that day's part of the typed table."""
    store = store or work_dir(spark, "sales_summary_from_items")
    ingest_dump(spark, read_table(spark, tables_dir, "item_lines"), "item_lines", store, D.SALES_FIELDS, "sales_items")
    return sales_summary_from_items(spark, f"{store}/sales_items", day, store)


def referral_summary_from_invitations(spark: SparkSession, invitations_path: str, day, store: str) -> DataFrame:
    """Referral summary of ``day`` from the day-partitioned typed invitation table (one folder read)."""
    day = _day(day)
    rows = versions.read(spark, invitations_path).where(F.col("created_day") == F.lit(day))
    T.replace_day(S.referral_summary(rows, day), f"{store}/referral_summary", day)
    return T.read_day(spark, f"{store}/referral_summary", T.REFERRAL_SCHEMA, S.REFERRAL_COLUMNS, day)


def user_growth_from_tables(spark: SparkSession, users_path: str, profiles_path: str, day, store: str,
                            profile_key: str = "user_id") -> DataFrame:
    """User growth of ``day`` from typed account and profile tables.

    Growth is cumulative, so both tables are read whole; only the needed
    columns reach the join (column pruning on Parquet).
    """
    day = _day(day)
    users = versions.read(spark, users_path).select("id", "status", "created_at")
    profiles = versions.read(spark, profiles_path).select(profile_key, "channel")
    T.replace_day(S.user_growth(S.user_pairs(users, profiles, profile_key), day), f"{store}/user_growth", day)
    return T.read_day(spark, f"{store}/user_growth", T.USER_GROWTH_SCHEMA, S.USER_GROWTH_COLUMNS, day)
