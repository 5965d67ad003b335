"""Jobs over the text dumps: typed tables, quarantine, repeats and versions."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import records as R
from daybook.session import work_dir
from daybook.sinks import versions
from daybook.sinks.keyed_table import upsert_by_key
from daybook.sinks.layout import balanced_by_values
from daybook.sinks.quarantine import write_quarantine
from daybook.sources import dumps as D
from daybook.sources.tables import read_table

ITEM_COLUMNS = ["line_no", "id", "order_id", "buyer_id", "seller_id", "item_id", "item_name", "fee",
                "quantity", "status", "created_at"]
USER_COLUMNS = ["line_no", "id", "login", "email", "type", "status", "created_at"]
PROFILE_COLUMNS = ["line_no", "id", "user_id", "channel", "address", "created_at"]
REFERRAL_COLUMNS = ["line_no", "id", "referrer_id", "invitee_id", "status", "type", "created_at"]

TYPED = {
    "item_lines": (D.ITEMS, D.ITEM_TABLE_FIELDS, ITEM_COLUMNS),
    "user_lines": (D.USERS, D.USER_TABLE_FIELDS, USER_COLUMNS),
    "profile_lines": (D.PROFILES, D.PROFILE_TABLE_FIELDS, PROFILE_COLUMNS),
    "referral_lines": (D.REFERRALS, D.REFERRAL_TABLE_FIELDS, REFERRAL_COLUMNS),
}


# Dumps whose typed tables are read one report day at a time.
DAY_PARTITIONED = ("item_lines", "referral_lines")


def typed_rows(lines: DataFrame, table: str) -> DataFrame:
    """Well-formed typed rows of a dump (no writes), in the typed table's column order."""
    dump, fields, columns = TYPED[table]
    return D.read_dump(lines, dump, fields).select(*columns)


def ingest_dump(spark: SparkSession, lines: DataFrame, table: str, store: str,
                fields: list[D.Field] | None = None, name: str | None = None) -> DataFrame:
    """Parse a dump once into ``<store>/<name>`` (typed Parquet) and the quarantine.

    The table is replaced as a whole: days that have left the dump leave it, too.

    ``fields`` defaults to the typed table's field set; a job that reads
    fewer fields passes its own, since well-formedness depends on them.
    Items and invitations are partitioned by the created day, so daily jobs
    and backfills read only the folders of their days.  The parse is
    persisted (text kept only for malformed lines) so both writes come from
    a single scan of the dump.
    """
    dump, table_fields, table_columns = TYPED[table]
    fields = fields or table_fields
    columns = ["line_no"] + [f.name for f in fields] if fields is not table_fields else table_columns
    name = name or table
    parsed = D.parse_lines(lines, dump, fields)
    parsed = parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_quarantine(parsed, f"{store}/quarantine", table, f"ingest_{name}")
        typed = D.well_formed(parsed).select(*columns)
        if table in DAY_PARTITIONED:
            typed = typed.withColumn("created_day", F.to_date("created_at"))
            versions.replace(balanced_by_values(typed, "created_day"), f"{store}/{name}", "created_day")
        else:
            versions.replace(typed, f"{store}/{name}")
    finally:
        parsed.unpersist()
    return versions.read(spark, f"{store}/{name}").select(*columns)


def _run_ingest(spark: SparkSession, tables_dir: str, table: str, store: str | None) -> DataFrame:
    return ingest_dump(spark, read_table(spark, tables_dir, table), table, store or work_dir(spark, f"parse_{table}"))


def run_parse_item_dump(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Order-item dump to a typed table; malformed lines quarantined."""
    return _run_ingest(spark, tables_dir, "item_lines", store)


def run_parse_user_dump(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Account dump to a typed table; malformed lines quarantined."""
    return _run_ingest(spark, tables_dir, "user_lines", store)


def run_parse_profile_dump(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Profile dump to a typed table; malformed lines quarantined."""
    return _run_ingest(spark, tables_dir, "profile_lines", store)


def run_parse_referral_dump(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Invitation dump to a typed table; malformed lines quarantined."""
    return _run_ingest(spark, tables_dir, "referral_lines", store)


def run_dump_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per dump and reason, checked against the fields the daily reports read."""
    parsed = {table: D.parse_lines(read_table(spark, tables_dir, table), D.DUMPS[table], fields, keep_line=False)
              for table, fields in D.REPORT_FIELDS.items()}
    return R.quarantine_report(parsed)


def run_dump_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that a retried export wrote more than once, per dump."""
    parts = [R.repeated_lines(read_table(spark, tables_dir, t), t) for t in D.DUMPS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


ITEM_LATEST_COLUMNS = ["line_no", "order_id", "buyer_id", "seller_id", "item_id", "fee", "quantity", "status",
                       "created_at"]


def item_latest_records(item_lines: DataFrame) -> DataFrame:
    """One current record per item id (largest line_no wins) with versions and copies."""
    dump, fields, columns = TYPED["item_lines"]
    rows = D.parse_lines(item_lines, dump, fields)
    rows = rows.where(F.col("reason").isNull())
    return R.latest_records(rows, "id", ITEM_LATEST_COLUMNS, versions_of="line")


def user_latest_records(user_lines: DataFrame) -> DataFrame:
    """One current record per user id (largest line_no wins) with copies."""
    rows = typed_rows(user_lines, "user_lines")
    return R.latest_records(rows, "id", ["line_no", "login", "email", "type", "status", "created_at"])


def run_item_latest_records(spark: SparkSession, tables_dir: str, store: str | None = None,
                            exported_at: dt.datetime | None = None) -> DataFrame:
    """Merge the item dump into the typed item table keyed by id."""
    root = store or work_dir(spark, "item_latest_records")
    latest = item_latest_records(read_table(spark, tables_dir, "item_lines"))
    return upsert_by_key(spark, latest, f"{root}/items", "id", "line_no", f"{root}/_stage", exported_at)


def run_user_latest_records(spark: SparkSession, tables_dir: str, store: str | None = None,
                            exported_at: dt.datetime | None = None) -> DataFrame:
    """Merge the account dump into the typed user table keyed by id."""
    root = store or work_dir(spark, "user_latest_records")
    latest = user_latest_records(read_table(spark, tables_dir, "user_lines"))
    return upsert_by_key(spark, latest, f"{root}/users", "id", "line_no", f"{root}/_stage", exported_at)


def run_order_item_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status transitions between consecutive exports of the same item."""
    return R.status_changes(typed_rows(read_table(spark, tables_dir, "item_lines"), "item_lines"))


def run_late_item_days(spark: SparkSession, tables_dir: str, lag: int = 1) -> DataFrame:
    """Report days that received items after later days had appeared."""
    rows = D.read_dump(read_table(spark, tables_dir, "item_lines"), D.ITEMS, D.SALES_FIELDS)
    return R.late_days(rows, lag)


def run_duplicate_user_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail addresses shared by several accounts, ignoring case and outer spaces."""
    return R.shared_emails(user_latest_records(read_table(spark, tables_dir, "user_lines")))
