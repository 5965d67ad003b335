"""Jobs that look after dumps, snapshots and stored results, and help support staff."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.dump_text import valid_datetime
from daybook.operators import dump_care
from daybook.operators.changes import result_changes, row_changes
from daybook.operators.records import latest_records
from daybook.operators.rings import ring_accounts
from daybook.operators.timelines import order_timeline
from daybook.plans.customers import latest_invitations
from daybook.plans.dumps import user_latest_records
from daybook.session import checkpoint_root, parallelism, work_dir
from daybook.sinks import versions
from daybook.sources import dumps as D
from daybook.sources.tables import read_table

#: Number of fields of a whole record.
RECORD_FIELDS = {"item_lines": 23, "user_lines": 9, "profile_lines": 17, "referral_lines": 15}

#: Personal fields of each dump by the position of the account id they belong to, and what the daily reports read.
PERSONAL = {
    "user_lines": ({0: range(1, 5)}, D.USER_GROWTH_USER_FIELDS),
    "profile_lines": ({1: range(2, 14)}, D.USER_GROWTH_PROFILE_FIELDS),
    "item_lines": ({2: range(13, 14)}, D.SALES_FIELDS),
    "referral_lines": ({1: range(2, 3), 4: range(3, 4)}, D.REFERRAL_SUMMARY_FIELDS),
}
DELETED = -2

#: Records that one task sorts for the timelines of orders, which bounds its memory however large the tables are.
RECORDS_PER_TASK = 200_000


def store_row_changes(old: DataFrame, new: DataFrame, key: str, path: str) -> DataFrame:
    """Write what changed between two snapshots to ``path``, with the full new rows, for later jobs to apply."""
    versions.replace(row_changes(old, new, key), path)
    return versions.read(new.sparkSession, path)


def run_order_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything that happened to each order, for support staff answering a buyer."""
    orders, pays, lines = (read_table(spark, tables_dir, name) for name in ("shop_orders", "order_pays", "item_lines"))
    tasks = (orders.count() + pays.count() + lines.count()) // RECORDS_PER_TASK
    if tasks <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        tasks = None
    fields = [*D.ITEM_TABLE_FIELDS, *D.ITEMS.pick("delivered_at")]
    versions_of_items = D.read_dump(lines, D.ITEMS, fields).select("line_no", "id", "order_id", "delivered_at")
    if tasks:
        versions_of_items = versions_of_items.repartition(tasks, "id")
    items = latest_records(versions_of_items, "id", ["order_id", "delivered_at"])
    delivered = F.when(valid_datetime(F.col("delivered_at")), F.col("delivered_at").try_cast("timestamp_ntz"))
    return order_timeline(orders, pays, items.withColumn("delivered_at", delivered), tasks)


def run_invitation_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that invited each other in a circle and may collect rewards without bringing anyone new."""
    return ring_accounts(latest_invitations(read_table(spark, tables_dir, "referral_lines")))


def run_stored_result_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News in each stored query result since the job's previous good run."""
    return result_changes(read_table(spark, tables_dir, "stored_results"))


def run_dump_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every field of the four headerless dumps holds."""
    return reduce(DataFrame.unionByName, [
        dump_care.field_profile(read_table(spark, tables_dir, table), table) for table in D.DUMPS])


def run_split_record_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that a line break cut into several dump lines, put together again."""
    return reduce(DataFrame.unionByName, [
        dump_care.recovered_records(read_table(spark, tables_dir, table), dump, RECORD_FIELDS[table], D.REPORT_FIELDS[table])
        for table, dump in D.DUMPS.items()])


def erase_deleted_accounts(dumps: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the four dumps below ``root`` as text without personal data of deleted accounts.

    The new dumps keep the order of lines, and the daily reports read the same from them as from the old
    ones. Returns ``dump``, ``line_no`` (of the old dump) and ``line``.
    """
    checkpoint_root(dumps["user_lines"].sparkSession)
    deleted = user_latest_records(dumps["user_lines"]).where(F.col("status") == DELETED).select("id").checkpoint()
    taken_at = dt.datetime.now().strftime("%Y%m%dT%H%M%S%f")
    erased = []
    for table, (personal, read) in PERSONAL.items():
        lines = dump_care.erased_lines(dumps[table], D.DUMPS[table], read, personal, deleted)
        lines.repartitionByRange(parallelism(lines.sparkSession), "line_no").sortWithinPartitions("line_no") \
            .select("line").write.text(f"{root}/{table}/snapshot={taken_at}")
        erased.append(lines.select(F.lit(table).alias("dump"), "line_no", "line"))
    return reduce(DataFrame.unionByName, erased)


def run_erase_deleted_accounts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The four dumps without the personal data of deleted accounts."""
    return erase_deleted_accounts({table: read_table(spark, tables_dir, table) for table in D.DUMPS},
                                  root or work_dir(spark, "erased_dumps"))
