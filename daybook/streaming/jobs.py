"""Streaming jobs: sales, referrals, user growth, item ingest, hourly top items, payments."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from daybook.functions.commerce import channel_group, day_of_month, is_paid, year_month
from daybook.operators import summaries as S
from daybook.operators.payments import normalised_channel
from daybook.sinks import summary_tables as ST
from daybook.sinks.layout import by_partition_values
from daybook.sources import dumps as D

LINE_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())])


#: A day with more rows than this in one micro-batch is written by several tasks.
ROWS_PER_FILE = 1_000_000


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's partition of a table."""
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def _write_days(df: DataFrame, path: str, batch_id: int) -> list[dt.date]:
    """Replace this batch's part of each day in a partials table; return the days it has."""
    rows = {r["day"]: r["count"] for r in df.groupBy("day").count().collect()}
    peaks = [day for day, count in rows.items() if count > ROWS_PER_FILE]
    files = -(-max(rows.values(), default=0) // ROWS_PER_FILE)
    share = F.when(F.col("day").isin(peaks), F.pmod(F.xxhash64(*df.columns), F.lit(max(files, 1)))).otherwise(0)
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    (by_partition_values(out, "day", share).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch_id").parquet(path))
    return sorted(rows)


def _read_days(spark: SparkSession, path: str, days: list[dt.date]) -> DataFrame:
    """Partials of the given days, all of which have some; only their folders are listed."""
    return spark.read.option("basePath", path).parquet(*[f"{path}/day={day}" for day in days])


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _parsed(batch: DataFrame, dump: D.Dump, fields: list[D.Field]) -> DataFrame:
    """A micro-batch's lines, parsed once for all tables; only malformed ones keep their text."""
    parsed = D.parse_lines(batch, dump, fields)
    return parsed.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).persist(StorageLevel.MEMORY_AND_DISK)


def _quarantine_batch(parsed: DataFrame, path: str, batch_id: int) -> None:
    bad = D.quarantined(parsed)
    _write_batch(bad, path, batch_id)


# -- sales summary ----------------------------------------------------------------------------------------------

def _order_partials(rows: DataFrame) -> DataFrame:
    """What a micro-batch adds to each order, per day."""
    paid = is_paid(F.col("status"))
    return rows.groupBy(F.to_date("created_at").alias("day"), "order_id").agg(
        F.sum("fee").alias("fee"), F.sum("quantity").alias("quantity"),
        F.sum(F.when(paid, F.col("fee"))).alias("paid_fee"),
        F.sum(F.when(paid, F.col("quantity"))).alias("paid_quantity"),
        F.max(paid).alias("paid"))


def _sales_rows(partials: DataFrame) -> DataFrame:
    """Sales summary rows of the days in ``partials``."""
    orders = partials.groupBy("day", "order_id").agg(
        F.sum("fee").alias("gmv"), F.sum("quantity").alias("gross_item"), F.sum("paid_fee").alias("deal"),
        F.sum("paid_quantity").alias("deal_item"), F.max("paid").cast("int").alias("paid_order"))
    per_day = orders.groupBy("day").agg(
        F.sum("gmv").alias("gmv"), F.count(F.lit(1)).alias("gross_order"),
        F.sum("gross_item").alias("gross_item"), F.coalesce(F.sum("deal"), F.lit(0)).alias("deal"),
        F.sum("paid_order").alias("deal_order"), F.coalesce(F.sum("deal_item"), F.lit(0)).alias("deal_item"))
    return per_day.select(
        year_month(F.col("day")).alias("year_month"), day_of_month(F.col("day")).alias("day"),
        F.col("gmv").cast("bigint").alias("gmv"), "gross_order", F.col("gross_item").cast("bigint").alias("gross_item"),
        F.col("deal").cast("bigint").alias("deal"),
        S.per_order(F.col("deal"), F.col("deal_order")).cast("bigint").alias("per_order"),
        F.col("deal_order").cast("bigint").alias("deal_order"), F.col("deal_item").cast("bigint").alias("deal_item"))


def _update_sales(rows: DataFrame, store: str, batch_id: int) -> None:
    """Add a micro-batch's well-formed lines to the sales summary."""
    spark = rows.sparkSession
    partial = _order_partials(rows.where(F.col("created_at").isNotNull())).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = _write_days(partial, f"{store}/order_partials", batch_id)
    finally:
        partial.unpersist()
    if days:
        ST.write_days(_sales_rows(_read_days(spark, f"{store}/order_partials", days)), f"{store}/sales_summary")


def start_sales_summary(lines: DataFrame, store: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``<store>/sales_summary`` current while item lines stream in."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed(batch, D.ITEMS, D.SALES_FIELDS)
        try:
            _quarantine_batch(parsed, f"{store}/quarantine", batch_id)
            _update_sales(D.well_formed(parsed), store, batch_id)
        finally:
            parsed.unpersist()

    return _start(lines, handle, checkpoint, trigger)


def read_sales_summary(spark: SparkSession, store: str) -> DataFrame:
    return ST.read_table(spark, f"{store}/sales_summary", ST.SALES_SCHEMA, S.SALES_COLUMNS)


# -- referral summary -------------------------------------------------------------------------------------------

def start_referral_summary(lines: DataFrame, store: str, checkpoint: str, trigger: dict | None = None):
    """Keep ``<store>/referral_summary`` current while invitation lines stream in."""
    spark = lines.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed(batch, D.REFERRALS, D.REFERRAL_SUMMARY_FIELDS)
        try:
            _quarantine_batch(parsed, f"{store}/quarantine", batch_id)
            rows = D.well_formed(parsed).where(F.col("created_at").isNotNull())
            partial = rows.groupBy(F.to_date("created_at").alias("day"), "type").agg(
                F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == 1).alias("registered"),
                F.count_if(F.col("status") == 2).alias("activated")).persist(StorageLevel.MEMORY_AND_DISK)
            days = _write_days(partial, f"{store}/referral_partials", batch_id)
            partial.unpersist()
        finally:
            parsed.unpersist()
        if not days:
            return
        per_day = _read_days(spark, f"{store}/referral_partials", days).groupBy("day", "type").agg(
            F.sum("total").alias("total"), F.sum("registered").alias("registered"),
            F.sum("activated").alias("activated"))
        ST.write_days(per_day.select(
            year_month(F.col("day")).alias("year_month"), day_of_month(F.col("day")).alias("day"), "type",
            F.col("total").cast("bigint").alias("total"), F.col("registered").cast("bigint").alias("registered"),
            F.col("activated").cast("bigint").alias("activated")), f"{store}/referral_summary")

    return _start(lines, handle, checkpoint, trigger)


def read_referral_summary(spark: SparkSession, store: str) -> DataFrame:
    return ST.read_table(spark, f"{store}/referral_summary", ST.REFERRAL_SCHEMA, S.REFERRAL_COLUMNS)


# -- item ingest ------------------------------------------------------------------------------------------------

ITEM_COLUMNS = ["line_no", "id", "order_id", "buyer_id", "seller_id", "item_id", "item_name", "fee",
                "quantity", "status", "created_at"]


def start_item_ingest(lines: DataFrame, store: str, checkpoint: str, trigger: dict | None = None):
    """Append typed item rows to ``<store>/items`` and malformed lines to ``<store>/quarantine``, exactly once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed(batch, D.ITEMS, D.ITEM_TABLE_FIELDS)
        try:
            _quarantine_batch(parsed, f"{store}/quarantine", batch_id)
            _write_batch(D.well_formed(parsed).select(*ITEM_COLUMNS), f"{store}/items", batch_id)
        finally:
            parsed.unpersist()

    return _start(lines, handle, checkpoint, trigger)


def start_item_tables(lines: DataFrame, store: str, checkpoint: str, trigger: dict | None = None,
                      written: Callable[[int, str], None] | None = None) -> StreamingQuery:
    """Feed the item table, the quarantine and the sales summary below ``store`` from one stream.

    Each step of a batch replaces what an earlier attempt at the same batch wrote, so a
    stream that stops anywhere goes on from its checkpoint without losing or repeating a
    line. ``written`` is called with the batch and the table after each step.
    """
    told = written or (lambda batch_id, table: None)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = _parsed(batch, D.ITEMS, D.ITEM_TABLE_FIELDS)
        try:
            _write_batch(D.well_formed(parsed).select(*ITEM_COLUMNS), f"{store}/items", batch_id)
            told(batch_id, "items")
            _quarantine_batch(parsed, f"{store}/quarantine", batch_id)
            told(batch_id, "quarantine")
            # The summary reads fewer fields, so it counts some lines that the item table rejects.
            regained = D.read_dump(D.quarantined(parsed), D.ITEMS, D.SALES_FIELDS)
            _update_sales(D.well_formed(parsed).select(*regained.columns).unionByName(regained), store, batch_id)
            told(batch_id, "summary")
        finally:
            parsed.unpersist()

    return _start(lines, handle, checkpoint, trigger)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema("line_no long, line string, reason string").parquet(f"{store}/quarantine")


def read_items(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/items").select(*ITEM_COLUMNS)


# -- hourly top items -------------------------------------------------------------------------------------------

def start_hourly_top_items(lines: DataFrame, store: str, checkpoint: str, k: int = 3,
                           trigger: dict | None = None) -> StreamingQuery:
    """Per clock hour, the ``k`` items with the most paid units, kept in ``<store>/hourly_top_items``."""
    spark = lines.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = D.read_dump(batch, D.ITEMS, D.ITEM_TABLE_FIELDS).where(
            F.col("created_at").isNotNull() & is_paid(F.col("status")))
        hour = F.date_trunc("hour", F.col("created_at")).cast("timestamp_ntz")
        partial = rows.groupBy(F.to_date("created_at").alias("day"), hour.alias("window_start"), "item_id").agg(
            F.sum("quantity").alias("units"))
        partial = partial.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = _write_days(partial, f"{store}/item_partials", batch_id)
        finally:
            partial.unpersist()
        if not days:
            return
        units = _read_days(spark, f"{store}/item_partials", days).groupBy("day", "window_start", "item_id").agg(
            F.sum("units").alias("units"))
        w = Window.partitionBy("window_start").orderBy(F.desc("units"), F.asc("item_id"))
        top = units.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
        (by_partition_values(top.select("day", "window_start", "rank", "item_id",
                                        F.col("units").cast("bigint").alias("units")), "day")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
         .parquet(f"{store}/hourly_top_items"))

    return _start(lines, handle, checkpoint, trigger)


def read_hourly_top_items(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/hourly_top_items").select("window_start", "rank", "item_id", "units")


# -- payments per day and channel -------------------------------------------------------------------------------

def start_payment_channel_daily(pays: DataFrame, store: str, checkpoint: str, trigger: dict | None = None):
    """Successful payments per day and channel, each gateway number counted once.

    The first payment of each gateway number lives in the streaming state store
    (checkpointed, hash-partitioned by pay_no), so a duplicate callback
    arriving any time later, even after a restart, is recognised: a number
    counts in the batch that holds its first and its latest record so far.
    """
    spark = pays.sparkSession
    ok = pays.where((F.col("status") == 1) & F.col("paid_at").isNotNull()).select(
        "pay_no", "id", F.col("paid_at").cast("timestamp_ntz").alias("paid_at"), "channel", "amount",
        F.current_timestamp().alias("batch_time"))
    known = ok.groupBy("pay_no").agg(
        F.min_by(F.struct("id", "paid_at", "channel", "amount"), F.struct("batch_time", "id")).alias("first"),
        F.min("batch_time").alias("began"), F.max("batch_time").alias("latest"))
    firsts = known.where("began = latest").select("pay_no", "first.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", F.to_date("paid_at")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            days = _write_days(rows, f"{store}/first_payments", batch_id)
        finally:
            rows.unpersist()
        if not days:
            return
        per_day = _read_days(spark, f"{store}/first_payments", days).groupBy(
            "day", normalised_channel(F.col("channel")).alias("channel")).agg(
            F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
        (by_partition_values(per_day, "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(f"{store}/payment_channel_daily"))

    return _start(firsts, handle, checkpoint, trigger, "update")


def read_payment_channel_daily(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/payment_channel_daily").select("day", "channel", "payments", "amount")


# -- user growth ------------------------------------------------------------------------------------------------

def start_user_growth(user_lines: DataFrame, profile_lines: DataFrame, store: str, checkpoint: str,
                      start: dt.date, end: dt.date, trigger: dict | None = None) -> StreamingQuery:
    """Daily user growth per channel group while accounts and profiles stream in.

    A stream-stream inner join pairs active users with profiles whichever
    side arrives first (both sides stay in the join state, since a pair
    counts however late it completes).  Each batch's new pairs are counted
    per (created day, group) into partials; the growth rows of the range are
    rebuilt from those counts, which are bounded by days x groups.
    """
    spark = user_lines.sparkSession
    users = D.read_dump(user_lines, D.USERS, D.USER_GROWTH_USER_FIELDS)
    profiles = D.read_dump(profile_lines, D.PROFILES, D.USER_GROWTH_PROFILE_FIELDS)
    active = users.where(F.col("status") == 1).select(F.col("id").alias("uid"), "created_at")
    prof = profiles.select(F.col("user_id").alias("pid"), "channel")
    pairs = active.join(prof, F.expr("uid = pid"), "inner").select("created_at", "channel")

    def handle(batch: DataFrame, batch_id: int) -> None:
        grouped = batch.select(F.inline(F.array(F.struct(
            "created_at", channel_group(F.col("channel")).alias("channel")))))
        counts = grouped.groupBy(F.to_date("created_at").alias("created_day"), "channel").agg(
            F.count(F.lit(1)).alias("pairs"))
        counts.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{store}/pair_counts")
        totals = spark.read.schema("created_day date, channel int, pairs bigint, batch_id bigint").parquet(
            f"{store}/pair_counts").groupBy("created_day", "channel").agg(
            F.sum("pairs").alias("pairs"))
        rows = _growth_rows(totals, start, end)
        ST.write_days(rows, f"{store}/user_growth")

    return _start(pairs, handle, checkpoint, trigger)


def _growth_rows(counts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Running totals per group and day from pair counts per (created day, group)."""
    groups = counts.select("channel").distinct()
    grid = groups.select("channel", F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day")))
                         .alias("created_day"))
    opening = counts.where(F.col("created_day") < F.lit(start)).groupBy("channel").agg(F.sum("pairs").alias("opening"))
    daily = grid.join(counts, ["channel", "created_day"], "left").join(opening, "channel", "left")
    running = Window.partitionBy("channel").orderBy("created_day").rowsBetween(Window.unboundedPreceding, 0)
    new = F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint")
    return daily.select(
        year_month(F.col("created_day")).alias("year_month"), day_of_month(F.col("created_day")).alias("day"),
        "channel", (F.coalesce(F.col("opening"), F.lit(0)) + F.sum(new).over(running)).cast("bigint").alias("total"),
        new.alias("net_increase"))


def read_user_growth(spark: SparkSession, store: str) -> DataFrame:
    return ST.read_table(spark, f"{store}/user_growth", ST.USER_GROWTH_SCHEMA, S.USER_GROWTH_COLUMNS)


# -- sales with a lateness cutoff -------------------------------------------------------------------------------

CLOCK_SCHEMA = "clock timestamp_ntz, open_days array<date>"


def start_sales_with_cutoff(lines: DataFrame, store: str, checkpoint: str, allowance: dt.timedelta = dt.timedelta(days=1),
                            clock_share: float = 0.95, trigger: dict | None = None) -> StreamingQuery:
    """Daily sales summary that finalises each day once the stream is ``allowance`` past it.

    The stream's clock is the moment by which ``clock_share`` of a micro-batch's
    lines were created, and never runs back. A few lines dated far ahead
    therefore do not move it, as they would move an event-time watermark, which
    follows the latest line. A day that ends ``allowance`` before the clock gets
    its row once; lines that arrive for it in later batches go to
    ``<store>/late_lines``.

    Each batch keeps its clock and the days still open, so a replayed batch
    starts from what the one before it left.
    """
    spark = lines.sparkSession

    def first_open(clock: dt.datetime | None) -> dt.date:
        return dt.date.min if clock is None else (clock - allowance).date()

    def handle(batch: DataFrame, batch_id: int) -> None:
        clock, waiting = None, []
        if batch_id > 0:
            clock, waiting = spark.read.schema(CLOCK_SCHEMA).parquet(f"{store}/clock/batch_id={batch_id - 1}").first()
        parsed = _parsed(batch, D.ITEMS, D.SALES_FIELDS)
        try:
            _quarantine_batch(parsed, f"{store}/quarantine", batch_id)
            rows = D.well_formed(parsed).where(F.col("created_at").isNotNull())
            reached = rows.agg(F.percentile_approx("created_at", clock_share, 10_000)).first()[0]
            late = F.to_date("created_at") < F.lit(first_open(clock).isoformat()).cast("date")
            _write_batch(rows.where(late), f"{store}/late_lines", batch_id)
            partial = _order_partials(rows.where(~late)).persist(StorageLevel.MEMORY_AND_DISK)
            waiting = sorted({*waiting, *_write_days(partial, f"{store}/order_partials", batch_id)})
            partial.unpersist()
        finally:
            parsed.unpersist()
        clock = max((c for c in (clock, reached) if c is not None), default=None)
        final = [day for day in waiting if day < first_open(clock)]
        if final:
            ST.write_days(_sales_rows(_read_days(spark, f"{store}/order_partials", final)), f"{store}/sales_summary")
        state = spark.createDataFrame([(clock, waiting[len(final):])], CLOCK_SCHEMA)
        state.coalesce(1).write.mode("overwrite").parquet(f"{store}/clock/batch_id={batch_id}")

    return _start(lines, handle, checkpoint, trigger)


def read_late_days(spark: SparkSession, store: str) -> DataFrame:
    """Lines and money per day that arrived after the day was final: ``day, lines, fee``."""
    late = spark.read.schema("created_at timestamp_ntz, fee bigint").parquet(f"{store}/late_lines")
    return late.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("fee").alias("fee"))
