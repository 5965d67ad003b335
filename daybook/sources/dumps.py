"""Typed reading of the four text dumps, with a quarantine for bad lines.

Each dump arrives as a table of ``(line_no, line)``.  A job names the fields
it reads; a line is well-formed for that job when it has at least the dump's
minimum number of fields and every field the job reads is valid.  Parsing is a
narrow projection (no shuffle), so it runs at scan speed on any cluster size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daybook.functions.dump_text import (
    field, integer_field, split_raw, to_datetime, to_integer, valid_datetime, valid_integer)
from daybook.sinks import versions

# Field kinds: "long" and "int" are required integers, "long_or_null" is an
# integer that may be \N, "text" is any value, "datetime" is NULL or a real
# yyyy-MM-dd HH:mm:ss value.
KINDS = ("long", "int", "long_or_null", "text", "datetime")

REASON_SHORT = "short"
REASON_BAD_VALUE = "bad_value"


@dataclass(frozen=True)
class Field:
    name: str
    position: int
    kind: str


@dataclass(frozen=True)
class Dump:
    """A dump table: its name, minimum field count and known field positions."""

    table: str
    min_fields: int
    fields: dict[str, Field]

    def pick(self, *names: str) -> list[Field]:
        return [self.fields[n] for n in names]


def _fields(*specs: tuple[str, int, str]) -> dict[str, Field]:
    return {name: Field(name, pos, kind) for name, pos, kind in specs}


# Field positions of the four dumps (zero-based) and their types.
ITEMS = Dump("item_lines", 22, _fields(
    ("id", 0, "long"), ("order_id", 1, "long"), ("buyer_id", 2, "long"), ("seller_id", 3, "long"),
    ("item_id", 4, "long"), ("item_name", 6, "text"), ("fee", 7, "long"), ("quantity", 15, "int"),
    ("type", 16, "int"), ("status", 17, "int"), ("paid_at", 19, "text"), ("delivered_at", 20, "text"),
    ("created_at", 21, "datetime")))
USERS = Dump("user_lines", 8, _fields(
    ("id", 0, "long"), ("login", 1, "text"), ("email", 2, "text"), ("type", 5, "int"),
    ("status", 6, "int"), ("created_at", 7, "datetime")))
PROFILES = Dump("profile_lines", 15, _fields(
    ("id", 0, "long"), ("user_id", 1, "long"), ("address", 8, "text"), ("channel", 14, "int"),
    ("created_at", 15, "datetime")))
REFERRALS = Dump("referral_lines", 14, _fields(
    ("id", 0, "long"), ("referrer_id", 1, "long"), ("invitee_id", 4, "long_or_null"), ("remark", 7, "text"),
    ("reward", 8, "text"), ("status", 9, "int"), ("type", 10, "int"), ("platform", 11, "text"),
    ("created_at", 13, "datetime")))

DUMPS = {d.table: d for d in (ITEMS, USERS, PROFILES, REFERRALS)}

# Field sets read by each job.  The daily reports' set decides the quarantine.
SALES_FIELDS = ITEMS.pick("order_id", "fee", "quantity", "status", "created_at")
SELLER_SALES_FIELDS = ITEMS.pick("order_id", "seller_id", "fee", "quantity", "status", "created_at")
ITEM_TABLE_FIELDS = ITEMS.pick("id", "order_id", "buyer_id", "seller_id", "item_id", "item_name",
                               "fee", "quantity", "status", "created_at")
USER_GROWTH_USER_FIELDS = USERS.pick("id", "status", "created_at")
USER_TABLE_FIELDS = USERS.pick("id", "login", "email", "type", "status", "created_at")
USER_GROWTH_PROFILE_FIELDS = PROFILES.pick("user_id", "channel")
PROFILE_ID_JOIN_FIELDS = PROFILES.pick("id", "channel")
PROFILE_TABLE_FIELDS = PROFILES.pick("id", "user_id", "channel", "address", "created_at")
REFERRAL_SUMMARY_FIELDS = REFERRALS.pick("status", "type", "created_at")
REFERRAL_TABLE_FIELDS = REFERRALS.pick("id", "referrer_id", "invitee_id", "status", "type", "created_at")
# The activation model also reads the free-form remark and platform fields;
# they are taken as text and converted leniently.
REFERRAL_MODEL_FIELDS = REFERRALS.pick("id", "referrer_id", "status", "type", "created_at", "remark", "platform")

# What the daily reports read from each dump: the basis of the quarantine report.
REPORT_FIELDS = {
    "item_lines": ITEMS.pick("id", "order_id", "fee", "quantity", "status", "created_at"),
    "user_lines": USERS.pick("id", "status", "created_at"),
    "profile_lines": PROFILES.pick("id", "user_id", "channel"),
    "referral_lines": REFERRALS.pick("status", "type", "created_at"),
}


def is_valid(value: Column, kind: str) -> Column:
    """Whether an unescaped field value is valid for its kind."""
    if kind == "long":
        return valid_integer(value, "bigint")
    if kind == "int":
        return valid_integer(value, "int")
    if kind == "long_or_null":
        return value.isNull() | valid_integer(value, "bigint")
    if kind == "datetime":
        return valid_datetime(value)
    if kind == "text":
        return F.lit(True)
    raise ValueError(f"unknown field kind {kind!r}")


def _value(f: Field) -> Column:
    """A field of ``_raw``: required integers as numbers (NULL when invalid), all others as unescaped text."""
    if f.kind in ("long", "int"):
        return integer_field(F.col("_raw"), f.position, "bigint" if f.kind == "long" else "int")
    return field(F.col("_raw"), f.position)


def _typed(f: Field) -> Column:
    """What ``_value`` gave, in the field's type; NULL when it is invalid."""
    value = F.col(f"_v_{f.name}")
    if f.kind == "long_or_null":
        return to_integer(value, "bigint")
    return to_datetime(value) if f.kind == "datetime" else value


def _was_valid(f: Field) -> Column:
    """``is_valid`` of a field that has been converted."""
    if f.kind == "text":
        return F.lit(True)
    found = F.col(f"_t_{f.name}").isNotNull()
    return found if f.kind in ("long", "int") else found | F.col(f"_v_{f.name}").isNull()


def parse_lines(lines: DataFrame, dump: Dump, fields: list[Field], keep_line: bool = True) -> DataFrame:
    """Typed fields of every line plus ``reason`` (NULL, 'short' or 'bad_value').

    Output columns: ``line_no``, [``line``], one column per field (NULL when
    the line is malformed), ``reason``.
    """
    raw = lines.select("line_no", "line", split_raw(F.col("line")).alias("_raw"))
    values = raw.select(
        "line_no", "line", F.size("_raw").alias("_n"),
        *[_value(f).alias(f"_v_{f.name}") for f in fields])
    # Each value is converted once and then checked: Java only compiles methods of up to 8,000
    # bytes, and interprets the code that Spark generates for the item table if it is longer.
    converted = values.select("*", *[_typed(f).alias(f"_t_{f.name}") for f in fields])
    all_valid = _was_valid(fields[0])
    for f in fields[1:]:
        all_valid = all_valid & _was_valid(f)
    reason = (F.when(F.col("_n") < dump.min_fields, F.lit(REASON_SHORT))
              .when(~all_valid, F.lit(REASON_BAD_VALUE)))
    keep = ["line_no"] + (["line"] if keep_line else [])
    checked = converted.select(*keep, *[f"_t_{f.name}" for f in fields], reason.alias("reason"))
    ok = F.col("reason").isNull()
    typed = [F.when(ok, F.col(f"_t_{f.name}")).alias(f.name) for f in fields]
    # The one-row generator stops the optimizer from pushing later filters
    # into the parse, where each reference to a field would repeat the split.
    record = F.struct(*typed, F.col("reason"))
    return checked.select(*keep, F.inline(F.array(record)))


def well_formed(parsed: DataFrame) -> DataFrame:
    """Rows of well-formed lines, without the line text and reason."""
    return parsed.where(F.col("reason").isNull()).drop("reason", "line")


def quarantined(parsed: DataFrame) -> DataFrame:
    """Malformed lines: ``line_no``, ``line``, ``reason``."""
    return parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


def read_dump(lines: DataFrame, dump: Dump, fields: list[Field]) -> DataFrame:
    """Well-formed typed rows of a dump for one job's field set."""
    return well_formed(parse_lines(lines, dump, fields, keep_line=False))


class MalformedLinesError(ValueError):
    """A job that requires a clean dump met malformed lines."""


def require_well_formed(parsed: DataFrame, dump: str) -> None:
    """Fail when ``parsed`` holds malformed lines, naming how many and the first one.

    The default of the jobs is to quarantine malformed lines; this is the
    strict alternative for callers who would rather stop a report.
    """
    bad = parsed.where(F.col("reason").isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first")).first()
    if bad.n:
        raise MalformedLinesError(f"{dump}: {bad.n} malformed lines, the first at line_no {bad.first}")


def read_text_dump(spark, path: str) -> DataFrame:
    """Lines of a text dump folder as ``(line_no, line)``, numbered from 1 over its files by name.

    A folder of snapshots stands for its latest finished one. A line ends at a line feed only. Lines are counted per file split first;
    that table has one row per split, so it is small beside the text.
    """
    split = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")]
    folder = versions.latest(spark, path, "snapshot") or path
    text = spark.read.option("lineSep", "\n").text(folder).select(
        "value", *split, F.monotonically_increasing_id().alias("at"))
    counted = text.groupBy("file", "start").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.select("file", "start", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return text.join(F.broadcast(counted), ["file", "start"]).select(
        (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), F.col("value").alias("line"))
