"""Looking after text dumps: what their fields hold, records cut in pieces, and erasing personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.dump_text import CUT_LINE_PATTERN, field, split_raw, unescape, valid_datetime, valid_integer
from daybook.sources import dumps as D


#: Up to this many ids are sent to all executors, so that the lines need not be shuffled to meet them.
IDS_SENT = 1 << 20


def _whole(line: Column) -> Column:
    """``line`` with a backslash at its end standing for itself."""
    return F.when(line.rlike(CUT_LINE_PATTERN), F.concat(line, F.lit("\\"))).otherwise(line)


def field_profile(lines: DataFrame, dump: str) -> DataFrame:
    """One row for each field position of a dump: what kinds of values it holds, and the usual one.

    Malformed and repeated lines count. Equal values are counted before the shuffle, and each kind is
    then tested once for each different value.
    """
    fields = lines.select(F.posexplode(split_raw(_whole(F.col("line")))).alias("position", "raw"))
    counts = fields.groupBy("position", "raw").agg(F.count("*").alias("n")) \
        .select("position", unescape(F.col("raw")).alias("value"), "n") \
        .groupBy("position", "value").agg(F.sum("n").alias("n"))
    value, n = F.col("value"), F.col("n")
    none = F.lit(0).cast("long")

    def lines_with(test: Column) -> Column:
        return F.sum(F.when(test, n).otherwise(none))

    usual = F.min(F.when(value.isNotNull(), F.struct((-n).alias("n"), value.alias("value"))))
    return counts.groupBy("position").agg(
        F.sum("n").alias("lines"), lines_with(value.isNull()).alias("nulls"),
        lines_with(valid_integer(value, "bigint")).alias("integers"),
        lines_with(value.isNotNull() & valid_datetime(value)).alias("date_times"),
        F.count("value").alias("distinct_values"), F.max(F.length("value")).alias("longest"), usual.alias("_usual")) \
        .select(F.lit(dump).alias("dump"), "position", "lines", "nulls", "integers", "date_times", "distinct_values",
                "longest", F.col("_usual.value").alias("usual_value"),
                F.coalesce(-F.col("_usual.n"), none).alias("usual_lines"))


def recovered_records(lines: DataFrame, dump: D.Dump, fields: int, required: list[D.Field],
                      block_size: int = 1 << 20) -> DataFrame:
    """Records that an escaped line break cut into several lines: ``dump``, ``line_no``, ``lines``, ``fields``.

    A line ending in an odd number of backslashes goes on in the next one. The joined text is a record if it has
    exactly ``fields`` fields and those of ``required`` are valid. Lines are put in order in blocks of
    ``block_size`` line numbers, with only a mark each; texts are fetched for cut records alone.
    """
    marks = lines.select("line_no", F.col("line").rlike(CUT_LINE_PATTERN).alias("cut"),
                         F.floor(F.col("line_no") / F.lit(block_size)).alias("block"))
    # One row for each block of line numbers.
    order = Window.orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    before = marks.groupBy("block").agg(F.max_by("cut", "line_no").alias("cut")).select(
        "block", F.lag("cut").over(order).alias("_cut"))
    inside = Window.partitionBy("block").orderBy("line_no")
    parts = marks.withColumn("_own", F.lag("cut").over(inside)).join(F.broadcast(before), "block") \
        .withColumn("goes_on", F.coalesce("_own", "_cut", F.lit(False))).where("cut OR goes_on")
    first = F.when(~F.col("goes_on"), F.col("line_no"))
    heads = parts.groupBy("block").agg(F.max(first).alias("_head")).select(
        "block", F.max("_head").over(earlier).alias("_head"))
    parts = parts.withColumn("_first", F.max(first).over(inside)).join(F.broadcast(heads), "block") \
        .select("line_no", F.coalesce("_first", "_head").alias("head"))
    texts = parts.join(lines.select("line_no", "line"), "line_no").groupBy("head").agg(
        F.count("*").cast("int").alias("lines"), F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
    text = F.array_join(F.transform("parts", lambda part: part["line"]), "\n")
    raw = texts.where("lines > 1").select("head", "lines", split_raw(_whole(text)).alias("raw")).where(F.size("raw") == fields)
    for need in required:
        raw = raw.where(D.is_valid(field(F.col("raw"), need.position), need.kind))
    return raw.select(F.lit(dump.table).alias("dump"), F.col("head").alias("line_no"), "lines",
                      F.transform("raw", unescape).alias("fields"))


def erased_lines(lines: DataFrame, dump: D.Dump, read: list[D.Field], personal: dict[int, range],
                 erased: DataFrame) -> DataFrame:
    """``line_no`` and ``line`` of a dump, without the personal data of the accounts in ``erased`` (one id column).

    ``personal`` maps the position of an account id to the positions that become NULL with it. Everything else of a
    line stays as written. Lines that are malformed for the fields in ``read`` are left out, since they
    may hold data of an account that can't be told.
    """
    good = D.parse_lines(lines, dump, read).where("reason IS NULL").select("line_no", "line")
    raw = good.select("line_no", F.col("line").rlike(CUT_LINE_PATTERN).alias("cut"), split_raw(F.col("line")).alias("raw"))
    gone = erased.select(F.col(erased.columns[0]).alias("_id")).distinct().withColumn("_gone", F.lit(True))
    if gone.count() <= IDS_SENT:
        gone = F.broadcast(gone)
    for owner, positions in personal.items():
        name = field(F.col("raw"), owner)
        raw = raw.withColumn("_id", F.when(valid_integer(name, "bigint"), name.try_cast("bigint"))) \
            .join(gone, "_id", "left")
        hidden = F.transform("raw", lambda value, i: F.when(
            i.between(positions.start, positions.stop - 1), F.lit("\\N")).otherwise(value))
        raw = raw.select("line_no", "cut", F.when(F.col("_gone"), hidden).otherwise(F.col("raw")).alias("raw"))
    text = F.array_join("raw", ",")
    # Splitting gave a cut line its line break back.
    return raw.select("line_no", F.when(F.col("cut"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text).alias("line"))
