"""Record-level operators over parsed dumps: repeats, versions, quarantine and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window



def quarantine_report(parsed_by_dump: dict[str, DataFrame]) -> DataFrame:
    """Rejected lines per dump and reason: ``dump, reason, lines, first_line_no``."""
    parts = [parsed.where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no"))
        .select(F.lit(name).alias("dump"), "reason", "lines", "first_line_no")
        for name, parsed in parsed_by_dump.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def repeated_lines(lines: DataFrame, dump: str) -> DataFrame:
    """Texts written on two or more lines of one dump (exact byte equality).

    A first aggregation shuffles only a 64-bit hash and the length of every
    line; the full text travels only for lines whose (hash, length) repeats,
    and the final grouping on the text itself makes the result exact.
    """
    keyed = lines.select("line_no", "line", F.xxhash64("line").alias("_h"), F.length("line").alias("_len"))
    candidates = (keyed.groupBy("_h", "_len").agg(F.count(F.lit(1)).alias("_c"))
                  .where(F.col("_c") >= 2).select("_h", "_len"))
    repeated = keyed.join(candidates, ["_h", "_len"], "left_semi")
    return (repeated.groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"))
        .where(F.col("copies") >= 2)
        .select(F.lit(dump).alias("dump"), "line", "copies", "first_line_no", "last_line_no"))


def latest_records(rows: DataFrame, key: str, columns: list[str], versions_of: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the largest ``line_no``, plus ``copies``.

    With ``versions_of`` (a text column), ``versions`` counts its distinct
    values per key; an MD5 digest plus the length stands in for the text so
    the shuffle carries 20 bytes instead of whole lines.
    """
    latest = F.max_by(F.struct(*columns), F.col("line_no")).alias("_latest")
    aggs = [latest, F.count(F.lit(1)).alias("copies")]
    if versions_of is not None:
        aggs.append(F.count_distinct(F.md5(F.col(versions_of)), F.length(F.col(versions_of))).alias("versions"))
    grouped = rows.groupBy(key).agg(*aggs)
    extra = ["versions", "copies"] if versions_of is not None else ["copies"]
    return grouped.select(key, *[F.col(f"_latest.{c}").alias(c) for c in columns], *extra)


def next_in_key_order(rows: DataFrame, key: str, order: str, value: str, block_size: int = 1 << 20) -> DataFrame:
    """Each row's ``value`` of the next row with the same ``key`` in ``order``.

    Output: ``key, value, next_value`` (NULL when the row is the key's last).
    ``order`` is an integer, unique within a key. A window over a whole key
    would sort a hot key's rows in one task, so the window runs inside blocks
    of ``block_size`` order numbers; the last row of a block is followed by the
    first row of the key's next block, found from one row per key and block.
    """
    placed = rows.select(key, order, value, F.floor(F.col(order) / F.lit(block_size)).alias("_block"))
    inside = Window.partitionBy(key, "_block").orderBy(order)
    within = placed.select(key, value, F.lead(order).over(inside).alias("_next"),
                           F.lead(value).over(inside).alias("next_value"))
    row = F.struct(order, value)
    ends = placed.groupBy(key, "_block").agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    blocks = Window.partitionBy(key).orderBy("_block")
    between = ends.select(key, F.col(f"_last.{value}").alias(value),
                          F.lead(F.col(f"_first.{value}")).over(blocks).alias("next_value"))
    return within.where(F.col("_next").isNotNull()).drop("_next").unionByName(between)


def status_changes(rows: DataFrame) -> DataFrame:
    """Consecutive versions of one item id (by line_no) whose status differs."""
    pairs = next_in_key_order(rows, "id", "line_no", "status").select(
        "id", F.col("status").alias("from_status"), F.col("next_value").alias("to_status"))
    changed = pairs.where(F.col("to_status").isNotNull() & (F.col("from_status") != F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("changes"), F.count_distinct("id").alias("items"))


def late_days(rows: DataFrame, lag_days: int = 1, block_size: int = 1 << 20) -> DataFrame:
    """Days that received lines after later days had appeared earlier in the dump.

    The running "latest day so far" over the dump's line order is a prefix
    maximum.  It is computed in blocks of ``block_size`` line numbers: the
    maximum of every block, a prefix over the (few) block maxima, then a
    running window inside each block.  No task ever holds more than one
    block, whatever the dump size.
    """
    dated = rows.where(F.col("created_at").isNotNull()).select(
        "line_no", "fee", F.to_date("created_at").alias("day"),
        F.floor(F.col("line_no") / F.lit(block_size)).alias("_block"))
    block_max = dated.groupBy("_block").agg(F.max("day").alias("_bmax"))
    # One row per block of line numbers: (largest line_no / block_size) rows.
    before = block_max.select("_block", F.max("_bmax").over(
        Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"))
    in_block = Window.partitionBy("_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    seen = dated.join(F.broadcast(before), "_block").select(
        "day", "fee", F.greatest(F.col("_prev"), F.max("day").over(in_block)).alias("_latest"))
    late = seen.where(F.datediff("_latest", "day") > lag_days)
    return late.groupBy("day").agg(
        F.count(F.lit(1)).alias("late_lines"), F.sum("fee").alias("late_fee"),
        F.max(F.datediff("_latest", "day")).cast("int").alias("max_delay_days"))


def shared_emails(users: DataFrame) -> DataFrame:
    """E-mail keys (trimmed, lower-cased, Unicode-aware) held by two or more ids."""
    key = F.lower(F.regexp_replace(F.col("email"), r"(?U)^\s+|\s+$", ""))
    keyed = users.where(F.col("email").isNotNull()).select(key.alias("email"), "id")
    return (keyed.groupBy("email").agg(F.array_sort(F.collect_set("id")).alias("ids"))
            .select("email", F.size("ids").cast("bigint").alias("accounts"), "ids")
            .where(F.col("accounts") >= 2))
