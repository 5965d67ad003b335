"""The dump format: escape-aware splitting, validation and the writer's inverse."""

from __future__ import annotations

import datetime as dt
import itertools
import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.functions.dump_text import field, integer_field, split_raw, to_integer
from daybook.plans.snapshots import read_lines_as
from daybook.sinks.dump_writer import render_lines
from daybook.sources import dumps as D


def _fields(spark, line):
    df = spark.createDataFrame([(line,)], "line string")
    raw = df.select(split_raw(F.col("line")).alias("raw")).first().raw
    out = df.select(split_raw(F.col("line")).alias("raw")).select(
        *[field(F.col("raw"), i).alias(f"f{i}") for i in range(len(raw))]).first()
    return list(out)


def test_escaped_comma_stays_in_the_value(spark):
    assert _fields(spark, "1,a\\,b,5") == ["1", "a,b", "5"]


def test_null_token_and_escaped_backslash(spark):
    assert _fields(spark, "2,\\N,6") == ["2", None, "6"]
    assert _fields(spark, "3,c\\\\,7") == ["3", "c\\", "7"]


def test_quotes_are_plain_text_and_trailing_empty_fields_count(spark):
    assert _fields(spark, '4,"q,8') == ["4", '"q', "8"]
    assert _fields(spark, "5,,") == ["5", "", ""]


def test_line_cut_after_an_escaping_backslash_keeps_the_line_break(spark):
    assert _fields(spark, "6,abc\\") == ["6", "abc\n"]


def _reasons(spark, lines, dump, fields):
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    return [r.reason for r in D.parse_lines(df, dump, fields).orderBy("line_no").collect()]


def test_lines_with_and_without_double_backslashes_split_alike(spark):
    # Made-up lines of all short mixtures of commas, backslashes and letters.
    lines = ["".join(signs) for n in range(6) for signs in itertools.product(",\\aN", repeat=n)]
    want = []
    for line in lines:
        fields, rest = [""], iter(line)
        for sign in rest:
            if sign == ",":
                fields.append("")
            else:
                fields[-1] += sign + (next(rest, "\n") if sign == "\\" else "")
        want.append((line, fields))
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert sorted((r.line, r.raw) for r in df.select("line", split_raw(F.col("line")).alias("raw")).collect()) == sorted(want)


def test_integer_and_datetime_validation(spark):
    tail = ",x,x,x,x,x"  # positions 9.. of a referral line are filler here
    base = ["1", "2", "m", "m", "\\N", "c", "u", "r", "0"]

    def line(status, typ, created):
        return ",".join(base + [status, typ, "1", "2015-01-01 00:00:00", created]) + tail

    lines = [
        line("1", "2", "2015-03-10 10:00:00"),      # well-formed
        line(" 2", "2", "2015-03-10 10:00:00"),     # leading space
        line("1.0", "2", "2015-03-10 10:00:00"),    # decimal
        line("1", "99999999999", "2015-03-10 10:00:00"),  # int overflow
        line("1", "2", "0000-00-00 00:00:00"),      # zero date
        line("1", "2", "2015-02-30 00:00:00"),      # no such day
        line("1", "2", "\\N"),                      # NULL date is valid
        line("\\N", "2", "2015-03-10 10:00:00"),    # NULL number is not
        "1,2,3",                                    # cut short
    ]
    assert _reasons(spark, lines, D.REFERRALS, D.REFERRAL_SUMMARY_FIELDS) == [
        None, "bad_value", "bad_value", "bad_value", "bad_value", "bad_value", None, "bad_value", "short"]


def test_integer_fields_are_read_like_unescaped_text(spark):
    # Made-up lines of all short mixtures of signs, digits, commas and backslashes.
    lines = [("".join(signs),) for n in range(6) for signs in itertools.product("-7\\, N", repeat=n)]
    raw = spark.createDataFrame([*lines, ("\\-1\\2",), ("99999999999",)], "line string").select(split_raw(F.col("line")).alias("raw"))
    got = raw.select(integer_field(F.col("raw"), 0, "int").alias("got"), to_integer(field(F.col("raw"), 0), "int").alias("want"))
    assert got.where("NOT got <=> want").count() == 0
    assert got.where("got = -12").count() == 1


def test_code_for_the_item_table_is_short_enough_for_java_to_compile(spark, scratch, capsys):
    spark.createDataFrame([(1, "1,2,3")], "line_no long, line string").write.parquet(f"{scratch}/lines")
    D.parse_lines(spark.read.parquet(f"{scratch}/lines"), D.ITEMS, D.ITEM_TABLE_FIELDS).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_writer_and_reader_are_inverse_on_odd_values(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()),
                           T.StructField("n", T.IntegerType()), T.StructField("at", T.TimestampNTZType())])
    # Made-up notes for the test: commas, backslashes, line breaks, the NULL token and emoji.
    data = [(1, "a,b", 1, dt.datetime(2015, 1, 1, 0, 0, 1)), (2, "back\\slash\\", None, None),
            (3, "two\nlines\\\n", -5, dt.datetime(2015, 6, 30, 23, 59, 59)), (4, "\\N", 0, None),
            (5, None, 7, None), (5, None, 7, None), (6, " 😀 ", 2147483647, None), (7, "", -1, None)]
    df = spark.createDataFrame(data, schema)
    back = read_lines_as(render_lines(df), schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    assert back.count() == len(data)
    assert render_lines(df.where("id = 4")).first().line == "4,\\\\N,0,\\N"


def test_text_dump_folder_reads_back_and_strict_mode_fails(spark, scratch):
    import pytest

    from daybook.sinks.dump_writer import read_latest_snapshot, write_snapshot

    df = spark.createDataFrame([(1, "a,b"), (2, None)], "id long, note string")
    write_snapshot(df, scratch, "t", dt.datetime(2015, 1, 1))
    write_snapshot(df.where("id = 1"), scratch, "t", dt.datetime(2015, 1, 2))
    assert [r.line for r in read_latest_snapshot(spark, scratch, "t").collect()] == ["1,a\\,b"]
    lines = D.read_text_dump(spark, f"{scratch}/t")
    assert [r.line for r in lines.collect()] == ["1,a\\,b"]
    parsed = D.parse_lines(lines, D.USERS, D.USER_GROWTH_USER_FIELDS)
    with pytest.raises(D.MalformedLinesError, match="1 malformed lines"):
        D.require_well_formed(parsed, "t")


def test_text_dump_lines_are_numbered_over_files_by_name(spark, scratch):
    # Made-up dump in two files, the larger one last; a carriage return belongs to its line.
    for name, text in (("part-0", "a\nb\rc\n"), ("part-1", "d\n" + "e" * 5000 + "\nf\n")):
        with open(f"{scratch}/{name}", "w", newline="") as out:
            out.write(text)
    got = [tuple(r) for r in D.read_text_dump(spark, scratch).orderBy("line_no").collect()]
    assert got == [(1, "a"), (2, "b\rc"), (3, "d"), (4, "e" * 5000), (5, "f")]


def test_snapshot_of_an_emptied_table_has_no_lines(spark, scratch):
    from daybook.sinks.dump_writer import read_latest_snapshot, write_snapshot

    df = spark.createDataFrame([(1, "a")], "id long, note string")
    write_snapshot(df, scratch, "t", dt.datetime(2015, 1, 1))
    write_snapshot(df.where("id = 2"), scratch, "t", dt.datetime(2015, 1, 2))
    assert read_latest_snapshot(spark, scratch, "t").count() == 0


def test_failed_snapshot_keeps_the_previous_one(spark, scratch):
    import pytest
    from pyspark.sql import functions as F

    from daybook.plans.snapshots import snapshot_tables
    from daybook.sinks.dump_writer import read_latest_snapshot

    good = spark.createDataFrame([(1, "a"), (2, "b")], "id long, note string")
    snapshot_tables(spark, {"t": good, "u": good}, scratch)
    # A source that fails while it is being written.
    broken = good.withColumn("note", F.when(F.col("id") == 2, F.raise_error(F.lit("source went away")))
                             .otherwise(F.col("note")))
    with pytest.raises(Exception, match="t: "):
        snapshot_tables(spark, {"t": broken, "u": good.where("id = 1")}, scratch)
    assert sorted(r.line for r in read_latest_snapshot(spark, scratch, "t").collect()) == ["1,a", "2,b"]
    assert [r.line for r in read_latest_snapshot(spark, scratch, "u").collect()] == ["1,a"]
