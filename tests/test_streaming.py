"""Streaming jobs: results equal the batch answers across restarts and replayed batches."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from daybook.operators import summaries as S
from daybook.sources import dumps as D
from daybook.streaming import jobs as J
from tests.conftest import rows


def _item_line(i, order, fee, qty, status, created):
    fields = [str(i), str(order), "1", "2", "3", "4", "name\\, with comma", str(fee)] + ["x"] * 7
    fields += [str(qty), "1", str(status), "0", "\\N", "\\N", created, "2015-07-01 00:00:00"]
    return ",".join(fields)


def _lines(spark):
    # Made-up dump lines: two days, a late line, a malformed line and a repeated line.
    data = [
        _item_line(1, 10, 100, 1, 1, "2015-03-08 10:00:00"),
        _item_line(2, 10, 50, 2, 0, "2015-03-08 11:00:00"),
        _item_line(3, 11, 70, 1, -1, "2015-03-09 09:00:00"),
        "4,12,cut short",
        _item_line(5, 12, 30, 3, -6, "2015-03-09 12:00:00"),
        _item_line(6, 13, 40, 1, 2, "2015-03-08 23:00:00"),  # late: an earlier day after a later one
        _item_line(5, 12, 30, 3, -6, "2015-03-09 12:00:00"),  # repeated export
        _item_line(8, 14, 90, 2, 3, "2015-03-10 08:00:00"),
    ]
    return spark.createDataFrame(list(enumerate(data, start=1)), "line_no long, line string")


def _batch_answer(lines):
    items = D.read_dump(lines, D.ITEMS, D.SALES_FIELDS)
    return rows(S.sales_summary_range(items, dt.date(2015, 3, 8), dt.date(2015, 3, 10)))


def _feed(lines, folder, parts):
    for lo, hi in parts:
        lines.where((F.col("line_no") >= lo) & (F.col("line_no") <= hi)).coalesce(1).write.mode("append").parquet(
            folder)


def _stream(spark, folder):
    return spark.readStream.schema(J.LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_sales_stream_survives_restart_and_a_replayed_batch(spark, scratch):
    lines = _lines(spark)
    inbox, store, ckpt = f"{scratch}/in", f"{scratch}/store", f"{scratch}/ckpt"
    _feed(lines, inbox, [(1, 3), (4, 5)])
    J.start_sales_summary(_stream(spark, inbox), store, ckpt).awaitTermination()
    # Drop the last batch's commit mark, as if the job died after writing but before committing.
    commits = sorted(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    os.remove(f"{ckpt}/commits/{commits[-1]}")
    if os.path.exists(f"{ckpt}/commits/.{commits[-1]}.crc"):
        os.remove(f"{ckpt}/commits/.{commits[-1]}.crc")
    _feed(lines, inbox, [(6, 8)])
    J.start_sales_summary(_stream(spark, inbox), store, ckpt).awaitTermination()
    assert rows(J.read_sales_summary(spark, store)) == _batch_answer(lines)
    quarantined = spark.read.parquet(f"{store}/quarantine").select("line_no", "reason").collect()
    assert [(r.line_no, r.reason) for r in quarantined] == [(4, "short")]


def test_payment_stream_counts_each_gateway_number_once(spark, scratch):
    t = dt.datetime(2015, 3, 8, 10)
    # Made-up payment rows: a duplicate callback in a later batch and one in the same batch.
    data = [(1, 100, "P1", " Alipay", 500, 1, t, t), (2, 101, "P2", "wechat", 300, 1, t, t),
            (3, 102, "P3", "wechat", 200, 0, None, t), (4, 100, "P1", "alipay", 500, 1, t, t),
            (5, 103, "P4", "WECHAT ", 100, 1, t + dt.timedelta(days=1), t),
            (6, 103, "P4", "wechat", 100, 1, t + dt.timedelta(days=1), t)]
    schema = ("id long, order_id long, pay_no string, channel string, amount long, status int, "
              "paid_at timestamp_ntz, created_at timestamp_ntz")
    pays = spark.createDataFrame(data, schema)
    inbox = f"{scratch}/in"
    for lo, hi in [(1, 2), (3, 4), (5, 6)]:
        pays.where(F.col("id").between(lo, hi)).coalesce(1).write.mode("append").parquet(inbox)
    stream = spark.readStream.schema(pays.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    J.start_payment_channel_daily(stream, f"{scratch}/store", f"{scratch}/ckpt").awaitTermination()
    got = rows(J.read_payment_channel_daily(spark, f"{scratch}/store"))
    assert got == [(dt.date(2015, 3, 8), "alipay", 1, 500), (dt.date(2015, 3, 8), "wechat", 1, 300),
                   (dt.date(2015, 3, 9), "wechat", 1, 100)]


def _feed_batches(spark, inbox, arrivals):
    for n, batch in enumerate(arrivals):
        spark.createDataFrame([(1000 * n + i, line) for i, line in enumerate(batch)], "line_no long, line string") \
            .coalesce(1).write.mode("append").parquet(inbox)


def test_lateness_cutoff_sets_lines_of_final_days_aside(spark, scratch):
    # Made-up lines in three arrivals; the comments give the clock afterwards, less one day.
    arrivals = [
        [_item_line(1, 1, 100, 1, 1, "2015-03-01 10:00:00"), _item_line(2, 2, 200, 1, 1, "2015-03-02 10:00:00"),
         _item_line(3, 3, 300, 1, 1, "2015-03-03 10:00:00")],            # 03-02 10:00
        [_item_line(5, 5, 500, 1, 1, "2015-03-02 12:00:00"),              # late but within the allowance
         _item_line(6, 6, 600, 1, 1, "2015-03-05 10:00:00")],             # 03-04 10:00
        [_item_line(4, 4, 400, 1, 1, "2015-03-01 12:00:00")],             # its day is final
    ]
    _feed_batches(spark, f"{scratch}/in", arrivals)
    J.start_sales_with_cutoff(_stream(spark, f"{scratch}/in"), f"{scratch}/store", f"{scratch}/ckpt").awaitTermination()
    got = {r.day: (r.gmv, r.gross_order) for r in J.read_sales_summary(spark, f"{scratch}/store").collect()}
    # 03-05 is not final yet.
    assert got == {1: (100, 1), 2: (700, 2), 3: (300, 1)}
    assert rows(J.read_late_days(spark, f"{scratch}/store")) == [(dt.date(2015, 3, 1), 1, 400)]


def test_a_line_dated_far_ahead_does_not_make_others_late(spark, scratch):
    # Made-up lines: 30 a day, and one in the first arrival dated three months ahead.
    arrivals = [[_item_line(100 * d + i, 100 * d + i, 10, 1, 1, f"2015-03-{d:02d} 10:00:00") for i in range(30)]
                for d in range(1, 6)]
    arrivals[0].insert(3, _item_line(9, 9, 7, 1, 1, "2015-06-01 10:00:00"))
    _feed_batches(spark, f"{scratch}/in", arrivals)
    J.start_sales_with_cutoff(_stream(spark, f"{scratch}/in"), f"{scratch}/store", f"{scratch}/ckpt").awaitTermination()
    got = {r.day: r.gmv for r in J.read_sales_summary(spark, f"{scratch}/store").collect()}
    assert got == {1: 300, 2: 300, 3: 300}
    assert J.read_late_days(spark, f"{scratch}/store").count() == 0
