"""Timelines, rings, changes and the care of dumps, by hand and by brute force. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from daybook.operators import dump_care
from daybook.operators.changes import result_changes, row_changes
from daybook.operators.rings import ring_accounts, rings
from daybook.operators.timelines import order_timeline
from daybook.plans import upkeep
from daybook.sources import dumps as D
from tests.conftest import rows

LINES = "line_no long, line string"


def test_row_changes_lead_from_one_snapshot_to_the_other(spark):
    kind = "id long, note string, fee long"
    old = spark.createDataFrame([(1, "a", 1), (2, None, None), (3, "c", 3), (3, "c", 3), (4, "e\u0301", 4)], kind)
    new = spark.createDataFrame([(2, None, None), (3, "C", None), (4, "é", 4), (5, None, None)], kind)
    found = rows(row_changes(old, new, "id"))
    assert found == [(1, "removed", None, None), (3, "changed", ["note", "fee"], (3, "C", None)),
                     (4, "changed", ["note"], (4, "é", 4)), (5, "added", None, (5, None, None))]
    state = {r.id: tuple(r) for r in old.collect()}
    for key, change, _, row in found:
        state.pop(key) if change == "removed" else state.update({key: tuple(row)})
    assert state == {r.id: tuple(r) for r in new.collect()}
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert [(k, turned[c], names) for k, c, names, _ in rows(row_changes(new, old, "id"))] == [r[:3] for r in found]
    assert row_changes(new, new.union(new), "id").count() == 0


def test_result_changes_match_brute_force(spark):
    draw = random.Random(2)
    made = [(job, f"2015-03-0{day}", str(1 if draw.random() < 0.05 else n + 2), draw.choice("xyz"))
            for job in ("a", "A", "b") for day in range(1, 8) for n in range(draw.randrange(6))]
    runs: dict = {}
    for job, day, rowid, text in made:
        runs.setdefault((job, day), []).append((rowid, text))
    want = []
    for job in ("a", "A", "b"):
        good = [d for j, d in sorted(runs) if j == job and all(i != "1" for i, _ in runs[j, d])]
        for before, now in zip(good, good[1:]):
            old, new = (Counter(t for _, t in runs[job, d]) for d in (before, now))
            want += [(job, now, t, before, old[t], new[t]) for t in old | new if old[t] != new[t]]
    df = spark.createDataFrame(made, "job_id string, datetime string, rowid string, result string")
    assert rows(result_changes(df)) == sorted(want) != []


def test_events_at_one_time_keep_their_order(spark):
    at = [dt.datetime(2015, 3, 8, 10, minute) for minute in range(5)]
    times = "created_at timestamp_ntz, paid_at timestamp_ntz"
    orders = spark.createDataFrame([(1, at[0], at[2]), (1, at[0], at[2]), (2, at[1], None)], "id long, " + times)
    pays = spark.createDataFrame(
        [(1, "\u3000AliPay ", at[0], [(at[2], "SUCCESS"), (at[2], None), (None, "lost")]), (1, "alipay", at[0], None), (9, "x", at[0], [])],
        "order_id long, channel string, created_at timestamp_ntz, notifies array<struct<at timestamp_ntz, code string>>")
    items = spark.createDataFrame([(1, 10, at[3]), (1, 9, at[3]), (2, 11, None), (9, 12, at[3])],
                                  "order_id long, id long, delivered_at timestamp_ntz")
    assert rows(order_timeline(orders, pays, items)) == [
        (1, 1, at[0], "created", None), (1, 2, at[0], "attempt", "alipay"), (1, 3, at[0], "attempt", "alipay"),
        (1, 4, at[2], "callback", "SUCCESS"), (1, 5, at[2], "callback", None), (1, 6, at[2], "paid", None),
        (1, 7, at[3], "delivered", "10"), (1, 8, at[3], "delivered", "9"), (2, 1, at[1], "created", None)]


def test_more_records_are_sorted_by_more_tasks(spark, scratch, monkeypatch):
    # Made-up tables: 300 orders, each with one payment and one item.
    at, ids = "timestamp_ntz'2015-03-08 10:00:00'", spark.range(300)
    rest = ",".join(["1"] * 17 + ["2015-03-08 10:00:00"] * 3 + ["1"])
    ids.selectExpr("id", f"{at} created_at", f"{at} paid_at").write.parquet(f"{scratch}/shop_orders.parquet")
    ids.selectExpr("id", "id order_id", "'x' channel", f"{at} created_at", f"array(struct({at} at, 'ok' code)) notifies") \
        .write.parquet(f"{scratch}/order_pays.parquet")
    ids.selectExpr("id line_no", f"format_string('%d,%d,{rest}', id, id) line").write.parquet(f"{scratch}/item_lines.parquet")
    usual = rows(upkeep.run_order_timeline(spark, scratch))
    monkeypatch.setattr(upkeep, "RECORDS_PER_TASK", 50)
    spread = upkeep.run_order_timeline(spark, scratch)
    assert spread.rdd.getNumPartitions() == 18
    assert rows(spread) == usual and len(usual) == 1500


def _rings(edges):
    nodes = {n for e in edges for n in e}
    reach = {n: {b for a, b in edges if a == n} for n in nodes}
    for k in nodes:
        for n in nodes:
            if k in reach[n]:
                reach[n] |= reach[k]
    groups = {n: {m for m in reach[n] if n in reach[m]} | {n} for n in nodes}
    return sorted((n, min(g)) for n, g in groups.items() if len(g) > 1)


@pytest.mark.parametrize("seed", [1, 2])
def test_rings_match_reachability(spark, seed):
    draw = random.Random(seed)
    edges = [(draw.randrange(-5, 30), draw.randrange(-5, 30)) for _ in range(45)]
    edges += [(100 + i, 101 + i) for i in range(4)] + [(7, 7), (200, 201), (201, 200), (201, 100)]
    made = spark.createDataFrame(edges, "a long, b long")
    assert rows(rings(made)) == _rings(edges) != []
    assert rows(rings(made.select("b", "a"))) == _rings(edges)
    assert rows(rings(made.where("a > 205"))) == []


def test_only_invitations_inside_a_ring_count(spark):
    made = [(1, 2, 1, 10), (1, 2, 2, 5), (2, 1, 2, 0), (2, 3, 2, 99), (3, 1, 0, 7), (4, 4, 2, 1), (5, None, 2, 1)]
    found = ring_accounts(spark.createDataFrame(made, "referrer_id long, invitee_id long, status int, reward long"))
    assert rows(found) == [(1, 1, 2, 2, 15), (2, 1, 2, 1, 0)]


def test_field_profile_of_odd_lines(spark):
    lines = ["", "1,\\N,2015-02-30 00:00:00", "1,a\\,b,2015-02-28 00:00:00", "-7,\\\\,x\\", "007,\\N", "99999999999999999999,é"]
    found = rows(dump_care.field_profile(spark.createDataFrame(list(enumerate(lines)), LINES), "made"))
    assert found == [("made", 0, 6, 0, 4, 0, 5, 20, "1", 2), ("made", 1, 5, 2, 0, 0, 3, 3, "\\", 1),
                     ("made", 2, 3, 0, 0, 1, 3, 19, "2015-02-28 00:00:00", 1)]
    empty = dump_care.field_profile(spark.createDataFrame([(1, "\\N")], LINES), "made")
    assert rows(empty) == [("made", 0, 1, 1, 0, 0, 0, None, None, 0)]


@pytest.mark.parametrize("block", [2, 3, 1 << 20])
def test_cut_records_are_put_together(spark, block):
    dump = D.Dump("made", 3, {})
    need = [D.Field("id", 0, "long")]
    lines = ["1,a,b", "2,a\\", "b,\\N", "3,x\\", "\\", "y,z\\\\", "4,a\\", "b", "no\\", "5,b", "6,a,b\\\\", "7,c,d\\"]
    made = spark.createDataFrame([(5 * i, line) for i, line in enumerate(lines)], LINES).repartition(3)
    assert rows(dump_care.recovered_records(made, dump, 3, need, block)) == [
        ("made", 5, 2, ["2", "a\nb", None]), ("made", 15, 3, ["3", "x\n\ny", "z\\"])]


def test_erasing_keeps_what_the_reports_read(spark, data_root, scratch):
    dumps = {table: spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet") for table in D.DUMPS}
    erased = upkeep.erase_deleted_accounts(dumps, scratch).cache()
    changed = 0
    for table, (_, read) in upkeep.PERSONAL.items():
        new = erased.where(erased.dump == table).select("line_no", "line")
        assert rows(D.read_dump(new, D.DUMPS[table], read)) == rows(D.read_dump(dumps[table], D.DUMPS[table], read))
        assert [r.line for r in D.read_text_dump(spark, f"{scratch}/{table}").orderBy("line_no").collect()] == \
            [r.line for r in new.orderBy("line_no").collect()]
        changed += new.join(dumps[table].withColumnRenamed("line", "old"), "line_no").where("line <> old").count()
    assert changed
    again = upkeep.erase_deleted_accounts(
        {t: erased.where(erased.dump == t).select("line_no", "line") for t in D.DUMPS}, f"{scratch}/again")
    assert rows(again) == rows(erased)


def test_erasing_leaves_other_accounts_alone(spark):
    made = [(1, "1,5,m1,m2,6,c,u,r,0,1,1,\\N,\\N,2015-03-08 00:00:00,a\\,b"),
            (2, "2,6,m\\,1,m2,5,c,u,r,0,1,1,\\N,\\N,2015-03-08 00:00:00,cut\\"), (3, "3,5,short")]
    personal, read = upkeep.PERSONAL["referral_lines"]
    found = dump_care.erased_lines(spark.createDataFrame(made, LINES), D.REFERRALS, read, personal,
                                   spark.createDataFrame([(5,), (5,)], "id long"))
    assert rows(found) == [(1, made[0][1].replace("m1", "\\N")), (2, made[1][1].replace("m2", "\\N"))]
