"""Custom operators against brute-force versions on small rows with odd cases."""

from __future__ import annotations

import datetime as dt

from daybook.operators import records as R
from daybook.operators import referrals as RF
from tests.conftest import canon, rows


def test_late_days_match_a_sequential_scan(spark):
    # Made-up well-formed item rows: (line_no, fee, created_at); small blocks force several blocks.
    days = [1, 2, 5, 3, 5, 1, 6, 6, 2, 9, 4, None, 8, 7, 1]
    data = [(i + 1, 10 * (i + 1), dt.datetime(2015, 1, d, 12) if d else None) for i, d in enumerate(days)]
    df = spark.createDataFrame(data, "line_no long, fee long, created_at timestamp_ntz")
    expected: dict = {}
    latest = None
    for line_no, fee, ts in data:
        if ts is None:
            continue
        day = ts.date()
        if latest is not None and (latest - day).days > 1:
            cur = expected.setdefault(day, [0, 0, 0])
            cur[0] += 1
            cur[1] += fee
            cur[2] = max(cur[2], (latest - day).days)
        latest = day if latest is None else max(latest, day)
    want = canon((d, *v) for d, v in expected.items())
    assert rows(R.late_days(df, lag_days=1, block_size=4)) == want
    assert rows(R.late_days(df, lag_days=1, block_size=1000)) == want


def _walk(parents: dict[int, int]):
    out = {}
    for node in parents:
        seen, cur, depth = {node}, parents[node], 1
        while cur in parents:
            if cur in seen:
                depth = None
                break
            seen.add(cur)
            cur, depth = parents[cur], depth + 1
        out[node] = (None, None) if depth is None else (cur, depth)
    return out


def test_chain_roots_match_a_walk_including_cycles(spark):
    # Made-up invitation tree: a chain of 9, a branch, a 3-cycle, a tail into the cycle and a self-loop.
    parents = {i: i - 1 for i in range(2, 11)}
    parents.update({20: 5, 21: 20, 30: 31, 31: 32, 32: 30, 33: 30, 40: 40})
    df = spark.createDataFrame(list(parents.items()), "user_id long, parent_id long")
    want = canon((u, parents[u], *_walk(parents)[u]) for u in parents)
    assert rows(RF.chain_roots(df)) == want


def test_repeated_lines_group_exact_text_only(spark):
    # Made-up dump lines: exact repeats, a near copy differing in case and one in trailing space.
    data = [(1, "a,b"), (2, "a,b"), (3, "A,b"), (4, "a,b "), (5, "a,b"), (6, "x"), (7, "x")]
    df = spark.createDataFrame(data, "line_no long, line string")
    assert rows(R.repeated_lines(df, "d")) == [("d", "a,b", 3, 1, 5), ("d", "x", 2, 6, 7)]


def test_latest_records_and_status_changes(spark):
    # Made-up item versions: (line_no, id, status, line text).
    data = [(1, 7, 0, "v1"), (2, 8, 1, "w"), (3, 7, 1, "v2"), (4, 7, 1, "v2"), (5, 7, 3, "v3"), (6, 8, 1, "w")]
    df = spark.createDataFrame(data, "line_no long, id long, status int, line string")
    latest = rows(R.latest_records(df, "id", ["line_no", "status"], versions_of="line"))
    assert latest == [(7, 5, 3, 3, 4), (8, 6, 1, 1, 2)]
    assert rows(R.status_changes(df)) == [(0, 1, 1, 1), (1, 3, 1, 1)]


def test_shared_emails_ignore_case_and_outer_space(spark):
    # Made-up accounts with invented addresses.
    data = [(1, "Ann@Example.org"), (2, " ann@example.org　"), (3, "ann@example.org"), (4, None),
            (5, "bob@example.org"), (6, "b ob@example.org")]
    df = spark.createDataFrame(data, "id long, email string")
    assert rows(R.shared_emails(df)) == [("ann@example.org", 3, [1, 2, 3])]


def test_upsert_by_key_lets_the_later_export_win(spark, scratch):
    from daybook.sinks.keyed_table import upsert_by_key

    schema = "id long, line_no long, v string"
    # Made-up exports: the second numbers its lines from 1 again, the third is an old one loaded late.
    exports = [(2, [(1, 10, "a"), (2, 20, "b"), (3, 30, "c")]), (3, [(2, 25, "b2"), (3, 5, "c2"), (4, 40, "d")]),
               (1, [(1, 99, "old"), (5, 50, "e")])]
    for day, data in exports:
        got = upsert_by_key(spark, spark.createDataFrame(data, schema), f"{scratch}/t", "id", "line_no",
                            f"{scratch}/s{day}", dt.datetime(2015, 3, day), buckets=4)
    assert rows(got) == [(1, 10, "a"), (2, 25, "b2"), (3, 5, "c2"), (4, 40, "d"), (5, 50, "e")]


def test_next_in_key_order_across_blocks_matches_a_sort(spark):
    import random

    from daybook.operators.records import next_in_key_order

    rnd = random.Random(7)
    # Made-up versions: one hot id holding most rows, a few small ids, some ids with a single row.
    data = [(1 if rnd.random() < 0.6 else rnd.randint(2, 9), n, rnd.randint(-3, 3)) for n in range(1, 400)]
    df = spark.createDataFrame(data, "id long, line_no long, status int")
    expected = []
    by_id: dict = {}
    for i, n, st in sorted(data, key=lambda r: (r[0], r[1])):
        by_id.setdefault(i, []).append(st)
    for i, seq in by_id.items():
        expected += [(i, a, b) for a, b in zip(seq, seq[1:] + [None])]
    for block_size in (1, 50, 1000):
        got = next_in_key_order(df, "id", "line_no", "status", block_size=block_size)
        assert rows(got) == canon(expected)


def test_sales_by_buyer_channel_counts_an_order_once_across_buyers(spark):
    from daybook.operators.buyers import sales_by_buyer_channel

    t = dt.datetime(2015, 3, 8, 12)
    # Made-up items: order 1 names two buyers of the same group (a dirty re-export);
    # buyer 3's profile channel is out of range and buyer 9 has no profile (both NULL group).
    items = spark.createDataFrame([(1, 1, 100, 1, t), (1, 2, 50, 2, t), (2, 1, 30, 1, t), (3, 3, 20, 1, t),
                                   (4, 9, 5, 1, t), (5, 1, 10, 0, t)],
                                  "order_id long, buyer_id long, fee long, status int, created_at timestamp_ntz")
    profiles = spark.createDataFrame([(1, 1, 1), (2, 2, 2), (3, 3, 7)], "line_no long, user_id long, channel int")
    got = rows(sales_by_buyer_channel(items, profiles))
    assert got == [(dt.date(2015, 3, 8), 0, 180, 2, 2), (dt.date(2015, 3, 8), None, 25, 2, 2)]
