"""Daily summaries on small hand-made rows, one check per documented rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.operators import summaries as S
from tests.conftest import rows

T0 = dt.datetime


@pytest.fixture()
def items(spark):
    # Made-up order items: (id, order_id, fee, quantity, status, created_at).
    data = [
        (1, 100, 1000, 2, 1, T0(2015, 3, 10, 0, 0, 0)),     # start of the day
        (2, 100, 500, 1, 0, T0(2015, 3, 10, 9, 0, 0)),      # unpaid item in a paid order
        (3, 101, 700, 3, -6, T0(2015, 3, 10, 10, 0, 0)),    # unpaid
        (4, 102, 300, 1, -7, T0(2015, 3, 10, 11, 0, 0)),    # unpaid
        (5, 103, 251, 4, -1, T0(2015, 3, 10, 23, 59, 59)),  # negative status that counts as paid
        (6, 103, 100, 1, 2, T0(2015, 3, 10, 23, 59, 59)),   # second paid item in one order
        (7, 104, 900, 1, 1, T0(2015, 3, 11, 0, 0, 0)),      # next day
        (8, 105, 400, 2, 0, T0(2015, 3, 9, 23, 59, 59)),    # a day with nothing paid
        (9, 106, 50, 1, 1, None),                            # no creation time: no day
    ]
    return spark.createDataFrame(data, "id long, order_id long, fee long, quantity int, status int, "
                                       "created_at timestamp_ntz")


@pytest.mark.parametrize("day, expected", [
    (dt.date(2015, 3, 9), (201503, 9, 400, 1, 2, 0, None, 0, 0)),
    (dt.date(2015, 3, 10), (201503, 10, 2851, 4, 12, 1351, 675, 2, 7)),
    (dt.date(2015, 3, 11), (201503, 11, 900, 1, 1, 900, 900, 1, 1)),
    (dt.date(2015, 3, 12), (201503, 12, 0, 0, 0, 0, None, 0, 0)),
])
def test_sales_summary_is_one_row_per_day(items, day, expected):
    got = S.sales_summary(items, day)
    assert got.columns == S.SALES_COLUMNS
    assert rows(got) == [expected]


def test_sales_range_matches_single_days_and_fills_empty_days(items):
    got = {(r.year_month, r.day): tuple(r) for r in S.sales_summary_range(items, dt.date(2015, 3, 8),
                                                                          dt.date(2015, 3, 12)).collect()}
    assert len(got) == 5
    for d in range(8, 13):
        single = tuple(S.sales_summary(items, dt.date(2015, 3, d)).first())
        assert got[(201503, d)] == single


def test_referral_summary_keeps_one_row_per_type(spark):
    # Made-up invitations: (type, status, created_at).
    day, other = T0(2015, 3, 10, 12), T0(2015, 3, 9, 12)
    data = [(1, 1, day), (1, 1, day), (1, 2, day), (1, 0, day), (2, 2, day), (3, 0, day), (2, 1, other)]
    df = spark.createDataFrame(data, "type int, status int, created_at timestamp_ntz")
    got = rows(S.referral_summary(df, dt.date(2015, 3, 10)).select("type", "total", "registered", "activated"))
    assert got == [(1, 4, 2, 1), (2, 1, 0, 1), (3, 1, 0, 0)]
    assert S.referral_summary(df, dt.date(2015, 3, 11)).count() == 0


@pytest.fixture()
def accounts(spark):
    # Made-up accounts (id, status, created_at) and profiles (id, user_id, channel).
    users = spark.createDataFrame([
        (1, 1, T0(2015, 3, 1)), (2, 1, T0(2015, 3, 10)), (3, 1, T0(2015, 3, 11)), (4, 0, T0(2015, 3, 10)),
        (5, 1, T0(2015, 3, 10)), (6, 1, T0(2015, 3, 2))], "id long, status int, created_at timestamp_ntz")
    profiles = spark.createDataFrame([(1, 1, 1), (2, 3, 2), (3, 2, 3), (4, 4, 9), (5, 5, 4)],
                                     "id long, user_id long, channel int")
    return users, profiles


@pytest.mark.parametrize("key, day, expected", [
    ("user_id", dt.date(2015, 3, 10), [(0, 1, 0), (1, 2, 2)]),
    ("id", dt.date(2015, 3, 10), [(0, 2, 1), (1, 1, 1)]),
    ("user_id", dt.date(2015, 2, 28), [(0, 0, 0), (1, 0, 0)]),
    ("id", dt.date(2015, 2, 28), [(0, 0, 0), (1, 0, 0)]),
])
def test_user_growth_by_join_key(accounts, key, day, expected):
    users, profiles = accounts
    got = S.user_growth(S.user_pairs(users, profiles, key), day).select("channel", "total", "net_increase")
    assert rows(got) == expected


def test_out_of_range_channel_fails_only_for_an_active_paired_user(accounts):
    users, profiles = accounts
    S.user_growth(S.user_pairs(users, profiles), dt.date(2015, 3, 10)).collect()
    active_four = users.withColumn("status", F.when(F.col("id") == 4, 1).otherwise(F.col("status")))
    with pytest.raises(Exception, match="channel out of range"):
        S.user_growth(S.user_pairs(active_four, profiles), dt.date(2015, 3, 10)).collect()


def test_user_growth_range_running_total_law(accounts):
    users, profiles = accounts
    got = S.user_growth_range(S.user_pairs(users, profiles), dt.date(2015, 2, 27), dt.date(2015, 3, 12))
    by_group: dict[int, list] = {}
    for r in got.orderBy("year_month", "day").collect():
        by_group.setdefault(r.channel, []).append((r.total, r.net_increase))
    assert set(by_group) == {0, 1}
    for series in by_group.values():
        assert len(series) == 14
        for (prev_total, _), (total, new) in zip(series, series[1:]):
            assert total - prev_total == new
    for d in (dt.date(2015, 3, 1), dt.date(2015, 3, 10), dt.date(2015, 3, 11)):
        single = rows(S.user_growth(S.user_pairs(users, profiles), d))
        ranged = rows(got.where((F.col("year_month") == 201503) & (F.col("day") == d.day)))
        assert single == ranged
