"""Approximate jobs checked against exact answers and their stated error bounds (sf0.01)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from daybook.functions.commerce import is_paid
from daybook.plans import analytics, dumps
from daybook.sources import dumps as D
from daybook.sources.tables import read_table


def _close(est: float, exact: int) -> bool:
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def items(spark, sample):
    return dumps.typed_rows(read_table(spark, sample, "item_lines"), "item_lines").cache()


def test_daily_distinct_orders_within_bounds(spark, sample):
    rows = D.read_dump(read_table(spark, sample, "item_lines"), D.ITEMS, D.SALES_FIELDS).where("created_at is not null")
    exact = {r.day: (r.g, r.d) for r in rows.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count_distinct("order_id").alias("g"),
        F.count_distinct(F.when(is_paid(F.col("status")), F.col("order_id"))).alias("d")).collect()}
    got = analytics.run_approx_daily_distinct_orders(spark, sample).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        assert _close(r.est_gross_order, exact[r.day][0]) and _close(r.est_deal_order, exact[r.day][1])


def test_daily_distinct_buyers_within_bounds(spark, sample, items):
    dated = items.where("created_at is not null")
    exact = {r.day: (r.b, r.p) for r in dated.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count_distinct("buyer_id").alias("b"),
        F.count_distinct(F.when(is_paid(F.col("status")), F.col("buyer_id"))).alias("p")).collect()}
    for r in analytics.run_approx_daily_distinct_buyers(spark, sample).collect():
        assert _close(r.est_buyers, exact[r.day][0]) and _close(r.est_paying_buyers, exact[r.day][1])


def test_seller_monthly_buyers_within_bounds(spark, sample, items):
    paid = items.where(F.col("created_at").isNotNull() & is_paid(F.col("status")))
    exact = {(r.seller_id, r.month): r.b for r in paid.groupBy(
        "seller_id", F.date_format("created_at", "yyyy-MM").alias("month")).agg(
        F.count_distinct("buyer_id").alias("b")).collect()}
    got = analytics.run_approx_seller_monthly_buyers(spark, sample).collect()
    assert len(got) == len(exact)
    for r in got:
        assert _close(r.est_buyers, exact[(r.seller_id, r.month)])


def test_fee_quantiles_are_values_of_the_right_rank(spark, sample, items):
    fees: dict = {}
    for r in items.where("created_at is not null").select(F.to_date("created_at").alias("day"), "fee").collect():
        fees.setdefault(r.day, []).append(r.fee)
    for r in analytics.run_approx_fee_quantiles(spark, sample).collect():
        values = sorted(fees[r.day])
        n = len(values)
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            lo, hi = q * n - (0.01 * n + 1), q * n + (0.01 * n + 1)
            assert first <= hi and last >= lo


def test_heavy_items_report_band(spark, sample, items):
    paid = items.where(is_paid(F.col("status")))
    units = {r.item_id: r.u for r in paid.groupBy("item_id").agg(F.sum("quantity").alias("u")).collect()}
    total = sum(units.values())
    got = {r.item_id: r.est_units for r in analytics.run_approx_heavy_items(spark, sample).collect()}
    assert {i for i, u in units.items() if u >= 0.01 * total} <= set(got)
    assert all(units[i] >= 0.005 * total and abs(got[i] - units[i]) <= 0.005 * total for i in got)


def test_callback_latency_counts_and_quantile_ranks(spark, sample):
    pays = read_table(spark, sample, "order_pays").toPandas()
    expected: dict = {}
    for row in pays.itertuples():
        key = (row.created_at.date(), row.channel.strip().lower())
        calls = list(row.notifies) if row.notifies is not None else []
        success = [c["at"] for c in calls if c["code"] == "SUCCESS"]
        cur = expected.setdefault(key, {"attempts": 0, "with": 0, "callbacks": 0, "secs": []})
        cur["attempts"] += 1
        cur["with"] += bool(calls)
        cur["callbacks"] += len(calls)
        if success:
            cur["secs"].append(int((min(success) - row.created_at).total_seconds()))
    got = analytics.run_payment_callback_latency(spark, sample).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.day, r.channel)]
        assert (r.attempts, r.attempts_with_callbacks, r.callbacks, r.succeeded) == (
            e["attempts"], e["with"], e["callbacks"], len(e["secs"]))
        values = sorted(e["secs"])
        for q, v in ((0.5, r.p50_seconds_to_success), (0.9, r.p90_seconds_to_success)):
            if not values:
                assert v is None
                continue
            n = len(values)
            first, last = values.index(v) + 1, n - values[::-1].index(v)
            assert first <= q * n + 1 and last >= q * n - 1
