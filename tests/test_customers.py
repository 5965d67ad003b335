"""Jobs about buyers, sellers and invitations: against SQL, by hand and by brute force."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter
from itertools import permutations

import duckdb
import pytest
from pyspark.sql import functions as F

from daybook.operators.baskets import bought_together
from daybook.operators.customers import invitation_returns, value_scores
from daybook.operators.history import known_before
from daybook.operators.ranks import group_quantiles, rows_below
from daybook.plans import customers
from daybook.plans import customers_sql as sql
from tests.conftest import canon, rows

JOBS = {
    "items_bought_together": (customers.run_items_bought_together, sql.ITEMS_BOUGHT_TOGETHER),
    "buyer_value_scores": (customers.run_buyer_value_scores, sql.BUYER_VALUE_SCORES),
    "seller_delivery_times": (customers.run_seller_delivery_times, sql.SELLER_DELIVERY_TIMES),
    "invitation_returns": (customers.run_invitation_returns, sql.INVITATION_RETURNS),
    "dangling_references": (customers.run_dangling_references, sql.DANGLING_REFERENCES),
    "account_overview": (customers.run_account_overview, sql.ACCOUNT_OVERVIEW),
}


def _rounded(items):
    return canon(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in items)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} sample")
    db = duckdb.connect()
    for table in ("item_lines", "user_lines", "profile_lines", "referral_lines", "shop_orders", "order_pays"):
        db.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables}/{table}.parquet')")
    job, statement = JOBS[name]
    assert _rounded(map(tuple, job(spark, tables).collect())) == _rounded(db.sql(statement).fetchall())


def test_large_orders_are_paired_in_parts(spark):
    chosen = random.Random(5)
    orders = {o: set(chosen.choices(range(30), k=chosen.choice([1, 2, 5, 25]))) for o in range(40)}
    held = [(o, i) for o, items in orders.items() for i in items]
    found = rows(bought_together(spark.createDataFrame(held + held[:50], "order_id long, item_id long"), 3, part_items=4))
    together = Counter(pair for items in orders.values() for pair in permutations(items, 2))
    of_item = Counter(i for _, i in held)
    want = []
    for item in of_item:
        best = sorted((-n, of_item[b], b) for (a, b), n in together.items() if a == item)[:3]
        want += [(item, rank, b, -n, -n / of_item[item], -n * 40 / (of_item[item] * size))
                 for rank, (n, size, b) in enumerate(best, 1)]
    assert _rounded(found) == _rounded(want)


@pytest.mark.parametrize("partitions", [1, 7])
def test_rows_below_at_any_partitioning(spark, partitions):
    values = [5, 1, 1, 9, 5, 5, -3, None]
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(partitions)
    assert {r.v: r.below for r in rows_below(df.where("v IS NOT NULL"), "v").collect()} == {-3: 0, 1: 1, 5: 3, 9: 6}


def test_scores_ignore_the_currency(spark):
    made = [(i, 10 + i % 4, 1, 1, dt.datetime(2015, 3, 1 + i % 5), 100 * (i % 3) or None) for i in range(20)]
    orders = spark.createDataFrame(made, "id long, buyer_id long, seller_id long, status int, created_at timestamp_ntz, fee long")
    scores = [r[4:] for r in rows(value_scores(orders))]
    assert scores == [r[4:] for r in rows(value_scores(orders.withColumn("fee", F.col("fee") * 7).union(orders.limit(0))))]
    assert rows(value_scores(orders.union(orders))) == rows(value_scores(orders))


def test_quantiles_match_a_sort(spark):
    chosen = random.Random(3)
    data = [(g, chosen.randint(-5, 20)) for g in range(6) for _ in range(1 + g * 7)] + [(9, None)]
    found = {r.g: (r.half, r.most) for r in group_quantiles(
        spark.createDataFrame(data, "g long, v long"), ["g"], "v", half=(1, 2), most=(9, 10)).collect()}
    for group in range(6):
        own = sorted(v for g, v in data if g == group)
        assert found[group] == (own[-(-len(own) // 2) - 1], own[-(-9 * len(own) // 10) - 1])
    assert 9 not in found


def test_an_order_is_credited_once(spark):
    day = [dt.datetime(2015, 3, d) for d in range(1, 9)]
    invites = spark.createDataFrame(
        [(1, 7, 50, 2, 1, day[3], 10), (2, 8, 50, 2, 2, day[1], 20), (3, 8, 51, 1, 1, day[1], 0), (4, 8, None, 0, 1, None, 5)],
        "id long, referrer_id long, invitee_id long, status int, type int, created_at timestamp_ntz, reward long")
    orders = spark.createDataFrame(
        [(1, 50, 1, 1, day[0], 100), (2, 50, 1, 1, day[1], 200), (3, 50, 1, 1, day[5], None), (4, 51, 1, -6, day[5], 900)],
        "id long, buyer_id long, seller_id long, status int, created_at timestamp_ntz, fee long")
    assert rows(invitation_returns(invites, orders.union(orders))) == [
        ("2015-03", 1, 2, 1, 0, 0, 0, 10), ("2015-03", 2, 1, 1, 1, 2, 200, 20)]


def test_only_what_was_settled_earlier_is_known(spark):
    chosen = random.Random(8)
    begin = dt.datetime(2015, 3, 1, 22)
    made = []
    for i in range(120):
        sent = begin + dt.timedelta(hours=chosen.randint(0, 60))
        made.append((i, chosen.choice([1, 1, 2]), sent, sent + dt.timedelta(hours=chosen.randint(1, 40)), chosen.randint(0, 1)))
    df = spark.createDataFrame(made, "id long, who long, sent timestamp_ntz, settled timestamp_ntz, won int")
    found = {r.id: (r.prior, r.prior_won) for r in known_before(df, "who", "sent", "settled", F.col("won") == 1).collect()}
    for own, who, sent, _, _ in made:
        earlier = [won for _, other, _, settled, won in made if other == who and settled < sent]
        assert found[own] == (len(earlier), sum(earlier))


def test_activation_chances_order_held_out_invitations(spark, data_root):
    invites = spark.read.parquet(f"{data_root}/sf0.01/partner_invites.parquet")
    features = customers.invitation_features(invites)
    scored, share = customers.activation_chances(features, dt.date(2015, 5, 1))
    assert share > 0.8
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    # A row's own outcome is no input: turned around, it changes neither what is known nor the score.
    probe = scored.orderBy(F.desc("created_at")).first()
    turned = invites.withColumn("status", F.when(F.col("id") == probe.id, 2 - F.col("status")).otherwise(F.col("status")))
    again, _ = customers.activation_chances(customers.invitation_features(turned), dt.date(2015, 5, 1))
    after = again.where(F.col("id") == probe.id).first()
    assert (after.prior_invites, after.prior_activated) == (probe.prior_invites, probe.prior_activated)
    assert after.score == pytest.approx(probe.score, abs=1e-9)
    early, share = customers.activation_chances(features, dt.date(2014, 1, 1))
    assert share is None and {r.score for r in early.select("score").distinct().collect()} == {0.5}
