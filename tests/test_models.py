"""Model jobs checked on held-out data: the forecast against a naive baseline, scores for shape."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from daybook.operators import models as M
from daybook.plans import models
from daybook.sources import dumps as D
from daybook.sources.tables import read_table


@pytest.fixture(scope="module")
def history(spark, data_root):
    items = D.read_dump(read_table(spark, f"{data_root}/sf0.01", "item_lines"), D.ITEMS, D.SALES_FIELDS)
    return M.daily_money(items).cache()


@pytest.mark.parametrize("held_out_from_end", [28, 56])
def test_forecast_beats_the_four_week_mean_on_held_out_days(history, held_out_from_end):
    last = history.agg(F.max("day")).first()[0]
    cut = last - dt.timedelta(days=held_out_from_end)
    train = history.where(F.col("day") <= F.lit(cut))
    window = (F.col("day") > F.lit(cut)) & (F.col("day") <= F.lit(cut + dt.timedelta(days=28)))
    actual = {r.day: r.gmv for r in history.where(window).collect()}
    forecast = {r.day: r.gmv_forecast for r in M.forecast_daily_money(train, 28).collect()}
    assert set(actual) <= set(forecast)
    recent = [r.gmv for r in train.where(F.col("day") > F.lit(cut - dt.timedelta(days=28))).collect()]
    baseline = statistics.mean(recent)
    model_error = statistics.mean(abs(forecast[d] - actual[d]) for d in actual)
    baseline_error = statistics.mean(abs(baseline - actual[d]) for d in actual)
    assert model_error <= baseline_error


def test_forecast_covers_the_horizon_with_non_negative_money(spark, data_root):
    rows = models.run_daily_gmv_forecast(spark, f"{data_root}/sf0.01").orderBy("day").collect()
    assert len(rows) == 28
    assert all((b.day - a.day).days == 1 for a, b in zip(rows, rows[1:]))
    assert all(r.gmv_forecast >= 0 and r.deal_forecast >= 0 for r in rows)


def test_activation_scores_every_open_invitation(spark, data_root):
    sample = f"{data_root}/sf0.01"
    scores, auc = models.activation_scores(spark, read_table(spark, sample, "referral_lines"),
                                           read_table(spark, sample, "user_lines"))
    invitations = models.invitations(read_table(spark, sample, "referral_lines"))
    open_ids = {r.id for r in invitations.where("status = 0 AND created_at IS NOT NULL").select("id").collect()}
    got = scores.collect()
    assert sorted(r.invitation_id for r in got) == sorted(open_ids)
    assert all(0.0 <= r.score <= 1.0 for r in got)
    assert 0.0 <= auc <= 1.0


def test_activation_model_learns_who_invites_well_on_held_out_invitations(spark):
    # Made-up invitations: those of even referrers are activated four times in five, the others once in five.
    rnd = random.Random(3)
    data = []
    for i in range(3000):
        who = rnd.randint(1, 20)
        good = rnd.random() < (0.8 if who % 2 == 0 else 0.2)
        sent = dt.datetime(2015, 1, 1) + dt.timedelta(hours=i)
        data.append((i, who, 2 if good else -1, 1, 0, None, sent))
    schema = ("id long, referrer_id long, status int, type int, platform int, remark string, "
              "created_at timestamp_ntz")
    accounts = spark.createDataFrame([(1, dt.datetime(2014, 1, 1))], "id long, created_at timestamp_ntz")
    features = M.activation_features(spark.createDataFrame(data, schema), accounts)
    first = features.orderBy("created_at").first()
    assert (first.referrer_invites, first.referrer_activation_rate) == (0.0, 0.25)  # its own outcome is not used
    _, auc = M.train_activation_model(features, dt.datetime(2015, 5, 6))
    assert auc > 0.7
