"""Model jobs: invitation activation scores and the daily money forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators import models as M
from daybook.operators.records import latest_records
from daybook.plans.dumps import user_latest_records
from daybook.session import checkpoint_root
from daybook.sources import dumps as D
from daybook.sources.tables import read_table


def invitations(referral_lines: DataFrame) -> DataFrame:
    """The latest record of each invitation; extra fields that hold no valid value become NULL."""
    rows = D.read_dump(referral_lines, D.REFERRALS, D.REFERRAL_MODEL_FIELDS)
    rows = latest_records(rows, "id", [f.name for f in D.REFERRAL_MODEL_FIELDS if f.name != "id"])
    return rows.select("id", "referrer_id", "status", "type", "created_at", "remark",
                       F.col("platform").try_cast("int").alias("platform"))


def activation_scores(spark: SparkSession, referral_lines: DataFrame, user_lines: DataFrame,
                      cutoff: dt.datetime | None = None) -> tuple[DataFrame, float]:
    """Scores of open invitations and the model's AUC on the last 30 days before ``cutoff``.

    ``cutoff`` defaults to the end of the last invitation day: the model
    learns from everything resolved so far.
    """
    inv = invitations(referral_lines).persist()
    accounts = user_latest_records(user_lines).select("id", "created_at")
    if cutoff is None:
        last = inv.agg(F.max("created_at")).first()[0]
        cutoff = dt.datetime.combine(last.date() + dt.timedelta(days=1), dt.time())
    features = M.activation_features(inv, accounts)
    model, auc = M.train_activation_model(features, cutoff)
    return M.score_invitations(model, features), auc


def run_referral_activation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of activation for every open invitation, from a model fit on resolved ones."""
    scores, _ = activation_scores(spark, read_table(spark, tables_dir, "referral_lines"),
                                  read_table(spark, tables_dir, "user_lines"))
    return scores


def run_daily_gmv_forecast(spark: SparkSession, tables_dir: str, horizon_days: int = 28) -> DataFrame:
    """Gross and paid money forecast for the four weeks after the item dump ends."""
    items = D.read_dump(read_table(spark, tables_dir, "item_lines"), D.ITEMS, D.SALES_FIELDS)
    checkpoint_root(spark)
    # Fitting reads the history many times, the dump is read once.
    return M.forecast_daily_money(M.daily_money(items).checkpoint(), horizon_days)
