"""Learning from the shop's history: invitation activation and daily money forecast.

Both are Spark ML pipelines over features built with DataFrame operators, so
feature building and training are distributed like any other job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daybook.functions.commerce import is_paid

# The reward field is left out on purpose: it is paid on activation, so it
# describes the outcome rather than the invitation.
ACTIVATION_FEATURES = ["referrer_invites", "referrer_activation_rate", "referrer_age_days", "has_remark",
                       "hour", "weekend"]
CATEGORICAL = ["type", "platform"]


def activation_features(invitations: DataFrame, accounts: DataFrame) -> DataFrame:
    """Features of each invitation, from what happened before the day it was sent.

    ``invitations``: ``id, referrer_id, status, type, platform, remark,
    created_at``, one row per id; ``accounts``: ``id, created_at`` of each user
    (the referrer's sign-up). A referrer's history is counted per day first, so
    the running totals hold one row per day however many they invite.
    """
    day = F.to_date("created_at").alias("_day")
    dated = invitations.where(F.col("created_at").isNotNull())
    daily = dated.groupBy("referrer_id", day).agg(
        F.count_if(F.col("status").isin(-1, 1, 2)).alias("settled"), F.count_if(F.col("status") == 2).alias("activated"))
    earlier = Window.partitionBy("referrer_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    history = daily.select("referrer_id", "_day", F.coalesce(F.sum("settled").over(earlier), F.lit(0)).alias("_settled"),
                           F.coalesce(F.sum("activated").over(earlier), F.lit(0)).alias("_activated"))
    signup = accounts.select(F.col("id").alias("referrer_id"), F.col("created_at").alias("_signup"))
    rows = dated.withColumn("_day", F.to_date("created_at")).join(history, ["referrer_id", "_day"]) \
        .join(signup, "referrer_id", "left")
    return rows.select(
        "id", "referrer_id", "created_at", "status",
        F.coalesce(F.col("type"), F.lit(0)).alias("type"), F.coalesce(F.col("platform"), F.lit(0)).alias("platform"),
        F.log1p("_settled").alias("referrer_invites"),
        ((F.col("_activated") + F.lit(1.0)) / (F.col("_settled") + F.lit(4.0))).alias("referrer_activation_rate"),
        F.coalesce(F.datediff(F.to_date("created_at"), F.to_date("_signup")), F.lit(-1)).cast("double")
        .alias("referrer_age_days"),
        F.col("remark").isNotNull().cast("double").alias("has_remark"),
        F.hour("created_at").cast("double").alias("hour"),
        F.dayofweek("created_at").isin(1, 7).cast("double").alias("weekend"),
        (F.col("status") == 2).cast("double").alias("label"))


def _activation_pipeline() -> Pipeline:
    encoder = OneHotEncoder(inputCols=CATEGORICAL, outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=ACTIVATION_FEATURES + [f"{c}_vec" for c in CATEGORICAL],
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[encoder, assembler, model])


def train_activation_model(features: DataFrame, cutoff: dt.datetime, holdout_days: int = 30):
    """Fit on settled invitations; report AUC on those of the last ``holdout_days`` before ``cutoff``.

    Returns ``(fitted pipeline, holdout AUC)``. Settled means activated (2),
    registered only (1) or expired (-1); open invitations (0) are what the
    model scores. The held-out rows take no part in the fit.
    """
    settled = features.where(F.col("status").isin(-1, 1, 2))
    end, start = (F.lit(t.isoformat(" ")).cast("timestamp_ntz") for t in
                  (cutoff, cutoff - dt.timedelta(days=holdout_days)))
    model = _activation_pipeline().fit(settled.where(F.col("created_at") < start))
    scored = model.transform(settled.where((F.col("created_at") >= start) & (F.col("created_at") < end)))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    return model, auc


def score_invitations(model, features: DataFrame) -> DataFrame:
    """Probability that each open invitation (status 0) ends activated."""
    return model.transform(features.where(F.col("status") == 0)).select(
        F.col("id").alias("invitation_id"), "referrer_id", "created_at", vector_to_array("probability")[1].alias("score"))


def daily_money(items: DataFrame) -> DataFrame:
    """Gross and paid money per created day."""
    dated = items.where(F.col("created_at").isNotNull())
    return dated.groupBy(F.to_date("created_at").alias("day")).agg(
        F.sum("fee").cast("double").alias("gmv"),
        F.coalesce(F.sum(F.when(is_paid(F.col("status")), F.col("fee"))), F.lit(0)).cast("double").alias("deal"))


def _calendar_features(df: DataFrame, origin: dt.date) -> DataFrame:
    return df.withColumn("t", F.datediff("day", F.lit(origin)).cast("double")).withColumn(
        "dow", (F.dayofweek("day") - 1).cast("double"))


def _forecast_pipeline(label: str) -> Pipeline:
    encoder = OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=True)
    assembler = VectorAssembler(inputCols=["t", "dow_vec"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol=label, predictionCol=f"{label}_forecast",
                             weightCol="weight", regParam=0.0)
    return Pipeline(stages=[encoder, assembler, model])


# Days above this multiple of the median count as promotion peaks, and the
# weight they get in the fit: peaks are not expected to repeat on schedule.
PEAK_FACTOR, PEAK_WEIGHT = 3.0, 0.1


def _weighted(history: DataFrame, label: str) -> DataFrame:
    median = history.approxQuantile(label, [0.5], 0.0)[0]
    return history.withColumn("weight", F.when(F.col(label) > PEAK_FACTOR * median, PEAK_WEIGHT).otherwise(1.0))


def forecast_daily_money(history: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Trend plus day-of-week forecast of gmv and paid money for the ``horizon_days`` after the history.

    Promotion peaks are down-weighted so they do not tilt the trend.  The
    history has one row per day, so the fit runs on a calendar-sized table
    whatever the size of the dumps.
    """
    first, last = history.agg(F.min("day"), F.max("day")).first()
    train = _calendar_features(history, first)
    future = history.sparkSession.range(1, horizon_days + 1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("day"))
    future = _calendar_features(future, first)
    gmv = _forecast_pipeline("gmv").fit(_weighted(train, "gmv")).transform(future).select("day", "gmv_forecast")
    deal = _forecast_pipeline("deal").fit(_weighted(train, "deal")).transform(future).select("day", "deal_forecast")
    return gmv.join(deal, "day").select(
        "day", F.greatest(F.col("gmv_forecast"), F.lit(0.0)).alias("gmv_forecast"),
        F.greatest(F.col("deal_forecast"), F.lit(0.0)).alias("deal_forecast"))
