"""Jobs about buyers, sellers, their deliveries and invitations."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.commerce import is_paid
from daybook.functions.dump_text import valid_datetime
from daybook.operators import customers as C
from daybook.operators.baskets import bought_together
from daybook.operators.history import known_before
from daybook.operators.ranks import group_quantiles
from daybook.operators.records import latest_records
from daybook.operators.references import dangling
from daybook.plans.dumps import typed_rows, user_latest_records
from daybook.session import work_dir
from daybook.sinks import versions
from daybook.sources import dumps as D
from daybook.sources.tables import read_table

LOG = logging.getLogger(__name__)


def latest_invitations(referral_lines: DataFrame) -> DataFrame:
    """The latest record of every invitation; a reward that is missing or no number counts 0."""
    fields = [*D.REFERRAL_TABLE_FIELDS, *D.REFERRALS.pick("reward")]
    rows = D.read_dump(referral_lines, D.REFERRALS, fields)
    latest = latest_records(rows, "id", [f.name for f in fields if f.name != "id"])
    whole = F.when(F.col("reward").rlike(r"\A-?[0-9]+\z"), F.col("reward").try_cast("long"))
    return latest.withColumn("reward", F.coalesce(whole, F.lit(0)))


def run_items_bought_together(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each item, the items most often paid for in the same order."""
    items = typed_rows(read_table(spark, tables_dir, "item_lines"), "item_lines")
    return bought_together(items.where(is_paid(F.col("status"))), k)


def run_buyer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and money scores of every paying buyer."""
    return C.value_scores(read_table(spark, tables_dir, "shop_orders"))


def delivery_times(item_lines: DataFrame) -> DataFrame:
    """Per seller and month of payment: paid items, those delivered, and how long that took."""
    fields = [*D.ITEM_TABLE_FIELDS, *D.ITEMS.pick("paid_at", "delivered_at")]
    rows = latest_records(D.read_dump(item_lines, D.ITEMS, fields), "id",
                          ["seller_id", "status", "paid_at", "delivered_at"])
    paid, delivered = (F.when(valid_datetime(F.col(c)), F.col(c).try_cast("timestamp_ntz")).alias(c)
                       for c in ("paid_at", "delivered_at"))
    rows = rows.where(F.col("status").isin(1, 2, 3)).select("seller_id", paid, delivered).where("paid_at IS NOT NULL")
    rows = rows.select("seller_id", F.date_format("paid_at", "yyyy-MM").alias("month"),
                       F.timestamp_diff("SECOND", F.col("paid_at"), F.col("delivered_at")).alias("seconds"))
    counts = rows.groupBy("seller_id", "month").agg(
        F.count("*").alias("items"), F.count("seconds").alias("delivered"))
    times = group_quantiles(rows, ["seller_id", "month"], "seconds", median_seconds=(1, 2), p90_seconds=(9, 10))
    return counts.join(times, ["seller_id", "month"], "left").select(
        "seller_id", "month", "items", "delivered", (F.col("items") - F.col("delivered")).alias("waiting"),
        "median_seconds", "p90_seconds")


def run_seller_delivery_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each seller takes from payment to delivery, and what is still undelivered."""
    return delivery_times(read_table(spark, tables_dir, "item_lines"))


def run_invitation_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money spent by invited accounts against rewards paid, by month and type of invitation."""
    return C.invitation_returns(latest_invitations(read_table(spark, tables_dir, "referral_lines")),
                                read_table(spark, tables_dir, "shop_orders"))


def run_account_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row for each account, for support staff and later analyses."""
    return C.overview(user_latest_records(read_table(spark, tables_dir, "user_lines")),
                      typed_rows(read_table(spark, tables_dir, "profile_lines"), "profile_lines"),
                      read_table(spark, tables_dir, "shop_orders"),
                      latest_invitations(read_table(spark, tables_dir, "referral_lines")))


def run_dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that point to accounts or orders missing from the export."""
    lines = {table: read_table(spark, tables_dir, table) for table in D.DUMPS}
    orders = C.distinct_orders(read_table(spark, tables_dir, "shop_orders"))
    account = "account"
    return dangling(
        {account: typed_rows(lines["user_lines"], "user_lines").select("id"), "order": orders.select("id")},
        [("item_lines", typed_rows(lines["item_lines"], "item_lines"),
          {"buyer_id": account, "seller_id": account, "order_id": "order"}),
         ("profile_lines", typed_rows(lines["profile_lines"], "profile_lines"), {"user_id": account}),
         ("referral_lines", typed_rows(lines["referral_lines"], "referral_lines"),
          {"referrer_id": account, "invitee_id": account}),
         ("shop_orders", orders, {"buyer_id": account}),
         ("order_pays", read_table(spark, tables_dir, "order_pays"), {"order_id": "order"})])


#: What an invitation tells when it is sent, besides its sender's earlier results.
_CATEGORIES = ["type", "platform", "shared_by", "remark", "hour"]


def invitation_features(invites: DataFrame) -> DataFrame:
    """What is known of each invitation when it is sent, and its outcome as ``activated``."""
    known = known_before(invites, "referrer_id", "created_at", "updated_at", F.col("status") == 2)
    # One half of three imagined earlier invitations keeps new partners near the middle.
    rate = (F.col("prior_won") + 1.5) / (F.col("prior") + 3)
    words = [F.coalesce(c.cast("string"), F.lit("none")).alias(name) for name, c in {
        "type": F.col("type"), "platform": F.col("platform"), "remark": F.lower("remark"), "hour": F.hour("created_at"),
        "shared_by": F.nullif(F.regexp_extract("source_url", r"[?&]from=([^&#]*)", 1), F.lit(""))}.items()]
    return known.select(
        "id", "created_at", "updated_at", F.col("prior").alias("prior_invites"),
        F.col("prior_won").alias("prior_activated"), F.log(rate / (1 - rate)).alias("record"),
        F.log1p(F.col("prior").cast("double")).alias("experience"), *words,
        (F.col("status") == 2).cast("double").alias("activated"))


def activation_chances(features: DataFrame, since: dt.date) -> tuple[DataFrame, float | None]:
    """Scores of invitations created from ``since`` on, and the share of their pairs in the right order.

    The model learns from invitations settled before that day. Without any it gives one half to
    all; without both outcomes among the scored ones there is no share.
    """
    start = F.lit(since.isoformat()).cast("timestamp_ntz")
    learned, asked = features.where(F.col("updated_at") < start), features.where(F.col("created_at") >= start)
    if learned.isEmpty():
        return asked.withColumn("score", F.lit(0.5)), None
    model = Pipeline(stages=[
        FeatureHasher(inputCols=["record", "experience", *_CATEGORIES], outputCol="features", numFeatures=4096),
        LogisticRegression(labelCol="activated", regParam=0.002)]).fit(learned)
    scored = model.transform(asked).withColumn("score", vector_to_array("probability")[1])
    if scored.select("activated").distinct().count() < 2:
        return scored, None
    return scored, BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="activated", numBins=0).evaluate(scored)


def run_referral_activation_features(spark: SparkSession, tables_dir: str, since: dt.date = dt.date(2015, 5, 1),
                                     store: str | None = None) -> DataFrame:
    """Chance of activation for partner invitations sent from ``since`` on; keeps ``<store>/features``."""
    path = f"{store or work_dir(spark, 'referral_activation_features')}/features"
    versions.replace(invitation_features(read_table(spark, tables_dir, "partner_invites")), path)
    scored, share = activation_chances(versions.read(spark, path), since)
    LOG.info("rightly ordered pairs of invitations since %s: %s", since, share)
    return scored.select("id", "prior_invites", "prior_activated", "score")
