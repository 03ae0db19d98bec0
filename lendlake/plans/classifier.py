"""Delinquency classifier: learn from an account's payment and credit-score
history whether its status is Delinquent.

Features are aggregates per account computed with built-in aggregations (one
shuffle on AccountID per source, partial aggregation first, so a busy
account is reduced before the shuffle).  A logistic regression from
``pyspark.ml`` is trained on a deterministic hash split of the accounts and
scored on the held-out part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("payment_count", "total_amount", "avg_amount", "max_amount", "days_since_payment",
            "avg_score", "min_score", "latest_score", "utilization", "account_age_days")


def account_features(accounts: DataFrame, payments: DataFrame, history: DataFrame,
                     as_of: dt.date) -> DataFrame:
    """One row per silver account: payment and score aggregates, utilization
    and age, plus ``label``: 1.0 when the status is Delinquent, NULL when it is
    unknown.  Accounts without label are scored, but not learned from."""
    d = F.lit(as_of).cast("date")
    pay = payments.groupBy("AccountID").agg(
        F.count(F.lit(1)).cast("double").alias("payment_count"),
        F.sum("Amount").cast("double").alias("total_amount"),
        F.avg("Amount").cast("double").alias("avg_amount"),
        F.max("Amount").cast("double").alias("max_amount"),
        F.datediff(d, F.to_date(F.max("PaymentDate"))).cast("double").alias("days_since_payment"))
    scores = history.filter(F.col("CreditScore").isNotNull()).groupBy("AccountID").agg(
        F.avg("CreditScore").alias("avg_score"), F.min("CreditScore").cast("double").alias("min_score"),
        F.max(F.struct("HistoryDate", "CreditScore"))["CreditScore"].cast("double").alias("latest_score"))
    base = accounts.select(
        "AccountID",
        (F.col("Balance") / F.when(F.col("LimitAmount") != 0, F.col("LimitAmount"))).cast("double")
        .alias("utilization"),
        F.datediff(d, F.col("OpenDate")).cast("double").alias("account_age_days"),
        F.when(F.col("Status") == "Delinquent", 1.0).when(F.col("Status").isNotNull(), 0.0).alias("label"))
    return base.join(pay, "AccountID", "left").join(scores, "AccountID", "left")


def held_out(features: DataFrame, fraction: float = 0.2, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Deterministic split by a hash of AccountID (independent of partitioning)."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("AccountID")), F.lit(1000)) < int(fraction * 1000)
    return features.filter(~bucket), features.filter(bucket)


def train_and_score(features: DataFrame, model_path: str, fraction: float = 0.2,
                    seed: int = 17) -> DataFrame:
    """Fit on the training accounts, save the fitted pipeline to
    ``model_path`` and score every account with the saved model.  Returns
    AccountID, split, label, probability and prediction."""
    train, _ = held_out(features, fraction, seed)
    imputed = [f"{c}_f" for c in FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=list(FEATURES), outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    pipeline.fit(train.filter("label IS NOT NULL")).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("AccountID")), F.lit(1000)) < int(fraction * 1000)
    scored = model.transform(features.withColumn("split", F.when(bucket, "test").otherwise("train")))
    return scored.select("AccountID", "split", "label",
                         vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction"))


def held_out_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy and the majority-class baseline on the held-out accounts."""
    test = scored.filter("split = 'test' AND label IS NOT NULL")
    return test.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority_baseline"))
