"""The delinquency classifier learns a planted signal from rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from lendlake.config import new_run_folder
from lendlake.plans import classifier


def test_held_out_accuracy_beats_majority(spark):
    n = 2000
    # Made-up accounts: delinquent ones have low credit scores and high utilization.
    accounts = spark.range(n).select(
        F.concat(F.lit("A"), F.col("id").cast("string")).alias("AccountID"),
        F.when(F.col("id") % 4 == 0, "Delinquent").otherwise("Active").alias("Status"),
        F.lit(1000).cast("decimal(18,2)").alias("LimitAmount"),
        F.when(F.col("id") % 4 == 0, 900).otherwise(300).cast("decimal(18,2)").alias("Balance"),
        F.lit(dt.date(2020, 1, 1)).alias("OpenDate"))
    payments = accounts.select("AccountID", F.lit(100).cast("decimal(18,2)").alias("Amount"),
                               F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("PaymentDate"))
    history = accounts.select("AccountID", F.lit(dt.date(2024, 1, 1)).alias("HistoryDate"),
                              F.when(F.col("Status") == "Delinquent", 420).otherwise(760)
                              .alias("CreditScore"))
    features = classifier.account_features(accounts, payments, history, dt.date(2024, 2, 1))
    scored = classifier.train_and_score(features, new_run_folder(spark, "clf") + "/model")
    m = classifier.held_out_metrics(scored).first()
    assert m["accounts"] > 200
    assert m["accuracy"] > m["majority_baseline"] + 0.1
