"""Live positions: each account's status and balance with the payments made so far.

Both change topics feed one stream.  Its state holds the last event of every account
row and of every payment, so a corrected payment replaces its earlier amount and a
deleted one no longer counts.  Payments wait in the state until their account arrives.
No state is kept per account, so the busiest account is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.schemas import SUM_MONEY
from lendlake.streaming import changes, streams

EVENT = ("op", "commit_lsn", "change_lsn", "event_serial_no")
ACCOUNT, PAYMENT = "account", "payment"
# An account row is known by its customer and product, a payment by its two ids.
KEY = ("kind", "AccountID", "first_id", "second_id")
COLUMNS = (*KEY, "Status", "LimitAmount", "Balance", "Amount", "PaymentDate")


def keyed_events(messages: DataFrame, appliable_only: bool = True) -> DataFrame:
    """Events of both topics under one key."""
    accounts = changes.decode_account_changes(messages, appliable_only).select(
        *EVENT, F.lit(ACCOUNT).alias("kind"), "AccountID", F.col("CustomerID").alias("first_id"),
        F.col("ProductID").alias("second_id"), "Status", "LimitAmount", "Balance")
    payments = changes.decode_payment_changes(messages, appliable_only).select(
        *EVENT, F.lit(PAYMENT).alias("kind"), "AccountID", F.col("TransactionID").alias("first_id"),
        F.col("HistoryID").alias("second_id"), "Amount", "PaymentDate")
    return accounts.unionByName(payments, allowMissingColumns=True)


def account_positions(spark: SparkSession, log: str | DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """One row per live account row: its state and its AccountID's live payments.
    Started again with the same folders, it goes on where it stopped."""
    last = streams.last_events(spark, log, keyed_events, KEY, COLUMNS, out_root, checkpoint,
                               changes.ACCOUNT_TOPIC_SUFFIX, changes.PAYMENT_TOPIC_SUFFIX)
    rows = streams.replica_rows(last, COLUMNS)
    payments = (rows.filter(F.col("kind") == PAYMENT).groupBy("AccountID")
                    .agg(F.count("*").alias("payment_count"), F.sum("Amount").cast(SUM_MONEY).alias("payment_total"),
                         F.max("PaymentDate").alias("last_payment")))
    return (rows.filter(F.col("kind") == ACCOUNT).join(payments, "AccountID", "left")
                .select(F.col("first_id").alias("CustomerID"), F.col("second_id").alias("ProductID"), "AccountID",
                        "Status", "LimitAmount", "Balance", F.coalesce("payment_count", F.lit(0)).alias("payment_count"),
                        "payment_total", "last_payment"))
