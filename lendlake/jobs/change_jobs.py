"""Change-message jobs over a landing folder: decoding, quarantine,
replication, echo, windowed counts, late-arrival report, conformed images and
keyed JSON publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.config import LoadClock, new_run_folder
from lendlake.functions.columns import json_encode
from lendlake.operators.dedup import latest_per_key
from lendlake.operators.reconcile import differing_rows
from lendlake.plans import silver
from lendlake.schemas import STAGED_ACCOUNT, STAGED_PAYMENT, SILVER_CUSTOMER
from lendlake.sources.landing import Landing
from lendlake.streaming import account_history, changes, positions, streams

ACCOUNT_KEY = ("CustomerID", "ProductID", "AccountID")
PAYMENT_KEY = ("AccountID", "TransactionID", "HistoryID")


def _log_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/change_events.parquet"


def _key_first(table, keys) -> list[str]:
    return [*keys, *[c for c in table.names if c not in keys]]


def cdc_decode_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed account rows of every parseable account change message."""
    run = new_run_folder(spark, "decode-accounts")
    return streams.decode_accounts(spark, _log_path(source_dir), f"{run}/out", f"{run}/checkpoint")


def cdc_replicate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replica of the staged account table from its change messages."""
    run = new_run_folder(spark, "replicate-accounts")
    cols = _key_first(STAGED_ACCOUNT, ACCOUNT_KEY)
    return streams.replicate(spark, _log_path(source_dir), changes.decode_account_changes,
                             ACCOUNT_KEY, cols, f"{run}/out", f"{run}/checkpoint",
                             changes.ACCOUNT_TOPIC_SUFFIX)


def cdc_replicate_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replica of the staged payment table from its change messages."""
    run = new_run_folder(spark, "replicate-payments")
    cols = _key_first(STAGED_PAYMENT, PAYMENT_KEY)
    return streams.replicate(spark, _log_path(source_dir), changes.decode_payment_changes,
                             PAYMENT_KEY, cols, f"{run}/out", f"{run}/checkpoint",
                             changes.PAYMENT_TOPIC_SUFFIX)


def stream_change_echo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every message, value as text, appended to a sink from the earliest offset."""
    run = new_run_folder(spark, "echo")
    return streams.echo(spark, _log_path(source_dir), f"{run}/sink", f"{run}/checkpoint")


def stream_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per hour of arrival, source table and operation."""
    run = new_run_folder(spark, "change-counts")
    return streams.change_counts(spark, _log_path(source_dir), f"{run}/out", f"{run}/checkpoint")


def cdc_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages that cannot be applied, with the first reason that fails."""
    return changes.quarantined(Landing(spark, source_dir).change_events())


def late_change_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages that arrived behind a newer log position of the same key."""
    return changes.late_messages(Landing(spark, source_dir).change_events())


def conform_with_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captured account images cast to the staging schema with defaults."""
    return changes.conformed_account_images(Landing(spark, source_dir).change_events(),
                                            LoadClock().business_date)


def publish_keyed_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each silver customer as a message keyed by customer id, written to a
    message sink (key and value columns) and read back."""
    customers = silver.customers(Landing(spark, source_dir).staged_accounts())
    fields = [c for c in SILVER_CUSTOMER.names if c != "CustomerID"]
    messages = customers.select(F.col("CustomerID").alias("key"), json_encode(fields).alias("value"))
    sink = f"{new_run_folder(spark, 'publish-json')}/messages"
    messages.write.mode("overwrite").parquet(sink)
    return spark.read.parquet(sink)


def stream_account_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's live state and payments, kept from both change topics."""
    run = new_run_folder(spark, "account-positions")
    return positions.account_positions(spark, _log_path(source_dir), f"{run}/out", f"{run}/checkpoint")


def warehouse_account_from_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """One version per change of a tracked account column, from the change messages."""
    run = new_run_folder(spark, "account-history")
    return account_history.account_history(spark, _log_path(source_dir), f"{run}/out", f"{run}/checkpoint")


COMPARED = ("FirstName", "LastName", "DateOfBirth", "SSN", "Ward", "District", "City", "PhoneNumber", "Email",
            "ProductName", "InterestRate", "LimitAmount", "Balance", "OpenDate", "CloseDate", "Status")


def replica_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every difference between the account replica and the staged account table."""
    staged = latest_per_key(Landing(spark, source_dir).staged_accounts(), ACCOUNT_KEY, tie_break=COMPARED)
    return differing_rows(cdc_replicate_accounts(spark, source_dir), staged, ACCOUNT_KEY, COMPARED, "replica", "staging")
