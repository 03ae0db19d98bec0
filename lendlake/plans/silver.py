"""Bronze to silver: latest row per entity, labels encoded as code ids.

Each builder is a pure DataFrame function.  The ``*_table`` jobs write the
result over the silver table and return what was written.  ``silver_refresh``
runs the whole job: the code list first, then every table that encodes labels.

Labels are encoded before the latest row is chosen, because ties on the audit
dates are broken by the output columns, code ids included.  The code list is
a small lookup, so encoding every staged row costs a map-side join only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.config import OPEN_END
from lendlake.operators.codes import encode_option
from lendlake.operators.dedup import latest_per_key
from lendlake.schemas import (OPTION_SET, SILVER_ACCOUNT, SILVER_CUSTOMER, SILVER_DATE,
                              SILVER_HISTORY, SILVER_PAYMENT, SILVER_PRODUCT)
from lendlake.functions.columns import calendar_parts, date_key, fiscal_year
from lendlake.sources.lake import LoadAudit, read_table, table_overwrite


def option_set(codes: DataFrame) -> DataFrame:
    """The code list with calendar dates as audit columns; codes never merge."""
    return codes.select(
        "OptionSetID", "OptionSetName", "OptionSetValue", "Description", "ReferenceTable",
        "ReferenceColumn", F.to_date("CreatedDate").alias("CreatedDate"),
        F.to_date("UpdateDate").alias("UpdateDate"))


def customers(accounts: DataFrame) -> DataFrame:
    """Latest staged row per CustomerID, copied unchanged."""
    cols = SILVER_CUSTOMER.names
    return latest_per_key(accounts.select(*cols), ["CustomerID"], tie_break=cols)


def credit_accounts(accounts: DataFrame, codes: DataFrame) -> DataFrame:
    """Latest staged row per AccountID with its Status label encoded."""
    cols = SILVER_ACCOUNT.names
    base = accounts.select("AccountID", "CustomerID", "ProductID", "LimitAmount", "Balance",
                           "OpenDate", "CloseDate", "Status", "CreatedDate", "UpdateDate")
    encoded = encode_option(base, codes, "Status", "Status", "StatusID").select(*cols)
    return latest_per_key(encoded, ["AccountID"], tie_break=cols)


def encoded_payments(payments: DataFrame, codes: DataFrame) -> DataFrame:
    """Every staged payment row in silver columns, with payment method and
    transaction type encoded within their own sets."""
    base = payments.select(F.col("TransactionID").alias("TransactionPaymentID"), "AccountID",
                           "Amount", "Paymentmethod", "TransactionType", "PaymentDate",
                           "CreatedDate", "UpdateDate")
    encoded = encode_option(base, codes, "PaymentMethod", "Paymentmethod", "PaymentmethodID")
    encoded = encode_option(encoded, codes, "TransactionType", "TransactionType", "TransactionTypeID")
    return encoded.select(*SILVER_PAYMENT.names)


def transaction_payments(payments: DataFrame, codes: DataFrame) -> DataFrame:
    """Latest staged row per TransactionID, as TransactionPaymentID."""
    return latest_per_key(encoded_payments(payments, codes), ["TransactionPaymentID"], tie_break=SILVER_PAYMENT.names)


def credit_history(payments: DataFrame) -> DataFrame:
    """Latest credit-score reading per HistoryID; the audit dates order rows
    but are not part of the table."""
    base = payments.select("HistoryID", "AccountID", "CreditScore", "HistoryDate",
                           "CreatedDate", "UpdateDate")
    latest = latest_per_key(base, ["HistoryID"],
                            tie_break=["AccountID", "CreditScore", "HistoryDate"])
    return latest.select(*SILVER_HISTORY.names)


def products(staged_products: DataFrame, codes: DataFrame) -> DataFrame:
    """Latest staged row per ProductID with its product type encoded."""
    cols = SILVER_PRODUCT.names
    encoded = encode_option(staged_products, codes, "ProductType", "ProductType", "ProductTypeID")
    return latest_per_key(encoded.select(*cols), ["ProductID"], tie_break=cols)


CALENDAR_START, CALENDAR_END = dt.date(2000, 1, 1), dt.date(2050, 12, 31)


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, from ``spark.range``."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("FullDate"))
    parts = calendar_parts("FullDate")
    return base.select(
        date_key("FullDate").alias("DateKey"), "FullDate",
        parts["Day"].alias("Day"), parts["Month"].alias("Month"), parts["Year"].alias("Year"),
        parts["Quarter"].alias("Quarter"), parts["WeekOfYear"].cast("int").alias("WeekOfYear"),
        fiscal_year("FullDate").alias("FiscalYear"))


def calendar_of(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """The calendar from 2000 to 2050, extended to every day on which an account
    opens or closes or a payment is made.  The open end 9999-12-31 is no such day."""
    dates = (accounts.select(F.explode(F.array("OpenDate", "CloseDate")).alias("day"))
                     .unionAll(payments.select(F.col("PaymentDate").cast("date"))))
    first, last = dates.filter(F.col("day") < OPEN_END).agg(F.min("day"), F.max("day")).first()
    return calendar(accounts.sparkSession, min(first or CALENDAR_START, CALENDAR_START),
                    max(last or CALENDAR_END, CALENDAR_END))


SILVER_TABLES = ("OptionSetMaster", "Customer", "CreditAccount", "TransactionPayment",
                 "CreditHistory", "Product")


def silver_refresh(spark: SparkSession, bronze_accounts: DataFrame, bronze_payments: DataFrame,
                   bronze_products: DataFrame, codes: DataFrame, silver_root: str,
                   audit: LoadAudit | None = None) -> dict[str, int]:
    """Write the six silver tables under ``silver_root`` and return the rows
    written per table.

    The code list is written first and the encoding tables read it back, so
    labels are encoded against the stored code list.  Every write replaces a
    whole table, so a rerun or a restart after a stop gives the same state.
    """
    counts: dict[str, int] = {}
    opt_path = f"{silver_root}/OptionSetMaster"
    counts["OptionSetMaster"] = table_overwrite(spark, option_set(codes), opt_path, OPTION_SET)
    stored_codes = read_table(spark, opt_path, OPTION_SET.schema)
    builds = [
        ("Customer", lambda: customers(bronze_accounts), SILVER_CUSTOMER),
        ("CreditAccount", lambda: credit_accounts(bronze_accounts, stored_codes), SILVER_ACCOUNT),
        ("TransactionPayment", lambda: transaction_payments(bronze_payments, stored_codes),
         SILVER_PAYMENT),
        ("CreditHistory", lambda: credit_history(bronze_payments), SILVER_HISTORY),
        ("Product", lambda: products(bronze_products, stored_codes), SILVER_PRODUCT),
    ]
    for name, build, table in builds:
        counts[name] = table_overwrite(spark, build(), f"{silver_root}/{name}", table)
    if audit is not None:
        audit.record_many([("silver", name, "overwrite", counts[name]) for name in SILVER_TABLES])
    return counts


def write_calendar(accounts: DataFrame, payments: DataFrame, silver_root: str) -> int:
    return table_overwrite(accounts.sparkSession, calendar_of(accounts, payments), f"{silver_root}/Date", SILVER_DATE)

