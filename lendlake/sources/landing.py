"""Landing tables: the inputs as the load jobs receive them.

The landing folder holds one Parquet table per input (staged account and
payment rows, the product file, the code list, captured change messages and
the account dimension as earlier loads left it) with snake_case columns.
These readers give them the staging and lake column names that the rest of
the library uses.  They only rename and conform; projection and filters added
later still reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.schemas import DIM_ACCOUNT, STAGED_ACCOUNT, STAGED_PAYMENT

ACCOUNT_NAMES = {
    "customer_id": "CustomerID", "first_name": "FirstName", "last_name": "LastName",
    "date_of_birth": "DateOfBirth", "ssn": "SSN", "ward": "Ward", "district": "District",
    "city": "City", "phone_number": "PhoneNumber", "email": "Email", "product_id": "ProductID",
    "product_name": "ProductName", "interest_rate": "InterestRate", "account_id": "AccountID",
    "limit_amount": "LimitAmount", "balance": "Balance", "open_date": "OpenDate",
    "close_date": "CloseDate", "status": "Status", "created_date": "CreatedDate",
    "update_date": "UpdateDate",
}
PAYMENT_NAMES = {
    "account_id": "AccountID", "customer_id": "CustomerID", "product_id": "ProductID",
    "limit_amount": "LimitAmount", "balance": "Balance", "transaction_id": "TransactionID",
    "amount": "Amount", "payment_method": "Paymentmethod", "transaction_type": "TransactionType",
    "payment_date": "PaymentDate", "history_id": "HistoryID", "credit_score": "CreditScore",
    "history_date": "HistoryDate", "created_date": "CreatedDate", "update_date": "UpdateDate",
}
PRODUCT_NAMES = {
    "product_id": "ProductID", "product_name": "ProductName", "description": "Description",
    "interest_rate": "InterestRate", "product_type": "ProductType",
}
OPTION_NAMES = {
    "option_set_id": "OptionSetID", "option_set_name": "OptionSetName",
    "option_set_value": "OptionSetValue", "description": "Description",
    "reference_table": "ReferenceTable", "reference_column": "ReferenceColumn",
    "created_date": "CreatedDate", "update_date": "UpdateDate",
}
DIMENSION_NAMES = {
    "account_key": "AccountKey", "account_id": "AccountID", "customer_id": "CustomerID",
    "product_id": "ProductID", "open_date_key": "OpenDateKey", "close_date_key": "CloseDateKey",
    "status": "Status", "start_date": "StartDate", "end_date": "EndDate",
    "is_current": "IsCurrent", "action_change_type": "ActionChangeType",
    "action_change_time": "ActionChangeTime", "hash_key": "HashKey",
}


_SCHEMAS: dict[tuple[str, float], object] = {}


def _stamp(path: str) -> float | None:
    local = path.removeprefix("file:")
    if "://" in local or not os.path.exists(local):
        return None
    return os.path.getmtime(local)


def _known_schema(path: str):
    """Schema of a landing file read before, if the file is unchanged since."""
    stamp = _stamp(path)
    return _SCHEMAS.get((path, stamp)) if stamp is not None else None


def _remember_schema(path: str, schema) -> None:
    stamp = _stamp(path)
    if stamp is not None:
        _SCHEMAS[(path, stamp)] = schema


def renamed(df: DataFrame, names: dict[str, str], order: list[str] | None = None) -> DataFrame:
    """Select ``names`` (source -> target) from ``df``, optionally in ``order``."""
    cols = [F.col(src).alias(dst) for src, dst in names.items()]
    out = df.select(*cols)
    return out.select(*order) if order else out


def as_date(value: dt.date) -> Column:
    return F.lit(value).cast("date")


class Landing:
    """Reads the landing tables of one folder under their staging names."""

    def __init__(self, spark: SparkSession, folder: str, suffix: str = ".parquet"):
        self.spark, self.suffix = spark, suffix
        self.folder = folder.rstrip("/")

    def raw(self, table: str) -> DataFrame:
        path = self.path(table)
        schema = _known_schema(path)
        if schema is None:
            df = self.spark.read.parquet(path)
            _remember_schema(path, df.schema)
            return df
        return self.spark.read.schema(schema).parquet(path)

    def staged_accounts(self) -> DataFrame:
        """Staged CustomerProductAccount rows, one per account per staging load."""
        return renamed(self.raw("account_rows"), ACCOUNT_NAMES, STAGED_ACCOUNT.names)

    def staged_payments(self) -> DataFrame:
        """Staged AccountTransactionHistory rows: one payment and one score each."""
        return renamed(self.raw("payment_rows"), PAYMENT_NAMES, STAGED_PAYMENT.names)

    def product_file(self) -> DataFrame:
        """The product master file: product columns without audit dates."""
        return renamed(self.raw("product_file"), PRODUCT_NAMES)

    def staged_products(self, load_date: dt.date) -> DataFrame:
        """The product file as the staging table holds it after a reload on
        ``load_date``: both omitted audit columns take the load date."""
        return self.product_file().withColumns(
            {"CreatedDate": as_date(load_date), "UpdateDate": as_date(load_date)})

    def option_codes(self) -> DataFrame:
        """The code list, audit columns still timestamps as delivered."""
        return renamed(self.raw("option_codes"), OPTION_NAMES)

    def change_events(self) -> DataFrame:
        """Captured change messages in the columns of a message-log source."""
        return self.raw("change_events")

    def account_dimension(self) -> DataFrame:
        """The lake account dimension with full history, as stored."""
        return renamed(self.raw("dim_account_state"), DIMENSION_NAMES, DIM_ACCOUNT.names)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}{self.suffix}"
