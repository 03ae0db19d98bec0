"""Loads into the relational silver and the relational warehouse.

Relational silver is loaded incrementally: every run inserts the rows of keys
the table does not yet hold and never changes stored rows.  Code lookups are
strict here: a label that matches two codes of its set fails that table's
load, which then inserts nothing, while the other tables still load.

The relational warehouse keeps column-compare history: for each source key
whose current row differs in a tracked column (NULL-safe), the current row is
closed and the new version inserted in the same pass; unseen keys are
inserted; keys missing from the source stay as they are.  The payment fact is
appended with the payments it does not yet hold.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.config import OPEN_END
from lendlake.functions.columns import full_name
from lendlake.operators.codes import AmbiguousCode, encode_option_strict
from lendlake.operators.dedup import latest_per_key
from lendlake.operators.history import close_current, merge_tracked
from lendlake.operators.incremental import insert_if_absent
from lendlake.operators.keys import key_new_rows
from lendlake.schemas import (OPTION_SET, SILVER_ACCOUNT, SILVER_CUSTOMER, SILVER_HISTORY,
                              SILVER_PAYMENT, SILVER_PRODUCT, TableDef)
from lendlake.sources.lake import conform
from lendlake.sources.versions import VersionedTable


# --- candidate rows for the incremental loads ----------------------------------

def customer_candidates(accounts: DataFrame) -> DataFrame:
    cols = SILVER_CUSTOMER.names
    return latest_per_key(accounts.select(*cols), ["CustomerID"], tie_break=cols)


def credit_account_candidates(accounts: DataFrame, codes: DataFrame) -> DataFrame:
    cols = SILVER_ACCOUNT.names
    encoded = encode_option_strict(accounts, codes, "Status", "Status", "StatusID").select(*cols)
    return latest_per_key(encoded, ["AccountID"], tie_break=cols)


def transaction_candidates(payments: DataFrame, codes: DataFrame) -> DataFrame:
    cols = SILVER_PAYMENT.names
    base = payments.withColumnRenamed("TransactionID", "TransactionPaymentID")
    encoded = encode_option_strict(base, codes, "PaymentMethod", "Paymentmethod", "PaymentmethodID")
    encoded = encode_option_strict(encoded, codes, "TransactionType", "TransactionType",
                                   "TransactionTypeID")
    return latest_per_key(encoded.select(*cols), ["TransactionPaymentID"], tie_break=cols)


def credit_history_candidates(payments: DataFrame) -> DataFrame:
    base = payments.select("HistoryID", "AccountID", "CreditScore", "HistoryDate", "CreatedDate",
                           "UpdateDate")
    return latest_per_key(base, ["HistoryID"], tie_break=["AccountID", "CreditScore", "HistoryDate"]
                          ).select(*SILVER_HISTORY.names)


def product_candidates(products: DataFrame, codes: DataFrame, load_date: dt.date) -> DataFrame:
    cols = SILVER_PRODUCT.names
    d = F.lit(load_date).cast("date")
    encoded = (encode_option_strict(products, codes, "ProductType", "ProductType", "ProductTypeID")
               .withColumns({"CreatedDate": d, "UpdateDate": d}).select(*cols))
    return latest_per_key(encoded, ["ProductID"], tie_break=cols)


def option_set_candidates(codes: DataFrame, load_date: dt.date) -> DataFrame:
    d = F.lit(load_date).cast("date")
    nothing = F.lit(None).cast("string")
    return codes.select("OptionSetID", "OptionSetName", "OptionSetValue",
                        nothing.alias("Description"), nothing.alias("ReferenceTable"),
                        nothing.alias("ReferenceColumn"), d.alias("CreatedDate"),
                        d.alias("UpdateDate"))


@dataclass(frozen=True)
class InsertResult:
    table_name: str
    inserted: DataFrame | None
    inserted_rows: int
    failed: bool
    error: str | None = None


def incremental_load(spark: SparkSession, table_name: str, table: TableDef, candidates: DataFrame,
                     target_path: str, pending_path: str) -> InsertResult:
    """Insert unseen keys of ``candidates`` into the table at ``target_path``.
    An ambiguous code fails this table only: nothing is inserted and the
    failure is reported in the result."""
    try:
        inserted, n = insert_if_absent(spark, conform(candidates, table), target_path,
                                       list(table.key), pending_path)
    except AmbiguousCode as exc:
        return InsertResult(table_name, None, 0, True, str(exc))
    return InsertResult(table_name, inserted, n, False)


INCREMENTAL_TABLES = {
    "OptionSetMaster": OPTION_SET, "Customer": SILVER_CUSTOMER, "CreditAccount": SILVER_ACCOUNT,
    "TransactionPayment": SILVER_PAYMENT, "CreditHistory": SILVER_HISTORY, "Product": SILVER_PRODUCT,
}


# --- warehouse dimensions -----------------------------------------------------

def warehouse_customer_source(silver_customers: DataFrame) -> DataFrame:
    """Silver customers shaped for the warehouse: a NULL name part counts as
    empty, so FullName always keeps its space."""
    return silver_customers.select(
        "CustomerID", full_name("LastName", "FirstName", nulls="empty").alias("FullName"),
        "FirstName", "LastName", "DateOfBirth", "SSN", "PhoneNumber",
        F.col("Email").alias("EmailAddress"))


def merge_dimension(spark: SparkSession, table: VersionedTable, source: DataFrame, key: str,
                    surrogate: str, tracked: tuple[str, ...], columns: list[str],
                    load_date: dt.date, initial: DataFrame | None = None):
    """One column-compare merge into a versioned warehouse dimension.

    Only current rows are compared; the load writes the new current rows and
    the rows it closes in one job.  Returns the new state, a function that
    counts its rows, and the number of rows added.
    """
    previous = table.latest_version(spark)
    schema = _warehouse_schema(source, surrogate, columns)
    if previous is not None:
        current = table.current(spark, previous, schema)
        history, carried = table.closed(spark, previous, schema), None
    else:
        base = (initial if initial is not None else spark.createDataFrame([], schema)).select(*columns)
        current = base.filter(F.col("IsCurrent") == 1)
        history = carried = base.filter(~(F.col("IsCurrent") == 1) | F.col("IsCurrent").isNull())
    version = table.next_version(spark)
    current = current.select(*columns)
    *_, new_rows = merge_tracked(current, source, key, tracked, load_date)
    stored_keys = current.select(surrogate).unionByName(history.select(surrogate))
    keyed, added = key_new_rows(new_rows, [key], surrogate, stored_keys, table.side_path("new", version))
    d = F.lit(load_date).cast("date")
    inserts = keyed.withColumns({"StartDate": d, "EndDate": F.lit(OPEN_END).cast("date"),
                                 "IsCurrent": F.lit(1)}).select(*columns)
    # The comparison ran once, to write the new rows; their keys tell which current rows end.
    rows = inserts.unionByName(close_current(current, keyed, [key], load_date))
    written = table.commit(rows if carried is None else rows.unionByName(carried), version)
    state = table.read(spark, version, schema)
    # A first merge writes every row of the table, so its count is already known.
    return state, (lambda: written) if previous is None else state.count, added


def _warehouse_schema(source: DataFrame, surrogate: str, columns: list[str]):
    from pyspark.sql import types as T
    fields = {f.name: f.dataType for f in source.schema.fields}
    fields.update({surrogate: T.LongType(), "StartDate": T.DateType(), "EndDate": T.DateType(),
                   "IsCurrent": T.IntegerType()})
    return T.StructType([T.StructField(c, fields[c]) for c in columns])
