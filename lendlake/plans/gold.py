"""Silver to gold: four dimensions with full history, then the payment fact.

Dimension loads follow ``lendlake.operators.history``: the change set is
saved as a side table, current rows of changed keys are closed, and the new
versions, numbered upward from the highest stored surrogate key, are appended
in a new state written to a new location.  The fact is rebuilt whole after
the dimensions and binds every payment to the dimension rows live now.

Product ids arrive in lower case from the product file and in upper case from
staging; they are UUIDs, so the account-to-product match ignores letter case.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.config import LoadClock
from lendlake.functions.columns import date_key, full_name
from lendlake.operators.codes import decode_option
from lendlake.operators.history import (DimensionSpec, change_set, close_current, empty_dimension, is_live,
                                        new_versions, replaced)
from lendlake.operators.keys import max_key, number_ranged, range_materialize
from lendlake.schemas import (ACCOUNT_BUSINESS, CUSTOMER_BUSINESS, DATE_BUSINESS, FACT_PAYMENT,
                              PRODUCT_BUSINESS)
from lendlake.sources.lake import conform, write_and_read, write_counted
from lendlake.sources.versions import VersionedTable

ACCOUNT_SPEC = DimensionSpec("DimAccount", ("AccountID",),
                             ("CustomerID", "ProductID", "OpenDateKey", "CloseDateKey", "Status"),
                             surrogate="AccountKey", legacy_hash=True, types=ACCOUNT_BUSINESS)
CUSTOMER_SPEC = DimensionSpec("DimCustomer", ("CustomerID",),
                              ("FullName", "FirstName", "LastName", "DateOfBirth", "SSN",
                               "PhoneNumber", "EmailAddress"),
                              surrogate="CustomerKey", types=CUSTOMER_BUSINESS)
PRODUCT_SPEC = DimensionSpec("DimProduct", ("ProductID",),
                             ("ProductName", "Description", "InterestRate", "ProductType"),
                             surrogate="ProductKey", types=PRODUCT_BUSINESS)
DATE_SPEC = DimensionSpec("DimDate", ("DateKey",),
                          ("FullDate", "Day", "Month", "Year", "Quarter", "FiscalYear", "WeekOfYear"),
                          types=DATE_BUSINESS)


# --- snapshots: silver rows shaped as dimension rows --------------------------

def account_snapshot(silver_accounts: DataFrame, codes: DataFrame) -> DataFrame:
    """Silver accounts with date keys and the status decoded; accounts whose
    StatusID matches no code are dropped (inner decode)."""
    decoded = decode_option(silver_accounts, codes, "StatusID", "Status", how="inner")
    return decoded.select("AccountID", "CustomerID", "ProductID",
                          date_key("OpenDate").alias("OpenDateKey"),
                          date_key("CloseDate").alias("CloseDateKey"), "Status")


def customer_snapshot(silver_customers: DataFrame) -> DataFrame:
    """Silver customers as dimension rows: FullName is family name, a space and
    given name (NULL when a part is NULL); Email becomes EmailAddress."""
    return silver_customers.select(
        "CustomerID", full_name("LastName", "FirstName").alias("FullName"), "FirstName",
        "LastName", "DateOfBirth", "SSN", "PhoneNumber", F.col("Email").alias("EmailAddress"))


def product_snapshot(silver_products: DataFrame, codes: DataFrame) -> DataFrame:
    """Silver products with the type code decoded (any set); products with a
    NULL or unknown type id are dropped."""
    decoded = decode_option(silver_products, codes, "ProductTypeID", "ProductType", how="inner")
    return decoded.select("ProductID", "ProductName", "Description", "InterestRate", "ProductType")


def date_snapshot(calendar: DataFrame) -> DataFrame:
    return calendar.select(*DATE_SPEC.value_columns)


# --- one load of a dimension ---------------------------------------------------

@dataclass
class LoadResult:
    """One dimension load: the state after it, its change set and the number
    of new versions.  ``row_count`` (rows of the whole table) is counted on
    first use only."""

    state: DataFrame
    changes: DataFrame
    changed_rows: int
    _row_count: int | None = None

    @property
    def row_count(self) -> int:
        if self._row_count is None:
            self._row_count = self.state.count()
        return self._row_count


def load_dimension(spark: SparkSession, table: VersionedTable, snapshot: DataFrame,
                   spec: DimensionSpec, clock: LoadClock,
                   initial: DataFrame | None = None) -> LoadResult:
    """Apply one full snapshot to a versioned dimension.

    The stored state is the latest load of ``table`` (or ``initial``, or an
    empty dimension).  Only its current rows take part: the change set is
    computed against them, written once and counted while written; new
    versions are range-partitioned by key and numbered; the load then writes
    the new current rows and the rows it closes in one job.  Closed history is
    neither joined nor rewritten.  A run stopped before the load
    commits leaves the stored state untouched, so a restart recomputes the
    same change set and the same state.
    """
    previous = table.latest_version(spark)
    schema = empty_dimension(snapshot, spec).schema
    if previous is not None:
        current = table.current(spark, previous, schema)
        history = table.closed(spark, previous, schema)
        carried = None
    else:
        base = (initial.select(*spec.stored_columns) if initial is not None
                else empty_dimension(snapshot, spec))
        current = base.filter(F.col("IsCurrent") == 1)
        history = carried = base.filter(~(F.col("IsCurrent") == 1) | F.col("IsCurrent").isNull())
    version = table.next_version(spark)
    changes_path = table.side_path("changes", version)
    stored_changes, changed_rows = write_and_read(change_set(current, snapshot, spec), changes_path)
    if spec.surrogate is None:
        keyed = stored_changes
    else:
        stored_keys = current.select(spec.surrogate).unionByName(history.select(spec.surrogate))
        ranged = range_materialize(stored_changes, spec.keys, table.side_path("ranged", version))
        keyed = number_ranged(ranged, spec.keys, spec.surrogate, max_key(stored_keys, spec.surrogate))
    rows = new_versions(keyed, spec, clock.business_date, clock.business_time)
    rows = rows.unionByName(close_current(current, replaced(stored_changes), spec.keys, clock.business_date))
    written = table.commit(rows if carried is None else rows.unionByName(carried), version)
    # A first load writes every row of the table, so its count is already known.
    total = written if previous is None else None
    return LoadResult(table.read(spark, version, schema), stored_changes, changed_rows, total)


# --- the fact -----------------------------------------------------------------

def payment_fact(silver_payments: DataFrame, dim_account: DataFrame, dim_product: DataFrame,
                 codes: DataFrame) -> DataFrame:
    """One row per payment bound to the live account row (AccountKey), the
    live product row of its account's product (ProductKey) and its decoded
    transaction type.  Payments lacking any of these are dropped.

    The account side is assembled first (one row per account), so the
    payments, the largest input, are shuffled once, on AccountID.  A hot
    account is split by adaptive skew-join handling.
    """
    # Product ids are UUIDs, whose letter case carries no meaning.
    live_accounts = dim_account.filter(is_live()).select(
        "AccountID", "AccountKey", F.upper("ProductID").alias("_product"))
    live_products = (dim_product.filter(is_live()).groupBy(F.upper("ProductID").alias("_product"))
                                .agg(F.min("ProductKey").alias("ProductKey")))
    bridge = live_accounts.join(live_products, "_product").select("AccountID", "AccountKey", "ProductKey")
    typed = decode_option(silver_payments.select("TransactionPaymentID", "AccountID", "Amount",
                                                 "TransactionTypeID", "PaymentDate"),
                          codes, "TransactionTypeID", "TransactionType", how="inner")
    fact = typed.join(bridge, "AccountID")
    return conform(fact.withColumn("DateKey", date_key("PaymentDate")), FACT_PAYMENT)


def write_fact(fact: DataFrame, path: str) -> int:
    return write_counted(fact, path, "overwrite")


__all__ = ["ACCOUNT_SPEC", "CUSTOMER_SPEC", "PRODUCT_SPEC", "DATE_SPEC", "account_snapshot",
           "customer_snapshot", "product_snapshot", "date_snapshot", "load_dimension",
           "payment_fact", "write_fact", "LoadResult"]
