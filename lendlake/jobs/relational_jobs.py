"""Incremental relational-silver loads and warehouse merges over a landing folder.

The stored relational tables of an earlier run are rebuilt from the staged
rows that existed then (rows created before 2024-01-01; codes created before
2023-11-01), and the current run inserts or merges the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.codes import AmbiguousCode
from lendlake.operators.incremental import insert_if_absent, unseen
from lendlake.plans import gold, relational as rel, silver
from lendlake.plans.lake import LakeRun
from lendlake.schemas import (FACT_PAYMENT, PRODUCT_TRACKED, SILVER_PRODUCT, WH_ACCOUNT,
                              WH_CUSTOMER, WH_PRODUCT, ACCOUNT_TRACKED, CUSTOMER_TRACKED)
from lendlake.sources.lake import conform, ensure_table, read_table, table_exists, table_overwrite

EARLIER_ROWS_BEFORE = dt.date(2024, 1, 1)
EARLIER_CODES_BEFORE = dt.date(2023, 11, 1)
INCREMENTAL_ORDER = ("OptionSetMaster", "Customer", "CreditAccount", "TransactionPayment",
                     "CreditHistory", "Product")

LOAD_STATUS = "table_name string, inserted_rows bigint, failed boolean, error string"


def _earlier(df: DataFrame, before: dt.date) -> DataFrame:
    return df.filter(F.col("CreatedDate") < F.lit(before).cast("date"))


class RelationalSilver:
    """The relational silver tables of one run: stored state and candidates."""

    def __init__(self, run: LakeRun):
        self.run = run
        self.spark = run.spark
        self.root = f"{run.root}/relational"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def build_targets(self, *names: str) -> None:
        """Write each table, or the named ones, as an earlier load left it
        (once per run)."""
        run, spark = self.run, self.spark
        accounts, payments, codes = run.staged_accounts(), run.staged_payments(), run.codes()
        old_acc = _earlier(accounts, EARLIER_ROWS_BEFORE)
        old_pay = _earlier(payments, EARLIER_ROWS_BEFORE)
        stored = {
            "OptionSetMaster": silver.option_set(_earlier(codes, EARLIER_CODES_BEFORE)),
            "Customer": silver.customers(old_acc),
            "CreditAccount": silver.credit_accounts(old_acc, codes),
            "TransactionPayment": silver.transaction_payments(old_pay, codes),
            "CreditHistory": silver.credit_history(old_pay),
        }
        for name, df in stored.items():
            if not names or name in names:
                table_overwrite(spark, df, self.path(name), rel.INCREMENTAL_TABLES[name])
        ensure_table(spark, self.path("Product"), SILVER_PRODUCT)

    def candidates(self, name: str) -> DataFrame:
        run = self.run
        codes = run.codes()
        if name == "OptionSetMaster":
            return rel.option_set_candidates(codes, run.clock.business_date)
        if name == "Customer":
            return rel.customer_candidates(run.staged_accounts())
        if name == "CreditAccount":
            return rel.credit_account_candidates(run.staged_accounts(), codes)
        if name == "TransactionPayment":
            return rel.transaction_candidates(run.staged_payments(), codes)
        if name == "CreditHistory":
            return rel.credit_history_candidates(run.staged_payments())
        if name == "Product":
            return rel.product_candidates(run.landing.product_file(), codes, run.clock.business_date)
        raise KeyError(name)

    def load(self, name: str, attempt: int = 1) -> rel.InsertResult:
        """Load one table and record how it went in the ``load_status`` table."""
        result = rel.incremental_load(self.spark, name, rel.INCREMENTAL_TABLES[name],
                                      self.candidates(name), self.path(name),
                                      f"{self.root}_pending/{name}/attempt={attempt}")
        status = (name, result.inserted_rows, result.failed, result.error)
        self.spark.createDataFrame([status], LOAD_STATUS).write.mode("append").parquet(self.path("load_status"))
        return result

    def load_status(self) -> DataFrame:
        """One row for each load of this run, with the error of a failed one."""
        return self.spark.read.schema(LOAD_STATUS).parquet(self.path("load_status"))


def _inserted(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The rows that one table's load inserted; a failed load raises its error."""
    rs = RelationalSilver(LakeRun(spark, source_dir))
    rs.build_targets(name)
    result = rs.load(name)
    if result.failed:
        raise AmbiguousCode(result.error)
    return result.inserted


def incremental_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers inserted into relational silver by this run."""
    return _inserted(spark, source_dir, "Customer")


def incremental_credit_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts inserted by this run, with a strict status lookup."""
    return _inserted(spark, source_dir, "CreditAccount")


def incremental_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments inserted by this run, with strict method and type lookups."""
    return _inserted(spark, source_dir, "TransactionPayment")


def incremental_credit_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit-score readings inserted by this run."""
    return _inserted(spark, source_dir, "CreditHistory")


def incremental_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products inserted by this run.  An ambiguous type code inserts nothing;
    the failure is in the run's ``load_status`` table."""
    rs = RelationalSilver(LakeRun(spark, source_dir))
    rs.build_targets("Product")
    rs.load("Product")
    return spark.read.schema(SILVER_PRODUCT.schema).parquet(rs.path("Product"))


def incremental_option_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes inserted by this run, stamped with the load date."""
    return _inserted(spark, source_dir, "OptionSetMaster")


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """All six tables, code list first; a failing table does not stop the others."""
    rs = RelationalSilver(LakeRun(spark, source_dir))
    rs.build_targets()
    rows = []
    for name in INCREMENTAL_ORDER:
        r = rs.load(name)
        rows.append((name, r.inserted_rows, r.failed))
    return spark.createDataFrame(rows, "table_name string, inserted_rows bigint, failed boolean")


# --- warehouse ------------------------------------------------------------------

class Warehouse:
    def __init__(self, run: LakeRun):
        self.run = run
        self.spark = run.spark
        self.root = f"{run.root}/warehouse"
        self.counts: dict[str, tuple[int, int]] = {}
        self._states: dict[str, DataFrame] = {}

    def table(self, name: str):
        from lendlake.sources.versions import VersionedTable
        return VersionedTable(f"{self.root}/{name}")

    def dim_customer(self) -> DataFrame:
        return self._merge("DimCustomer",
                           lambda: rel.warehouse_customer_source(self.run.silver_customer()),
                           "CustomerID", "CustomerKey", CUSTOMER_TRACKED, WH_CUSTOMER.names)

    def dim_product(self) -> DataFrame:
        return self._merge("DimProduct",
                           lambda: gold.product_snapshot(self.run.silver_product(), self.run.codes()),
                           "ProductID", "ProductKey", PRODUCT_TRACKED, WH_PRODUCT.names)

    def dim_account(self) -> DataFrame:
        initial = self.run.landing.account_dimension().select(*WH_ACCOUNT.names)
        return self._merge("DimAccount",
                           lambda: gold.account_snapshot(self.run.silver_credit_account(),
                                                         self.run.codes()),
                           "AccountID", "AccountKey", ACCOUNT_TRACKED, WH_ACCOUNT.names, initial)

    def _merge(self, name, source_fn, key, surrogate, tracked, columns, initial=None) -> DataFrame:
        if name not in self._states:
            state, count_rows, added = rel.merge_dimension(self.spark, self.table(name), source_fn(),
                                                           key, surrogate, tracked, columns,
                                                           self.run.clock.business_date, initial)
            self._states[name] = state
            self.counts[name] = (count_rows, added)
        return self._states[name]

    def fact_incremental(self) -> DataFrame:
        """Append to the stored fact the payments it does not hold yet."""
        run, spark = self.run, self.spark
        if "FactTransactionPayment" in self._states:
            return self._states["FactTransactionPayment"]
        payments, target = run.silver_transaction_payment(), f"{self.root}/FactTransactionPayment"
        if table_exists(spark, target):
            stored_rows = read_table(spark, target, FACT_PAYMENT.schema).count()
        else:
            stored_rows = table_overwrite(spark, run.fact_of(_earlier(payments, EARLIER_ROWS_BEFORE)), target, FACT_PAYMENT)
        stored = read_table(spark, target, FACT_PAYMENT.schema)
        # Known payments go first, so only new ones meet the dimensions.
        new = unseen(payments, stored, ["TransactionPaymentID"])
        appended, n = insert_if_absent(spark, conform(run.fact_of(new), FACT_PAYMENT), target,
                                       ["TransactionPaymentID"], f"{self.root}_pending/Fact")
        self._states["FactTransactionPayment"] = appended
        self.counts["FactTransactionPayment"] = (stored_rows + n, n)
        return appended


def warehouse_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """First merge of silver customers into the warehouse customer dimension."""
    return Warehouse(LakeRun(spark, source_dir)).dim_customer()


def warehouse_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """First merge of decoded silver products into the warehouse product dimension."""
    return Warehouse(LakeRun(spark, source_dir)).dim_product()


def warehouse_dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column-compare merge of the account snapshot; never deletes."""
    return Warehouse(LakeRun(spark, source_dir)).dim_account()


def warehouse_fact_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments appended to the stored warehouse fact by this run."""
    return Warehouse(LakeRun(spark, source_dir)).fact_incremental()


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer, product and account dimensions, then the incremental fact."""
    wh = Warehouse(LakeRun(spark, source_dir))
    wh.dim_customer(), wh.dim_product(), wh.dim_account(), wh.fact_incremental()
    rows = []
    for name in ("DimCustomer", "DimProduct", "DimAccount", "FactTransactionPayment"):
        total, added = wh.counts[name]
        rows.append((name, total() if callable(total) else total, added))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, added_rows bigint")
