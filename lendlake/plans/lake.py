"""One run of the lake over a landing folder.

``LakeRun`` writes each silver and gold table once per run, the first time a
job asks for it, and hands out the written table.  Later steps therefore read
materialised tables instead of recomputing windows and joins, and the lineage
of every step starts at a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.config import LoadClock, new_run_folder
from lendlake.plans import gold, silver
from lendlake.schemas import (FACT_PAYMENT, OPTION_SET, SILVER_ACCOUNT, SILVER_CUSTOMER, SILVER_DATE,
                              SILVER_HISTORY, SILVER_PAYMENT, SILVER_PRODUCT, TableDef)
from lendlake.sources.landing import Landing
from lendlake.sources.lake import read_table, table_overwrite
from lendlake.sources.versions import VersionedTable


class LakeRun:
    def __init__(self, spark: SparkSession, landing_folder: str, root: str | None = None,
                 clock: LoadClock | None = None):
        self.spark = spark
        self.landing = Landing(spark, landing_folder)
        self.root = root or new_run_folder(spark, "lake")
        self.clock = clock or LoadClock()
        self.counts: dict[str, int] = {}
        self._silver: dict[str, DataFrame] = {}
        self._gold: dict[str, gold.LoadResult] = {}

    # --- staged inputs ------------------------------------------------------
    def staged_accounts(self) -> DataFrame:
        return self.landing.staged_accounts()

    def staged_payments(self) -> DataFrame:
        return self.landing.staged_payments()

    def staged_products(self) -> DataFrame:
        return self.landing.staged_products(self.clock.business_date)

    def codes(self) -> DataFrame:
        return self.landing.option_codes()

    # --- silver -------------------------------------------------------------
    def _write_silver(self, name: str, build, table) -> DataFrame:
        if name not in self._silver:
            path = f"{self.root}/silver/{name}"
            self.counts[f"silver.{name}"] = table_overwrite(self.spark, build(), path, table)
            self._silver[name] = read_table(self.spark, path, table.schema)
        return self._silver[name]

    def use_silver(self, name: str, table: TableDef) -> None:
        """Take a silver table that an earlier step of this run wrote."""
        self._silver[name] = read_table(self.spark, f"{self.root}/silver/{name}", table.schema)

    def silver_option_set(self) -> DataFrame:
        return self._write_silver("OptionSetMaster", lambda: silver.option_set(self.codes()), OPTION_SET)

    def silver_customer(self) -> DataFrame:
        return self._write_silver("Customer", lambda: silver.customers(self.staged_accounts()),
                                  SILVER_CUSTOMER)

    def silver_credit_account(self) -> DataFrame:
        return self._write_silver(
            "CreditAccount", lambda: silver.credit_accounts(self.staged_accounts(), self.silver_option_set()),
            SILVER_ACCOUNT)

    def silver_transaction_payment(self) -> DataFrame:
        return self._write_silver(
            "TransactionPayment",
            lambda: silver.transaction_payments(self.staged_payments(), self.silver_option_set()), SILVER_PAYMENT)

    def silver_credit_history(self) -> DataFrame:
        return self._write_silver("CreditHistory",
                                  lambda: silver.credit_history(self.staged_payments()), SILVER_HISTORY)

    def silver_product(self) -> DataFrame:
        return self._write_silver("Product",
                                  lambda: silver.products(self.staged_products(), self.silver_option_set()),
                                  SILVER_PRODUCT)

    def silver_date(self) -> DataFrame:
        return self._write_silver("Date", lambda: silver.calendar_of(self.staged_accounts(), self.staged_payments()),
                                  SILVER_DATE)

    # --- gold ---------------------------------------------------------------
    def dimension(self, name: str) -> VersionedTable:
        return VersionedTable(f"{self.root}/gold/{name}")

    def _load(self, name: str, snapshot_fn, spec, initial=None) -> gold.LoadResult:
        if name not in self._gold:
            self._gold[name] = gold.load_dimension(self.spark, self.dimension(name), snapshot_fn(),
                                                   spec, self.clock, initial)
        return self._gold[name]

    def gold_dim_account(self) -> gold.LoadResult:
        return self._load("DimAccount",
                          lambda: gold.account_snapshot(self.silver_credit_account(), self.codes()),
                          gold.ACCOUNT_SPEC, initial=self.landing.account_dimension())

    def gold_dim_customer(self) -> gold.LoadResult:
        return self._load("DimCustomer", lambda: gold.customer_snapshot(self.silver_customer()),
                          gold.CUSTOMER_SPEC)

    def gold_dim_product(self) -> gold.LoadResult:
        return self._load("DimProduct",
                          lambda: gold.product_snapshot(self.silver_product(), self.codes()),
                          gold.PRODUCT_SPEC)

    def gold_dim_date(self) -> gold.LoadResult:
        return self._load("DimDate", lambda: gold.date_snapshot(self.silver_date()), gold.DATE_SPEC)

    def fact_of(self, payments: DataFrame) -> DataFrame:
        """Fact rows of some silver payments, bound to the loaded dimensions."""
        return gold.payment_fact(payments, self.gold_dim_account().state, self.gold_dim_product().state,
                                 self.codes())

    def gold_fact_payment(self) -> DataFrame:
        if "FactTransactionPayment" not in self._silver:
            fact = self.fact_of(self.silver_transaction_payment())
            path = f"{self.root}/gold/FactTransactionPayment"
            self.counts["gold.FactTransactionPayment"] = gold.write_fact(fact, path)
            self._silver["FactTransactionPayment"] = read_table(self.spark, path, FACT_PAYMENT.schema)
        return self._silver["FactTransactionPayment"]
