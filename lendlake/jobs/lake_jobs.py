"""Silver and gold jobs over a landing folder.

Each function takes a Spark session and the landing folder, runs the job in a
fresh run folder under the checkpoint root, and returns the table it wrote
(or a per-table summary for the whole-layer jobs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.operators.history import change_set, expire
from lendlake.operators.keys import assign_surrogate_keys, max_key
from lendlake.plans import gold
from lendlake.plans.lake import LakeRun
from lendlake.plans.staging import bronze_snapshot_tables
from lendlake.plans import silver as silver_plan
from lendlake.sources.lake import LoadAudit


def silver_option_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code list as the silver OptionSetMaster table."""
    return LakeRun(spark, source_dir).silver_option_set()


def silver_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest staged row per customer."""
    return LakeRun(spark, source_dir).silver_customer()


def silver_credit_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest staged row per account with its status encoded."""
    return LakeRun(spark, source_dir).silver_credit_account()


def silver_transaction_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest staged row per payment with method and type encoded."""
    return LakeRun(spark, source_dir).silver_transaction_payment()


def silver_credit_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest credit-score reading per history id."""
    return LakeRun(spark, source_dir).silver_credit_history()


def silver_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest staged row per product with its type encoded."""
    return LakeRun(spark, source_dir).silver_product()


def silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze copies in, six silver tables out; one row per table written."""
    run = LakeRun(spark, source_dir)
    audit = LoadAudit(spark, f"{run.root}/audit", run.clock.as_of)
    bronze = bronze_snapshot_tables(spark, run, audit)
    counts = silver_plan.silver_refresh(spark, bronze["CustomerProductAccount"],
                                        bronze["AccountTransactionHistory"], bronze["Product"],
                                        run.codes(), f"{run.root}/silver", audit)
    rows = [(name, counts[name]) for name in silver_plan.SILVER_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def gold_dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """The account dimension after one load of the account snapshot."""
    return LakeRun(spark, source_dir).gold_dim_account().state


def gold_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the customer dimension."""
    return LakeRun(spark, source_dir).gold_dim_customer().state


def gold_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """First load of the product dimension."""
    return LakeRun(spark, source_dir).gold_dim_product().state


def gold_fact_payment(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment fact rebuilt after the account and product dimensions."""
    return LakeRun(spark, source_dir).gold_fact_payment()


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four dimensions with history, then the fact; one row per gold table."""
    run = LakeRun(spark, source_dir)
    loads = [("DimCustomer", run.gold_dim_customer()), ("DimProduct", run.gold_dim_product()),
             ("DimAccount", run.gold_dim_account()), ("DimDate", run.gold_dim_date())]
    rows = [(name, r.row_count, r.changed_rows) for name, r in loads]
    run.gold_fact_payment()
    n = run.counts["gold.FactTransactionPayment"]
    rows.append(("FactTransactionPayment", n, n))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, changed_rows bigint")


def _account_changes(run: LakeRun) -> DataFrame:
    """The account change set of this run's load, written once."""
    return run.gold_dim_account().changes


def scd2_change_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserts, updates and deletes of one account load."""
    run = LakeRun(spark, source_dir)
    return _account_changes(run).select(*gold.ACCOUNT_SPEC.value_columns, "ActionChangeType")


def scd2_expire(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored account row, with current rows of updated or deleted keys closed."""
    run = LakeRun(spark, source_dir)
    snapshot = gold.account_snapshot(run.silver_credit_account(), run.codes())
    stored = run.landing.account_dimension()
    path = f"{run.root}/gold/DimAccount_changes_only"
    change_set(stored, snapshot, gold.ACCOUNT_SPEC).write.mode("overwrite").parquet(path)
    return expire(stored, spark.read.parquet(path), gold.ACCOUNT_SPEC, run.clock.business_date)


def assign_account_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys for the account change set, upward from the highest stored key."""
    run = LakeRun(spark, source_dir)
    snapshot = gold.account_snapshot(run.silver_credit_account(), run.codes())
    stored = run.landing.account_dimension()
    changes = change_set(stored, snapshot, gold.ACCOUNT_SPEC).select("AccountID", "ActionChangeType")
    keyed = assign_surrogate_keys(spark, changes, ["AccountID"], "AccountKey",
                                  max_key(stored, "AccountKey"), f"{run.root}/keys/DimAccount")
    return keyed.select("AccountID", "ActionChangeType", "AccountKey")


def account_version_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's stored versions in order, numbered from 1."""
    dim = LakeRun(spark, source_dir).landing.account_dimension()
    w = Window.partitionBy("AccountID").orderBy("ActionChangeTime", "StartDate", "AccountKey")
    return (dim.withColumn("version_no", F.row_number().over(w))
               .select("AccountID", "AccountKey", "version_no", "StartDate", "EndDate", "IsCurrent",
                       "ActionChangeType", "Status")
               .orderBy("AccountID", "version_no"))


def silver_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar from 2000 to 2050, or as far as the data's dates go, with fiscal
    years and ISO weeks."""
    return LakeRun(spark, source_dir).silver_date()


def gold_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar as a dimension with history."""
    return LakeRun(spark, source_dir).gold_dim_date().state
