"""Reports over the silver and gold tables, and data-quality findings over
the staged inputs.

Each job takes a Spark session and the landing folder.  Reports that need the
gold dimensions run the dimension loads of a ``LakeRun``; the others derive
the silver rows they need directly from the staged tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.hashing import legacy_row_hash, row_hash
from lendlake.functions.text import clean_email, clean_phone, clean_ssn, nfc
from lendlake.operators import checks
from lendlake.operators.codes import decode_option, option_set_members as members, unknown_labels
from lendlake.operators.dedup import latest_per_key, repeated_row_counts
from lendlake.operators.history import is_live, tracked_changes
from lendlake.operators.identity import min_label_components
from lendlake.plans import gold, silver
from lendlake.plans.lake import LakeRun
from lendlake.schemas import ACCOUNT_TRACKED, SUM_MONEY
from lendlake.sources.landing import Landing

STATUS_DATE = dt.date(2023, 12, 15)


# --- reports over gold -------------------------------------------------------

def monthly_payment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments per month (yyyyMM), product type and transaction type."""
    run = LakeRun(spark, source_dir)
    fact = run.gold_fact_payment()
    products = run.gold_dim_product().state.select("ProductKey", "ProductType")
    joined = fact.join(products, "ProductKey")
    return (joined.groupBy((F.col("DateKey") / 100).cast("int").alias("month"),
                           F.col("ProductType").alias("product_type"),
                           F.col("TransactionType").alias("transaction_type"))
                  .agg(F.count(F.lit(1)).alias("payment_count"),
                       F.sum("Amount").cast(SUM_MONEY).alias("total_amount"))
                  .withColumn("avg_amount",
                              (F.col("total_amount") / F.col("payment_count")).cast("double")))


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of payment amount by payment method within each month and product
    type of the payment fact.  Methods come from the silver payment rows
    (NULL for a missing or unknown code); shares are taken over the small
    aggregated table, so the window never sees payment rows."""
    run = LakeRun(spark, source_dir)
    fact = run.gold_fact_payment()
    products = run.gold_dim_product().state.select("ProductKey", "ProductType")
    methods = decode_option(run.silver_transaction_payment().select("TransactionPaymentID", "PaymentmethodID"),
                            run.codes(), "PaymentmethodID", "payment_method", how="left")
    joined = fact.join(products, "ProductKey").join(methods, "TransactionPaymentID")
    totals = (joined.groupBy((F.col("DateKey") / 100).cast("int").alias("month"),
                             F.col("ProductType").alias("product_type"), "payment_method")
                    .agg(F.count(F.lit(1)).alias("payment_count"),
                         F.sum("Amount").cast(SUM_MONEY).alias("total_amount")))
    w = Window.partitionBy("month", "product_type")
    return totals.withColumn("amount_share",
                             (F.col("total_amount") / F.sum("total_amount").over(w)).cast("double"))


def delinquency_rate_by_product_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of live accounts with status Delinquent per product type."""
    run = LakeRun(spark, source_dir)
    return delinquency_rates(run.gold_dim_account().state, run.gold_dim_product().state)


def delinquency_rates(accounts: DataFrame, products: DataFrame) -> DataFrame:
    """The rates from the two dimensions.  Product ids match without regard to
    letter case; of several live products the one with the smallest key counts."""
    accounts = accounts.filter(is_live()).select(F.upper("ProductID").alias("_pid"), "Status")
    products = (products.filter(is_live()).groupBy(F.upper("ProductID").alias("_pid"))
                        .agg(F.min_by("ProductType", "ProductKey").alias("ProductType")))
    joined = accounts.join(products, "_pid")
    return (joined.groupBy(F.col("ProductType").alias("product_type"))
                  .agg(F.count(F.lit(1)).alias("account_count"),
                       F.count_if(F.col("Status") == "Delinquent").alias("delinquent_count"))
                  .withColumn("delinquency_rate",
                              (F.col("delinquent_count") / F.col("account_count")).cast("double")))


# --- reports over silver -----------------------------------------------------

def _silver_accounts(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    land = Landing(spark, source_dir)
    codes = land.option_codes()
    return silver.credit_accounts(land.staged_accounts(), codes), codes


def customer_portfolio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: accounts, total limit and balance, and the status mix."""
    accounts, codes = _silver_accounts(spark, source_dir)
    decoded = decode_option(accounts, codes, "StatusID", "Status", how="left")
    status = F.col("Status")
    return decoded.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.sum("LimitAmount").cast(SUM_MONEY).alias("total_limit"),
        F.sum("Balance").cast(SUM_MONEY).alias("total_balance"),
        F.count_if(status == "Active").alias("active_accounts"),
        F.count_if(status == "Closed").alias("closed_accounts"),
        F.count_if(status == "Delinquent").alias("delinquent_accounts"),
        F.count_if(status.isNull()).alias("unknown_status_accounts"))


def decode_option_left(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every silver account with its status label; NULL for unknown ids."""
    accounts, codes = _silver_accounts(spark, source_dir)
    return decode_option(accounts.select("AccountID", "StatusID"), codes, "StatusID", "Status",
                         how="left").select("AccountID", "StatusID", "Status")


def credit_utilization_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance over limit per product across accounts with a usable limit."""
    accounts, _ = _silver_accounts(spark, source_dir)
    usable = accounts.filter(F.col("LimitAmount").isNotNull() & (F.col("LimitAmount") != 0)
                             & F.col("Balance").isNotNull())
    return (usable.groupBy("ProductID")
                  .agg(F.count(F.lit(1)).alias("account_count"),
                       F.sum("Balance").cast(SUM_MONEY).alias("total_balance"),
                       F.sum("LimitAmount").cast(SUM_MONEY).alias("total_limit"))
                  .withColumn("utilization",
                              F.col("total_balance").cast("double") / F.col("total_limit").cast("double")))


def latest_credit_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's most recent credit score.  The latest reading is a
    maximum over (HistoryDate, CreditScore, HistoryID), an aggregate with
    map-side combine, so an account with a tenth of all readings is reduced
    before the shuffle."""
    history = silver.credit_history(Landing(spark, source_dir).staged_payments())
    usable = history.filter(F.col("CreditScore").isNotNull() & F.col("HistoryDate").isNotNull())
    best = usable.groupBy("AccountID").agg(
        F.max(F.struct("HistoryDate", "CreditScore", "HistoryID")).alias("_best"),
        F.count(F.lit(1)).alias("reading_count"))
    return best.select("AccountID", F.col("_best.HistoryDate").alias("HistoryDate"),
                       F.col("_best.CreditScore").alias("CreditScore"), "reading_count")


def rolling_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and payment day: the day's total and the trailing 30-day
    total.  Payments are first reduced to one row per account and day, so the
    window sees at most one row per day even for the busiest account."""
    land = Landing(spark, source_dir)
    payments = silver.transaction_payments(land.staged_payments(), land.option_codes())
    usable = payments.filter(F.col("PaymentDate").isNotNull() & F.col("Amount").isNotNull())
    daily = (usable.groupBy("AccountID", F.to_date("PaymentDate").alias("payment_day"))
                   .agg(F.sum("Amount").cast(SUM_MONEY).alias("day_amount"),
                        F.count(F.lit(1)).alias("day_count")))
    day_no = F.unix_date("payment_day")
    w = Window.partitionBy("AccountID").orderBy(day_no).rangeBetween(-29, 0)
    return daily.select("AccountID", "payment_day", "day_amount", "day_count",
                        F.sum("day_amount").over(w).cast(SUM_MONEY).alias("trailing_30d_amount"),
                        F.sum("day_count").over(w).cast("long").alias("trailing_30d_count"))


def account_balance_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and staging load date: the balance and limit as staged that
    day (the day's latest row: newest UpdateDate, then the remaining columns
    descending), and the change in balance since the account's previous load.
    Rows without a load date are left out.  The lag runs over one row per
    account and day, so an account staged in every load adds one row per day."""
    accounts = Landing(spark, source_dir).staged_accounts()
    base = accounts.filter(F.col("CreatedDate").isNotNull()).select(
        "AccountID", F.col("CreatedDate").alias("load_date"), "UpdateDate", "Balance", "LimitAmount")
    daily = latest_per_key(base, ["AccountID", "load_date"], newest_first=["UpdateDate"],
                           tie_break=["Balance", "LimitAmount"])
    w = Window.partitionBy("AccountID").orderBy("load_date")
    return daily.select(
        "AccountID", "load_date", F.col("Balance").alias("balance"),
        F.col("LimitAmount").alias("limit_amount"),
        (F.col("Balance") - F.lag("Balance").over(w)).cast("decimal(19,2)").alias("balance_change"))


def payment_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile amount per transaction type, from a
    mergeable quantile summary (relative rank error 1e-4)."""
    land = Landing(spark, source_dir)
    codes = land.option_codes()
    payments = silver.transaction_payments(land.staged_payments(), codes)
    typed = decode_option(payments, codes, "TransactionTypeID", "transaction_type", how="left")
    usable = typed.filter(F.col("Amount").isNotNull())
    q = F.percentile_approx("Amount", [0.5, 0.9, 0.99], 10000)
    out = usable.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("payment_count"),
                                                 q.alias("_q"))
    return out.select("transaction_type", "payment_count",
                      *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                        for i, n in enumerate(["p50", "p90", "p99"])])


def approx_distinct_customers_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per city (NFC-normalised, trimmed).

    A HyperLogLog sketch is built per raw city value with map-side combine;
    only the distinct raw names pass through the normalising UDF, and the
    sketches of names that normalise alike are merged before estimating."""
    accounts = Landing(spark, source_dir).raw("account_rows")
    per_raw = accounts.groupBy("city").agg(F.hll_sketch_agg("customer_id", 14).alias("_sketch"))
    normalised = per_raw.withColumn("city", F.trim(nfc(F.col("city"))))
    merged = normalised.groupBy("city").agg(F.hll_union_agg("_sketch").alias("_sketch"))
    return merged.select("city", F.hll_sketch_estimate("_sketch").alias("approx_customers"))


def option_set_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted member values and code count of each option set."""
    return members(Landing(spark, source_dir).option_codes())


def unknown_option_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged labels that match no code of their set, with row counts."""
    land = Landing(spark, source_dir)
    codes = land.option_codes()
    accounts, payments, products = land.raw("account_rows"), land.raw("payment_rows"), land.raw("product_file")
    parts = [unknown_labels(accounts, codes, "Status", "status", "account_rows.status"),
             unknown_labels(payments, codes, "PaymentMethod", "payment_method",
                            "payment_rows.payment_method"),
             unknown_labels(payments, codes, "TransactionType", "transaction_type",
                            "payment_rows.transaction_type"),
             unknown_labels(products, codes, "ProductType", "product_type", "product_file.product_type")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and surplus repeats of each staged table."""
    land = Landing(spark, source_dir)
    tables = ["account_rows", "payment_rows", "product_file"]
    out = repeated_row_counts(land.raw(tables[0]), tables[0])
    for t in tables[1:]:
        out = out.unionByName(repeated_row_counts(land.raw(t), t))
    return out


def row_hash_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unambiguous and legacy SHA-256 digests of each silver customer."""
    customers = silver.customers(Landing(spark, source_dir).staged_accounts())
    cols = ["CustomerID", "FirstName", "LastName", "DateOfBirth", "SSN", "PhoneNumber", "Email"]
    types = [customers.schema[c].dataType for c in cols]
    return customers.select("CustomerID", row_hash(cols, types).alias("hash_key"),
                            legacy_row_hash(cols, types).alias("legacy_hash"))


def account_changed_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracked columns that changed between live stored rows and the snapshot."""
    land = Landing(spark, source_dir)
    accounts, codes = _silver_accounts(spark, source_dir)
    snapshot = gold.account_snapshot(accounts, codes)
    stored = land.account_dimension().filter(is_live())
    return tracked_changes(stored, snapshot, "AccountID", ACCOUNT_TRACKED)


def scd2_history_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation counts of the stored account dimension's history rules."""
    return checks.history_checks(Landing(spark, source_dir).account_dimension())


def account_status_on_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's dimension version valid on 2023-12-15."""
    dim = Landing(spark, source_dir).account_dimension()
    return checks.valid_on(dim, STATUS_DATE).select("AccountID", "AccountKey", "Status", "CustomerID",
                                                    "ProductID", "StartDate")


def referential_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments naming no staged account; accounts naming no known product."""
    land = Landing(spark, source_dir)
    accounts, payments, products = land.raw("account_rows"), land.raw("payment_rows"), land.raw("product_file")
    known_accounts = accounts.select("account_id").distinct()
    pay = (payments.select("transaction_id", "account_id").distinct()
                   .join(known_accounts, "account_id", "left_anti")
                   .select(F.lit("payment_without_account").alias("check_name"),
                           F.col("transaction_id").alias("offending_id"),
                           F.col("account_id").alias("reference_value")))
    known_products = products.select(F.lower("product_id").alias("_pid")).distinct()
    acc = (accounts.select("account_id", "product_id").distinct()
                   .join(known_products, F.lower(F.col("product_id")) == F.col("_pid"), "left_anti")
                   .select(F.lit("account_without_product").alias("check_name"),
                           F.col("account_id").alias("offending_id"),
                           F.col("product_id").alias("reference_value")))
    return pay.unionByName(acc)


def duplicate_identity_ssn(spark: SparkSession, source_dir: str) -> DataFrame:
    """National ids held by two or more customer ids."""
    customers = silver.customers(Landing(spark, source_dir).staged_accounts())
    pairs = (customers.select(clean_ssn(F.col("SSN")).alias("ssn"), "CustomerID")
                      .filter(F.col("ssn").isNotNull()).distinct())
    return (pairs.groupBy("ssn")
                 .agg(F.count(F.lit(1)).alias("customer_count"),
                      F.array_sort(F.collect_list("CustomerID")).alias("customer_ids"))
                 .filter(F.col("customer_count") > 1))


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers linked by a shared national id, phone or e-mail, transitively."""
    customers = silver.customers(Landing(spark, source_dir).staged_accounts())
    attrs = customers.select(
        "CustomerID",
        F.array(F.concat(F.lit("s:"), clean_ssn(F.col("SSN"))),
                F.concat(F.lit("p:"), clean_phone(F.col("PhoneNumber"))),
                F.concat(F.lit("e:"), clean_email(F.col("Email")))).alias("_attrs"))
    edges = (attrs.select("CustomerID", F.explode("_attrs").alias("attr"))
                  .filter(F.col("attr").isNotNull() & (F.length("attr") > 2)))
    labels = min_label_components(customers.select(F.col("CustomerID").alias("node")),
                                  edges.withColumnRenamed("CustomerID", "node"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
                  .select(F.col("node").alias("CustomerID"), F.col("label").alias("cluster_id"),
                          "cluster_size"))


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key, not-null and length violations of the staged tables."""
    land = Landing(spark, source_dir)
    limits_100 = dict.fromkeys(["first_name", "last_name", "ward", "district", "city", "email",
                                "status", "product_name"], 100)
    acc = checks.constraint_violations(
        land.raw("account_rows"), "account_rows", ["customer_id", "product_id", "account_id"],
        {**limits_100, "phone_number": 50, "ssn": 20})
    pay = checks.constraint_violations(
        land.raw("payment_rows"), "payment_rows", ["account_id", "transaction_id", "history_id"],
        {"payment_method": 100, "transaction_type": 100})
    prod = checks.constraint_violations(
        land.raw("product_file"), "product_file", ["product_id"],
        {"product_name": 100, "description": 500, "product_type": 50})
    return acc.unionByName(pay).unionByName(prod)
