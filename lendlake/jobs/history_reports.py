"""Reports along time: how accounts moved between states and how totals changed as
later loads arrived; and the payments and customers behind the current tables.

Each job takes a Spark session and the landing folder; the functions below the jobs
take the tables themselves.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.config import OPEN_END
from lendlake.jobs.analytics import customer_identity_clusters
from lendlake.operators.dedup import latest_per_key
from lendlake.operators.history import is_live
from lendlake.operators.joins import points_in_ranges
from lendlake.plans import silver
from lendlake.plans.lake import LakeRun
from lendlake.schemas import DIM_ACCOUNT, SILVER_PAYMENT, SUM_MONEY
from lendlake.sources.landing import Landing
from lendlake.sources.versions import CLOSED, CURRENT, ENDED, LAST, LOAD_COLUMN, OPENED, PART_COLUMN, SINCE, VersionedTable


def payment_totals_as_loaded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each payment month's total as it stood after every staging month."""
    land = Landing(spark, source_dir)
    return totals_as_loaded(silver.encoded_payments(land.staged_payments(), land.option_codes()))


def status_roll_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month by month, the share of accounts that moved from one status to another."""
    return roll_rates(Landing(spark, source_dir).account_dimension())


def delinquency_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account's spells of delinquency, with the payments made in them."""
    land = Landing(spark, source_dir)
    payments = silver.transaction_payments(land.staged_payments(), land.option_codes())
    return episodes(land.account_dimension(), payments)


def payments_missing_from_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver payments that the payment fact drops, with every reason."""
    run = LakeRun(spark, source_dir)
    return missing_payments(run.silver_transaction_payment(), run.silver_credit_account(), run.gold_dim_account().state,
                            run.gold_dim_product().state, run.codes())


def master_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per person, merged from all their customer ids."""
    run = LakeRun(spark, source_dir)
    clusters = customer_identity_clusters(spark, source_dir)
    return merged_customers(clusters, run.silver_customer(), run.silver_credit_account())


def compact_account_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The account dimension stored load by load and folded into one snapshot; one row for
    each load day with the rows of the state after it."""
    run = LakeRun(spark, source_dir)
    table = run.dimension("DimAccountLoads")
    days = store_loads(run.landing.account_dimension(), table)
    table.fold(spark, DIM_ACCOUNT.schema)
    return state_sizes(table.snapshot(spark, DIM_ACCOUNT.schema), days)


# --- payments as loaded ---------------------------------------------------------

def month_of(day: str) -> Column:
    """Months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def as_yyyymm(month: str) -> Column:
    return (F.floor(F.col(month) / 12) * 100 + F.col(month) % 12 + 1).cast("int")


def totals_as_loaded(rows: DataFrame) -> DataFrame:
    """Totals by load month and payment month, from all staged payment rows.

    A payment's values hold from the month that loaded them until the month that loaded
    the next ones.  Each version thus adds its amount in one month and takes it back in
    another, and the totals are sums along the load months.  No payment is copied for
    the months in which it stays the same.
    """
    rows = rows.withColumn("load", month_of("CreatedDate"))
    months = sorted(r[0] for r in rows.select("load").dropna().distinct().collect())
    if not months:
        return rows.select(F.lit(0).alias("load_month"), F.lit(0).alias("payment_month"), F.lit(0).cast("long").alias("payment_count"),
                           F.col("Amount").cast(SUM_MONEY).alias("total_amount")).limit(0)
    # Rows without a load date are known from the start and older than any other.
    versions = latest_per_key(rows, ["TransactionPaymentID", "load"], tie_break=SILVER_PAYMENT.names)
    by_load = Window.partitionBy("TransactionPaymentID").orderBy(F.col("load").asc_nulls_first())
    steps = (versions.withColumn("until", F.lead("load").over(by_load))
                     .select(month_of("PaymentDate").alias("paid"), "Amount",
                             F.explode(F.array(F.struct(F.coalesce("load", F.lit(months[0])).alias("month"), F.lit(1).alias("sign")),
                                               F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))).alias("step"))
                     .filter("step.month IS NOT NULL"))
    sums = {"payment_count": F.sum("step.sign"), "amounts": F.sum(F.when(F.col("Amount").isNotNull(), F.col("step.sign"))),
            "total_amount": F.sum(F.col("Amount") * F.col("step.sign"))}
    changed = steps.groupBy("paid", F.col("step.month").alias("since")).agg(*[c.alias(n) for n, c in sums.items()])
    later = F.filter(F.array(*map(F.lit, months)), lambda m: m >= F.col("since"))
    known = (changed.withColumn("load", F.explode(later)).groupBy("load", "paid")
                    .agg(*[F.sum(n).alias(n) for n in sums]).filter("payment_count > 0"))
    return known.select(as_yyyymm("load").alias("load_month"), as_yyyymm("paid").alias("payment_month"), "payment_count",
                        F.when(F.col("amounts") > 0, F.col("total_amount")).cast(SUM_MONEY).alias("total_amount"))


# --- status over time -------------------------------------------------------------

def latest_status() -> Column:
    """Of the versions valid on one day, the status of the one changed last."""
    return F.max(F.struct("ActionChangeTime", "AccountKey", "Status"))["Status"]


def roll_rates(dim: DataFrame) -> DataFrame:
    """Transitions between the first days of neighbouring months.

    A version is written out once for each month border that it covers, and each of
    those counts as the end of one month and the start of the next.
    """
    months = sorted(r[0] for r in dim.select(month_of("StartDate").alias("m")).dropna().distinct().collect())
    borders = F.array(*map(F.lit, sorted({*months, *(m + 1 for m in months)}))).cast("array<int>")
    # The first border on or after a day is that of its month if it is the first day.
    since, until = (month_of(c) + (F.dayofmonth(c) > 1).cast("int") for c in ("StartDate", "EndDate"))
    valid = (dim.filter(F.col("ActionChangeType") != "Delete").withColumns({"_since": since, "_until": until})
                .withColumn("border", F.explode(F.filter(borders, lambda m: (m >= F.col("_since")) & (m < F.col("_until"))))))
    status = valid.groupBy("AccountID", "border").agg(latest_status().alias("status"))
    sides = F.array(F.struct(F.col("border").alias("m"), F.lit(True).alias("is_start")),
                    F.struct((F.col("border") - 1).alias("m"), F.lit(False).alias("is_start")))
    moves = (status.select("AccountID", "status", F.explode(sides).alias("side")).groupBy("AccountID", F.col("side.m").alias("m"))
                   .agg(F.max("side.is_start").alias("was_there"), F.max(F.when(F.col("side.is_start"), F.col("status"))).alias("from_status"),
                        F.max(F.when(~F.col("side.is_start"), F.col("status"))).alias("to_status")))
    counted = (moves.filter("was_there").filter(F.col("m").isin(months)).groupBy("m", "from_status", "to_status")
                    .agg(F.count("*").alias("account_count")))
    all_from = F.sum("account_count").over(Window.partitionBy("m", "from_status"))
    return counted.select(as_yyyymm("m").alias("month"), "from_status", "to_status", "account_count",
                          (F.col("account_count") / all_from).alias("roll_rate"))


def episodes(dim: DataFrame, payments: DataFrame) -> DataFrame:
    """Unbroken runs of delinquent days, from overlapping or adjoining versions."""
    spans = dim.filter("Status = 'Delinquent' AND ActionChangeType <> 'Delete' AND EndDate > StartDate")
    by_start = Window.partitionBy("AccountID").orderBy("StartDate", "EndDate")
    before = F.max("EndDate").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    runs = (spans.withColumn("_new", F.coalesce(F.col("StartDate") > before, F.lit(True)).cast("int"))
                 .withColumn("_run", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("AccountID", "_run").agg(F.min("StartDate").alias("start_date"), F.max("EndDate").alias("end_date")).drop("_run"))
    paid = payments.select("AccountID", "Amount", "PaymentDate", F.to_date("PaymentDate").alias("_day")).filter("_day IS NOT NULL")
    made = (points_in_ranges(paid, runs, ["AccountID"], "_day", "start_date", "end_date").groupBy("AccountID", "start_date")
            .agg(F.count("*").alias("payment_count"), F.sum("Amount").cast(SUM_MONEY).alias("payment_total"), F.min("PaymentDate").alias("first_payment")))
    after = (runs.join(dim.filter("ActionChangeType <> 'Delete'"), "AccountID")
                 .filter((F.col("StartDate") <= F.col("end_date")) & (F.col("end_date") < F.col("EndDate")))
                 .groupBy("AccountID", "start_date").agg(latest_status().alias("next_status")))
    return (runs.join(made, ["AccountID", "start_date"], "left").join(after, ["AccountID", "start_date"], "left")
                .select("AccountID", "start_date", "end_date", F.coalesce("payment_count", F.lit(0)).alias("payment_count"),
                        "payment_total", "first_payment", "next_status"))


# --- stored loads -------------------------------------------------------------------

def store_loads(dim: DataFrame, table: VersionedTable) -> list[dt.date]:
    """Store a dimension again as its loads left it, one load for each StartDate.

    A row that a later load closed was open until then.  Each load holds the rows that it
    opened, ended and closed, so every row is stored three times at most, however many
    loads there are.  After a stop, the next call goes on with the first load that isn't
    stored.  Returns the load days.
    """
    spark = dim.sparkSession
    days = sorted(r[0] for r in dim.select("StartDate").dropna().distinct().collect())
    loads = range(table.next_version(spark), len(days) + 1)
    if not loads:
        return days
    ends = [r[0] for r in dim.select("EndDate").dropna().distinct().collect()]
    opening = spark.createDataFrame(list(enumerate(days, 1)), "opening int, StartDate date")
    # The first load on or after the end closes a row; what ends after all loads stays open.
    closing = spark.createDataFrame([(bisect_left(days, d) + 1, d) for d in ends], "closing int, EndDate date")
    is_open = F.col("IsCurrent").eqNullSafe(1)
    closed_by = F.when(~is_open, F.greatest("opening", "closing"))
    at_once = F.coalesce(closed_by == F.col("opening"), F.lit(False))
    steps = F.array(F.struct(F.when(~at_once, F.col("opening")).alias(LOAD_COLUMN), F.lit(OPENED).alias(PART_COLUMN)),
                    F.struct(F.when(~at_once, closed_by).alias(LOAD_COLUMN), F.lit(ENDED).alias(PART_COLUMN)),
                    F.struct(closed_by.alias(LOAD_COLUMN), F.lit(CLOSED).alias(PART_COLUMN)))
    open_then = ~is_open & (F.col(PART_COLUMN) != CLOSED)
    changes = (dim.join(F.broadcast(opening), "StartDate").join(F.broadcast(closing), "EndDate", "left")
                  .select(*dim.columns, F.inline(steps)).filter(F.col(LOAD_COLUMN).between(loads[0], loads[-1]))
                  .withColumns({"EndDate": F.when(open_then, F.lit(OPEN_END)).otherwise(F.col("EndDate")),
                                "IsCurrent": F.when(open_then, 1).otherwise(F.col("IsCurrent"))}))
    table.commit_changes(changes, loads)
    return days


def state_sizes(snapshot: DataFrame, days: list[dt.date]) -> DataFrame:
    """The size of the state after each load.  A row counts from its first load on and is
    taken back after its last one, so none is copied for the loads between."""
    is_current = F.col(PART_COLUMN) == CURRENT
    loads = snapshot.sparkSession.createDataFrame(list(enumerate(days, 1)), "load_no int, load_date date")
    steps = F.array(F.struct(F.col(SINCE).alias("load_no"), F.lit(1).alias("sign")),
                    F.struct((F.col(LAST) + 1).alias("load_no"), F.lit(-1).alias("sign")))
    changed = (snapshot.select("StartDate", is_current.cast("int").alias("current"),
                               (is_current & (F.col("ActionChangeType") != "Delete")).cast("int").alias("live"), F.explode(steps).alias("step"))
                       .groupBy("step.load_no", F.when(F.col("step.sign") == 1, F.col("StartDate")).alias("first_day"))
                       .agg(F.sum("step.sign").alias("stored"), F.sum(F.col("current") * F.col("step.sign")).alias("current"),
                            F.sum(F.col("live") * F.col("step.sign")).alias("live")))
    each = (loads.join(changed, "load_no", "left").groupBy("load_no", "load_date")
                 .agg(F.sum(F.when(F.col("first_day") == F.col("load_date"), F.col("stored"))).alias("new_rows"),
                      *[F.sum(c).alias(c) for c in ("stored", "current", "live")]))
    # One row for each load is left to sum up.
    so_far = Window.orderBy("load_no").rowsBetween(Window.unboundedPreceding, 0)
    return each.select("load_date", "new_rows", *[F.sum(c).over(so_far).alias(f"{c}_rows") for c in ("stored", "current", "live")])


# --- behind the current tables ------------------------------------------------------

def missing_payments(payments: DataFrame, accounts: DataFrame, dim_account: DataFrame, dim_product: DataFrame,
                     codes: DataFrame) -> DataFrame:
    """The payments that the fact can't bind, each with all conditions that failed."""
    product_id = F.upper("ProductID").alias("_product")
    live_products = dim_product.filter(is_live()).select(product_id).distinct().withColumn("_sold", F.lit(True))
    products = accounts.select("AccountID", product_id).join(live_products, "_product", "left").select(
        "AccountID", F.col("_sold").isNull().alias("no_product"))
    live = dim_account.filter(is_live()).select("AccountID", F.lit(True).alias("live"))
    known = products.join(live, "AccountID", "full")
    types = codes.select(F.col("OptionSetID").alias("TransactionTypeID"), F.lit(True).alias("typed")).distinct()
    reasons = F.array_compact(F.array(F.when(F.col("live").isNull(), "no_live_account"),
                                      F.when(F.col("typed").isNull(), "no_transaction_type"),
                                      F.when(F.col("no_product"), "no_live_product")))
    return (payments.select("TransactionPaymentID", "AccountID", "Amount", "TransactionTypeID")
                    .join(known, "AccountID", "left").join(types, "TransactionTypeID", "left")
                    .select("TransactionPaymentID", "AccountID", "Amount", reasons.alias("reasons")).filter(F.size("reasons") > 0))


MERGED_FIELDS = ("FirstName", "LastName", "DateOfBirth", "SSN", "PhoneNumber", "Email")


def merged_customers(clusters: DataFrame, customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per cluster.  Each field is the newest value that isn't null, whichever
    customer id holds it: a minimum that is combined before the shuffle, so no
    cluster's rows are gathered."""
    def newest(day: str) -> Column:
        return F.coalesce(-F.unix_date(day), F.lit(2**31 - 1))

    def chosen(field: str) -> Column:
        ranked = F.struct(newest("CreatedDate"), newest("UpdateDate"), F.col("CustomerID"), F.col(field).alias("value"))
        return F.min(F.when(F.col(field).isNotNull(), ranked))["value"].alias(field)

    held = accounts.groupBy("CustomerID").agg(F.count("*").alias("n"), F.sum("LimitAmount").alias("limits"), F.sum("Balance").alias("balances"))
    return (clusters.select("CustomerID", F.col("cluster_id").alias("master_id")).join(customers, "CustomerID").join(held, "CustomerID", "left")
                    .groupBy("master_id")
                    .agg(F.count("*").alias("customer_count"), *map(chosen, MERGED_FIELDS), F.coalesce(F.sum("n"), F.lit(0)).alias("account_count"),
                         F.sum("limits").cast(SUM_MONEY).alias("total_limit"), F.sum("balances").cast(SUM_MONEY).alias("total_balance")))
