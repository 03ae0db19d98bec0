"""Seeded generation of catalogue, id pool and staging rows, at any size.

Everything is a Spark job over ``spark.range``: every value is a draw from an
MD5 of (seed, purpose, row identity), so the output is the same whatever the
partitioning and no Python runs per row.  The catalogue, the id pool and the
batches are joined on drawn indexes; the numbered sides are keyed by
``spark.range`` positions, never collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import (seeded_amount, seeded_choice, seeded_date, seeded_int,
                                        uuid_column)
from lendlake.operators.keys import index_rows
from lendlake.schemas import STAGED_ACCOUNT, STAGED_PAYMENT

PRODUCT_TYPES = ("Line of Credit", "Loan", "Credit Card")

# Words for generated product names and descriptions.
PRODUCT_WORDS = ("basic", "plus", "smart", "green", "family", "student", "business", "travel",
                 "cash", "rewards", "secured", "flex", "auto", "home", "term", "daily", "limit",
                 "instalment", "premier", "everyday")

# Common Vietnamese family names, given names, wards, districts and city names
# for generated customers.
FAMILY_NAMES = ("Nguyễn", "Trần", "Lê", "Phạm", "Hoàng", "Huỳnh", "Phan", "Vũ", "Võ", "Đặng",
                "Bùi", "Đỗ", "Hồ", "Ngô", "Dương", "Lý")
GIVEN_NAMES = ("An", "Bình", "Chi", "Dũng", "Giang", "Hà", "Hải", "Hạnh", "Hùng", "Hương",
               "Khoa", "Lan", "Linh", "Long", "Mai", "Minh", "Nam", "Ngọc", "Phúc", "Quang",
               "Tâm", "Thảo", "Trang", "Tú", "Tuấn", "Vy")
MIDDLE_NAMES = ("Văn", "Thị", "Minh", "Đức", "Ngọc", "Thanh", "Quốc", "Bảo")
WARDS = tuple(f"Phường {i}" for i in range(1, 16))
DISTRICTS = tuple(f"Quận {i}" for i in range(1, 13))
CITIES = ("Hà Nội", "Hồ Chí Minh", "Đà Nẵng", "Hải Phòng", "Cần Thơ", "Huế", "Nha Trang",
          "Vũng Tàu", "Biên Hòa", "Buôn Ma Thuột")
PAYMENT_METHODS = ("Credit Card", "Bank Transfer")
TRANSACTION_TYPES = ("Purchase", "Payment")
ACCOUNT_STATUSES = ("Active", "Closed", "Delinquent")

# The fixed codes of the code list: set, value, description, referencing table and column.
FIXED_CODES = (
    ("Status", "Active", "Active Account Status", "CreditAccount", "StatusID"),
    ("Status", "Closed", "Closed Account Status", "CreditAccount", "StatusID"),
    ("Status", "Delinquent", "Delinquent Account Status", "CreditAccount", "StatusID"),
    ("TransactionType", "Purchase", "Purchase Transaction", "TransactionPayment", "TransactionTypeID"),
    ("TransactionType", "Payment", "Payment Transaction", "TransactionPayment", "TransactionTypeID"),
    ("PaymentMethod", "Credit Card", "Paid by Credit Card", "TransactionPayment", "PaymentmethodID"),
    ("PaymentMethod", "Bank Transfer", "Paid by Bank Transfer", "TransactionPayment", "PaymentmethodID"),
)


def _sentence(seed, salt: str, row: Column, words: int = 10) -> Column:
    parts = [seeded_choice(seed, f"{salt}{i}", PRODUCT_WORDS, row) for i in range(words)]
    text = F.concat_ws(" ", *parts)
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substr(text, F.lit(2)), F.lit("."))


def generate_products(spark: SparkSession, n: int, seed: int = 7) -> DataFrame:
    """A catalogue of ``n`` products: id, name words, sentence, rate 0.10-0.99
    and one of three product types."""
    row = F.col("id")
    return spark.range(n).select(
        F.lower(uuid_column(seed, F.lit("product"), row)).alias("ProductID"),
        F.concat_ws(" ", seeded_choice(seed, "name1", PRODUCT_WORDS, row),
                    seeded_choice(seed, "name2", PRODUCT_WORDS, row)).alias("ProductName"),
        _sentence(seed, "desc", row).alias("Description"),
        seeded_amount(seed, "rate", 0.10, 0.99, row).cast("decimal(10,2)").alias("InterestRate"),
        seeded_choice(seed, "type", PRODUCT_TYPES, row).alias("ProductType"))


def derive_option_set(spark: SparkSession, products: DataFrame, seed: int = 7) -> DataFrame:
    """The seven fixed codes plus one ProductType code per distinct non-null
    product type (compared exactly), each with a UUID id."""
    fixed = spark.createDataFrame(list(FIXED_CODES), "OptionSetName string, OptionSetValue string, "
                                  "Description string, ReferenceTable string, ReferenceColumn string")
    types = (products.select(F.col("ProductType").alias("OptionSetValue"))
                     .filter(F.col("OptionSetValue").isNotNull()).distinct()
                     .select(F.lit("ProductType").alias("OptionSetName"), "OptionSetValue",
                             F.concat(F.col("OptionSetValue"), F.lit(" Product Type")).alias("Description"),
                             F.lit("Product").alias("ReferenceTable"),
                             F.lit("ProductTypeID").alias("ReferenceColumn")))
    codes = fixed.unionByName(types)
    return codes.select(uuid_column(seed, F.lit("code"), F.col("OptionSetName"), F.col("OptionSetValue"))
                        .alias("OptionSetID"), *codes.columns)


def generate_id_pool(spark: SparkSession, products: DataFrame, n: int, work_path: str, seed: int = 7,
                     accounts_per_customer: int = 3) -> DataFrame:
    """``n`` (customer, product, account) id triples; every product exists in
    ``products``.  Customers hold about ``accounts_per_customer`` accounts.
    The catalogue is indexed once under ``work_path`` and joined on a drawn
    index."""
    catalogue = index_rows(products.select("ProductID", "ProductName", "InterestRate").distinct(),
                           ["ProductID"], "_pidx", work_path)
    size = catalogue.count()
    customers = max(1, n // accounts_per_customer)
    row = F.col("id")
    pool = spark.range(n).select(
        row.alias("pool_index"),
        F.upper(uuid_column(seed, F.lit("customer"), seeded_int(seed, "cust", 0, customers - 1, row)))
        .alias("CustomerID"),
        F.upper(uuid_column(seed, F.lit("account"), row)).alias("AccountID"),
        seeded_int(seed, "prod", 1, size, row).alias("_pidx"))
    return (pool.join(catalogue, "_pidx")
                .select("pool_index", "CustomerID", F.upper("ProductID").alias("ProductID"), "AccountID",
                        "ProductName", "InterestRate"))


def generate_batch(spark: SparkSession, pool: DataFrame, n: int, seed: int, as_of: dt.date,
                   labels: dict[str, tuple[str, ...]] | None = None) -> tuple[DataFrame, DataFrame]:
    """Draw ``n`` pool rows with replacement; each draw gives one staged
    account row and one staged payment row with the same ids.  ``labels``
    maps option-set names to their member values (a code list is a small
    enumeration); statuses, methods and types are drawn from them."""
    labels = labels or {}
    statuses = labels.get("Status") or ACCOUNT_STATUSES
    methods = labels.get("PaymentMethod") or PAYMENT_METHODS
    types = labels.get("TransactionType") or TRANSACTION_TYPES
    pool_size = pool.count()
    draw = F.col("id")
    batch = spark.range(n).select(draw.alias("draw"),
                                  (seeded_int(seed, "pick", 1, pool_size, draw) - 1).alias("pool_index"))
    rows = batch.join(pool, "pool_index")
    draw = F.col("draw")
    d = F.lit(as_of).cast("date")
    cust = F.col("CustomerID")
    given = F.concat_ws(" ", seeded_choice(seed, "mid", MIDDLE_NAMES, cust),
                        seeded_choice(seed, "given", GIVEN_NAMES, cust))
    family = seeded_choice(seed, "family", FAMILY_NAMES, cust)
    limit_amount = seeded_amount(seed, "limit", 1000, 50000, F.col("AccountID"))
    balance = seeded_amount(seed, "balance", 0, 50000, F.col("AccountID"), draw)
    accounts = rows.select(
        "CustomerID", given.alias("FirstName"), family.alias("LastName"),
        seeded_date(seed, "dob", dt.date(1950, 1, 1), 365 * 55, cust).alias("DateOfBirth"),
        F.lpad(seeded_int(seed, "ssn", 0, 999_999_999, cust).cast("string"), 12, "0").alias("SSN"),
        seeded_choice(seed, "ward", WARDS, cust).alias("Ward"),
        seeded_choice(seed, "district", DISTRICTS, cust).alias("District"),
        seeded_choice(seed, "city", CITIES, cust).alias("City"),
        F.concat(F.lit("09"), F.lpad(seeded_int(seed, "phone", 0, 99_999_999, cust).cast("string"), 8, "0"))
        .alias("PhoneNumber"),
        F.concat(F.lower(F.substring(cust, 1, 8)), F.lit("@example.com")).alias("Email"),
        "ProductID", "ProductName", "InterestRate", "AccountID",
        limit_amount.alias("LimitAmount"), balance.alias("Balance"),
        F.date_sub(d, seeded_int(seed, "open", 0, 365 * 5, F.col("AccountID")).cast("int")).alias("OpenDate"),
        F.date_add(d, seeded_int(seed, "close", 1, 365 * 5, F.col("AccountID")).cast("int")).alias("CloseDate"),
        seeded_choice(seed, "status", statuses, F.col("AccountID"), draw).alias("Status"),
        d.alias("CreatedDate"), d.alias("UpdateDate"))
    pay_day = F.date_sub(d, seeded_int(seed, "paid", 0, 365 * 5, draw).cast("int"))
    payments = rows.select(
        "AccountID", "CustomerID", "ProductID", limit_amount.alias("LimitAmount"), balance.alias("Balance"),
        F.upper(uuid_column(seed, F.lit("transaction"), draw)).alias("TransactionID"),
        seeded_amount(seed, "amount", 10, 1000, draw).alias("Amount"),
        seeded_choice(seed, "method", methods, draw).alias("Paymentmethod"),
        seeded_choice(seed, "ttype", types, draw).alias("TransactionType"),
        F.timestamp_add("SECOND", seeded_int(seed, "sec", 0, 86399, draw).cast("int"), pay_day.cast("timestamp_ntz"))
        .alias("PaymentDate"),
        F.upper(uuid_column(seed, F.lit("history"), draw)).alias("HistoryID"),
        seeded_int(seed, "score", 300, 850, draw).alias("CreditScore"),
        pay_day.alias("HistoryDate"), d.alias("CreatedDate"), d.alias("UpdateDate"))
    return (accounts.select(*[F.col(c).cast(t) for c, t in STAGED_ACCOUNT.columns]),
            payments.select(*[F.col(c).cast(t) for c, t in STAGED_PAYMENT.columns]))
