"""Reference SQL, written for DuckDB over the landing tables registered as
views under their own names, for the jobs that report rows written per table."""

from __future__ import annotations

from lendlake.jobs.lake_sql import (DIM_PRODUCT_FIRST_LOAD_SQL, GOLD_DIM_ACCOUNT_SQL,
                                    GOLD_FACT_PAYMENT_SQL, SCD2_CHANGE_SET_SQL, SILVER_CREDIT_ACCOUNT_SQL,
                                    SILVER_CREDIT_HISTORY_SQL, SILVER_CUSTOMER_SQL, SILVER_OPTION_SET_SQL,
                                    SILVER_PRODUCT_SQL, SILVER_TRANSACTION_PAYMENT_SQL)
from lendlake.jobs.relational_sql import (INCREMENTAL_CREDIT_ACCOUNT_SQL, INCREMENTAL_CREDIT_HISTORY_SQL,
                                          INCREMENTAL_CUSTOMER_SQL, INCREMENTAL_OPTION_SET_SQL,
                                          INCREMENTAL_TRANSACTION_SQL, WAREHOUSE_DIM_ACCOUNT_SQL,
                                          WAREHOUSE_FACT_INCREMENTAL_SQL)

CALENDAR_DAYS = 18628  # 2000-01-01 through 2050-12-31


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


def _rows(rows: list[tuple[str, ...]], columns: str) -> str:
    body = " UNION ALL ".join("SELECT " + ", ".join(r) for r in rows)
    return f"SELECT * FROM ({body}) AS t({columns})"


BRONZE_COUNTS = [("'CustomerProductAccount'", "(SELECT count(*) FROM account_rows)"),
                 ("'AccountTransactionHistory'", "(SELECT count(*) FROM payment_rows)"),
                 ("'Product'", "(SELECT count(*) FROM product_file)")]
SILVER_COUNTS = [("'OptionSetMaster'", _count(SILVER_OPTION_SET_SQL)),
                 ("'Customer'", _count(SILVER_CUSTOMER_SQL)),
                 ("'CreditAccount'", _count(SILVER_CREDIT_ACCOUNT_SQL)),
                 ("'TransactionPayment'", _count(SILVER_TRANSACTION_PAYMENT_SQL)),
                 ("'CreditHistory'", _count(SILVER_CREDIT_HISTORY_SQL)),
                 ("'Product'", _count(SILVER_PRODUCT_SQL))]
GOLD_COUNTS = [("'DimCustomer'", _count(SILVER_CUSTOMER_SQL)),
               ("'DimProduct'", _count(DIM_PRODUCT_FIRST_LOAD_SQL)),
               ("'DimAccount'", _count(GOLD_DIM_ACCOUNT_SQL)),
               ("'DimDate'", str(CALENDAR_DAYS)),
               ("'FactTransactionPayment'", _count(GOLD_FACT_PAYMENT_SQL))]

BRONZE_SNAPSHOT_SQL = _rows(BRONZE_COUNTS, "table_name, row_count")
SILVER_REFRESH_SQL = _rows(SILVER_COUNTS, "table_name, row_count")
PUBLISH_SILVER_SQL = SILVER_REFRESH_SQL
PUBLISH_GOLD_SQL = _rows(GOLD_COUNTS, "table_name, row_count")

LOAD_AUDIT_SQL = _rows(
    [("'bronze'", n, "'overwrite'", c, "TIMESTAMP '2024-02-01 00:00:00'") for n, c in BRONZE_COUNTS]
    + [("'silver'", n, "'overwrite'", c, "TIMESTAMP '2024-02-01 00:00:00'") for n, c in SILVER_COUNTS],
    "layer, table_name, operation, row_count, load_time")

GOLD_REFRESH_SQL = _rows(
    [("'DimCustomer'", _count(SILVER_CUSTOMER_SQL), _count(SILVER_CUSTOMER_SQL)),
     ("'DimProduct'", _count(DIM_PRODUCT_FIRST_LOAD_SQL), _count(DIM_PRODUCT_FIRST_LOAD_SQL)),
     ("'DimAccount'", _count(GOLD_DIM_ACCOUNT_SQL), _count(SCD2_CHANGE_SET_SQL)),
     ("'DimDate'", str(CALENDAR_DAYS), str(CALENDAR_DAYS)),
     ("'FactTransactionPayment'", _count(GOLD_FACT_PAYMENT_SQL), _count(GOLD_FACT_PAYMENT_SQL))],
    "table_name, row_count, changed_rows")

WAREHOUSE_REFRESH_SQL = _rows(
    [("'DimCustomer'", _count(SILVER_CUSTOMER_SQL), _count(SILVER_CUSTOMER_SQL)),
     ("'DimProduct'", _count(DIM_PRODUCT_FIRST_LOAD_SQL), _count(DIM_PRODUCT_FIRST_LOAD_SQL)),
     ("'DimAccount'", _count(WAREHOUSE_DIM_ACCOUNT_SQL),
      f"({_count(WAREHOUSE_DIM_ACCOUNT_SQL)} - (SELECT count(*) FROM dim_account_state))"),
     ("'FactTransactionPayment'", _count(GOLD_FACT_PAYMENT_SQL), _count(WAREHOUSE_FACT_INCREMENTAL_SQL))],
    "table_name, row_count, added_rows")

INCREMENTAL_REFRESH_SQL = _rows(
    [("'OptionSetMaster'", _count(INCREMENTAL_OPTION_SET_SQL), "false"),
     ("'Customer'", _count(INCREMENTAL_CUSTOMER_SQL), "false"),
     ("'CreditAccount'", _count(INCREMENTAL_CREDIT_ACCOUNT_SQL), "false"),
     ("'TransactionPayment'", _count(INCREMENTAL_TRANSACTION_SQL), "false"),
     ("'CreditHistory'", _count(INCREMENTAL_CREDIT_HISTORY_SQL), "false"),
     ("'Product'", "0", "true")],
    "table_name, inserted_rows, failed")

STAGING_TO_WAREHOUSE_SQL = _rows(
    [("'staging'", "'Product'", "(SELECT count(*) FROM product_file)")]
    + [("'bronze'", n, c) for n, c in BRONZE_COUNTS]
    + [("'silver'", n, c) for n, c in SILVER_COUNTS] + [("'silver'", "'Date'", str(CALENDAR_DAYS))]
    + [("'gold'", n, c) for n, c in GOLD_COUNTS] + [("'warehouse'", n, c) for n, c in GOLD_COUNTS],
    "layer, table_name, row_count")

STAGE_PRODUCTS_SQL = """
SELECT product_id AS ProductID, product_name AS ProductName, description AS Description,
       interest_rate AS InterestRate, product_type AS ProductType,
       DATE '2024-02-01' AS CreatedDate, DATE '2024-02-01' AS UpdateDate
FROM product_file
"""
