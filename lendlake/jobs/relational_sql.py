"""Reference SQL, written for DuckDB over the landing tables registered as
views under their own names, for the incremental and warehouse loads."""

from __future__ import annotations

from lendlake.jobs.lake_sql import (ACCOUNT_SNAPSHOT_SQL, DIM_PRODUCT_FIRST_LOAD_SQL, SILVER_PRODUCT_SQL,
                                    GOLD_FACT_PAYMENT_SQL, SILVER_CREDIT_ACCOUNT_SQL,
                                    SILVER_CREDIT_HISTORY_SQL, SILVER_CUSTOMER_SQL,
                                    SILVER_TRANSACTION_PAYMENT_SQL)

INCREMENTAL_CUSTOMER_SQL = f"""
SELECT * FROM ({SILVER_CUSTOMER_SQL})
WHERE CustomerID NOT IN (SELECT customer_id FROM account_rows WHERE created_date < DATE '2024-01-01')
"""

INCREMENTAL_CREDIT_ACCOUNT_SQL = f"""
SELECT * FROM ({SILVER_CREDIT_ACCOUNT_SQL})
WHERE AccountID NOT IN (SELECT account_id FROM account_rows WHERE created_date < DATE '2024-01-01')
"""

INCREMENTAL_TRANSACTION_SQL = f"""
SELECT * FROM ({SILVER_TRANSACTION_PAYMENT_SQL})
WHERE TransactionPaymentID NOT IN (SELECT transaction_id FROM payment_rows WHERE created_date < DATE '2024-01-01')
"""

INCREMENTAL_CREDIT_HISTORY_SQL = f"""
SELECT * FROM ({SILVER_CREDIT_HISTORY_SQL})
WHERE HistoryID NOT IN (SELECT history_id FROM payment_rows WHERE created_date < DATE '2024-01-01')
"""

INCREMENTAL_OPTION_SET_SQL = """
SELECT option_set_id AS OptionSetID, option_set_name AS OptionSetName, option_set_value AS OptionSetValue,
       NULL::VARCHAR AS Description, NULL::VARCHAR AS ReferenceTable, NULL::VARCHAR AS ReferenceColumn,
       DATE '2024-02-01' AS CreatedDate, DATE '2024-02-01' AS UpdateDate
FROM option_codes WHERE option_set_id NOT IN
  (SELECT option_set_id FROM option_codes WHERE created_date < TIMESTAMP '2023-11-01')
"""

WAREHOUSE_DIM_CUSTOMER_SQL = f"""
SELECT row_number() OVER (ORDER BY CustomerID) AS CustomerKey, CustomerID,
       COALESCE(LastName, '') || ' ' || COALESCE(FirstName, '') AS FullName,
       FirstName, LastName, DateOfBirth, SSN, PhoneNumber, Email AS EmailAddress,
       DATE '2024-02-01' AS StartDate, DATE '9999-12-31' AS EndDate, 1 AS IsCurrent
FROM ({SILVER_CUSTOMER_SQL})
"""

WAREHOUSE_DIM_PRODUCT_SQL = f"""
SELECT *, DATE '2024-02-01' AS StartDate, DATE '9999-12-31' AS EndDate, 1 AS IsCurrent
FROM ({DIM_PRODUCT_FIRST_LOAD_SQL})
"""

WAREHOUSE_DIM_ACCOUNT_SQL = f"""
WITH src AS ({ACCOUNT_SNAPSHOT_SQL}),
cur AS (SELECT * FROM dim_account_state WHERE is_current = 1),
new_rows AS (
  SELECT s.* FROM src s LEFT JOIN cur c ON s.AccountID = c.account_id
  WHERE c.account_id IS NULL OR s.CustomerID IS DISTINCT FROM c.customer_id
     OR s.ProductID IS DISTINCT FROM c.product_id OR s.OpenDateKey IS DISTINCT FROM c.open_date_key
     OR s.CloseDateKey IS DISTINCT FROM c.close_date_key OR s.Status IS DISTINCT FROM c.status)
SELECT d.account_key AS AccountKey, d.account_id AS AccountID, d.customer_id AS CustomerID,
       d.product_id AS ProductID, d.open_date_key AS OpenDateKey, d.close_date_key AS CloseDateKey,
       d.status AS Status, d.start_date AS StartDate,
       CASE WHEN d.is_current = 1 AND n.AccountID IS NOT NULL THEN DATE '2024-02-01' ELSE d.end_date END AS EndDate,
       CASE WHEN d.is_current = 1 AND n.AccountID IS NOT NULL THEN 0 ELSE d.is_current END AS IsCurrent
FROM dim_account_state d LEFT JOIN new_rows n ON d.account_id = n.AccountID
UNION ALL
SELECT (SELECT max(account_key) FROM dim_account_state) + row_number() OVER (ORDER BY AccountID),
       AccountID, CustomerID, ProductID, OpenDateKey, CloseDateKey, Status,
       DATE '2024-02-01', DATE '9999-12-31', 1
FROM new_rows
"""

WAREHOUSE_FACT_INCREMENTAL_SQL = f"""
SELECT * FROM ({GOLD_FACT_PAYMENT_SQL})
WHERE TransactionPaymentID NOT IN (SELECT TransactionPaymentID FROM ({SILVER_TRANSACTION_PAYMENT_SQL})
                                   WHERE CreatedDate < DATE '2024-01-01')
"""

# The product load fails on the ambiguous 'Loan' type code and inserts nothing.
INCREMENTAL_PRODUCT_SQL = f"""
SELECT ProductID, ProductName, Description, InterestRate, ProductTypeID, CreatedDate, UpdateDate
FROM ({SILVER_PRODUCT_SQL}) WHERE false
"""
