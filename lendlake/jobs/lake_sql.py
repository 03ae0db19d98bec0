"""Reference SQL, written for DuckDB over the landing tables registered as
views under their own names, stating what the silver and gold jobs return.
The tests compare each job with its statement."""

from __future__ import annotations


def _latest(source: str, partition: str, order: str, select: str) -> str:
    return (f"SELECT {select} FROM (SELECT *, row_number() OVER (PARTITION BY {partition} "
            f"ORDER BY {order}) AS rn FROM {source}) WHERE rn = 1")


def _desc(cols: str) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols.split())


SILVER_CUSTOMER_SQL = _latest(
    "account_rows", "customer_id",
    _desc("created_date update_date customer_id first_name last_name date_of_birth ssn ward "
          "district city phone_number email created_date update_date"),
    "customer_id AS CustomerID, first_name AS FirstName, last_name AS LastName, "
    "date_of_birth AS DateOfBirth, ssn AS SSN, ward AS Ward, district AS District, city AS City, "
    "phone_number AS PhoneNumber, email AS Email, created_date AS CreatedDate, "
    "update_date AS UpdateDate")

STATUS_CODES_SQL = ("(SELECT option_set_value AS v, min(option_set_id) AS id FROM option_codes "
                    "WHERE option_set_name = '{set}' GROUP BY option_set_value)")

SILVER_CREDIT_ACCOUNT_SQL = _latest(
    f"(SELECT a.*, s.id AS status_id FROM account_rows a LEFT JOIN "
    f"{STATUS_CODES_SQL.format(set='Status')} s ON a.status = s.v)",
    "account_id",
    _desc("created_date update_date account_id customer_id product_id limit_amount balance "
          "open_date close_date status_id created_date update_date"),
    "account_id AS AccountID, customer_id AS CustomerID, product_id AS ProductID, "
    "limit_amount AS LimitAmount, balance AS Balance, open_date AS OpenDate, "
    "close_date AS CloseDate, status_id AS StatusID, created_date AS CreatedDate, "
    "update_date AS UpdateDate")

SILVER_TRANSACTION_PAYMENT_SQL = _latest(
    f"(SELECT p.*, m.id AS method_id, t.id AS type_id FROM payment_rows p "
    f"LEFT JOIN {STATUS_CODES_SQL.format(set='PaymentMethod')} m ON p.payment_method = m.v "
    f"LEFT JOIN {STATUS_CODES_SQL.format(set='TransactionType')} t ON p.transaction_type = t.v)",
    "transaction_id",
    _desc("created_date update_date transaction_id account_id amount method_id type_id "
          "payment_date created_date update_date"),
    "transaction_id AS TransactionPaymentID, account_id AS AccountID, amount AS Amount, "
    "method_id AS PaymentmethodID, type_id AS TransactionTypeID, payment_date AS PaymentDate, "
    "created_date AS CreatedDate, update_date AS UpdateDate")

SILVER_CREDIT_HISTORY_SQL = _latest(
    "payment_rows", "history_id",
    _desc("created_date update_date account_id credit_score history_date"),
    "history_id AS HistoryID, account_id AS AccountID, credit_score AS CreditScore, "
    "history_date AS HistoryDate")

SILVER_PRODUCT_SQL = _latest(
    f"(SELECT p.*, t.id AS type_id FROM product_file p LEFT JOIN "
    f"{STATUS_CODES_SQL.format(set='ProductType')} t ON p.product_type = t.v)",
    "product_id",
    _desc("product_id product_name description interest_rate type_id"),
    "product_id AS ProductID, product_name AS ProductName, description AS Description, "
    "interest_rate AS InterestRate, type_id AS ProductTypeID, DATE '2024-02-01' AS CreatedDate, "
    "DATE '2024-02-01' AS UpdateDate")

SILVER_OPTION_SET_SQL = (
    "SELECT option_set_id AS OptionSetID, option_set_name AS OptionSetName, "
    "option_set_value AS OptionSetValue, description AS Description, "
    "reference_table AS ReferenceTable, reference_column AS ReferenceColumn, "
    "CAST(created_date AS DATE) AS CreatedDate, CAST(update_date AS DATE) AS UpdateDate "
    "FROM option_codes")

# The decoded account snapshot of one load, shaped as dimension rows.
ACCOUNT_SNAPSHOT_SQL = (
    f"SELECT s.AccountID, s.CustomerID, s.ProductID, "
    f"CAST(strftime(s.OpenDate, '%Y%m%d') AS INTEGER) AS OpenDateKey, "
    f"CAST(strftime(s.CloseDate, '%Y%m%d') AS INTEGER) AS CloseDateKey, o.option_set_value AS Status "
    f"FROM ({SILVER_CREDIT_ACCOUNT_SQL}) s JOIN option_codes o ON s.StatusID = o.option_set_id")

SCD2_CHANGE_SET_SQL = f"""
WITH snap AS ({ACCOUNT_SNAPSHOT_SQL}),
cur AS (SELECT * FROM dim_account_state WHERE is_current = 1)
SELECT COALESCE(s.AccountID, c.account_id) AS AccountID,
       CASE WHEN s.AccountID IS NULL THEN c.customer_id ELSE s.CustomerID END AS CustomerID,
       CASE WHEN s.AccountID IS NULL THEN c.product_id ELSE s.ProductID END AS ProductID,
       CASE WHEN s.AccountID IS NULL THEN c.open_date_key ELSE s.OpenDateKey END AS OpenDateKey,
       CASE WHEN s.AccountID IS NULL THEN c.close_date_key ELSE s.CloseDateKey END AS CloseDateKey,
       CASE WHEN s.AccountID IS NULL THEN c.status ELSE s.Status END AS Status,
       CASE WHEN c.account_id IS NULL THEN 'Insert'
            WHEN s.AccountID IS NULL THEN 'Delete'
            ELSE 'Update' END AS ActionChangeType
FROM snap s FULL OUTER JOIN cur c ON s.AccountID = c.account_id
WHERE (c.account_id IS NULL)
   OR (s.AccountID IS NOT NULL AND c.action_change_type = 'Delete')
   OR (s.AccountID IS NOT NULL AND c.action_change_type <> 'Delete' AND (
        s.CustomerID IS DISTINCT FROM c.customer_id OR s.ProductID IS DISTINCT FROM c.product_id
        OR s.OpenDateKey IS DISTINCT FROM c.open_date_key
        OR s.CloseDateKey IS DISTINCT FROM c.close_date_key OR s.Status IS DISTINCT FROM c.status))
   OR (s.AccountID IS NULL AND c.action_change_type <> 'Delete')
"""

ASSIGN_SURROGATE_KEYS_SQL = f"""
SELECT AccountID, ActionChangeType,
       (SELECT max(account_key) FROM dim_account_state) + row_number() OVER (ORDER BY AccountID) AS AccountKey
FROM ({SCD2_CHANGE_SET_SQL})
"""

SCD2_EXPIRE_SQL = f"""
WITH ch AS ({SCD2_CHANGE_SET_SQL})
SELECT d.account_key AS AccountKey, d.account_id AS AccountID, d.customer_id AS CustomerID,
       d.product_id AS ProductID, d.open_date_key AS OpenDateKey, d.close_date_key AS CloseDateKey,
       d.status AS Status, d.start_date AS StartDate,
       CASE WHEN d.is_current = 1 AND ch.AccountID IS NOT NULL THEN DATE '2024-02-01' ELSE d.end_date END AS EndDate,
       CASE WHEN d.is_current = 1 AND ch.AccountID IS NOT NULL THEN 0 ELSE d.is_current END AS IsCurrent,
       d.action_change_type AS ActionChangeType, d.action_change_time AS ActionChangeTime,
       d.hash_key AS HashKey
FROM dim_account_state d
LEFT JOIN (SELECT AccountID FROM ch WHERE ActionChangeType IN ('Update', 'Delete')) ch
  ON d.account_id = ch.AccountID
"""

ACCOUNT_VERSION_TIMELINE_SQL = """
SELECT account_id AS AccountID, account_key AS AccountKey,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY action_change_time, start_date, account_key) AS INTEGER) AS version_no,
       start_date AS StartDate, end_date AS EndDate, is_current AS IsCurrent,
       action_change_type AS ActionChangeType, status AS Status
FROM dim_account_state
"""

# Live account rows after one load: unchanged live rows keep their key; new
# versions take keys numbered upward in AccountID order.
LIVE_ACCOUNTS_AFTER_LOAD_SQL = f"""
WITH snap AS ({ACCOUNT_SNAPSHOT_SQL}), keyed AS ({ASSIGN_SURROGATE_KEYS_SQL}),
changes AS ({SCD2_CHANGE_SET_SQL})
SELECT c.AccountID, k.AccountKey, c.CustomerID, c.ProductID, c.OpenDateKey, c.CloseDateKey, c.Status
FROM changes c JOIN keyed k USING (AccountID) WHERE c.ActionChangeType <> 'Delete'
UNION ALL
SELECT d.account_id, d.account_key, d.customer_id, d.product_id, d.open_date_key, d.close_date_key, d.status
FROM dim_account_state d
WHERE d.is_current = 1 AND d.action_change_type <> 'Delete'
  AND d.account_id IN (SELECT AccountID FROM snap)
  AND d.account_id NOT IN (SELECT AccountID FROM changes)
"""

DIM_PRODUCT_FIRST_LOAD_SQL = f"""
SELECT row_number() OVER (ORDER BY p.ProductID) AS ProductKey, p.ProductID, p.ProductName,
       p.Description, p.InterestRate, o.option_set_value AS ProductType
FROM ({SILVER_PRODUCT_SQL}) p JOIN option_codes o ON p.ProductTypeID = o.option_set_id
"""

GOLD_FACT_PAYMENT_SQL = f"""
SELECT t.TransactionPaymentID, a.AccountKey,
       CAST(strftime(t.PaymentDate, '%Y%m%d') AS INTEGER) AS DateKey, t.Amount,
       o.option_set_value AS TransactionType, p.ProductKey
FROM ({SILVER_TRANSACTION_PAYMENT_SQL}) t
JOIN ({LIVE_ACCOUNTS_AFTER_LOAD_SQL}) a ON t.AccountID = a.AccountID
JOIN option_codes o ON t.TransactionTypeID = o.option_set_id
JOIN ({SILVER_CREDIT_ACCOUNT_SQL}) s ON t.AccountID = s.AccountID
JOIN ({DIM_PRODUCT_FIRST_LOAD_SQL}) p ON upper(s.ProductID) = upper(p.ProductID)
"""

def _digest(cols: list[str]) -> str:
    """Length-prefixed SHA-256 of the fields in order (N for NULL)."""
    parts = [f"CASE WHEN ({c}) IS NULL THEN 'N' ELSE length(({c})::VARCHAR)::VARCHAR || ':' || ({c})::VARCHAR END"
             for c in cols]
    return "sha256(" + " || ".join(parts) + ")"


GOLD_DIM_PRODUCT_SQL = f"""
SELECT ProductKey, ProductID, ProductName, Description, InterestRate, ProductType,
       DATE '2024-02-01' AS StartDate, DATE '9999-12-31' AS EndDate, 1 AS IsCurrent,
       'Insert' AS ActionChangeType, TIMESTAMP '2024-02-01 07:00:00' AS ActionChangeTime,
       {_digest(["ProductID", "ProductName", "Description", "InterestRate", "ProductType"])} AS HashKey
FROM ({DIM_PRODUCT_FIRST_LOAD_SQL})
"""

GOLD_DIM_CUSTOMER_SQL = f"""
SELECT *, {_digest(["CustomerID", "FullName", "FirstName", "LastName", "strftime(DateOfBirth, '%Y-%m-%d')",
                    "SSN", "PhoneNumber", "EmailAddress"])} AS HashKey
FROM (
SELECT row_number() OVER (ORDER BY CustomerID) AS CustomerKey, CustomerID,
       CASE WHEN LastName IS NULL OR FirstName IS NULL THEN NULL ELSE LastName || ' ' || FirstName END AS FullName,
       FirstName, LastName, DateOfBirth, SSN, PhoneNumber, Email AS EmailAddress,
       DATE '2024-02-01' AS StartDate, DATE '9999-12-31' AS EndDate, 1 AS IsCurrent,
       'Insert' AS ActionChangeType, TIMESTAMP '2024-02-01 07:00:00' AS ActionChangeTime
FROM ({SILVER_CUSTOMER_SQL}))
"""

GOLD_DIM_ACCOUNT_SQL = f"""
WITH changes AS ({SCD2_CHANGE_SET_SQL}), keyed AS ({ASSIGN_SURROGATE_KEYS_SQL})
SELECT AccountKey, AccountID, CustomerID, ProductID, OpenDateKey, CloseDateKey, Status, StartDate,
       EndDate, IsCurrent, ActionChangeType, ActionChangeTime, HashKey
FROM ({SCD2_EXPIRE_SQL})
UNION ALL
SELECT k.AccountKey, c.AccountID, c.CustomerID, c.ProductID, c.OpenDateKey, c.CloseDateKey, c.Status,
       DATE '2024-02-01', CASE WHEN c.ActionChangeType = 'Delete' THEN DATE '2024-02-01' ELSE DATE '9999-12-31' END,
       1, c.ActionChangeType, TIMESTAMP '2024-02-01 07:00:00',
       sha256(concat_ws('', c.AccountID, c.CustomerID, c.ProductID, c.OpenDateKey, c.CloseDateKey, c.Status))
FROM changes c JOIN keyed k USING (AccountID)
"""
