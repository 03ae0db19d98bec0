"""Reference SQL, written for DuckDB over the landing tables registered as
views under their own names, for the reports and data-quality findings whose
result can be stated exactly.  The tests compare each job with it."""

from __future__ import annotations

from lendlake.jobs.lake_sql import (ACCOUNT_SNAPSHOT_SQL, DIM_PRODUCT_FIRST_LOAD_SQL,
                                    GOLD_FACT_PAYMENT_SQL, LIVE_ACCOUNTS_AFTER_LOAD_SQL,
                                    SILVER_CREDIT_ACCOUNT_SQL,
                                    SILVER_CREDIT_HISTORY_SQL, SILVER_CUSTOMER_SQL,
                                    SILVER_TRANSACTION_PAYMENT_SQL)

CUSTOMER_PORTFOLIO_SQL = f"""
SELECT a.CustomerID, count(*) AS account_count,
       CAST(sum(a.LimitAmount) AS DECIMAL(28,2)) AS total_limit,
       CAST(sum(a.Balance) AS DECIMAL(28,2)) AS total_balance,
       count(*) FILTER (WHERE o.option_set_value = 'Active') AS active_accounts,
       count(*) FILTER (WHERE o.option_set_value = 'Closed') AS closed_accounts,
       count(*) FILTER (WHERE o.option_set_value = 'Delinquent') AS delinquent_accounts,
       count(*) FILTER (WHERE o.option_set_value IS NULL) AS unknown_status_accounts
FROM ({SILVER_CREDIT_ACCOUNT_SQL}) a LEFT JOIN option_codes o ON a.StatusID = o.option_set_id
GROUP BY a.CustomerID
"""

DECODE_OPTION_LEFT_SQL = f"""
SELECT a.AccountID, a.StatusID, o.option_set_value AS Status
FROM ({SILVER_CREDIT_ACCOUNT_SQL}) a LEFT JOIN option_codes o ON a.StatusID = o.option_set_id
"""

CREDIT_UTILIZATION_BY_PRODUCT_SQL = f"""
SELECT ProductID, count(*) AS account_count,
       CAST(sum(Balance) AS DECIMAL(28,2)) AS total_balance,
       CAST(sum(LimitAmount) AS DECIMAL(28,2)) AS total_limit,
       CAST(sum(Balance) AS DOUBLE) / CAST(sum(LimitAmount) AS DOUBLE) AS utilization
FROM ({SILVER_CREDIT_ACCOUNT_SQL})
WHERE LimitAmount IS NOT NULL AND LimitAmount <> 0 AND Balance IS NOT NULL
GROUP BY ProductID
"""

LATEST_CREDIT_SCORE_SQL = f"""
SELECT AccountID, HistoryDate, CreditScore, reading_count FROM (
  SELECT *, row_number() OVER (PARTITION BY AccountID ORDER BY HistoryDate DESC, CreditScore DESC, HistoryID DESC) AS rn,
         count(*) OVER (PARTITION BY AccountID) AS reading_count
  FROM ({SILVER_CREDIT_HISTORY_SQL}) WHERE CreditScore IS NOT NULL AND HistoryDate IS NOT NULL)
WHERE rn = 1
"""

ROLLING_PAYMENT_TOTALS_SQL = f"""
WITH daily AS (
  SELECT AccountID, CAST(PaymentDate AS DATE) AS payment_day,
         CAST(sum(Amount) AS DECIMAL(28,2)) AS day_amount, count(*) AS day_count
  FROM ({SILVER_TRANSACTION_PAYMENT_SQL})
  WHERE PaymentDate IS NOT NULL AND Amount IS NOT NULL
  GROUP BY ALL)
SELECT d.AccountID, d.payment_day, d.day_amount, d.day_count,
       CAST(sum(e.day_amount) AS DECIMAL(28,2)) AS trailing_30d_amount,
       sum(e.day_count)::BIGINT AS trailing_30d_count
FROM daily d JOIN daily e ON d.AccountID = e.AccountID
 AND e.payment_day BETWEEN d.payment_day - INTERVAL 29 DAY AND d.payment_day
GROUP BY d.AccountID, d.payment_day, d.day_amount, d.day_count
"""

OPTION_SET_MEMBERS_SQL = """
SELECT option_set_name, list_sort(list(DISTINCT option_set_value)) AS option_values,
       count(*) AS code_count
FROM option_codes GROUP BY option_set_name
"""


def _unknown(source: str, table: str, column: str, set_name: str) -> str:
    return (f"SELECT '{source}' AS source_column, {column} AS label, count(*) AS row_count "
            f"FROM {table} WHERE {column} IS NULL OR {column} NOT IN "
            f"(SELECT option_set_value FROM option_codes WHERE option_set_name = '{set_name}') "
            f"GROUP BY {column}")


UNKNOWN_OPTION_LABELS_SQL = " UNION ALL ".join([
    _unknown("account_rows.status", "account_rows", "status", "Status"),
    _unknown("payment_rows.payment_method", "payment_rows", "payment_method", "PaymentMethod"),
    _unknown("payment_rows.transaction_type", "payment_rows", "transaction_type", "TransactionType"),
    _unknown("product_file.product_type", "product_file", "product_type", "ProductType"),
])

EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS surplus_rows"
    for t in ["account_rows", "payment_rows", "product_file"])

_FIELD = "CASE WHEN {c} IS NULL THEN 'N' ELSE length({c})::VARCHAR || ':' || {c} END"
_ROW_FIELDS = ["CustomerID", "FirstName", "LastName", "strftime(DateOfBirth, '%Y-%m-%d')", "SSN",
               "PhoneNumber", "Email"]

ROW_HASH_SQL = (
    "SELECT CustomerID, sha256(" + " || ".join(_FIELD.format(c=c) for c in _ROW_FIELDS) + ") AS hash_key, "
    "sha256(concat_ws('', " + ", ".join(_ROW_FIELDS) + ")) AS legacy_hash "
    f"FROM ({SILVER_CUSTOMER_SQL})")

ACCOUNT_CHANGED_COLUMNS_SQL = f"""
SELECT s.AccountID,
  list_filter([CASE WHEN s.CustomerID IS DISTINCT FROM d.customer_id THEN 'CustomerID' END,
               CASE WHEN s.ProductID IS DISTINCT FROM d.product_id THEN 'ProductID' END,
               CASE WHEN s.OpenDateKey IS DISTINCT FROM d.open_date_key THEN 'OpenDateKey' END,
               CASE WHEN s.CloseDateKey IS DISTINCT FROM d.close_date_key THEN 'CloseDateKey' END,
               CASE WHEN s.Status IS DISTINCT FROM d.status THEN 'Status' END], lambda x: x IS NOT NULL) AS changed_columns,
  COALESCE(s.CustomerID <> d.customer_id, false) OR COALESCE(s.ProductID <> d.product_id, false)
  OR COALESCE(s.OpenDateKey <> d.open_date_key, false) OR COALESCE(s.CloseDateKey <> d.close_date_key, false)
  OR COALESCE(s.Status <> d.status, false) AS legacy_changed
FROM ({ACCOUNT_SNAPSHOT_SQL}) s
JOIN dim_account_state d ON s.AccountID = d.account_id AND d.is_current = 1 AND d.action_change_type <> 'Delete'
"""

SCD2_HISTORY_CHECKS_SQL = """
WITH spans AS (
  SELECT account_id, start_date, end_date,
         max(end_date) OVER (PARTITION BY account_id ORDER BY start_date, end_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM dim_account_state WHERE end_date > start_date)
SELECT 'current_count' AS rule, (SELECT count(*) FROM (SELECT account_id FROM dim_account_state
        GROUP BY account_id HAVING count(*) FILTER (WHERE is_current = 1) <> 1)) AS violations
UNION ALL SELECT 'open_end', count(*) FROM dim_account_state
  WHERE is_current = 1 AND action_change_type <> 'Delete' AND end_date <> DATE '9999-12-31'
UNION ALL SELECT 'closed_end', count(*) FROM dim_account_state WHERE is_current = 0 AND end_date = DATE '9999-12-31'
UNION ALL SELECT 'negative_span', count(*) FROM dim_account_state WHERE end_date < start_date
UNION ALL SELECT 'overlap', count(DISTINCT account_id) FROM spans WHERE start_date < prev_end
UNION ALL SELECT 'tombstone_span', count(*) FROM dim_account_state
  WHERE action_change_type = 'Delete' AND is_current = 1 AND start_date IS DISTINCT FROM end_date
"""

ACCOUNT_STATUS_ON_DATE_SQL = """
SELECT AccountID, AccountKey, Status, CustomerID, ProductID, StartDate FROM (
  SELECT account_id AS AccountID, account_key AS AccountKey, status AS Status,
         customer_id AS CustomerID, product_id AS ProductID, start_date AS StartDate,
         row_number() OVER (PARTITION BY account_id ORDER BY action_change_time DESC, account_key DESC) AS rn
  FROM dim_account_state
  WHERE start_date <= DATE '2023-12-15' AND DATE '2023-12-15' < end_date AND action_change_type <> 'Delete')
WHERE rn = 1
"""

REFERENTIAL_ORPHANS_SQL = """
SELECT DISTINCT 'payment_without_account' AS check_name, transaction_id AS offending_id, account_id AS reference_value
FROM payment_rows p WHERE NOT EXISTS (SELECT 1 FROM account_rows a WHERE a.account_id = p.account_id)
UNION ALL
SELECT DISTINCT 'account_without_product', account_id, product_id
FROM account_rows a WHERE NOT EXISTS (SELECT 1 FROM product_file f WHERE lower(f.product_id) = lower(a.product_id))
"""

DUPLICATE_IDENTITY_SSN_SQL = f"""
SELECT ssn, count(*) AS customer_count, list_sort(list(CustomerID)) AS customer_ids FROM (
  SELECT DISTINCT regexp_replace(SSN, '[ \\-]', '', 'g') AS ssn, CustomerID
  FROM ({SILVER_CUSTOMER_SQL}) WHERE SSN IS NOT NULL)
GROUP BY ssn HAVING count(*) > 1
"""


def _violations(table: str, key: list[str], limits: dict[str, int]) -> str:
    parts = [f"SELECT '{table}' AS table_name, 'null_key' AS rule, '{c}' AS column_name, "
             f"count(*) FILTER (WHERE {c} IS NULL) AS violating_rows FROM {table}" for c in key]
    parts += [f"SELECT '{table}', 'too_long', '{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM {table}"
              for c, n in limits.items()]
    k = ", ".join(key)
    parts.append(f"SELECT '{table}', 'duplicate_key', NULL, COALESCE(sum(n), 0) FROM "
                 f"(SELECT count(*) AS n FROM {table} GROUP BY {k} HAVING count(*) > 1)")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE violating_rows > 0"


_L100 = dict.fromkeys(["first_name", "last_name", "ward", "district", "city", "email", "status",
                       "product_name"], 100)
CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join([
    _violations("account_rows", ["customer_id", "product_id", "account_id"],
                {**_L100, "phone_number": 50, "ssn": 20}),
    _violations("payment_rows", ["account_id", "transaction_id", "history_id"],
                {"payment_method": 100, "transaction_type": 100}),
    _violations("product_file", ["product_id"],
                {"product_name": 100, "description": 500, "product_type": 50}),
])

MONTHLY_PAYMENT_SUMMARY_SQL = f"""
SELECT CAST(f.DateKey // 100 AS INTEGER) AS month, p.ProductType AS product_type,
       f.TransactionType AS transaction_type, count(*) AS payment_count,
       CAST(sum(f.Amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(f.Amount) AS DOUBLE) / count(*) AS avg_amount
FROM ({GOLD_FACT_PAYMENT_SQL}) f JOIN ({DIM_PRODUCT_FIRST_LOAD_SQL}) p ON f.ProductKey = p.ProductKey
GROUP BY ALL
"""

DELINQUENCY_RATE_BY_PRODUCT_TYPE_SQL = f"""
SELECT p.ProductType AS product_type, count(*) AS account_count,
       count(*) FILTER (WHERE a.Status = 'Delinquent') AS delinquent_count,
       (count(*) FILTER (WHERE a.Status = 'Delinquent'))::DOUBLE / count(*) AS delinquency_rate
FROM ({LIVE_ACCOUNTS_AFTER_LOAD_SQL}) a JOIN (
  SELECT upper(ProductID) AS pid, arg_min(ProductType, ProductKey) AS ProductType FROM ({DIM_PRODUCT_FIRST_LOAD_SQL}) GROUP BY 1
) p ON upper(a.ProductID) = p.pid
GROUP BY ALL
"""

PAYMENT_METHOD_MIX_SQL = f"""
WITH t AS (
  SELECT CAST(f.DateKey // 100 AS INTEGER) AS month, p.ProductType AS product_type,
         o.option_set_value AS payment_method, count(*) AS payment_count,
         CAST(sum(f.Amount) AS DECIMAL(28,2)) AS total_amount
  FROM ({GOLD_FACT_PAYMENT_SQL}) f
  JOIN ({DIM_PRODUCT_FIRST_LOAD_SQL}) p ON f.ProductKey = p.ProductKey
  JOIN ({SILVER_TRANSACTION_PAYMENT_SQL}) s ON f.TransactionPaymentID = s.TransactionPaymentID
  LEFT JOIN option_codes o ON s.PaymentmethodID = o.option_set_id
  GROUP BY ALL)
SELECT *, CAST(total_amount AS DOUBLE) / CAST(sum(total_amount) OVER (PARTITION BY month, product_type) AS DOUBLE) AS amount_share
FROM t
"""

ACCOUNT_BALANCE_HISTORY_SQL = """
SELECT account_id AS AccountID, created_date AS load_date, balance, limit_amount,
       CAST(balance - lag(balance) OVER (PARTITION BY account_id ORDER BY created_date) AS DECIMAL(19,2)) AS balance_change
FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, created_date
                               ORDER BY update_date DESC NULLS LAST, balance DESC NULLS LAST,
                                        limit_amount DESC NULLS LAST) AS rn
  FROM account_rows WHERE created_date IS NOT NULL)
WHERE rn = 1
"""
