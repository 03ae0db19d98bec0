"""Reference SQL, written for DuckDB over the landing tables registered as views
under their own names, for the reports along time and the jobs that keep positions and
history from change messages.  Each states its result plainly, row by row."""

from __future__ import annotations

from lendlake.jobs.change_sql import (CDC_DECODE_ACCOUNTS_SQL, CDC_QUARANTINE_SQL, CDC_REPLICATE_ACCOUNTS_SQL,
                                      CDC_REPLICATE_PAYMENTS_SQL)
from lendlake.jobs.lake_sql import (DIM_PRODUCT_FIRST_LOAD_SQL, LIVE_ACCOUNTS_AFTER_LOAD_SQL, SILVER_CREDIT_ACCOUNT_SQL,
                                    SILVER_TRANSACTION_PAYMENT_SQL)

STREAM_ACCOUNT_POSITIONS_SQL = f"""
SELECT CustomerID, ProductID, a.AccountID, Status, LimitAmount, Balance, COALESCE(n, 0) AS payment_count,
       total AS payment_total, last AS last_payment
FROM ({CDC_REPLICATE_ACCOUNTS_SQL}) a
LEFT JOIN (SELECT AccountID, count(*) AS n, CAST(sum(Amount) AS DECIMAL(28,2)) AS total, max(PaymentDate) AS last
           FROM ({CDC_REPLICATE_PAYMENTS_SQL}) GROUP BY 1) p ON a.AccountID = p.AccountID
"""

WAREHOUSE_ACCOUNT_FROM_CHANGES_SQL = f"""
WITH events AS (
  SELECT DISTINCT AccountID, commit_lsn, change_lsn, event_serial_no, op, ts_ms, CustomerID, ProductID,
         CAST(strftime(OpenDate, '%Y%m%d') AS INTEGER) AS OpenDateKey,
         CAST(strftime(CloseDate, '%Y%m%d') AS INTEGER) AS CloseDateKey, Status
  FROM ({CDC_DECODE_ACCOUNTS_SQL}) WHERE AccountID IS NOT NULL AND (msg_partition, msg_offset) NOT IN (
    SELECT (msg_partition, msg_offset) FROM ({CDC_QUARANTINE_SQL}) WHERE topic LIKE '%.CustomerProductAccount')),
placed AS (
  SELECT *, lag(op) OVER w AS before_op,
         lag((CustomerID, ProductID, OpenDateKey, CloseDateKey, Status)) OVER w AS before
  FROM events WINDOW w AS (PARTITION BY AccountID ORDER BY commit_lsn, change_lsn, event_serial_no)),
marked AS (
  SELECT *, op <> 'd' AND (before_op IS NULL OR before_op = 'd'
    OR (CustomerID, ProductID, OpenDateKey, CloseDateKey, Status) IS DISTINCT FROM before) AS starts FROM placed),
borders AS (
  SELECT *, lead(ts_ms) OVER w AS end_ms, lead(op) OVER w IS NULL AS is_last
  FROM marked WHERE starts OR op = 'd' WINDOW w AS (PARTITION BY AccountID ORDER BY commit_lsn, change_lsn, event_serial_no))
SELECT AccountID, row_number() OVER (PARTITION BY AccountID ORDER BY commit_lsn, change_lsn, event_serial_no) AS version_no,
       CustomerID, ProductID, OpenDateKey, CloseDateKey, Status, make_timestamp(ts_ms * 1000) AS StartTime,
       make_timestamp(end_ms * 1000) AS EndTime, CAST(is_last AS INTEGER) AS IsCurrent
FROM borders WHERE starts
"""

_LABELS = "(SELECT option_set_value AS v, min(option_set_id) AS id FROM option_codes WHERE option_set_name = '{}' GROUP BY 1)"
PAYMENT_TOTALS_AS_LOADED_SQL = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', created_date) AS m FROM payment_rows WHERE created_date IS NOT NULL),
known AS (
  SELECT m, p.*, row_number() OVER (PARTITION BY m, transaction_id ORDER BY created_date DESC NULLS LAST,
    update_date DESC NULLS LAST, account_id DESC NULLS LAST, amount DESC NULLS LAST, a.id DESC NULLS LAST,
    b.id DESC NULLS LAST, payment_date DESC NULLS LAST) AS rn
  FROM months JOIN payment_rows p ON p.created_date IS NULL OR date_trunc('month', p.created_date) <= m
  LEFT JOIN {_LABELS.format('PaymentMethod')} a ON payment_method = a.v
  LEFT JOIN {_LABELS.format('TransactionType')} b ON transaction_type = b.v)
SELECT CAST(strftime(m, '%Y%m') AS INTEGER) AS load_month, CAST(strftime(payment_date, '%Y%m') AS INTEGER) AS payment_month,
       count(*) AS payment_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM known WHERE rn = 1 GROUP BY 1, 2
"""

_STATUS_ON = """
SELECT d.day, account_id, arg_max(struct_pack(s := status), (COALESCE(action_change_time, TIMESTAMP '0001-01-01'), account_key)).s AS status
FROM {days} d JOIN dim_account_state ON start_date <= d.day AND d.day < end_date AND action_change_type <> 'Delete' GROUP BY ALL
"""
STATUS_ROLL_RATES_SQL = f"""
WITH starts AS (SELECT DISTINCT CAST(date_trunc('month', start_date) AS DATE) AS day FROM dim_account_state),
days AS (SELECT day FROM starts UNION SELECT CAST(day + INTERVAL 1 MONTH AS DATE) FROM starts),
held AS ({_STATUS_ON.format(days='days')}),
moves AS (
  SELECT CAST(strftime(a.day, '%Y%m') AS INTEGER) AS month, a.status AS from_status, b.status AS to_status, count(*) AS n
  FROM held a JOIN starts USING (day)
  LEFT JOIN held b ON b.account_id = a.account_id AND b.day = CAST(a.day + INTERVAL 1 MONTH AS DATE) GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY month, from_status) AS roll_rate FROM moves
"""

DELINQUENCY_EPISODES_SQL = f"""
WITH spans AS (
  SELECT account_id, start_date, end_date, max(end_date) OVER (PARTITION BY account_id ORDER BY start_date, end_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM dim_account_state WHERE status = 'Delinquent' AND action_change_type <> 'Delete' AND end_date > start_date),
numbered AS (SELECT *, sum(CASE WHEN before IS NULL OR start_date > before THEN 1 ELSE 0 END)
               OVER (PARTITION BY account_id ORDER BY start_date, end_date ROWS UNBOUNDED PRECEDING) AS run FROM spans),
runs AS (SELECT account_id, min(start_date) AS s, max(end_date) AS e FROM numbered GROUP BY account_id, run),
days AS (SELECT DISTINCT e AS day FROM runs), held AS ({_STATUS_ON.format(days='days')})
SELECT r.account_id AS AccountID, s AS start_date, e AS end_date, count(TransactionPaymentID) AS payment_count,
       CAST(sum(Amount) AS DECIMAL(28,2)) AS payment_total, min(PaymentDate) AS first_payment, any_value(h.status) AS next_status
FROM runs r LEFT JOIN ({SILVER_TRANSACTION_PAYMENT_SQL}) p
  ON p.AccountID = r.account_id AND CAST(PaymentDate AS DATE) >= s AND CAST(PaymentDate AS DATE) < e
LEFT JOIN held h ON h.account_id = r.account_id AND h.day = e
GROUP BY 1, 2, 3
"""

COMPACT_ACCOUNT_HISTORY_SQL = """
SELECT day AS load_date, count(*) FILTER (start_date = day) AS new_rows, count(*) AS stored_rows,
       count(*) FILTER (is_current = 1 OR end_date > day) AS current_rows,
       count(*) FILTER ((is_current = 1 OR end_date > day) AND action_change_type <> 'Delete') AS live_rows
FROM (SELECT DISTINCT start_date AS day FROM dim_account_state) JOIN dim_account_state ON start_date <= day
GROUP BY day
"""

PAYMENTS_MISSING_FROM_FACT_SQL = f"""
SELECT TransactionPaymentID, AccountID, Amount, reasons FROM (
  SELECT p.*, list_filter([
    CASE WHEN AccountID NOT IN (SELECT AccountID FROM ({LIVE_ACCOUNTS_AFTER_LOAD_SQL})) THEN 'no_live_account' END,
    CASE WHEN TransactionTypeID IS NULL OR TransactionTypeID NOT IN (SELECT option_set_id FROM option_codes) THEN 'no_transaction_type' END,
    CASE WHEN AccountID IN (SELECT AccountID FROM ({SILVER_CREDIT_ACCOUNT_SQL}) WHERE upper(ProductID) NOT IN (
      SELECT upper(ProductID) FROM ({DIM_PRODUCT_FIRST_LOAD_SQL}))) THEN 'no_live_product' END], lambda x: x IS NOT NULL) AS reasons
  FROM ({SILVER_TRANSACTION_PAYMENT_SQL}) p)
WHERE len(reasons) > 0
"""

_PROFILE = """SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
  count(DISTINCT {column}) AS distinct_count, {length} AS text_length FROM {table}"""
_TEXTS = {"product_file": "product_id product_name description product_type",
          "option_codes": "option_set_id option_set_name option_set_value description reference_table reference_column"}
_OTHERS = {"product_file": "interest_rate", "option_codes": "created_date update_date"}
MASTER_FILES_FROM_CSV_SQL = " UNION ALL ".join(
    _PROFILE.format(table=t, column=c, length=length.format(c)) for columns, length in
    ((_TEXTS, "CAST(COALESCE(sum(length({})), 0) AS BIGINT)"), (_OTHERS, "NULL")) for t, names in columns.items() for c in names.split())
