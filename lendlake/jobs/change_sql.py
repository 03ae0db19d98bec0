"""Reference SQL, written for DuckDB over the landing tables registered as
views under their own names, for the change-message jobs.  Row images are
read through a map with lower-cased field names, as the jobs match names
without regard to case."""

from __future__ import annotations

from lendlake.schemas import STAGED_ACCOUNT, STAGED_PAYMENT

ENVELOPES_SQL = """
SELECT topic, msg_partition, msg_offset, msg_time, decode(msg_key) AS key_text, vt, ok, env,
       env ->> 'op' AS op, env -> 'source' ->> 'commit_lsn' AS commit_lsn,
       env -> 'source' ->> 'change_lsn' AS change_lsn,
       TRY_CAST(env -> 'source' ->> 'event_serial_no' AS BIGINT) AS event_serial_no,
       TRY_CAST(env ->> 'ts_ms' AS BIGINT) AS ts_ms,
       CASE WHEN env ->> 'op' = 'd' THEN env -> 'before' ELSE env -> 'after' END AS img
FROM (
  SELECT *, CASE WHEN ok THEN (CASE WHEN json_type(vt::JSON, '$.payload') = 'OBJECT'
                                    THEN vt::JSON -> '$.payload' ELSE vt::JSON END) END AS env
  FROM (SELECT *, decode(msg_value) AS vt, json_valid(decode(msg_value)) AS ok FROM change_events))
"""

REASONS_SQL = f"""
SELECT *, CASE
  WHEN vt IS NULL THEN NULL
  WHEN NOT ok THEN 'malformed_json'
  WHEN op IS NULL OR commit_lsn IS NULL THEN 'no_envelope'
  WHEN op NOT IN ('c', 'r', 'u', 'd') THEN 'bad_op'
  WHEN img IS NULL OR json_type(img) = 'NULL' THEN 'no_row' END AS reason
FROM ({ENVELOPES_SQL})
"""

CDC_QUARANTINE_SQL = f"""
SELECT topic, msg_partition, msg_offset, reason, vt AS value_text FROM ({REASONS_SQL})
WHERE reason IS NOT NULL
"""

LATE_CHANGE_EVENTS_SQL = f"""
SELECT topic, msg_partition, msg_offset, key_text, op, commit_lsn, newest_seen_lsn FROM (
  SELECT *, max((commit_lsn, change_lsn, event_serial_no)) OVER w AS newest,
         max(commit_lsn) OVER w AS newest_seen_lsn
  FROM ({ENVELOPES_SQL}) WHERE vt IS NOT NULL AND ok
  WINDOW w AS (PARTITION BY topic, key_text ORDER BY msg_time, msg_partition, msg_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE newest > (commit_lsn, change_lsn, event_serial_no)
"""


def _lower_map(img: str) -> str:
    return (f"CASE WHEN json_type({img}) = 'OBJECT' THEN map_from_entries(list_transform("
            f"json_keys({img}), lambda k: struct_pack(k := lower(k), v := {img} ->> k))) END")


_TYPES = {"DecimalType(10,2)": "DECIMAL(10,2)", "DecimalType(18,2)": "DECIMAL(18,2)",
          "DateType()": "DATE", "TimestampNTZType()": "TIMESTAMP", "IntegerType()": "INTEGER"}


def _typed(table, m: str = "m", defaults: dict[str, str] | None = None) -> str:
    cols = []
    for name, t in table.columns:
        text = f"map_extract_value({m}, '{name.lower()}')"
        sql_type = _TYPES.get(repr(t))
        value = f"TRY_CAST({text} AS {sql_type})" if sql_type else text
        if defaults and name in defaults:
            value = (f"CASE WHEN list_contains(map_keys({m}), '{name.lower()}') THEN {value} "
                     f"ELSE {defaults[name]} END")
        cols.append(f"{value} AS {name}")
    return ", ".join(cols)


def _decoded(suffix: str, table, appliable_only: bool) -> str:
    cond = "reason IS NULL" if appliable_only else "vt IS NOT NULL AND ok"
    return (f"SELECT op, commit_lsn, change_lsn, event_serial_no, ts_ms, msg_partition, msg_offset, "
            f"{_typed(table)} FROM (SELECT *, {_lower_map('img')} AS m FROM ({REASONS_SQL}) "
            f"WHERE topic LIKE '%{suffix}' AND {cond})")


CDC_DECODE_ACCOUNTS_SQL = _decoded(".CustomerProductAccount", STAGED_ACCOUNT, False)


def _replica(suffix: str, table, keys: list[str]) -> str:
    cols = [*keys, *[c for c in table.names if c not in keys]]
    k = ", ".join(keys)
    return (f"SELECT {', '.join(cols)} FROM (SELECT *, row_number() OVER (PARTITION BY {k} "
            f"ORDER BY commit_lsn DESC NULLS LAST, change_lsn DESC NULLS LAST, "
            f"event_serial_no DESC NULLS LAST) AS rn FROM ({_decoded(suffix, table, True)})) "
            f"WHERE rn = 1 AND op <> 'd'")


CDC_REPLICATE_ACCOUNTS_SQL = _replica(".CustomerProductAccount", STAGED_ACCOUNT,
                                      ["CustomerID", "ProductID", "AccountID"])
CDC_REPLICATE_PAYMENTS_SQL = _replica(".AccountTransactionHistory", STAGED_PAYMENT,
                                      ["AccountID", "TransactionID", "HistoryID"])

_CONFORM_COLUMNS = ", ".join(f"lower({c}) AS {c}" if c in ("CustomerID", "ProductID", "AccountID")
                             else c for c in STAGED_ACCOUNT.names)
_LOAD_DATE = "DATE '2024-02-01'"
CONFORM_WITH_DEFAULTS_SQL = (
    f"SELECT msg_partition, msg_offset, {_CONFORM_COLUMNS} FROM ("
    f"SELECT msg_partition, msg_offset, "
    f"{_typed(STAGED_ACCOUNT, defaults={'CreatedDate': _LOAD_DATE, 'UpdateDate': _LOAD_DATE})} "
    f"FROM (SELECT *, {_lower_map("(env -> 'after')")} AS m "
    f"FROM ({ENVELOPES_SQL}) WHERE topic LIKE '%.CustomerProductAccount' AND ok "
    f"AND op IN ('c', 'r', 'u') AND json_type(env -> 'after') = 'OBJECT'))")

STREAM_CHANGE_COUNTS_SQL = f"""
SELECT date_trunc('hour', msg_time) AS window_start, date_trunc('hour', msg_time) + INTERVAL 1 HOUR AS window_end,
       split_part(topic, '.', -1) AS source_table, op, count(*) AS message_count
FROM ({ENVELOPES_SQL}) WHERE vt IS NOT NULL AND ok GROUP BY ALL
"""

STREAM_CHANGE_ECHO_SQL = """
SELECT topic, msg_partition, msg_offset, msg_key, decode(msg_value) AS value_text, msg_time FROM change_events
"""
