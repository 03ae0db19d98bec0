import datetime as dt
import decimal

import duckdb

LANDING_TABLES = ("product_file", "option_codes", "account_rows", "payment_rows", "change_events",
                  "dim_account_state")


def normalise(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, decimal.Decimal):
        return value
    return value


def rows_of(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def assert_same(spark_df, con, sql):
    got = rows_of(spark_df.collect())
    expected = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected
