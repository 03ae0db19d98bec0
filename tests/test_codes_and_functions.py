"""Code lookups and column functions on edge cases built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendlake.config import new_run_folder
from lendlake.functions.columns import business_time, date_key, fiscal_year, full_name
from lendlake.functions.hashing import legacy_row_hash, row_hash
from lendlake.operators.codes import AmbiguousCode, decode_option, encode_option, encode_option_strict
from lendlake.operators.dedup import latest_per_key
from lendlake.operators.incremental import insert_if_absent

CODES = [("s1", "Status", "Active"), ("s2", "Status", "Closed"), ("p1", "PaymentMethod", "Credit Card"),
         ("t1", "ProductType", "Credit Card"), ("t2", "ProductType", "Loan"), ("t0", "ProductType", "Loan")]


def codes(spark):
    return spark.createDataFrame(CODES, "OptionSetID string, OptionSetName string, OptionSetValue string")


def test_encode_keeps_every_row_and_filters_on_set(spark):
    df = spark.createDataFrame([(1, "Credit Card"), (2, None), (3, "credit card"), (4, "Loan"), (4, "Loan")],
                               "n int, label string")
    out = encode_option(df, codes(spark), "ProductType", "label", "id")
    got = sorted((r["n"], r["id"]) for r in out.collect())
    assert got == [(1, "t1"), (2, None), (3, None), (4, "t0"), (4, "t0")]


def test_strict_encode_fails_on_ambiguous_label(spark):
    df = spark.createDataFrame([("P1", "Loan")], "ProductID string, label string")
    target = new_run_folder(spark, "strict") + "/target"
    spark.createDataFrame([], "ProductID string, id string").write.parquet(target)
    strict = encode_option_strict(df, codes(spark), "ProductType", "label", "id").select("ProductID", "id")
    with pytest.raises(AmbiguousCode, match="Loan"):
        insert_if_absent(spark, strict, target, ["ProductID"], target + "_pending")
    assert spark.read.parquet(target).count() == 0


def test_strict_encode_passes_unambiguous_labels(spark):
    df = spark.createDataFrame([("A", "Active"), ("B", None), ("C", "Suspended")], "k string, label string")
    out = encode_option_strict(df, codes(spark), "Status", "label", "id")
    assert sorted((r["k"], r["id"]) for r in out.collect()) == [("A", "s1"), ("B", None), ("C", None)]


def test_decode_inner_drops_and_left_keeps(spark):
    df = spark.createDataFrame([(1, "s1"), (2, None), (3, "zz")], "n int, code string")
    inner = decode_option(df, codes(spark), "code", "label")
    left = decode_option(df, codes(spark), "code", "label", how="left")
    assert [r["n"] for r in inner.collect()] == [1]
    assert sorted((r["n"], r["label"]) for r in left.collect()) == [(1, "Active"), (2, None), (3, None)]


def test_latest_per_key_orders_audit_dates_then_columns(spark):
    d = dt.date
    rows = [("k", "old", d(2024, 1, 1), d(2024, 1, 9)), ("k", "new", d(2024, 1, 2), d(2024, 1, 2)),
            ("j", "a", None, None), ("j", "b", d(2023, 1, 1), None),
            ("t", "x", d(2024, 1, 1), d(2024, 1, 1)), ("t", "y", d(2024, 1, 1), d(2024, 1, 1))]
    df = spark.createDataFrame(rows, "key string, v string, CreatedDate date, UpdateDate date")
    out = latest_per_key(df, ["key"], tie_break=["v"])
    assert sorted((r["key"], r["v"]) for r in out.collect()) == [("j", "b"), ("k", "new"), ("t", "y")]


def test_full_name_null_modes(spark):
    df = spark.createDataFrame([("Trần", None), ("Lê", "Văn An")], "last string, first string")
    out = df.select(full_name("last", "first").alias("p"), full_name("last", "first", "empty").alias("e"),
                    full_name("last", "first", "skip").alias("s")).collect()
    assert [tuple(r) for r in out] == [(None, "Trần ", "Trần"), ("Lê Văn An", "Lê Văn An", "Lê Văn An")]


def test_row_hash_is_unambiguous(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), ("x", None), (None, "x"), ("", None)],
                               "a string, b string")
    out = df.select(row_hash(["a", "b"]).alias("h"), legacy_row_hash(["a", "b"]).alias("l")).collect()
    assert len({r["h"] for r in out}) == 5
    assert out[0]["l"] == out[1]["l"] and out[2]["l"] == out[3]["l"]


def test_dates_keys_calendar_and_business_time(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2000, 1, 1),), (dt.date(2023, 6, 30),),
                                (dt.date(2023, 7, 1),), (None,)], "d date")
    out = df.select(date_key("d").alias("k"), F.weekofyear("d").alias("w"), fiscal_year("d").alias("f")).collect()
    assert [tuple(r) for r in out] == [(20240229, 9, 2024), (20000101, 52, 2000), (20230630, 26, 2023),
                                       (20230701, 26, 2024), (None, None, None)]
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 31, 16, 59, 59),), (dt.datetime(2024, 1, 31, 17, 0),)],
                               "t timestamp_ntz")
    days = [r[0] for r in ts.select(F.to_date(business_time("t"))).collect()]
    assert days == [dt.date(2024, 1, 31), dt.date(2024, 2, 1)]
