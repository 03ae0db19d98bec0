"""Surrogate keys equal a global row_number in key order, at any partition count."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendlake.config import new_run_folder
from lendlake.operators import keys


def rows(spark, n, partitions):
    return (spark.range(n).repartition(partitions)
                 .select(F.sha2(F.col("id").cast("string"), 256).alias("natural")))


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_ranged_numbering_equals_global_row_number(spark, partitions):
    df = rows(spark, 5000, partitions)
    path = new_run_folder(spark, "keys") + "/ranged"
    got = keys.assign_surrogate_keys(spark, df, ["natural"], "k", 100, path)
    expected = df.withColumn("k", 100 + F.row_number().over(Window.orderBy("natural")))
    assert sorted(got.select("natural", "k").collect()) == sorted(expected.collect())


def test_new_keys_follow_the_stored_maximum(spark):
    df = rows(spark, 500, 4)
    stored = spark.createDataFrame([(41,)], "k long")
    path = new_run_folder(spark, "keys") + "/checked"
    got, n = keys.key_new_rows(df, ["natural"], "k", stored, path)
    assert n == 500
    values = sorted(r["k"] for r in got.collect())
    assert values == list(range(42, 542))
    ordered = [r["natural"] for r in got.orderBy("k").collect()]
    assert ordered == sorted(ordered)


def test_new_rows_are_not_scanned_again_for_their_count(spark, monkeypatch):
    stored = spark.createDataFrame([(7,), (None,)], "k long")
    monkeypatch.setattr(type(stored), "count", lambda _: pytest.fail("scans the rows once more"))
    for values in ([5, 3, None, 3], []):
        new = spark.createDataFrame([(v,) for v in values], "natural long")
        keyed, added = keys.key_new_rows(new, ["natural"], "k", stored, new_run_folder(spark, "keys") + "/new")
        assert added == len(values) and sorted(r.k for r in keyed.collect()) == [8 + n for n in range(added)]
