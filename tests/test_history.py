"""Dimension history: the load table of the history operator, on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from lendlake.config import LoadClock, new_run_folder
from lendlake.operators.history import DimensionSpec, change_set, empty_dimension
from lendlake.plans.gold import load_dimension
from lendlake.sources.versions import VersionedTable

SPEC = DimensionSpec("People", ("id",), ("name", "age", "city"), surrogate="person_key")
SCHEMA = "id bigint, name string, age bigint, city string"


def snapshot_a(spark):
    return spark.createDataFrame([(i, f"name {i}", 20 + i, "Huế") for i in range(1, 7)], SCHEMA)


def snapshot_b(spark):
    rows = [(i, f"name {i}", 20 + i + (10 if i == 5 else 0), "Huế") for i in range(1, 6)]
    rows.append((7, "name 6", 26, "Huế"))
    return spark.createDataFrame(rows, SCHEMA)


def summary(state):
    r = state.agg(F.count(F.lit(1)).alias("total"),
                  F.count_if(F.col("IsCurrent") == 1).alias("current"),
                  F.count_if((F.col("IsCurrent") == 1) & (F.col("ActionChangeType") != "Delete")).alias("live")
                  ).first()
    return r["total"], r["current"], r["live"]


def test_four_loads(spark):
    table = VersionedTable(new_run_folder(spark, "history-test") + "/People")
    loads = [(snapshot_a, (6, 6, 6)), (snapshot_b, (9, 7, 6)), (snapshot_b, (9, 7, 6)),
             (snapshot_a, (12, 7, 6))]
    for day, (snap, expected) in enumerate(loads):
        clock = LoadClock(dt.datetime(2024, 2, 1 + day))
        result = load_dimension(spark, table, snap(spark), SPEC, clock)
        assert summary(result.state) == expected
    final = table.read(spark)
    # Each key has exactly one current row and keys never repeat.
    per_key = final.groupBy("id").agg(F.count_if(F.col("IsCurrent") == 1).alias("c"))
    assert per_key.filter("c != 1").count() == 0
    assert final.select("person_key").distinct().count() == final.count()
    # Live rows equal the last snapshot.
    live = final.filter((F.col("IsCurrent") == 1) & (F.col("ActionChangeType") != "Delete"))
    assert sorted(live.select("id", "name", "age", "city").collect()) == sorted(snapshot_a(spark).collect())
    # Load 2 deleted id 6 with its stored values; load 4 brought it back as an Update.
    six = final.filter("id = 6").orderBy("person_key").collect()
    assert [r["ActionChangeType"] for r in six] == ["Insert", "Delete", "Update"]
    # The tombstone began with StartDate = EndDate = its load date; returning closed it.
    assert six[1]["StartDate"] == dt.date(2024, 2, 2)
    assert six[1]["EndDate"] == dt.date(2024, 2, 4) and six[1]["IsCurrent"] == 0
    # Closing touches only EndDate and IsCurrent.
    assert six[0]["ActionChangeTime"] == dt.datetime(2024, 2, 1, 7, 0)
    assert six[0]["EndDate"] == dt.date(2024, 2, 2) and six[0]["IsCurrent"] == 0


def test_new_keys_follow_natural_key_order(spark):
    table = VersionedTable(new_run_folder(spark, "history-keys") + "/People")
    result = load_dimension(spark, table, snapshot_a(spark), SPEC, LoadClock())
    keys = [r["person_key"] for r in result.state.orderBy("id").collect()]
    assert keys == list(range(1, 7))


def test_empty_snapshot_deletes_every_live_key(spark):
    table = VersionedTable(new_run_folder(spark, "history-empty") + "/People")
    load_dimension(spark, table, snapshot_a(spark), SPEC, LoadClock(dt.datetime(2024, 2, 1)))
    empty = spark.createDataFrame([], SCHEMA)
    result = load_dimension(spark, table, empty, SPEC, LoadClock(dt.datetime(2024, 2, 2)))
    assert summary(result.state) == (12, 6, 0)
    # A second empty load changes nothing: tombstones are not deleted again.
    again = load_dimension(spark, table, empty, SPEC, LoadClock(dt.datetime(2024, 2, 3)))
    assert again.changed_rows == 0


def test_two_loads_in_one_day_leave_zero_length_version(spark):
    table = VersionedTable(new_run_folder(spark, "history-day") + "/People")
    clock = LoadClock(dt.datetime(2024, 2, 1))
    load_dimension(spark, table, snapshot_a(spark), SPEC, clock)
    result = load_dimension(spark, table, snapshot_b(spark), SPEC, clock)
    closed = result.state.filter((F.col("id") == 5) & (F.col("IsCurrent") == 0)).first()
    assert closed["StartDate"] == closed["EndDate"]


def test_null_key_is_never_inserted(spark):
    rows = spark.createDataFrame([(None, "ghost", 1, "Huế"), (1, "name 1", 21, "Huế")], SCHEMA)
    changes = change_set(empty_dimension(rows, SPEC), rows, SPEC)
    assert [r["id"] for r in changes.collect()] == [1]


def test_composite_key(spark):
    spec = DimensionSpec("Links", ("a", "b"), ("v",), surrogate="k")
    first = spark.createDataFrame([(1, "x", "p"), (1, "y", "q")], "a int, b string, v string")
    second = spark.createDataFrame([(1, "x", "p"), (1, "y", "r")], "a int, b string, v string")
    table = VersionedTable(new_run_folder(spark, "history-composite") + "/Links")
    load_dimension(spark, table, first, spec, LoadClock(dt.datetime(2024, 2, 1)))
    result = load_dimension(spark, table, second, spec, LoadClock(dt.datetime(2024, 2, 2)))
    changed = [(r["a"], r["b"], r["ActionChangeType"]) for r in result.changes.collect()]
    assert changed == [(1, "y", "Update")]


def test_null_change_counts_as_change(spark):
    first = spark.createDataFrame([(1, "name 1", 21, None)], SCHEMA)
    second = spark.createDataFrame([(1, "name 1", 21, "Huế")], SCHEMA)
    table = VersionedTable(new_run_folder(spark, "history-null") + "/People")
    load_dimension(spark, table, first, SPEC, LoadClock(dt.datetime(2024, 2, 1)))
    result = load_dimension(spark, table, second, SPEC, LoadClock(dt.datetime(2024, 2, 2)))
    assert result.changed_rows == 1


def test_column_compare_merge_modes(spark):
    from lendlake.operators.history import merge_tracked
    d = dt.date(2024, 2, 1)
    current = spark.createDataFrame(
        [(1, "k1", "a", None, d, dt.date(9999, 12, 31), 1), (2, "k2", "b", "x", d, dt.date(9999, 12, 31), 1)],
        "Key long, ID string, v string, w string, StartDate date, EndDate date, IsCurrent int")
    source = spark.createDataFrame([("k1", "a", "now set"), ("k2", "b", "x"), ("k3", "c", None)],
                                   "ID string, v string, w string")
    closing, kept, new = merge_tracked(current, source, "ID", ["v", "w"], dt.date(2024, 2, 2))
    assert [r["ID"] for r in closing.collect()] == ["k1"]
    assert sorted(r["ID"] for r in new.collect()) == ["k1", "k3"]
    # The legacy merge misses the change from NULL and defers successors.
    closing, kept, new = merge_tracked(current, source, "ID", ["v", "w"], dt.date(2024, 2, 2), legacy=True)
    assert closing.count() == 0
    assert [r["ID"] for r in new.collect()] == ["k3"]
    changed = spark.createDataFrame([("k2", "B", "x")], "ID string, v string, w string")
    closing, kept, new = merge_tracked(current, changed, "ID", ["v", "w"], dt.date(2024, 2, 2), legacy=True)
    assert [r["ID"] for r in closing.collect()] == ["k2"] and new.count() == 0
    closing2, kept2, new2 = merge_tracked(kept, changed, "ID", ["v", "w"], dt.date(2024, 2, 3), legacy=True)
    assert [r["ID"] for r in new2.collect()] == ["k2"]
