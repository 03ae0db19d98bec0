"""Reports along time against their reference SQL, and on rows built here."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest

from helpers import  rows_of
from lendlake.config import OPEN_END, new_run_folder
from lendlake.jobs import analytics, history_reports, lake_jobs
from lendlake.operators.joins import points_in_ranges
from lendlake.operators.profile import column_profile
from lendlake.operators.reconcile import differing_rows
from lendlake.plans import silver
from lendlake.sources.files import read_csv, write_csv
from lendlake.sources.folders import make_folder
from lendlake.sources.versions import VersionedTable


def test_missing_payments_and_fact_rows_add_up(spark, small_dir):
    missing = history_reports.payments_missing_from_fact(spark, small_dir).select("TransactionPaymentID")
    fact = lake_jobs.gold_fact_payment(spark, small_dir).select("TransactionPaymentID")
    every = lake_jobs.silver_transaction_payment(spark, small_dir).select("TransactionPaymentID")
    assert rows_of(missing.unionAll(fact).collect()) == rows_of(every.collect())


def test_master_records_cover_every_customer_and_account(spark, small_dir):
    found = history_reports.master_customers(spark, small_dir).collect()
    assert sum(r.customer_count for r in found) == lake_jobs.silver_customer(spark, small_dir).count()
    accounts = lake_jobs.silver_credit_account(spark, small_dir).collect()
    assert sum(r.account_count for r in found) == len(accounts)
    assert sum(r.total_balance or 0 for r in found) == sum(r.Balance or 0 for r in accounts)


def test_merged_fields_are_chosen_one_by_one(spark):
    day = dt.date(2024, 1, 1)
    later = dt.date(2024, 1, 2)
    # Made-up people: the newest row lacks a name and a number.
    customers = spark.createDataFrame(
        [("c1", None, "Old", None, "1", None, "a@example.com", day, None), ("c2", "New", None, None, None, None, "b@example.com", later, None),
         ("c3", "Tie", "First", None, "3", None, "c@example.com", day, None), ("c4", "Alone", None, None, None, "090", None, None, None)],
        "CustomerID string, FirstName string, LastName string, DateOfBirth date, SSN string, PhoneNumber string, Email string, "
        "CreatedDate date, UpdateDate date")
    clusters = spark.createDataFrame([("c1", "c1"), ("c2", "c1"), ("c3", "c1"), ("c4", "c4")], "CustomerID string, cluster_id string")
    accounts = spark.createDataFrame([("c1", Decimal(5), None), ("c3", Decimal(7), None)], "CustomerID string, LimitAmount decimal(18,2), Balance decimal(18,2)")
    found = {r.master_id: tuple(r)[1:] for r in history_reports.merged_customers(clusters, customers, accounts).collect()}
    assert found == {"c1": (3, "New", "Old", None, "1", None, "b@example.com", 2, Decimal(12), None),
                     "c4": (1, "Alone", None, None, None, "090", None, 0, None, None)}


def test_csv_returns_every_value(spark):
    rows = [("a,b", 'q"uo"te', 1), ("", None, None), (None, "", 2), (" sp ", "l1\nl2\r\nl3\rx", 3), ('"', '""', 4), ("\\", '\\"', 5),
            ("Ünï😀", "\t", 6), (None, None, None), (None, None, None), ("#x", "null", 7), ("end\\", ",\n", 8), ("\\N", "é́", 9)]
    table = spark.createDataFrame(rows, "a string, b string, c int")
    path = new_run_folder(spark, "csv") + "/table"
    write_csv(table, path)
    loaded = read_csv(spark, path, table.schema)
    assert rows_of(loaded.collect()) == rows_of(rows)
    profile = {r.column_name: tuple(r)[2:] for r in column_profile(loaded, "t").collect()}
    assert profile["a"] == (12, 3, 9, sum(len(a or "") for a, *_ in rows)) and profile["c"] == (12, 3, 9, None)
    empty = {tuple(r) for r in column_profile(table.limit(0), "t").collect()}
    assert empty == {("t", "a", 0, 0, 0, 0), ("t", "b", 0, 0, 0, 0), ("t", "c", 0, 0, 0, None)}


@pytest.mark.parametrize("ranges", [1, 4096])
def test_differences_of_two_tables(spark, ranges):
    left = [(n, "k", "same", n) for n in range(50)] + [(None, "k", "a", 1), (100, "k", None, 1), (101, "k", "x ", None)]
    right = [(n, "k", "same", n) for n in range(1, 50)] + [(None, "k", "a", 1), (100, "k", "", 1), (101, "k", "x", 2), (102, None, "y", 3)]
    a, b = (spark.createDataFrame(t, "id int, part string, v string, n int") for t in (left, right))
    found = differing_rows(a, b, ["id", "part"], ["v", "n"], "copy", "source", ranges).collect()
    assert rows_of(found) == rows_of([(0, "k", "missing_in_source", []), (100, "k", "different", ["v"]),
                                      (101, "k", "different", ["v", "n"]), (102, None, "missing_in_copy", [])])
    assert differing_rows(a, a, ["id", "part"], ["v", "n"], "copy", "source", ranges).count() == 0


def test_points_in_ranges_equal_brute_force(spark):
    draw, start = random.Random(6), dt.date(2023, 1, 1)
    # One account holds most of the points.
    points = [(draw.choice(["hot"] * 8 + ["a", "b"]), n, start + dt.timedelta(draw.randint(0, 900))) for n in range(600)]
    ranges = [(draw.choice(["hot", "a", "c"]), f"r{n}", s := start + dt.timedelta(draw.randint(-50, 950)), s + dt.timedelta(draw.randint(0, 200)))
              for n in range(30)] + [("hot", "open", start, OPEN_END), ("a", "empty", start, start)]
    found = points_in_ranges(spark.createDataFrame(points, "k string, n int, day date"),
                             spark.createDataFrame(ranges, "k string, r string, since date, until date"), ["k"], "day", "since", "until")
    assert sorted((r.n, r.r) for r in found.collect()) == sorted(
        (n, r) for k, n, day in points for key, r, since, until in ranges if k == key and since <= day < until)


DIMENSION = ("AccountID string, AccountKey long, Status string, StartDate date, EndDate date, IsCurrent int, ActionChangeType string, "
             "ActionChangeTime timestamp_ntz")


def test_account_counts_once_for_several_live_products(spark):
    accounts = spark.createDataFrame([("P-A", "Delinquent", 1, "Insert"), ("P-A", "Active", 1, "Insert")],
                                     "ProductID string, Status string, IsCurrent int, ActionChangeType string")
    products = spark.createDataFrame([("p-a", 7, "Loan", 1, "Insert"), ("P-a", 3, "Credit Card", 1, "Insert")],
                                     "ProductID string, ProductKey long, ProductType string, IsCurrent int, ActionChangeType string")
    assert rows_of(analytics.delinquency_rates(accounts, products).collect()) == [("Credit Card", 2, 1, 0.5)]


def test_open_end_does_not_stretch_the_calendar(spark):
    accounts = spark.createDataFrame([(dt.date(1999, 12, 31), OPEN_END)], "OpenDate date, CloseDate date")
    payments = spark.createDataFrame([(None,)], "PaymentDate timestamp_ntz")
    assert silver.calendar_of(accounts, payments).count() == 18629


def test_folded_loads_read_the_same(spark):
    table, schema = VersionedTable(new_run_folder(spark, "folded") + "/t"), "k int, v string, IsCurrent int"
    # Row 1 is stored twice in some loads, row 2 goes and comes back, row 3 is closed.
    loads = [[(1, None, 1), (1, None, 1), (2, "b", 1), (3, "c", 1)], [(1, None, 1), (3, "c", 0)], [(1, None, 1), (1, None, 1), (2, "b", 1)],
             [(2, "b", 1), (1, None, 0)], [(2, "b", 1), (4, "d", 1), (4, "d", 0)]]
    expected = []
    for number, rows in enumerate(loads, 1):
        table.commit(spark.createDataFrame(rows, schema), number)
        expected.append(rows_of(table.read(spark, number).collect()))
        if number in (2, 3, 5):
            assert table.fold(spark) == number == table.fold(spark)
        # A snapshot that was never finished doesn't count.
        make_folder(spark, table.side_path("folded", number + 1))
        assert table.versions(spark) == list(range(1, number + 1))
        assert [rows_of(table.read(spark, n).collect()) for n in range(1, number + 1)] == expected
    assert table.snapshot(spark).filter("k = 2").count() == 2
    assert rows_of(table.current(spark).collect()) == [(2, "b", 1), (4, "d", 1)]


def test_loads_stored_as_changes_keep_every_state(spark):
    draw, schema = random.Random(5), "k int, v string, IsCurrent int"
    changed = VersionedTable(new_run_folder(spark, "changes") + "/t")
    before, expected, waiting, all_closed = Counter(), [], [], []
    for number in range(1, 13):
        # Identical rows come and go; null is a value like others.
        now = Counter({(k, draw.choice([None, "a"]), 1): draw.randint(1, 3) for k in range(4) if draw.random() < 0.7})
        closed = [(9, str(number), 0)] * draw.randint(0, 2)
        all_closed += closed
        expected.append(rows_of([*now.elements(), *all_closed]))
        if number in (7, 8):
            changed.commit(spark.createDataFrame([*now.elements(), *closed], schema), number)
        else:
            waiting += [(*r, number, part) for part, rows in (("opened", (now - before).elements()), ("ended", (before - now).elements()),
                                                              ("closed", closed)) for r in rows]
        if number in (3, 6, 10, 12):
            first = changed.next_version(spark)
            changed.commit_changes(spark.createDataFrame(waiting, f"{schema}, load_no int, row_state string"), range(first, number + 1))
            waiting = []
        if number in (3, 8, 12):
            assert [rows_of(changed.read(spark, n).collect()) for n in range(1, number + 1)] == expected
            assert changed.fold(spark) == number
        before = now
    assert [rows_of(changed.read(spark, n).collect()) for n in range(1, 13)] == expected


def test_stored_loads_grow_with_the_changes(spark):
    first, loads = dt.date(2024, 1, 1), 30
    days = [first + dt.timedelta(n) for n in range(loads)]
    # Made-up accounts: one opens each day and stays, another is closed the day after.
    rows = [(n, f"stays-{n}", d, OPEN_END, 1, "Insert") for n, d in enumerate(days)]
    rows += [(loads + n, f"goes-{n}", d, d + dt.timedelta(1), 0, "Insert") for n, d in enumerate(days)]
    dim = spark.createDataFrame(rows, "AccountKey long, AccountID string, StartDate date, EndDate date, IsCurrent int, ActionChangeType string")
    root = new_run_folder(spark, "stored-loads")
    table = VersionedTable(f"{root}/t")
    assert history_reports.store_loads(dim, table) == days
    assert table.versions(spark) == list(range(1, loads + 1))
    assert spark.read.option("recursiveFileLookup", "true").parquet(root).count() <= 3 * len(rows)
    assert table.current(spark, 10).count() == 11
    assert table.closed(spark, 10).count() == 9
    assert history_reports.store_loads(dim, table) == days
