"""Positions and history kept from change messages don't depend on the order of arrival,
repeats, the division into batches or a restart.

The messages are made up for these tests.
"""

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from helpers import rows_of
from lendlake.config import new_run_folder
from lendlake.streaming import account_history, changes, positions

MESSAGES = "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, msg_time timestamp"
START = dt.datetime(2024, 1, 1)


def changes_of_two_tables():
    """(log position, topic, op, row) in log order, over few keys; some return."""
    draw, log, live = random.Random(12), [], {}
    for n in range(260):
        account = f"A{draw.randint(1, 4)}"
        if draw.random() < 0.5:
            topic, key = changes.ACCOUNT_TOPIC_SUFFIX, ("C1", draw.choice(["P1", "P2"]), account)
            row = dict(zip(("CustomerID", "ProductID", "AccountID"), key), Status=draw.choice(["Active", "Closed", None]),
                       OpenDate=draw.choice(["2020-01-01", "2020-01-02"]), LimitAmount="9.50", Balance=f"{draw.randint(0, 3)}.25")
        else:
            topic, key = changes.PAYMENT_TOPIC_SUFFIX, (draw.choice([account, "A-unknown"]), f"T{draw.randint(1, 12)}", "H")
            row = dict(zip(("AccountID", "TransactionID", "HistoryID"), key), Amount=draw.choice([f"{draw.randint(1, 99)}.10", None]),
                       PaymentDate=f"2024-01-{draw.randint(1, 28):02} 10:00:00.000001")
        op = "u" if (topic, key) in live else "c"
        if op == "u" and draw.random() < 0.3:
            op, row = "d", live.pop((topic, key))
        else:
            live[topic, key] = row
        log.append((n, topic, op, row))
    return log


def message(offset, change):
    n, topic, op, row = change
    value = {"op": op, "ts_ms": 1000 * n, "before": row if op == "d" else None, "after": None if op == "d" else row,
             "source": {"commit_lsn": f"{n // 3:06}", "change_lsn": f"{n % 3}", "event_serial_no": 1}}
    return b"k", json.dumps(value).encode(), "server.db.dbo" + topic, 0, offset, START + dt.timedelta(seconds=offset)


@pytest.fixture(scope="module")
def log():
    return changes_of_two_tables()


def arrivals(log, order):
    """The messages in three files, in log order or shuffled with repeats."""
    if order == "shuffled":
        draw = random.Random(4)
        log = [*log, *draw.sample(log, 40)]
        draw.shuffle(log)
    messages = [message(n, c) for n, c in enumerate(log)]
    bad = (b"k", b'{"op": "c", "after"', "server.db.dbo" + changes.ACCOUNT_TOPIC_SUFFIX, 0, len(messages), START)
    third = len(messages) // 3
    return [messages[:third], messages[third:2 * third] + [bad], messages[2 * third:]]


def run_in_steps(spark, job, log, order):
    """The job's result after each of three starts over a growing folder."""
    work = new_run_folder(spark, "account-streams")
    for part in arrivals(log, order):
        spark.createDataFrame(part, MESSAGES).coalesce(1).write.mode("append").parquet(f"{work}/inbox")
        found = rows_of(job(spark, f"{work}/inbox", f"{work}/out", f"{work}/checkpoint").collect())
    assert found == rows_of(job(spark, f"{work}/inbox", f"{work}/out", f"{work}/checkpoint").collect())
    assert spark.read.parquet(f"{work}/out/quarantine").count() == 1
    return found


def expected_positions(log):
    live = defaultdict(dict)
    for _, topic, op, row in log:
        key = tuple(row[c] for c in row if c.endswith("ID"))
        live[topic].pop(key, None)
        if op != "d":
            live[topic][key] = row
    found = []
    for row in live[changes.ACCOUNT_TOPIC_SUFFIX].values():
        paid = [p for p in live[changes.PAYMENT_TOPIC_SUFFIX].values() if p["AccountID"] == row["AccountID"]]
        amounts = [Decimal(p["Amount"]) for p in paid if p["Amount"]]
        found.append((row["CustomerID"], row["ProductID"], row["AccountID"], row["Status"], Decimal(row["LimitAmount"]), Decimal(row["Balance"]),
                      len(paid), sum(amounts) if amounts else None,
                      max((dt.datetime.fromisoformat(p["PaymentDate"]) for p in paid), default=None)))
    return rows_of(found)


def expected_history(log):
    events, found = defaultdict(list), []
    for n, topic, op, row in log:
        if topic == changes.ACCOUNT_TOPIC_SUFFIX:
            events[row["AccountID"]].append((START.replace(1970, 1, 1) + dt.timedelta(seconds=n), op, row))
    for account, rows in events.items():
        before, versions = None, []
        for time, op, row in rows:
            values = None if op == "d" else (row["CustomerID"], row["ProductID"], int(row["OpenDate"].replace("-", "")), None, row["Status"])
            if values != before:
                if versions and versions[-1][-1] == 1:
                    versions[-1][-2:] = [time, 0]
                if values:
                    versions.append([account, len(versions) + 1, *values, time, None, 1])
            before = values
        found += map(tuple, versions)
    return rows_of(found)


@pytest.mark.parametrize("order", ["in order", "shuffled"])
def test_positions(spark, log, order):
    assert run_in_steps(spark, positions.account_positions, log, order) == expected_positions(log)


@pytest.mark.parametrize("order", ["in order", "shuffled"])
def test_history(spark, log, order):
    assert run_in_steps(spark, account_history.account_history, log, order) == expected_history(log)


def test_no_messages(spark):
    for job in (positions.account_positions, account_history.account_history):
        work = new_run_folder(spark, "account-streams")
        spark.createDataFrame([], MESSAGES).coalesce(1).write.parquet(f"{work}/inbox")
        assert job(spark, f"{work}/inbox", f"{work}/out", f"{work}/checkpoint").count() == 0
