"""Messages that cannot be applied go to quarantine and stop nothing.

The messages are made up for these tests.
"""

import datetime as dt
import json

import pytest

from lendlake.config import new_run_folder
from lendlake.streaming import changes, streams

TOPIC = "server.staging.dbo" + changes.ACCOUNT_TOPIC_SUFFIX
MESSAGES = "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, msg_time timestamp"


def change(account: str, lsn: str | None, balance: str = "1.00") -> bytes:
    ids = {"CustomerID": "C", "ProductID": "P", "AccountID": account, "Balance": balance}
    return json.dumps({"before": None, "after": ids, "op": "c", "ts_ms": 1,
                       "source": {"commit_lsn": lsn, "change_lsn": lsn, "event_serial_no": 1}}).encode()


@pytest.fixture(scope="module")
def log(spark):
    good = change("A", "0002")
    values = [good, b"\xff\xfe" + good, good + b" trailing", change("B", None),
              change("D", "0001", "2.00").replace(b'"op": "c"', b'"op": "c", "op": "c"'), good[:40], None]
    start = dt.datetime(2024, 1, 1)
    rows = [(b"{}", v, TOPIC, 0, n, start + dt.timedelta(seconds=n)) for n, v in enumerate(values)]
    path = new_run_folder(spark, "messages") + "/log"
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(path)
    return path


def test_quarantine_names_each_fault(spark, log):
    found = {r["msg_offset"]: r["reason"] for r in changes.quarantined(spark.read.parquet(log)).collect()}
    assert found == {1: "malformed_json", 2: "malformed_json", 3: "no_envelope", 5: "malformed_json"}


def test_streams_pass_over_bad_messages(spark, log):
    run = new_run_folder(spark, "bad-messages")
    echoed = streams.echo(spark, log, f"{run}/echo", f"{run}/echo-progress")
    assert echoed.count() == 7
    columns = ["CustomerID", "ProductID", "AccountID", "Balance"]
    replica = streams.replicate(spark, log, changes.decode_account_changes, columns[:3], columns,
                                f"{run}/replica", f"{run}/replica-progress", changes.ACCOUNT_TOPIC_SUFFIX)
    assert sorted((r["AccountID"], str(r["Balance"])) for r in replica.collect()) == [("A", "1.00"), ("D", "2.00")]


def test_only_messages_with_a_position_are_late(spark, log):
    assert [r["msg_offset"] for r in changes.late_messages(spark.read.parquet(log)).collect()] == [4]
