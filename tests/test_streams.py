"""Streams: replicas and the echo sink survive a stop and restart, and equal
their batch results."""

import datetime as dt
import os

from pyspark.sql import functions as F

from helpers import duck, rows_of
from lendlake.config import new_run_folder
from lendlake.jobs import change_sql
from lendlake.jobs.change_jobs import ACCOUNT_KEY, _key_first
from lendlake.schemas import STAGED_ACCOUNT
from lendlake.streaming import changes, streams


def split_log(spark, source_dir, folder, parts=3):
    """Write the message log as ``parts`` files in arrival order (by offset),
    returning the file folders to feed one at a time."""
    log = spark.read.parquet(f"{source_dir}/change_events.parquet")
    bucketed = log.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("msg_time", "topic", "msg_offset")))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/part{p}"
        bucketed.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed(paths, inbox, upto):
    os.makedirs(inbox, exist_ok=True)
    for p in paths[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet") and not os.path.exists(f"{inbox}/{os.path.basename(p)}-{name}"):
                os.link(f"{p}/{name}", f"{inbox}/{os.path.basename(p)}-{name}")


def test_replica_survives_restart_and_matches_batch(spark, small_dir):
    work = new_run_folder(spark, "replica-restart")
    paths = split_log(spark, small_dir, f"{work}/parts")
    inbox, out, ckpt = f"{work}/inbox", f"{work}/out", f"{work}/ckpt"
    cols = _key_first(STAGED_ACCOUNT, ACCOUNT_KEY)
    feed(paths, inbox, 1)
    streams.replicate(spark, inbox, changes.decode_account_changes, ACCOUNT_KEY, cols, out, ckpt,
                      changes.ACCOUNT_TOPIC_SUFFIX)
    feed(paths, inbox, 3)
    replica = streams.replicate(spark, inbox, changes.decode_account_changes, ACCOUNT_KEY, cols, out,
                                ckpt, changes.ACCOUNT_TOPIC_SUFFIX)
    # Running again with nothing new changes nothing.
    again = streams.replicate(spark, inbox, changes.decode_account_changes, ACCOUNT_KEY, cols, out,
                              ckpt, changes.ACCOUNT_TOPIC_SUFFIX)
    expected = rows_of(duck(small_dir).execute(change_sql.CDC_REPLICATE_ACCOUNTS_SQL).fetchall())
    assert rows_of(replica.collect()) == expected
    assert rows_of(again.collect()) == expected


def test_echo_sink_has_each_message_once_after_restart(spark, small_dir):
    work = new_run_folder(spark, "echo-restart")
    paths = split_log(spark, small_dir, f"{work}/parts")
    inbox = f"{work}/inbox"
    feed(paths, inbox, 2)
    streams.echo(spark, inbox, f"{work}/sink", f"{work}/ckpt")
    feed(paths, inbox, 3)
    sink = streams.echo(spark, inbox, f"{work}/sink", f"{work}/ckpt")
    log = spark.read.parquet(f"{small_dir}/change_events.parquet")
    assert sink.count() == log.count()
    assert sink.select("topic", "msg_partition", "msg_offset").distinct().count() == log.count()


def test_replica_takes_any_stream(spark, small_dir):
    log = f"{small_dir}/change_events.parquet"
    cols, found = _key_first(STAGED_ACCOUNT, ACCOUNT_KEY), []
    for source in (log, streams.message_stream(spark, log)):
        work = new_run_folder(spark, "any-stream")
        found.append(rows_of(streams.replicate(spark, source, changes.decode_account_changes, ACCOUNT_KEY, cols,
                                               f"{work}/out", f"{work}/ckpt", changes.ACCOUNT_TOPIC_SUFFIX).collect()))
    assert found[0] == found[1] != []


def test_late_delete_is_not_undone_by_older_update(spark):
    # Made-up messages for the test: a create, a delete, then an older update arriving last.
    def msg(offset, op, lsn, before, after):
        import json
        env = {"before": before, "after": after, "op": op, "ts_ms": 0,
               "source": {"commit_lsn": lsn, "change_lsn": lsn, "event_serial_no": 1}}
        return (b"k", json.dumps(env).encode(), "srv.db.dbo.CustomerProductAccount", 0, offset,
                dt.datetime(2024, 1, 1, 0, offset))
    row = {"CustomerID": "C1", "ProductID": "P1", "AccountID": "A1", "Status": "Active"}
    data = [msg(0, "c", "0001", None, row), msg(1, "d", "0003", row, None),
            msg(2, "u", "0002", row, {**row, "Status": "Closed"}), msg(3, "d", "0003", row, None)]
    log = spark.createDataFrame(data, "msg_key binary, msg_value binary, topic string, "
                                      "msg_partition int, msg_offset bigint, msg_time timestamp")
    events = changes.decode_account_changes(log, True)
    last = changes.last_event_per_key(events, ACCOUNT_KEY, _key_first(STAGED_ACCOUNT, ACCOUNT_KEY))
    assert streams.replica_from_updates(last, ACCOUNT_KEY, _key_first(STAGED_ACCOUNT, ACCOUNT_KEY)).count() == 0
