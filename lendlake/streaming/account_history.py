"""The warehouse account history, built from captured changes.

A stream stores the account events of each micro-batch.  The history is then rebuilt
for the accounts that those events touch, from all their events, and taken over as it
is for all others.  A late message thereby splits, moves or removes versions that are
stored already, and the history doesn't depend on the order of arrival.

Versions follow from each event's neighbours in log order.  The events are numbered in
ranges and joined with the number before or after, so that the events of one very busy
account are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import date_key
from lendlake.operators.keys import index_rows
from lendlake.streaming import changes, streams

TRACKED = ("CustomerID", "ProductID", "OpenDateKey", "CloseDateKey", "Status")
LOG_ORDER = ("AccountID", "commit_lsn", "change_lsn", "event_serial_no")
HISTORY = ("AccountID string, version_no int, CustomerID string, ProductID string, OpenDateKey int, CloseDateKey int, "
           "Status string, StartTime timestamp, EndTime timestamp, IsCurrent int")


def account_events(messages: DataFrame) -> DataFrame:
    """Appliable account events with the columns that the history tracks."""
    rows = changes.decode_account_changes(messages, True).filter(F.col("AccountID").isNotNull())
    rows = rows.withColumns({"OpenDateKey": date_key("OpenDate"), "CloseDateKey": date_key("CloseDate")})
    return rows.select(*LOG_ORDER, "op", "ts_ms", *TRACKED)


def account_versions(events: DataFrame, folder: str) -> DataFrame:
    """The versions of every account in ``events``.  A repeated log position counts
    once.  ``folder`` takes the numbered events."""
    event = F.struct("op", "ts_ms", F.struct(*TRACKED).alias("row"))
    once = events.groupBy(*LOG_ORDER).agg(F.max(event).alias("event")).select(*LOG_ORDER, "event.*")
    placed = index_rows(once, LOG_ORDER, "place", f"{folder}/events")
    before = placed.select((F.col("place") + 1).alias("place"), F.struct("AccountID", "op", "row").alias("before"))
    follows_same = (F.col("before.AccountID") == F.col("AccountID")) & (F.col("before.op") != "d") & F.col("before.row").eqNullSafe(F.col("row"))
    starts = (F.col("op") != "d") & ~F.coalesce(follows_same, F.lit(False))
    borders = placed.join(before, "place", "left").withColumn("starts", starts).filter((F.col("op") == "d") | F.col("starts"))
    placed = index_rows(borders.drop("place", "before"), LOG_ORDER, "place", f"{folder}/borders")
    after = placed.select((F.col("place") - 1).alias("place"), F.col("AccountID").alias("next_account"), F.col("ts_ms").alias("end_ms"))
    ends = F.coalesce(F.col("next_account") == F.col("AccountID"), F.lit(False))
    versions = (placed.join(after, "place", "left").filter("starts")
                      .select(*LOG_ORDER, "row.*", F.timestamp_millis("ts_ms").alias("StartTime"),
                              F.when(ends, F.timestamp_millis("end_ms")).alias("EndTime"), (~ends).cast("int").alias("IsCurrent")))
    placed = index_rows(versions, LOG_ORDER, "place", f"{folder}/versions")
    first = placed.groupBy("AccountID").agg(F.min("place").alias("first"))
    return placed.join(first, "AccountID").select(
        "AccountID", (F.col("place") - F.col("first") + 1).cast("int").alias("version_no"), *TRACKED, "StartTime", "EndTime", "IsCurrent")


def account_history(spark: SparkSession, log: str | DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """The history after all messages of ``log``.  Started again with the same folders,
    it reads only what is new."""
    outputs = {"events": account_events, "quarantine": streams.bad_messages(changes.ACCOUNT_TOPIC_SUFFIX)}
    streams.run_until_caught_up(streams.message_stream(spark, log).writeStream
                                .foreachBatch(streams.batch_folder_writer(out_root, outputs))
                                .option("checkpointLocation", checkpoint))
    batches = streams.batch_ids(spark, f"{out_root}/events", "batch_id=")
    stored = streams.batch_ids(spark, f"{out_root}/history", "upto=")
    done = stored[-1] if stored else -1
    history = (spark.read.schema(HISTORY).parquet(f"{out_root}/history/upto={done}") if stored
               else spark.createDataFrame([], HISTORY))
    fresh = [f"{out_root}/events/batch_id={b}" for b in batches if b > done]
    if not fresh:
        return history
    schema = account_events(streams.no_messages(spark, log)).schema
    events = spark.read.schema(schema).parquet(*[f"{out_root}/events/batch_id={b}" for b in batches])
    if stored:
        touched = spark.read.schema(schema).parquet(*fresh).select("AccountID").distinct()
        events, history = events.join(touched, "AccountID", "left_semi"), history.join(touched, "AccountID", "left_anti")
    target = f"{out_root}/history/upto={batches[-1]}"
    rebuilt = account_versions(events, f"{out_root}/numbered/upto={batches[-1]}")
    history.unionByName(rebuilt).write.mode("overwrite").parquet(target)
    return spark.read.schema(HISTORY).parquet(target)
