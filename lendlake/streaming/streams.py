"""Structured Streaming jobs over the change-message log.

Every stream starts from the earliest offset, keeps its progress in a
checkpoint folder and writes each micro-batch idempotently: either through
the file sink (exactly once via its commit log) or through ``foreachBatch``
into a folder named by the batch id, which a replayed batch simply rewrites.
A stopped stream started again with the same checkpoint continues where it
left off, so nothing is written twice and nothing is lost.

Replicas keep, per key, the greatest log position seen and its operation
(the delete marker) in Spark's state store, as a streaming ``max``
aggregation; each micro-batch emits the keys it changed.  The replica is the
latest emitted event per key whose operation is not a delete.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources.folders import is_committed, is_file, list_names
from lendlake.streaming import changes


def message_stream(spark: SparkSession, log: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream change messages from the earliest offset.  ``log`` is the path of
    stored message files, or a streaming DataFrame of any source with their
    columns, which is taken as it is."""
    if isinstance(log, DataFrame):
        return log
    schema = spark.read.parquet(log).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_source_path(spark, log))


def no_messages(spark: SparkSession, log: str | DataFrame) -> DataFrame:
    """An empty table with the columns of ``log``."""
    return spark.createDataFrame([], (log if isinstance(log, DataFrame) else spark.read.parquet(log)).schema)


def _source_path(spark: SparkSession, path: str) -> str:
    """The file source takes a folder as its base; a single log file is named
    through a glob that matches exactly that file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path


def run_until_caught_up(*writers) -> None:
    """Start every stream, process everything available now, then stop.
    Several streams run side by side."""
    queries = [w.trigger(availableNow=True).start() for w in writers]
    for query in queries:
        query.awaitTermination()
    for query in queries:
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def prefer_disk_backed_state(spark: SparkSession) -> None:
    """Keep large per-key state in RocksDB on executor disks rather than the
    JVM heap, unless the session chose a provider already.  The provider of a
    stream is fixed by its checkpoint at first start."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, DEFAULT_PROVIDER) == DEFAULT_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def batch_folder_writer(root: str, outputs: dict[str, Callable[[DataFrame], DataFrame]]):
    """A ``foreachBatch`` function writing each named output of a micro-batch
    to ``<root>/<name>/batch_id=<id>``; a replayed batch overwrites its own
    folder, so replays are harmless."""
    def write(batch: DataFrame, batch_id: int) -> None:
        for name, build in outputs.items():
            build(batch).write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """All batches of one output; a stream that met no message wrote none."""
    path = f"{root}/{name}"
    if not list_names(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# --- echo ---------------------------------------------------------------------

def echo(spark: SparkSession, log: str | DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append every message, value as text, to a Parquet sink; return the sink."""
    stream = message_stream(spark, log).select(
        "topic", "msg_partition", "msg_offset", "msg_key",
        changes.value_text().alias("value_text"), "msg_time")
    run_until_caught_up(stream.writeStream.format("parquet").outputMode("append")
                        .option("path", sink).option("checkpointLocation", checkpoint))
    return spark.read.parquet(sink)


# --- decode -------------------------------------------------------------------

def decode_accounts(spark: SparkSession, log: str | DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Decode account change messages per micro-batch; malformed messages go
    to ``<out_root>/quarantine``.  Returns the decoded rows."""
    def decoded(batch: DataFrame) -> DataFrame:
        return changes.decode_account_changes(batch).drop("msg_time")

    stream = message_stream(spark, log)
    run_until_caught_up(stream.writeStream.foreachBatch(
        batch_folder_writer(out_root, {"decoded": decoded, "quarantine": bad_messages(changes.ACCOUNT_TOPIC_SUFFIX)}))
        .option("checkpointLocation", checkpoint))
    schema = changes.decode_account_changes(no_messages(spark, log)).drop("msg_time").schema
    return read_batches(spark, out_root, "decoded", schema).drop("batch_id")


# --- replicate ----------------------------------------------------------------

def bad_messages(*topic_suffixes: str) -> Callable[[DataFrame], DataFrame]:
    """A function that quarantines the messages of some topics that cannot be applied."""
    ours = reduce(Column.__or__, [F.col("topic").endswith(s) for s in topic_suffixes])
    return lambda batch: changes.quarantined(batch.filter(ours))


def last_events(spark: SparkSession, log: str | DataFrame, decode: Callable[[DataFrame, bool], DataFrame],
                keys: Sequence[str], row_columns: Sequence[str], out_root: str, checkpoint: str,
                *topic_suffixes: str) -> DataFrame:
    """The last event of every key, deletes included.

    One stream folds appliable events into the state store (greatest position
    per key); a second stream, run alongside, quarantines messages that
    cannot be applied.  The emitted updates are then compacted into a snapshot.
    """
    prefer_disk_backed_state(spark)
    events = decode(message_stream(spark, log), True)
    latest = changes.last_event_per_key(events, keys, row_columns)

    run_until_caught_up(
        latest.writeStream.outputMode("update")
              .foreachBatch(batch_folder_writer(out_root, {"updates": lambda b: b}))
              .option("checkpointLocation", f"{checkpoint}/state"),
        message_stream(spark, log).writeStream
              .foreachBatch(batch_folder_writer(out_root, {"quarantine": bad_messages(*topic_suffixes)}))
              .option("checkpointLocation", f"{checkpoint}/quarantine"))
    batch_schema = changes.last_event_per_key(decode(no_messages(spark, log), True),
                                              keys, row_columns).schema
    return compact_updates(spark, out_root, keys, batch_schema)


def replicate(spark: SparkSession, log: str | DataFrame, decode: Callable[[DataFrame, bool], DataFrame],
              keys: Sequence[str], row_columns: Sequence[str], out_root: str, checkpoint: str,
              topic_suffix: str) -> DataFrame:
    """Keep a one-to-one replica of a staging table from its change messages:
    per key the last event's row, unless it is a delete."""
    return replica_rows(last_events(spark, log, decode, keys, row_columns, out_root, checkpoint, topic_suffix), row_columns)


def batch_ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    ids = []
    for name in list_names(spark, folder):
        if name.startswith(prefix) and is_committed(spark, f"{folder}/{name}"):
            ids.append(int(name[len(prefix):]))
    return sorted(ids)


def compact_updates(spark: SparkSession, out_root: str, keys: Sequence[str], schema) -> DataFrame:
    """Fold the update batches emitted since the last snapshot into a new
    snapshot ``<out_root>/snapshot/upto=<batch>`` holding one row per key (its
    greatest event).  Each run reads only the previous snapshot and the new
    batches, never the whole update history."""
    snap_root, upd_root = f"{out_root}/snapshot", f"{out_root}/updates"
    snaps = batch_ids(spark, snap_root, "upto=")
    done = snaps[-1] if snaps else -1
    fresh = [b for b in batch_ids(spark, upd_root, "batch_id=") if b > done]
    if not fresh:
        if snaps:
            return spark.read.schema(schema).parquet(f"{snap_root}/upto={done}")
        return spark.createDataFrame([], schema)
    parts = [spark.read.schema(schema).parquet(*[f"{upd_root}/batch_id={b}" for b in fresh])]
    if snaps:
        parts.append(spark.read.schema(schema).parquet(f"{snap_root}/upto={done}"))
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    folded = merged.groupBy(*keys).agg(F.max("last").alias("last"))
    target = f"{snap_root}/upto={fresh[-1]}"
    folded.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def replica_rows(latest: DataFrame, row_columns: Sequence[str]) -> DataFrame:
    """Replica rows from one-row-per-key last events: deletes are left out."""
    return (latest.filter(F.col("last.op") != "d")
                  .select(*[F.col(f"last.row.{c}").alias(c) for c in row_columns]))


def replica_from_updates(updates: DataFrame, keys: Sequence[str], row_columns: Sequence[str]) -> DataFrame:
    """Resolve emitted per-key updates into the replica rows."""
    final = updates.groupBy(*keys).agg(F.max("last").alias("last"))
    return replica_rows(final, row_columns)


# --- windowed counts ------------------------------------------------------------

def change_counts(spark: SparkSession, log: str | DataFrame, out_root: str, checkpoint: str,
                  lateness: str = "1 day") -> DataFrame:
    """Messages per source table, operation and hour of arrival, as an
    event-time windowed aggregate with a watermark.  Each micro-batch emits
    the windows it changed; the result keeps each window's latest count."""
    env = changes.with_envelope(message_stream(spark, log))
    valid = env.filter(F.col("value_text").isNotNull() & F.col("is_json"))
    counts = (valid.withWatermark("msg_time", lateness)
                   .groupBy(F.window("msg_time", "1 hour").alias("w"),
                            F.element_at(F.split(F.col("topic"), r"\."), -1).alias("source_table"),
                            F.col("env.op").alias("op"))
                   .agg(F.count(F.lit(1)).alias("message_count"))
                   .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                           "source_table", "op", "message_count"))
    prefer_disk_backed_state(spark)
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(
        batch_folder_writer(out_root, {"counts": lambda b: b}))
        .option("checkpointLocation", checkpoint))
    schema = ("window_start timestamp, window_end timestamp, source_table string, op string, "
              "message_count bigint")
    emitted = read_batches(spark, out_root, "counts", schema)
    return (emitted.groupBy("window_start", "window_end", "source_table", "op")
                   .agg(F.max("message_count").alias("message_count")))

