"""Reading corpus tables and storing intermediate ones on shared storage."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


# Spark puts 10,000 rows into one Arrow batch, which is much for whole texts.
BATCH_SETTING, DEFAULT_ROWS, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "2500"


def release_memory() -> None:
    """Give freed memory back to the system.  Arrow and the C library keep it for
    later, and a worker process lives on between tasks while Spark needs the room."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow`` in batches small enough for whole texts, unless the
    session chose a size of its own.  Workers keep no freed memory after a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, DEFAULT_ROWS) == DEFAULT_ROWS:
        conf.set(BATCH_SETTING, BATCH_ROWS)
    return df.mapInArrow(run, schema)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, which cuts its lineage: a lost
    executor costs the tasks it was running, not the steps before."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Delete the shuffle files of finished steps now.  Spark does so once the garbage
    collector finds their plans unused, which takes up to half an hour in a large heap;
    until then they fill the executors' disks."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def in_slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``rows``, which bound a step's memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def kept_rows(docs: DataFrame, keep: Callable[[list[str | None]], Sequence[bool]]) -> DataFrame:
    """The rows of ``docs``, all columns, whose texts ``keep`` accepts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches, 100):
            yield part.filter(pa.array(keep(part.column("text").to_pylist()), pa.bool_()))

    return map_batches(docs, run, docs.schema)
