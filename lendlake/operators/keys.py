"""Surrogate keys numbered upward from the highest stored key.

A global ``row_number`` would run in a single task.  Instead the new rows are
range-partitioned on the ordering columns and written once, so every
partition holds a contiguous slice of the order.  The per-partition counts
(one small row per partition) give each partition its starting offset, and
rows are numbered within their partition.  The result equals a global
``row_number`` in that order and does not depend on the input partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PART = "_range_part"


def range_materialize(df: DataFrame, order_cols: Sequence[str], path: str,
                      partitions: int | None = None) -> DataFrame:
    """Write ``df`` range-partitioned on ``order_cols`` with its partition
    number, and read it back; the written table is the materialisation."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(c) for c in order_cols])
                .withColumn(PART, F.spark_partition_id()))
    ranged.write.mode("overwrite").parquet(path)
    return spark.read.schema(ranged.schema).parquet(path)


def partition_counts(ranged: DataFrame) -> list[tuple[int, int]]:
    """The number of rows in each partition of a ``range_materialize``d frame.

    They are collected: there is one row per range partition, so their number
    is bounded by the partition count chosen when materialising, not by the data.
    """
    return sorted((r[PART], r["n"]) for r in
                  ranged.groupBy(PART).agg(F.count(F.lit(1)).alias("n")).collect())


def number_ranged(ranged: DataFrame, order_cols: Sequence[str], key_col: str,
                  start_after: int, counts: list[tuple[int, int]] | None = None) -> DataFrame:
    """Number rows of a ``range_materialize``d frame ``start_after + 1``, ...
    ``counts`` are its ``partition_counts``, if they are known."""
    counts = partition_counts(ranged) if counts is None else counts
    offsets, running = [], int(start_after)
    for part, n in counts:
        offsets += [F.lit(part), F.lit(running)]
        running += n
    offset = F.element_at(F.create_map(*offsets), F.col(PART)) if offsets else F.lit(start_after)
    w = Window.partitionBy(PART).orderBy(*[F.col(c) for c in order_cols])
    return (ranged.withColumn(key_col, (offset + F.row_number().over(w)).cast("long"))
                  .drop(PART))


def assign_surrogate_keys(spark: SparkSession, rows: DataFrame, order_cols: Sequence[str],
                          key_col: str, start_after: int, path: str) -> DataFrame:
    """``rows`` with ``key_col`` = start_after + 1, 2, ... in ``order_cols`` order."""
    ranged = range_materialize(rows, order_cols, path)
    return number_ranged(ranged, order_cols, key_col, start_after)


def max_key(df: DataFrame, key_col: str) -> int:
    """Largest stored key, 0 for an empty table (one scalar to the driver)."""
    value = df.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0


def key_new_rows(rows: DataFrame, order_cols: Sequence[str], key_col: str, stored: DataFrame,
                 path: str) -> tuple[DataFrame, int]:
    """``rows`` numbered upward from the largest ``key_col`` in ``stored``, and
    their count."""
    ranged = range_materialize(rows, order_cols, path)
    counts = partition_counts(ranged)
    return number_ranged(ranged, order_cols, key_col, max_key(stored, key_col), counts), sum(n for _, n in counts)


def index_rows(rows: DataFrame, order_cols: Sequence[str], index_col: str, path: str) -> DataFrame:
    """``rows`` with a dense 1-based index in ``order_cols`` order."""
    return number_ranged(range_materialize(rows, order_cols, path), order_cols, index_col, 0)
