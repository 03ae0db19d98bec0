"""Versioned lake tables with history.

A table whose next state is computed from its current one (a dimension with
history) is stored as numbered loads under one root, each written by a
single job partitioned by ``row_state``::

    <root>/load_no=000001/row_state=current/...   rows current after load 1
    <root>/load_no=000001/row_state=closed/...    rows that load 1 closed (or first stored)
    <root>/load_no=000002/row_state=current/...
    <root>/load_no=000002/row_state=closed/...

The state as of load ``n`` is every ``closed`` part up to ``n`` plus the
``current`` part of ``n``.  A load therefore rewrites only the current rows
and appends the rows it closes; history already closed is never read by the
change detection and never rewritten.  A load counts once its write has
committed (Spark writes ``_SUCCESS`` last), so a job stopped mid-write leaves
the previous load in force and a restart rewrites the same load number.
Side tables of a load (its change set) live beside it under
``<root>_<name>/load_no=<n>``.

Loads that come many at a time, such as a whole history, can be stored as changes:
``<root>_steps/load_no=<n>`` holds the rows that became current in load ``n``
(``opened``), those that no longer are (``ended``, as they were) and those that it
closed.  One job writes them all, and what is stored grows with the changes, not with
the loads times the current rows.  Each load counts once it is marked, in order.

After many loads a read would open many folders, and rows that stay current are
stored once for each load.  ``fold`` writes all loads so far into one snapshot,
``<root>_folded/load_no=<n>``, which holds each row once with the range of loads
that it belongs to.  Every state up to ``n`` is read from there; later loads go on
beside it.  Folding deletes nothing, and a snapshot counts once its write has
committed, so a stop in the middle leaves the loads as they were.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.sources.folders import is_committed, list_names, mark_committed
from lendlake.sources.lake import write_counted

_VERSION = re.compile(r"^load_no=(\d+)$")
CURRENT, CLOSED = "current", "closed"
OPENED, ENDED = "opened", "ended"
LOAD_COLUMN, PART_COLUMN = "load_no", "row_state"
# Columns of a snapshot: the first and last load whose state holds the row (a closed
# row has no last one), and a number that tells identical rows of one load apart.
SINCE, LAST, COPY = "since_load", "last_load", "copy_no"
SPAN = T.StructType([T.StructField(SINCE, T.IntegerType()), T.StructField(LAST, T.IntegerType()),
                     T.StructField(COPY, T.IntegerType()), T.StructField(PART_COLUMN, T.StringType())])


@dataclass(frozen=True)
class VersionedTable:
    root: str

    def versions(self, spark: SparkSession) -> list[int]:
        return sorted({*self._committed(spark, self.root), *self._committed(spark, f"{self.root}_steps"),
                       *range(1, self.folded_loads(spark) + 1)})

    def folded_loads(self, spark: SparkSession) -> int:
        """How many loads the newest snapshot holds."""
        return max(self._committed(spark, f"{self.root}_folded"), default=0)

    @staticmethod
    def _committed(spark: SparkSession, folder: str) -> list[int]:
        numbered = [(m, name) for name in list_names(spark, folder) if (m := _VERSION.match(name))]
        return [int(m.group(1)) for m, name in numbered if is_committed(spark, f"{folder}/{name}")]

    def path(self, version: int) -> str:
        return f"{self.root}/load_no={version:06d}"

    def side_path(self, name: str, version: int) -> str:
        return f"{self.root}_{name}/load_no={version:06d}"

    def latest_version(self, spark: SparkSession) -> int | None:
        vs = self.versions(spark)
        return vs[-1] if vs else None

    def next_version(self, spark: SparkSession) -> int:
        latest = self.latest_version(spark)
        return (latest + 1) if latest else 1

    def _rows(self, spark: SparkSession, version: int, parts: list[str], schema) -> DataFrame:
        """The rows of some parts of the state as of ``version``."""
        schema, folded = schema or self.schema(spark, version), self.folded_loads(spark)
        changed = self._changed_loads(spark, folded, version)
        whole = [(v, CLOSED) for v in range(folded + 1, version + 1)] if CLOSED in parts else []
        if CURRENT in parts and version > folded and version not in changed:
            whole.append((version, CURRENT))
        frames = [self._read(spark, whole, schema).select(*schema.names)]
        if folded:
            frames.append(self._held(spark, version, parts, schema))
        if changed:
            changes = self._changes(spark, changed, schema)
            opened, ended, closed = (changes.filter(F.col(PART_COLUMN) == p).select(*schema.names) for p in (OPENED, ENDED, CLOSED))
            if CLOSED in parts:
                frames.append(closed)
            if CURRENT in parts and version in changed:
                before = self._held(spark, folded, [CURRENT], schema).unionAll(opened) if folded else opened
                frames.append(before.exceptAll(ended))
        return reduce(DataFrame.unionAll, frames)

    def _held(self, spark: SparkSession, version: int, parts: list[str], schema) -> DataFrame:
        """What the snapshot has of some parts of the state as of ``version``."""
        held = (F.col(SINCE) <= version) & (F.col(LAST).isNull() | (F.col(LAST) >= version))
        return self.snapshot(spark, schema).filter(F.col(PART_COLUMN).isin(parts)).filter(held).select(*schema.names)

    def _changed_loads(self, spark: SparkSession, after: int, version: int) -> list[int]:
        """Loads up to ``version`` that are stored as changes and not folded yet."""
        return [v for v in self._committed(spark, f"{self.root}_steps") if after < v <= version]

    def _changes(self, spark: SparkSession, loads: list[int], schema) -> DataFrame:
        """The changes of neighbouring loads, with their load_no and row_state."""
        whole = T.StructType([*schema, T.StructField(LOAD_COLUMN, T.IntegerType()), T.StructField(PART_COLUMN, T.StringType())])
        return (spark.read.schema(whole).parquet(f"{self.root}_steps")
                     .filter(F.col(LOAD_COLUMN).between(min(loads), max(loads))))

    def _read(self, spark: SparkSession, parts: list[tuple[int, str]], schema) -> DataFrame:
        """Stored rows of single loads, with their load_no and row_state."""
        paths = [path for v, part in parts if list_names(spark, path := f"{self.path(v)}/{PART_COLUMN}={part}")]
        whole = T.StructType([*schema, T.StructField(LOAD_COLUMN, T.IntegerType()), T.StructField(PART_COLUMN, T.StringType())])
        if not paths:
            return spark.createDataFrame([], whole)
        return spark.read.schema(whole).option("basePath", self.root).parquet(*paths)

    def schema(self, spark: SparkSession, version: int):
        """The stored schema, from the newest load up to ``version`` that holds
        data files."""
        for v in range(version, self.folded_loads(spark), -1):
            if any(list_names(spark, f"{self.path(v)}/{PART_COLUMN}={p}") for p in (CURRENT, CLOSED)):
                return spark.read.parquet(self.path(v)).drop(PART_COLUMN).schema
            if any(n.startswith(PART_COLUMN) for n in list_names(spark, self.side_path("steps", v))):
                return spark.read.parquet(self.side_path("steps", v)).drop(PART_COLUMN).schema
        if folded := self.folded_loads(spark):
            return spark.read.parquet(self.side_path("folded", folded)).drop(*SPAN.names).schema
        raise FileNotFoundError(f"no stored rows under {self.root}; pass the schema")

    def current(self, spark: SparkSession, version: int | None = None, schema=None) -> DataFrame | None:
        version = version or self.latest_version(spark)
        if version is None:
            return None
        return self._rows(spark, version, [CURRENT], schema)

    def closed(self, spark: SparkSession, version: int | None = None, schema=None) -> DataFrame | None:
        version = version or self.latest_version(spark)
        if version is None:
            return None
        return self._rows(spark, version, [CLOSED], schema)

    def read(self, spark: SparkSession, version: int | None = None, schema=None) -> DataFrame:
        """The whole state as of ``version`` (default: the latest load)."""
        version = version or self.latest_version(spark)
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self._rows(spark, version, [CLOSED, CURRENT], schema)

    def latest(self, spark: SparkSession) -> DataFrame | None:
        version = self.latest_version(spark)
        return self.read(spark, version) if version else None

    def commit(self, rows: DataFrame, version: int) -> int:
        """Write one load in one job: the rows current after it (IsCurrent = 1)
        and the rows it closed.  Returns the rows written by this load."""
        state = F.when(F.col("IsCurrent") == 1, CURRENT).otherwise(CLOSED)
        return write_counted(rows.withColumn(PART_COLUMN, state), self.path(version), "overwrite", partition_by=[PART_COLUMN])

    def commit_changes(self, changes: DataFrame, loads: range) -> None:
        """Store several loads in one job.  ``changes`` has the rows that each load opened,
        ended or closed, with their load_no and row_state."""
        spark, folder = changes.sparkSession, f"{self.root}_steps"
        if self._committed(spark, self.root):
            self.fold(spark)  # changes follow a snapshot or other changes
        # Few files for each load, and large loads are split.
        (changes.withColumn(LOAD_COLUMN, F.format_string("%06d", LOAD_COLUMN)).hint("rebalance", F.col(LOAD_COLUMN))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
                .partitionBy(LOAD_COLUMN, PART_COLUMN).parquet(folder))
        for number in loads:
            mark_committed(spark, self.side_path("steps", number))

    def snapshot(self, spark: SparkSession, schema=None) -> DataFrame:
        """All rows of the folded loads, each with the loads it belongs to."""
        folded = self.folded_loads(spark)
        schema = schema or self.schema(spark, folded)
        return spark.read.schema(T.StructType([*schema, *SPAN])).parquet(self.side_path("folded", folded))

    def fold(self, spark: SparkSession, schema=None) -> int:
        """Fold all loads so far into one snapshot; returns how many it holds.

        Rows are dealt by a digest of all their columns, so a key with many versions is
        spread over the tasks.  Rows that ended in an earlier snapshot are copied as they are.
        """
        folded, newest = self.folded_loads(spark), self.latest_version(spark)
        if newest is None or newest == folded:
            return folded
        schema = schema or self.schema(spark, newest)
        loads = range(folded + 1, newest + 1)
        closed = self._read(spark, [(v, CLOSED) for v in loads], schema).select(
            *schema.names, F.col("load_no").alias(SINCE), F.lit(None).cast("int").alias(LAST), F.lit(1).alias(COPY), PART_COLUMN)
        digest = F.xxhash64(*schema.names).alias("_digest")
        same_row = ["_digest", *schema.names]
        current = self._read(spark, [(v, CURRENT) for v in loads], schema).select("*", digest).repartition("_digest")
        numbered = current.select(*same_row, F.col("load_no").alias(SINCE), F.col("load_no").alias(LAST), F.row_number().over(
            Window.partitionBy(*same_row, "load_no").orderBy("load_no")).alias(COPY))
        if changed := self._changed_loads(spark, folded, newest):
            changes = self._changes(spark, changed, schema)
            closed = closed.unionByName(changes.filter(F.col(PART_COLUMN) == CLOSED).select(
                *schema.names, F.col(LOAD_COLUMN).alias(SINCE), F.lit(None).cast("int").alias(LAST), F.lit(1).alias(COPY), PART_COLUMN))
            steps = changes.filter(F.col(PART_COLUMN) != CLOSED).withColumn("_step", F.when(F.col(PART_COLUMN) == OPENED, 1).otherwise(-1))
            if folded:
                kept = self._held(spark, folded, [CURRENT], schema)
                steps = steps.unionByName(kept.withColumns({LOAD_COLUMN: F.lit(folded), PART_COLUMN: F.lit(OPENED), "_step": F.lit(1)}))
            between = spans_of_changes(steps.select("*", digest), same_row, folded + 1, max(changed))
            numbered = numbered.unionByName(between)
        if folded:
            before = self.snapshot(spark, schema)
            open_still = F.coalesce(F.col(LAST) == folded, F.lit(False))
            closed = closed.unionByName(before.filter(~open_still))
            numbered = numbered.unionByName(before.filter(open_still).drop(PART_COLUMN).withColumn("_digest", digest))
        by_load = Window.partitionBy(*same_row, COPY).orderBy(SINCE)
        returns = F.coalesce(F.col(SINCE) > F.lag(LAST).over(by_load) + 1, F.lit(False)).cast("int")
        spans = (numbered.withColumn("_returns", returns).withColumn("_stay", F.sum("_returns").over(by_load))
                         .groupBy(*same_row, COPY, "_stay").agg(F.min(SINCE).alias(SINCE), F.max(LAST).alias(LAST))
                         .drop("_stay"))
        if len(changed) == newest:
            spans = between  # nothing else to join them with
        spans = spans.select(*schema.names, SINCE, LAST, COPY, F.lit(CURRENT).alias(PART_COLUMN))
        closed.unionByName(spans).write.mode("overwrite").option("compression", "zstd").parquet(self.side_path("folded", newest))
        return newest


def spans_of_changes(steps: DataFrame, same_row: list[str], first: int, last: int) -> DataFrame:
    """The loads from ``first`` to ``last`` in which rows were current, from the loads that
    opened (_step 1) and ended them (-1).  Of identical rows, copy ``k`` is there while
    there are at least ``k``."""
    by_load = Window.partitionBy(*same_row).orderBy(LOAD_COLUMN)
    after = F.sum("_step").over(by_load)
    levels = (steps.repartition("_digest").groupBy(*same_row, LOAD_COLUMN).agg(F.sum("_step").alias("_step")).filter("_step <> 0")
                   .withColumn("_after", after).withColumn("_before", F.col("_after") - F.col("_step"))
                   .withColumn(COPY, F.explode(F.sequence(F.least("_before", "_after").cast("int") + 1, F.greatest("_before", "_after").cast("int")))))
    until = F.lead(LOAD_COLUMN).over(Window.partitionBy(*same_row, COPY).orderBy(LOAD_COLUMN)) - 1
    return (levels.withColumn(LAST, F.coalesce(until, F.lit(last))).filter("_step > 0")
                  .select(*same_row, F.greatest(LOAD_COLUMN, F.lit(first)).alias(SINCE), LAST, COPY).filter(F.col(SINCE) <= F.col(LAST)))
