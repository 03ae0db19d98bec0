"""Lake tables addressed by path, and the load-audit table.

Parquet has no MERGE and cannot overwrite a path that the writing plan reads,
so tables whose next state derives from the current one are versioned (see
``lendlake.sources.versions``).  Writes count their rows while writing
through ``df.observe`` so the load audit never re-reads a table, and tables
just written are read back with their known schema.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.schemas import TableDef
from lendlake.sources.folders import list_names

AUDIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("load_time", T.TimestampNTZType()),
])


class SchemaMismatch(ValueError):
    """A stored table's schema differs from the declared one."""


def conform(df: DataFrame, table: TableDef) -> DataFrame:
    """Select the table's columns by name, cast to the declared types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in table.columns])


def conform_with_defaults(df: DataFrame, table: TableDef, defaults: dict) -> DataFrame:
    """Cast ``df`` to ``table`` by column name (without regard to case).  A
    column the frame omits takes its default (a Column or literal; NULL
    when none); a column present with NULL values keeps them."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for name, data_type in table.columns:
        if name.lower() in present:
            cols.append(F.col(present[name.lower()]).try_cast(data_type).alias(name))
        else:
            default = defaults.get(name)
            value = default if hasattr(default, "_jc") else F.lit(default)
            cols.append(value.cast(data_type).alias(name))
    return df.select(*cols)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a written table, be it empty."""
    return any(n == "_SUCCESS" or not n.startswith((".", "_")) for n in list_names(spark, path))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a lake table.  Passing the schema of a table just written skips
    the schema-inference pass over its files."""
    return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)


def write_and_read(df: DataFrame, path: str, mode: str = "overwrite") -> tuple[DataFrame, int]:
    """Write ``df``, counting rows while writing, and read it back with the
    known schema."""
    n = write_counted(df, path, mode)
    return df.sparkSession.read.schema(df.schema).parquet(path), n


def write_counted(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> int:
    """Write ``df`` and return the number of rows written, counted during the write."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def table_replace(df: DataFrame, path: str) -> int:
    """Overwrite rows and schema of the table at ``path``."""
    return write_counted(df, path, "overwrite")


def table_overwrite(spark: SparkSession, df: DataFrame, path: str, table: TableDef) -> int:
    """Overwrite rows, keeping the declared schema; a stored schema that
    differs from the declaration is an error."""
    if table_exists(spark, path):
        stored = spark.read.parquet(path).schema
        if [(f.name, f.dataType) for f in stored] != [(c, t) for c, t in table.columns]:
            raise SchemaMismatch(f"{table.name} at {path} has schema {stored.simpleString()}")
    return write_counted(conform(df, table), path, "overwrite")


def table_append(df: DataFrame, path: str, table: TableDef) -> int:
    """Append rows, matching columns by name."""
    return write_counted(conform(df, table), path, "append")


def ensure_table(spark: SparkSession, path: str, table: TableDef) -> DataFrame:
    """Create an empty table at ``path`` unless one exists; return its contents."""
    if not table_exists(spark, path):
        spark.createDataFrame([], table.schema).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


@dataclass
class LoadAudit:
    """Appends one row per table write to an audit table."""

    spark: SparkSession
    path: str
    load_time: dt.datetime

    def record(self, layer: str, table_name: str, operation: str, row_count: int) -> None:
        self.record_many([(layer, table_name, operation, row_count)])

    def record_many(self, rows: list[tuple[str, str, str, int]]) -> None:
        """Append audit rows (a handful per run) in one small write."""
        data = [(layer, name, op, int(n), self.load_time) for layer, name, op, n in rows]
        self.spark.createDataFrame(data, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path)
