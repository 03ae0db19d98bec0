"""Delimited files and SQL over paths or named frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lendlake.schemas import TableDef

# An empty field is null and "" an empty text.  A quote inside a value is doubled,
# and values keep their outer spaces and line breaks.
EXACT_CSV = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
# The reader takes this text for null, so an empty one stays apart from it.  It is a
# Unicode noncharacter, which no text may hold.
NULL_MARK = "\uffff"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files from which ``read_csv`` gets every value back."""
    texts = df.select(*[df[c].cast("string").alias(c) for c in df.columns])
    texts.write.options(**EXACT_CSV, nullValue="", emptyValue='""').mode("overwrite").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV files with a header, cast to ``schema``; a value that doesn't parse is an
    error.  As a quoted value may hold line breaks, each file is read by one task."""
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    rows = (spark.read.options(**EXACT_CSV, multiLine="true", nullValue=NULL_MARK, emptyValue="", mode="FAILFAST")
                 .schema(texts).csv(path))
    return rows.select(*[rows[f.name].cast(f.dataType).alias(f.name) for f in schema])


def csv_scan(spark: SparkSession, path: str, table: TableDef | None = None,
             infer: bool = False) -> DataFrame:
    """Read a CSV file with a header.  With ``table`` the declared schema is
    applied and columns are selected by name; ``infer=True`` infers types
    instead (a second pass over the file, for exploration only)."""
    reader = (spark.read.option("header", "true").option("mode", "PERMISSIVE")
                  .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if table is not None:
        return reader.schema(table.schema).csv(path).select(*table.names)
    return reader.option("inferSchema", str(infer).lower()).csv(path)


def path_table(path: str, fmt: str = "parquet") -> str:
    """A table name for SQL that addresses a lake table by its path."""
    return f"{fmt}.`{path}`"


def sql_over_path(spark: SparkSession, query: str, **paths: str) -> DataFrame:
    """Run ``query`` with ``{name}`` placeholders replaced by path-addressed
    Parquet tables."""
    return spark.sql(query.format(**{k: path_table(v) for k, v in paths.items()}))


def sql_over_frames(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run ``query`` over DataFrames referenced as ``{name}``, without
    registering shared view names."""
    return spark.sql(query, **frames)
