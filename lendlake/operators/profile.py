"""Column profiles of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls, distinct values and text length of each column.

    Every value is counted under its column's name with map-side combine, which takes
    one shuffle for any number of columns.
    """
    cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
                               F.col(f.name).cast("string").alias("value")) for f in df.schema.fields])
    values = df.select(F.explode(cells).alias("c")).select("c.*").groupBy("column_name", "is_text", "value").agg(F.count("*").alias("n"))
    # One row for each column keeps the profile of an empty table whole.
    columns = df.sparkSession.createDataFrame([(f.name, isinstance(f.dataType, T.StringType)) for f in df.schema.fields],
                                              "column_name string, is_text boolean")
    counted = values.groupBy("column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.count("value").alias("distinct_count"), F.sum(F.length("value") * F.col("n")).alias("length"))
    none = F.lit(0).cast("long")
    return columns.join(counted, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name",
        *[F.coalesce(c, none).alias(c) for c in ("row_count", "null_count", "distinct_count")],
        F.when(F.col("is_text"), F.coalesce("length", none)).alias("text_length"))
