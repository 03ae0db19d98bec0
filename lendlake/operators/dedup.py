"""Latest row per key and repeated-row statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AUDIT_ORDER = ("CreatedDate", "UpdateDate")


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[str] = AUDIT_ORDER,
                   tie_break: Sequence[str] = ()) -> DataFrame:
    """Keep one row per key: the newest by ``newest_first``, then by
    ``tie_break``, every column descending with NULLs last.

    Strings compare by code point.  The ``row_number() == 1`` shape lets
    Spark cut each key to one row before the shuffle (a partial group limit),
    so a key with many versions does not make one task hold all of them.
    Exact repeated rows fall together because they order equally.
    """
    order: list[Column] = [F.col(c).desc_nulls_last() for c in [*newest_first, *tie_break]]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return (df.withColumn("_rank_in_key", F.row_number().over(w))
              .filter(F.col("_rank_in_key") == 1)
              .drop("_rank_in_key"))


def repeated_row_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows and surplus repeats of one table (NULLs equal).

    Distinct rows are counted by a two-level aggregate: repeats collapse in a
    hash aggregate with map-side combine, then one global count follows.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).withColumn("surplus_rows", F.col("row_count") - F.col("distinct_rows"))
