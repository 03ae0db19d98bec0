"""Comparing two tables that should be equal, by digests first.

Keys are dealt into ranges, and each side reduces a range to a row count and two
digests before any shuffle.  Only the rows of ranges whose digests differ are joined
and compared column by column, so two equal tables exchange digests and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 4096


def differing_rows(left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   left_name: str, right_name: str, ranges: int = RANGES) -> DataFrame:
    """One row per key that isn't the same on both sides: the keys, ``difference``
    (``missing_in_<name>`` or ``different``) and the names of the differing columns.

    Keys are unique on each side.  Values are compared as they are, and nulls are equal,
    in keys as well.
    """
    def dealt(df: DataFrame) -> DataFrame:
        df = df.select(*keys, *columns)
        return df.withColumn("_range", F.pmod(F.xxhash64(*keys), F.lit(ranges)))

    def digests(df: DataFrame, name: str) -> DataFrame:
        # Nulls leave a hash as it was, so each column's null mark is hashed too.
        marks = [F.col(c).isNull() for c in (*keys, *columns)]
        return df.groupBy("_range").agg(F.struct(
            F.count("*"), F.bit_xor(F.xxhash64(*keys, *columns, *marks)),
            F.bit_xor(F.xxhash64(F.lit(1), *marks, *keys, *columns))).alias(name))

    left, right = dealt(left), dealt(right)
    suspect = (digests(left, "_l").join(digests(right, "_r"), "_range", "full")
               .filter(~F.col("_l").eqNullSafe(F.col("_r"))).select("_range"))
    l, r = (df.join(suspect, "_range", "left_semi").withColumn("_here", F.lit(True)).alias(name)
            for df, name in ((left, "l"), (right, "r")))
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")), c) for c in columns]))
    missing_left, missing_right = F.col("l._here").isNull(), F.col("r._here").isNull()
    compared = l.join(r, same_key, "full").select(
        *[F.when(missing_left, F.col(f"r.{k}")).otherwise(F.col(f"l.{k}")).alias(k) for k in keys],
        F.when(missing_left, f"missing_in_{left_name}").when(missing_right, f"missing_in_{right_name}")
         .when(F.size(changed) > 0, "different").alias("difference"),
        F.when(missing_left | missing_right, F.array().cast("array<string>")).otherwise(changed).alias("different_columns"))
    return compared.filter(F.col("difference").isNotNull())
