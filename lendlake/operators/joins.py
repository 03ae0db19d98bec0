"""Key-based joins used across the loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def anti_join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key is absent from ``right`` (NOT EXISTS); a
    NULL key never matches, so such rows are kept."""
    return left.join(right.select(*keys).distinct(), list(keys), "left_anti")


def semi_join_residual(left: DataFrame, right: DataFrame, keys: Sequence[str],
                       condition) -> DataFrame:
    """Rows of ``left`` with a ``right`` row of equal keys for which
    ``condition(left, right)`` holds (EXISTS with a non-equi residual)."""
    r = right.alias("_r")
    l = left.alias("_l")
    on: Column = F.lit(True)
    for k in keys:
        on = on & (F.col(f"_l.{k}") == F.col(f"_r.{k}"))
    return l.join(r, on & condition(F.col, "_l", "_r"), "left_semi")


def bridge_join(df: DataFrame, bridge: DataFrame, bridge_key: str, dim: DataFrame,
                dim_key: str) -> DataFrame:
    """Reach ``dim`` through ``bridge`` (unique on ``bridge_key``) with two
    inner equi-joins."""
    return df.join(bridge, bridge_key).join(dim, dim_key)


def points_in_ranges(points: DataFrame, ranges: DataFrame, keys: Sequence[str], day: str, start: str, end: str,
                     bucket_days: int = 32) -> DataFrame:
    """Every point with every range of equal keys that holds it: start <= day < end.

    Days are cut into buckets that join like keys, so a key with very many points is
    spread over as many tasks as its points cover buckets.  Ranges are cut to the days
    that have points, which keeps open ones short.
    """
    first, last = points.agg(F.min(F.unix_date(day)), F.max(F.unix_date(day))).first()
    since, until = F.greatest(F.unix_date(start), F.lit(first)), F.least(F.unix_date(end) - 1, F.lit(last))
    covered = F.sequence(F.floor(since / bucket_days), F.floor(until / bucket_days))
    held = ranges.filter(since <= until).withColumn("_bucket", F.explode(covered))
    dealt = points.withColumn("_bucket", F.floor(F.unix_date(day) / bucket_days))
    return (dealt.join(held, [*keys, "_bucket"]).filter((F.col(day) >= F.col(start)) & (F.col(day) < F.col(end)))
                 .drop("_bucket"))
