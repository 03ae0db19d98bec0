"""Insert-if-absent loads: stored rows never change, only unseen keys are added."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators.codes import AMBIGUOUS_MARK, AmbiguousCode
from lendlake.sources.lake import write_counted


def unseen(candidates: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Candidate rows whose key the target does not hold (a NULL key never
    matches, so it is never considered present)."""
    return candidates.join(target.select(*keys), list(keys), "left_anti")


def insert_if_absent(spark: SparkSession, candidates: DataFrame, target_path: str,
                     keys: Sequence[str], pending_path: str) -> tuple[DataFrame, int]:
    """Append to ``target_path`` the candidates whose key it lacks.

    The new rows are first written to ``pending_path`` and then appended from
    there, so the insert set is fixed before the target changes.  A rerun on
    the same inputs finds every key present and inserts nothing.  If the new
    rows cannot be computed (an ambiguous code fails the job) nothing is
    appended and ``AmbiguousCode`` is raised.
    """
    target = spark.read.schema(candidates.schema).parquet(target_path)
    try:
        n = write_counted(unseen(candidates, target, keys), pending_path)
    except Exception as exc:
        if AMBIGUOUS_MARK in str(exc):
            raise AmbiguousCode(_first_line(str(exc))) from exc
        raise
    inserted = spark.read.schema(candidates.schema).parquet(pending_path)
    if n:
        inserted.write.mode("append").parquet(target_path)
    return inserted, n


def _first_line(message: str) -> str:
    for line in message.splitlines():
        if AMBIGUOUS_MARK in line:
            return line.strip()
    return message.splitlines()[0] if message else message
