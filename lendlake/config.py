"""Load settings shared by every job: the load time, the business zone and
where a run keeps the tables it writes.

A load is taken *as of* one instant, given in UTC.  Business dates follow the
lender's wall clock at UTC+7, so the business date turns over at 17:00 UTC.
Jobs never read the clock: the instant is an argument, and one instant is
used for every step of a run.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from lendlake.sources.folders import make_folder

BUSINESS_OFFSET = dt.timedelta(hours=7)
BUSINESS_ZONE = "+07:00"
OPEN_END = dt.date(9999, 12, 31)

# The load instant used by the packaged queries: 2024-02-01 00:00 UTC.
DEFAULT_AS_OF = dt.datetime(2024, 2, 1, 0, 0, 0)


@dataclass(frozen=True)
class LoadClock:
    """One load's notion of time.

    ``as_of`` is a naive datetime in UTC.  ``business_time`` is the wall time at
    UTC+7 that history rows carry as their change time; ``business_date`` is
    its calendar date, used for StartDate, EndDate and audit dates.
    """

    as_of: dt.datetime = DEFAULT_AS_OF

    @property
    def business_time(self) -> dt.datetime:
        return self.as_of + BUSINESS_OFFSET

    @property
    def business_date(self) -> dt.date:
        return self.business_time.date()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for materialised intermediate tables.

    Taken from ``spark.checkpoint.dir``, else from the context's checkpoint
    folder.  Only a local session may fall back to a fresh folder of its own;
    on a cluster the setting must name shared storage.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not (context.master or "").startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="lendlake-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run's tables."""
    return make_folder(spark, f"{checkpoint_root(spark)}/lendlake-runs/{name}-{uuid.uuid4().hex[:12]}")
