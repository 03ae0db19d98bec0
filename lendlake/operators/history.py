"""Slowly changing dimensions (type 2) without MERGE.

A lake dimension carries its business columns plus six history columns:
StartDate, EndDate, IsCurrent, ActionChangeType, ActionChangeTime, HashKey.
One load compares a *full* snapshot with the current rows:

==============  ===============  ====================================  ===========
current row     key in snapshot  new row                               old row
==============  ===============  ====================================  ===========
none            yes              Insert, snapshot values               --
live            yes, same        --                                    unchanged
live            yes, differs     Update, snapshot values               closed
live            no               Delete, stored values, Start=End=d    closed
tombstone       yes              Update, snapshot values               closed
tombstone       no               --                                    unchanged
==============  ===============  ====================================  ===========

A tombstone is a current Delete row; *live* means current and not Delete.
Closing sets EndDate to the load date and IsCurrent to 0 and nothing else.
Validity is half open, so two loads on one day leave a version of length 0.

The change set is computed with one full outer join of current rows and
snapshot, written once as a side table (so the diff is never recomputed after
the target changes).  A load then writes the new current rows and the rows it
closes (see ``lendlake.sources.versions``); history closed by earlier loads is
neither joined nor rewritten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.config import OPEN_END
from lendlake.functions.columns import any_changed
from lendlake.functions.hashing import legacy_row_hash, row_hash

INSERT, UPDATE, DELETE = "Insert", "Update", "Delete"
HISTORY = ("StartDate", "EndDate", "IsCurrent", "ActionChangeType", "ActionChangeTime", "HashKey")


@dataclass(frozen=True)
class DimensionSpec:
    """How a dimension is versioned.

    ``keys`` are the natural key columns; ``business`` the remaining stored
    columns in table order (compared null-safely to detect a change);
    ``surrogate`` the surrogate key column or None; ``legacy_hash`` selects
    the digest scheme of the HashKey column.
    """

    name: str
    keys: tuple[str, ...]
    business: tuple[str, ...]
    surrogate: str | None = None
    legacy_hash: bool = False
    types: tuple[tuple[str, T.DataType], ...] = ()

    @property
    def value_columns(self) -> list[str]:
        return [*self.keys, *self.business]

    @property
    def stored_columns(self) -> list[str]:
        lead = [self.surrogate] if self.surrogate else []
        return [*lead, *self.value_columns, *HISTORY]

    def hash_of(self, prefix: str = "") -> Column:
        cols = [F.col(prefix + c) for c in self.value_columns]
        tmap = dict(self.types)
        types = [tmap.get(c) for c in self.value_columns]
        return legacy_row_hash(cols, types) if self.legacy_hash else row_hash(cols, types)


def wall_time(value: dt.datetime) -> Column:
    """A wall-clock time literal without zone, independent of the session and
    process time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def is_live(prefix: str = "") -> Column:
    return (F.col(prefix + "IsCurrent") == 1) & (F.col(prefix + "ActionChangeType") != F.lit(DELETE))


def empty_dimension(df: DataFrame, spec: DimensionSpec) -> DataFrame:
    """An empty dimension with the source columns plus the history columns."""
    history = {"StartDate": F.lit(None).cast("date"), "EndDate": F.lit(None).cast("date"),
               "IsCurrent": F.lit(None).cast("int"), "ActionChangeType": F.lit(None).cast("string"),
               "ActionChangeTime": F.lit(None).cast("timestamp_ntz"),
               "HashKey": F.lit(None).cast("string")}
    lead = {spec.surrogate: F.lit(None).cast("long")} if spec.surrogate else {}
    out = df.select(*spec.value_columns).withColumns({**lead, **history})
    return out.select(*spec.stored_columns).limit(0)


def change_set(dim: DataFrame, snapshot: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One row per key that changes: its action and the values it carries
    (snapshot values for Insert and Update, stored values for Delete).

    Snapshot rows with a NULL key are left out: a NULL key never matches and
    would be inserted again at every load; rule checks report them.
    """
    keys = list(spec.keys)
    cur = (dim.filter(F.col("IsCurrent") == 1)
              .select(*[F.col(c).alias("o_" + c) for c in [*spec.value_columns, "ActionChangeType"]])
              .withColumn("o_present", F.lit(True)))
    snap = snapshot
    for k in keys:
        snap = snap.filter(F.col(k).isNotNull())
    snap = (snap.select(*[F.col(c).alias("n_" + c) for c in spec.value_columns])
                .withColumn("n_present", F.lit(True)))
    cond = None
    for k in keys:
        term = F.col("o_" + k) == F.col("n_" + k)
        cond = term if cond is None else cond & term
    joined = cur.join(snap, cond, "full_outer")
    in_cur = F.col("o_present").isNotNull()
    in_snap = F.col("n_present").isNotNull()
    live = in_cur & (F.col("o_ActionChangeType") != F.lit(DELETE))
    differs = any_changed([(F.col("o_" + c), F.col("n_" + c)) for c in spec.business])
    action = (F.when(in_snap & ~in_cur, F.lit(INSERT))
               .when(in_snap & in_cur & ~live, F.lit(UPDATE))
               .when(in_snap & live & differs, F.lit(UPDATE))
               .when(~in_snap & live, F.lit(DELETE)))
    values = [F.when(F.col("_action") == F.lit(DELETE), F.col("o_" + c))
               .otherwise(F.col("n_" + c)).alias(c) for c in spec.value_columns]
    return (joined.withColumn("_action", action)
                  .filter(F.col("_action").isNotNull())
                  .select(*values, F.col("_action").alias("ActionChangeType")))


def expire(dim: DataFrame, changes: DataFrame, spec: DimensionSpec, load_date: dt.date) -> DataFrame:
    """Close the current row of every key that ``changes`` updates or deletes.

    Returns every stored row.  Only current rows meet the change keys in a
    join; closed rows pass straight through.
    """
    current = dim.filter(F.col("IsCurrent") == 1)
    closed = dim.filter(~(F.col("IsCurrent") == 1) | F.col("IsCurrent").isNull())
    return closed.unionByName(close_current(current, replaced(changes), spec.keys, load_date))


def replaced(changes: DataFrame) -> DataFrame:
    """The changes whose keys have a current row to close."""
    return changes.filter(F.col("ActionChangeType").isin(UPDATE, DELETE))


def close_current(current: DataFrame, closing: DataFrame, keys: Sequence[str], load_date: dt.date) -> DataFrame:
    """All rows of ``current``; those with a key in ``closing`` get EndDate =
    load date and IsCurrent = 0."""
    closing = closing.select(*keys).distinct().withColumn("_closing", F.lit(True))
    hit = F.col("_closing").isNotNull()
    return (current.join(closing, list(keys), "left")
                   .withColumns({"EndDate": F.when(hit, F.lit(load_date).cast("date")).otherwise(F.col("EndDate")),
                                 "IsCurrent": F.when(hit, F.lit(0)).otherwise(F.col("IsCurrent"))})
                   .select(*current.columns))


def new_versions(changes: DataFrame, spec: DimensionSpec, load_date: dt.date,
                 change_time: dt.datetime) -> DataFrame:
    """History columns for the rows of a change set (surrogate keys, if any,
    must already be assigned)."""
    d = F.lit(load_date).cast("date")
    is_delete = F.col("ActionChangeType") == F.lit(DELETE)
    out = changes.withColumns({
        "StartDate": d,
        "EndDate": F.when(is_delete, d).otherwise(F.lit(OPEN_END).cast("date")),
        "IsCurrent": F.lit(1),
        "ActionChangeTime": wall_time(change_time),
        "HashKey": spec.hash_of(),
    })
    return out.select(*spec.stored_columns)


def tracked_changes(old: DataFrame, new: DataFrame, key: str, tracked: Sequence[str]) -> DataFrame:
    """For keys in both frames: which tracked columns changed (NULL-safe, in
    ``tracked`` order) and whether the legacy comparison (non-null, unequal
    pairs only) would have seen a change."""
    o = old.select(F.col(key).alias("_k"), *[F.col(c).alias("o_" + c) for c in tracked])
    n = new.select(F.col(key).alias(key), *[F.col(c).alias("n_" + c) for c in tracked])
    j = n.join(o, n[key] == o["_k"], "inner")
    names = F.array(*[F.when(~F.col("o_" + c).eqNullSafe(F.col("n_" + c)), F.lit(c)) for c in tracked])
    legacy = any_changed([(F.col("o_" + c), F.col("n_" + c)) for c in tracked], null_safe=False)
    return j.select(F.col(key), F.filter(names, lambda x: x.isNotNull()).alias("changed_columns"),
                    legacy.alias("legacy_changed"))


def merge_tracked(current: DataFrame, source: DataFrame, key: str, tracked: Sequence[str],
                  load_date: dt.date, null_safe: bool = True, legacy: bool = False
                  ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Column-compare history for a relational dimension that never deletes.

    Takes the dimension's current rows and returns ``(closing, kept,
    new_rows)``: the current rows of keys whose tracked columns changed,
    closed (EndDate = load date, IsCurrent = 0); the current rows left as
    they are (including keys missing from the source); and the source rows
    of changed and unseen keys (without a surrogate key), inserted in the
    same run.  ``null_safe=False`` reproduces the legacy comparison that
    misses changes to or from NULL.  ``legacy=True`` reproduces the older
    merge entirely: the legacy comparison, and a changed key's successor is
    inserted only by the next run, when the key no longer has a current row.
    """
    null_safe = null_safe and not legacy
    cur = (current.select(F.col(key).alias("_k"), *[F.col(c).alias("o_" + c) for c in tracked])
                  .withColumn("_has_current", F.lit(True)))
    src = source.filter(F.col(key).isNotNull())
    j = src.join(cur, src[key] == cur["_k"], "left")
    differs = any_changed([(F.col("o_" + c), F.col(c)) for c in tracked], null_safe)
    unseen = F.col("_has_current").isNull()
    flagged = j.withColumn("_new", unseen if legacy else unseen | differs)
    new_rows = flagged.filter("_new").select(*source.columns)
    changed_keys = flagged.filter(F.col("_has_current").isNotNull() & differs).select(F.col(key).alias(key))
    closing = (current.join(changed_keys, key, "left_semi")
                      .withColumns({"EndDate": F.lit(load_date).cast("date"), "IsCurrent": F.lit(0)}))
    kept = current.join(changed_keys, key, "left_anti")
    return closing.select(*current.columns), kept.select(*current.columns), new_rows
