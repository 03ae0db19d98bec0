"""Even shards that keep documents with equal texts together.

Documents with equal texts form a *group*; any other document is a group of its
own.  All rows are numbered along one line, the largest groups first.  How many
groups there are of each size is a short table, from which a plan is made: it
gives every stretch of the line its shard and its first slot there.

The plan seats groups whole, the largest first, each in the shard with most room.
If some do not fit that way, it also tries the first shard with room for each, and
keeps the plan that leaves fewer rows.  A group larger than a shard fills whole
shards, and its rest is seated like a smaller group.  Groups that fit nowhere whole
are cut to the room that is left; single documents fill the gaps.  Every shard gets
exactly its quota, so row counts differ by one at most (law ``rows``).

Defined cases: a null text counts as empty; its size is 16.  Rows are placed one
by one, also when their doc_id is null or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.tables import stored
from lendlake.operators.keys import index_rows

SHARDS = 40
ROW_OVERHEAD = 16
# A stretch of the line from ``start`` to before ``end``, within the groups of ``n`` rows.
SEATS = pa.schema([("n", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("shard", pa.int32()), ("slot", pa.int64())])
Seat = tuple[int, int, int, int, int]


def text_rows(docs: DataFrame) -> DataFrame:
    """What placement needs of each row, with a number of its own."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("link"))


def most_room(room: np.ndarray, size: int, count: int) -> np.ndarray:
    """How many of ``count`` groups each shard gets if each group in turn goes to
    the shard with most room, as long as it fits."""
    low, high = 0, int(room.max())
    while low < high:       # the least room that all shards can keep
        middle = (low + high) // 2
        if (np.maximum(room - middle, 0) // size).sum() <= count:
            high = middle
        else:
            low = middle + 1
    taken = np.maximum(room - low, 0) // size
    after = room - taken * size
    last = np.argsort(-after, kind="stable")[:count - taken.sum()]
    taken[last[after[last] >= size]] += 1
    return taken


def first_room(room: np.ndarray, size: int, count: int) -> np.ndarray:
    """How many of ``count`` groups each shard gets if the first ones fill up first."""
    fits = room // size
    return np.clip(count - (np.cumsum(fits) - fits), 0, fits)


def seated(pieces: list[tuple[int, int, int, int]], quotas: np.ndarray,
           share: Callable[[np.ndarray, int, int], np.ndarray]) -> tuple[int, list[Seat]]:
    """Rows of groups that fit nowhere whole, and the seats of all rows."""
    room, seats, left = quotas.copy(), [], []

    def seat(n: int, start: int, rows: int, shard: int) -> int:
        seats.append((n, start, start + rows, int(shard), int(quotas[shard] - room[shard])))
        room[shard] -= rows
        return start + rows

    def share_out(size: int, count: int, start: int, n: int) -> None:
        taken = share(room, size, count)
        for shard in np.flatnonzero(taken):
            start = seat(n, start, int(taken[shard]) * size, shard)
        left.extend((n, start + k * size, size) for k in range(count - int(taken.sum())))

    for piece in pieces:
        if piece[0] > 1:
            share_out(*piece)
    cut, left = left, []
    for n, start, rows in cut:
        while rows:
            shard = room.argmax()
            part = min(rows, int(room[shard]))
            start, rows = seat(n, start, part, shard), rows - part
    for piece in pieces:
        if piece[0] == 1:
            share_out(*piece)
    return sum(rows for *_, rows in cut), seats


def plan(groups: dict[int, int], shards: int) -> list[Seat]:
    """Seats for all rows, from the number of groups of each size."""
    total = sum(n * count for n, count in groups.items())
    quotas = total // shards + (np.arange(shards) < total % shards)
    pieces, start = [], 0
    for n, count in sorted(groups.items(), reverse=True):
        if n <= quotas.max():
            pieces.append((n, count, start, n))
        else:
            part = max(1, total // shards)
            for at in range(start, start + n * count, n):
                pieces += [(part, n // part, at, n), (n % part, 1, at + n - n % part, n)]
        start += n * count
    pieces = sorted((p for p in pieces if p[0]), reverse=True)
    left, seats = seated(pieces, quotas, most_room)
    if left:
        left, seats = min((left, seats), seated(pieces, quotas, first_room), key=lambda found: found[0])
    return seats


def balanced_shards(docs: DataFrame, folder: str, shards: int = SHARDS) -> DataFrame:
    """A shard and a slot for each row of ``docs``: doc_id, size, text_crc32,
    law, shard, slot and grown_shard (null under this law)."""
    rows = stored(text_rows(docs), f"{folder}/rows")
    copies = stored(rows.groupBy("link").agg(F.count("*").alias("n")).filter("n > 1"), f"{folder}/copies")
    # Sizes that differ add up to the rows at most, so there are few of them.
    groups = {r.n: r.groups for r in copies.groupBy("n").agg(F.count("*").alias("groups")).collect()}
    single = rows.count() - sum(n * count for n, count in groups.items())
    seats = plan(groups | ({1: single} if single else {}), shards)
    sized = rows.join(copies, "link", "left").withColumn("n", F.coalesce("n", F.lit(1)))
    line = index_rows(sized.withColumn("order", -F.col("n")), ["order", "link", "row"], "place", f"{folder}/line")
    columns = zip(*seats) if seats else [[]] * len(SEATS)
    seats = docs.sparkSession.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, SEATS)], schema=SEATS))
    place = F.col("place") - 1
    return (line.join(seats, "n").filter((place >= F.col("start")) & (place < F.col("end")))
                .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                        (F.col("slot") + place - F.col("start")).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))
