"""Packing tokenised documents into sequences of bounded length.

Documents are cut into pieces of at most one sequence.  Pieces are dealt at
random into groups of a few thousand, and each group is packed on its own,
first fit decreasing: the longest piece first, each into the first sequence
with room.  A tournament tree over the free room of the sequences finds that
one in a logarithmic number of steps.

Defined cases: a null text counts as empty, and an empty text still has its end
token.  A text longer than a sequence is cut into several pieces.  Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.byte_ranks import rank_encoder
from lendlake.llm.tables import in_slices, map_batches, stored

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 8192
PIECES = ("piece long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
PLACED = "piece long, sequence_id long, offset long"


class FirstFit:
    """Sequences of equal capacity; each piece goes to the first with room."""

    def __init__(self, capacity: int, pieces: int):
        self.capacity = capacity
        self.leaves = 1 << max(0, pieces - 1).bit_length()
        # Node n is the winner, the larger free room, of nodes 2n and 2n + 1.
        self.room = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes the piece, and the piece's offset there."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.room[node] < length:
                node += 1
        offset = self.capacity - self.room[node]
        self.room[node] -= length
        place = node - self.leaves
        while node > 1:
            node //= 2
            self.room[node] = max(self.room[2 * node], self.room[2 * node + 1])
        return place, offset


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, first fit decreasing."""
    bins, places = FirstFit(capacity, len(lengths)), np.zeros((len(lengths), 2), np.int64)
    for n in np.argsort(-lengths, kind="stable"):
        places[n] = bins.place(int(lengths[n]))
    return places[:, 0], places[:, 1]


def piece_cutter(vocabulary: str, end_id: int, capacity: int):
    """A batch function from documents to their pieces."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = rank_encoder(vocabulary).encode, TaskContext.get().partitionId() << 33
        for batch in in_slices(batches, 500):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encode(text or ""), np.uint32(end_id))
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((number, doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
                    number += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 names=["piece", "doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return cut


def packed(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 1,
           capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """One row for each piece: its document, where it starts there, its length
    and checksum, and its place (sequence_id, offset) in the packed sequences."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = stored(map_batches(docs, piece_cutter(vocabulary, end_id, capacity), PIECES), f"{folder}/pieces")
    groups = max(1, round(pieces.count() / group_pieces))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack_lengths(group["length"].to_numpy(), capacity)
        return pd.DataFrame({"piece": group["piece"], "sequence_id": (key[0] << 32) + sequence,
                             "offset": offset})

    group = F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("group")
    places = pieces.select("piece", "length", group).groupBy("group").applyInPandas(pack, PLACED)
    return pieces.join(places, "piece").select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                               "sequence_id", "offset")
