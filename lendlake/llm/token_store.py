"""Token ids in a compact binary table: byte planes, compressed one by one.

Ids are cut into blocks of fixed size.  A block of 32-bit ids is transposed into
four planes (all lowest bytes, all second bytes, ...), which compress far better
than the mixed bytes; the planes of a small vocabulary's high bytes take almost
no room.  A *chunk* holds the blocks of some whole documents, with their ids and
lengths, and the place of its first token in the shard.  Chunks are rows of a
table that Spark writes, so a half-written shard never becomes visible and any
file system will do.  Shard order and chunk order follow doc_id.

Defined cases: a null text counts as empty and is stored as its end id alone.
Null doc_ids come first; repeated rows are stored as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.tables import map_batches, stored
from lendlake.llm.words import word_encoder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
REMEMBERED_WORDS = 700_000
CHUNKS = ("shard int, chunk int, start_in_shard long, n_ids long, doc_ids array<long>, "
          "lengths array<long>, blocks array<array<binary>>")
CHUNK_TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()),
               pa.list_(pa.int64()), pa.list_(pa.list_(pa.binary()))]
CHUNK_NAMES = [c.split()[0] for c in CHUNKS.split(", ")]


def to_planes(ids: bytes, block_ids: int = BLOCK_IDS) -> list[list[bytes]]:
    """Little-endian 32-bit ids as blocks of four compressed byte planes."""
    pack = zstandard.ZstdCompressor(level=3).compress
    size = 4 * block_ids
    return [[pack(np.frombuffer(ids[at:at + size], np.uint8).reshape(-1, 4)[:, plane].tobytes())
             for plane in range(4)] for at in range(0, len(ids), size)]


def from_planes(blocks: list[list[bytes]]) -> bytes:
    unpack = zstandard.ZstdDecompressor().decompress
    return b"".join(np.stack([np.frombuffer(unpack(p), np.uint8) for p in planes], axis=1).tobytes()
                    for planes in blocks)


def chunk_writer(vocabulary: str, end_id: int, chunk_ids: int, block_ids: int):
    """A batch function from documents, in order, to chunks of one shard."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(vocabulary, REMEMBERED_WORDS).encode, end_id.to_bytes(4, "little")
        shard, chunk, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, parts, held = [], [], 0

        def row() -> pa.RecordBatch:
            values = (shard, chunk, start, held // 4, doc_ids, [len(p) // 4 for p in parts],
                      to_planes(b"".join(parts), block_ids))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, CHUNK_TYPES)],
                                              names=CHUNK_NAMES)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                parts.append(encode(text) + end)
                held += len(parts[-1])
                if held >= 4 * chunk_ids:
                    yield row()
                    chunk, start = chunk + 1, start + held // 4
                    doc_ids, parts, held = [], [], 0
        if parts:
            yield row()
    return write


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = 1,
                 chunk_ids: int = CHUNK_IDS, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Encode ``docs``, append ``end_id`` to each and store the ids at ``path``
    in ascending doc_id order; returns the stored chunks."""
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_order = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                    .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id"))
    return stored(map_batches(in_order, chunk_writer(vocabulary, end_id, chunk_ids, block_ids), CHUNKS), path)


def read_tokens(chunks: DataFrame) -> DataFrame:
    """One row for each stored document: doc_id, start (tokens of all documents
    before it), n_tokens and its ids as little-endian 32-bit integers."""
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = from_planes(row["blocks"]), np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(begins + row["shard_start"] + row["start_in_shard"], pa.int64()),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(begins, ends)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    return (chunks.join(starts, "shard").select(*CHUNK_NAMES, "shard_start")
                  .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary"))


def checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with the unsigned crc32 of each document's ids in their place."""
    return tokens.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
