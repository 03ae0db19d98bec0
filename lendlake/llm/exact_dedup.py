"""Exact duplicates, found with an extendible-hash index on shared storage.

Two texts are equal when they are identical after every run of ASCII white
space is replaced by one space.

1. Each task folds the equal texts of some thousand rows into one *entry*: a hash key, the
   first row, its text and the ids of all rows that share it.  A text that a
   third of all rows repeat thus becomes one entry for each such slice.
2. The directory starts with one bucket and doubles, one key bit at a time,
   until no bucket is overfull.  Only byte totals of key prefixes are needed for
   that; their number follows the number of buckets.
3. Owner tasks each take the buckets of some key ranges, walk them in key order,
   chain the entries that share a key and compare their texts byte by byte.
4. The verdicts go back to the rows through the entries' numbers.

Entries, directory and verdicts are tables in the index folder.  Where whole rows are
handed on, the stored entries hold keys and sizes only, and owner tasks get the texts
from the documents, so that no second copy of the corpus stays on disk.

Defined cases: a null text counts as empty, and all empty texts are equal.
The row with the smallest doc_id stays; among repeated rows with that doc_id,
or when all ids are null, exactly one stays.  Null ids come last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendlake.llm.tables import in_slices, map_batches, stored

BUCKET_BYTES = 64 << 20
FOLDED_ROWS = 2500
VERDICTS = "entry long, keep_id long, group_size long, keeper boolean"


def normalised(text: str | None) -> bytes:
    """UTF-8 text with each run of space, tab and line ends as one space."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    out = b" ".join(raw.split())
    if raw[:1].isspace():
        out = b" " + out
    return out + b" " if out.strip() and raw[-1:].isspace() else out


def last_if_null(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def fold_equal_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each distinct text of a slice."""
    number = TaskContext.get().partitionId() << 33
    for batch in in_slices(batches, FOLDED_ROWS):
        ids, texts, groups = batch.column("doc_id").to_pylist(), batch.column("text"), {}
        for row, value in enumerate(texts):
            text = normalised(value.as_py())
            # Texts of one digest are compared; none is held for longer than that.
            chain = groups.setdefault(hashlib.sha256(text).digest(), [])
            same = next((g for g in chain if normalised(texts[g[0]].as_py()) == text), None)
            if same is None:
                chain.append([row])
            else:
                same.append(row)
        digests = [digest for digest, chain in groups.items() for _ in chain]
        rows = [sorted(g, key=lambda r: last_if_null(ids[r])) for chain in groups.values() for g in chain]
        firsts = batch.take(pa.array([g[0] for g in rows], pa.int64()))
        yield pa.RecordBatch.from_arrays([
            pa.array(range(number, number + len(rows)), pa.int64()),
            pa.array([int.from_bytes(d[:4], "big") for d in digests], pa.int64()),
            pa.array([d.hex() for d in digests], pa.string()),
            pa.array([[ids[r] for r in g] for g in rows], pa.list_(pa.int64())),
            pa.StructArray.from_arrays(firsts.columns, names=firsts.schema.names),
        ], names=["entry", "key", "text_sha256", "ids", "first"])
        number += len(rows)


def bucket_starts(cell_bytes: np.ndarray, bucket_bytes: int) -> np.ndarray:
    """The bucket of each directory cell, named by its first cell.

    All cells share one bucket at first.  While a bucket holds more than
    ``bucket_bytes``, it is split by the next key bit; a single cell stays whole.
    """
    cells = len(cell_bytes)
    starts, width = np.zeros(cells, np.int64), cells
    while width > 1:
        held = np.add.reduceat(cell_bytes, np.arange(0, cells, width))
        overfull = np.repeat(held > bucket_bytes, width)
        # A bucket that was not split before keeps its start.
        whole = starts == np.arange(cells) // width * width
        width //= 2
        starts = np.where(overfull & whole, np.arange(cells) // width * width, starts)
    return starts


def directory(sizes: DataFrame, bucket_bytes: int) -> tuple[DataFrame, int]:
    """(cell, bucket) for each key prefix in use, and the prefix length in bits,
    from the (key, bytes) of all entries."""
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    bits = min(32, max(1, int(np.ceil(np.log2(max(1, total / bucket_bytes)))) + 4))
    cell = F.shiftright("key", 32 - bits)
    held = sizes.groupBy(cell.alias("cell")).agg(F.sum("bytes").alias("held")).toPandas()
    cell_bytes = np.zeros(1 << bits, np.int64)
    cell_bytes[held["cell"].to_numpy(np.int64)] = held["held"].to_numpy(np.int64)
    rows = enumerate(bucket_starts(cell_bytes, bucket_bytes).tolist())
    return sizes.sparkSession.createDataFrame(list(rows), "cell long, bucket long"), bits


def chain_collisions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verdicts for entries that arrive in order of key and first id.  Of each
    key, only its different texts and its entries' numbers are held."""
    key, chains = None, {}

    def verdicts() -> pa.RecordBatch:
        rows = [(entry, keep, size, n == 0) for keep, size, members in chains.values()
                for n, entry in enumerate(members)]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.bool_()))],
            names=["entry", "keep_id", "group_size", "keeper"])

    for batch in batches:
        for entry, own, text, first, size in zip(*(c.to_pylist() for c in batch.columns)):
            if own != key:
                if chains:
                    yield verdicts()
                key, chains = own, {}
            chain = chains.setdefault(normalised(text), [first, 0, []])
            chain[1] += size
            chain[2].append(entry)
    if chains:
        yield verdicts()


def first_of_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of the first entry of each text, for entries in the same order."""
    key, texts = None, set()
    for batch in batches:
        keep = []
        for own, text in zip(batch.column("text_sha256").to_pylist(), batch.column("row").field("text")):
            if own != key:
                key, texts = own, set()
            text = normalised(text.as_py())
            keep.append(text not in texts)
            texts.add(text)
        yield pa.RecordBatch.from_arrays([batch.column("row").filter(pa.array(keep, pa.bool_()))], names=["row"])


def folded(docs: DataFrame) -> DataFrame:
    """The entries of ``docs``."""
    docs = docs.withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    return map_batches(docs, fold_equal_texts, T.StructType([
        T.StructField("entry", T.LongType()), T.StructField("key", T.LongType()),
        T.StructField("text_sha256", T.StringType()), T.StructField("ids", T.ArrayType(T.LongType())),
        T.StructField("first", docs.schema)]))


def sizes_of(entries: DataFrame) -> DataFrame:
    return entries.select("key", (F.octet_length(F.coalesce("first.text", F.lit(""))) + 64).alias("bytes"))


def dealt_to_owners(entries: DataFrame, sizes: DataFrame, folder: str, bucket_bytes: int) -> DataFrame:
    """The entries at their owner tasks, in order of key and first id; the directory
    for that is built from ``sizes`` and stored in ``folder``."""
    cells, bits = directory(sizes, bucket_bytes)
    cells = stored(cells, f"{folder}/directory")
    owned = (entries.withColumn("cell", F.shiftright("key", 32 - bits)).join(cells, "cell")
                    .select("entry", "bucket", "key", "text_sha256", "first", F.size("ids").cast("long").alias("size")))
    return owned.repartition("bucket").sortWithinPartitions(
        "bucket", "key", "text_sha256", F.col("first.doc_id").asc_nulls_last(), "entry")


def exact_duplicates(docs: DataFrame, folder: str, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row for each document: doc_id, keep_id (the document that stays in
    its place), group_size, kept and the hash of its normalised text."""
    entries = stored(folded(docs.select("doc_id", "text")), f"{folder}/entries")
    owned = dealt_to_owners(entries, sizes_of(entries), folder, bucket_bytes).select("entry", "text_sha256", "first.text", F.col("first.doc_id").alias("first"), "size")
    verdicts = stored(map_batches(owned, chain_collisions, VERDICTS), f"{folder}/verdicts")
    return (entries.select("entry", "ids", "text_sha256").join(verdicts, "entry")
                   .select(F.posexplode("ids").alias("place", "doc_id"), "keep_id", "group_size",
                           "keeper", "text_sha256")
                   .select("doc_id", "keep_id", "group_size",
                           (F.col("keeper") & (F.col("place") == 0)).alias("kept"), "text_sha256"))


def first_copies(docs: DataFrame, folder: str, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The rows of ``docs``, all columns, without later copies of a text."""
    sizes = stored(sizes_of(folded(docs.select("doc_id", "text"))), f"{folder}/entries")
    owned = dealt_to_owners(folded(docs), sizes, folder, bucket_bytes).select("text_sha256", F.col("first").alias("row"))
    # The owner tasks hand on the rows themselves, so whole texts are shuffled only once.
    return map_batches(owned, first_of_chains, T.StructType([T.StructField("row", owned.schema["row"].dataType)])).select("row.*")
