"""Word pairs and triples that belong together (collocations).

Every word starts one *window*: itself and the words after it, up to the longest
phrase length or the end of its piece.  Only these windows are counted; all shorter
phrases are sums over windows that begin with them.

1. Each batch of documents counts its windows, so a very common one leaves it as one
   row, and deals them into ranges by checksum.  A range adds up what it owns.
2. Windows that occur too seldom for any phrase lose their last word and are added up
   again with what begins alike, down to single words.  What is left is a small table
   of windows, padded where they were cut, that still holds every word occurrence.
3. Spark's ``ROLLUP`` over the words of that table gives the count of every phrase,
   and over the language alone the count of all words.
4. A phrase is scored at its weakest cut, and dropped if a longer one explains at
   least half of it.

Defined cases: letter case of A-Z is ignored; null texts have no words, and a null
language counts as ``und``.  Very long texts are read whole.  Repeated rows and rows
without doc_id count each.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.tables import in_slices, map_batches, stored

LONGEST, LEAST, REPORTED = 3, 10, 2000
SHARE_PERCENT = 50
# Text whose windows one range holds.
RANGE_BYTES = 8 << 20
PIECES = re.compile(r"[.,;:!?\x0A-\x0D]")
WORDS = re.compile(r"[^\x20\x09]+")
# Packed windows of one language and range, with two counts each: all occurrences, and
# those that no longer window kept.  Part -1 holds finished windows.
BLOCKS = pa.schema([("lang", pa.string()), ("part", pa.int64()), ("windows", pa.binary()), ("counts", pa.binary())])
BLOCK_COLUMNS = "lang string, part long, windows binary, counts binary"
EXACT = "decimal(15,0)"


def windows_of(text: str, longest: int) -> Iterator[str]:
    """The window of every word of ``text``."""
    for piece in PIECES.split(text.encode().lower().decode()):      # bytes have small letters for A-Z alone
        words = WORDS.findall(piece)
        yield from map(" ".join, zip(*(words[k:] for k in range(longest))))
        for start in range(max(0, len(words) - longest + 1), len(words)):
            yield " ".join(words[start:])


def packed(lang: str, windows: list[str], counts: np.ndarray, parts: int | None = None) -> Iterator[tuple]:
    """Rows of ``BLOCKS``: the windows dealt into ranges by checksum, or finished ones.
    No word holds a line break, so one separates the windows."""
    pack = zstandard.ZstdCompressor(level=1).compress
    part = np.full(len(windows), -1)
    if parts:
        part = np.fromiter(map(zlib.crc32, map(str.encode, windows)), np.int64, len(windows)) % parts
    order = np.argsort(part, kind="stable")
    names, counts, part = np.array(windows, object)[order].tolist(), counts[:, order].astype("<i8"), part[order]
    edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
    for a, b in zip(edges, edges[1:]):
        if a < b:
            yield lang, int(part[a]), pack("\n".join(names[a:b]).encode()), pack(counts[:, a:b].tobytes())


def unpacked(blocks: pa.Table | pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """The windows of all blocks and their counts."""
    unpack = zstandard.ZstdDecompressor().decompress
    text = b"\n".join(map(unpack, blocks.column("windows").to_pylist())).decode()
    counts = [np.frombuffer(unpack(c), "<i8").reshape(2, -1) for c in blocks.column("counts").to_pylist()]
    return pc.list_flatten(pc.split_pattern(pa.array([text]), "\n")), np.concatenate(counts, axis=1)


def summed(windows: pa.Array, counts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The different windows, with their counts added up."""
    table = pa.table({"window": windows, "total": counts[0], "free": counts[1]})
    table = table.group_by("window").aggregate([("total", "sum"), ("free", "sum")]).combine_chunks()
    return table["window"].combine_chunks(), np.stack([table["total_sum"].to_numpy(), table["free_sum"].to_numpy()])


def as_blocks(rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), BLOCKS)] if rows else [[]] * len(BLOCKS), schema=BLOCKS)


def window_counter(parts: int, longest: int):
    """A batch function from (lang, text) to the counts of its windows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1000):
            found = defaultdict(Counter)
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                found[lang].update(windows_of(text, longest))
            rows = chain.from_iterable(packed(lang, list(n), np.tile(np.fromiter(n.values(), np.int64, len(n)), (2, 1)), parts)
                                       for lang, n in found.items())
            yield from as_blocks(list(rows)).to_batches()
    return count


def folder_of(width: int, least: int, parts: int):
    """A function over one range of windows of at most ``width`` words: frequent
    windows of that many words are finished, and all others are cut to fewer.  Below
    single words only the number of occurrences is left, under an empty window."""
    def fold(blocks: pa.Table) -> pa.Table:
        lang = blocks["lang"][0].as_py()
        windows, counts = summed(*unpacked(blocks))
        full = pc.and_(pc.equal(pc.count_substring(windows, " "), width - 1), pc.not_equal(windows, ""))
        kept = full.to_numpy(zero_copy_only=False) & (counts[0] >= least)
        rows = list(packed(lang, windows.filter(pa.array(kept)).to_pylist(), counts[:, kept]))
        start = pc.list_element(pc.split_pattern(windows, " ", max_splits=1, reverse=True), 0) if width > 1 else ""
        shorter, left = summed(pc.if_else(full, start, windows), np.stack([counts[0], np.where(kept, 0, counts[1])]))
        return as_blocks(rows + list(packed(lang, shorter.to_pylist(), left, parts if width > 1 else None)))
    return fold


def frequent_windows(docs: DataFrame, folder: str, longest: int = LONGEST, least: int = LEAST,
                     range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(lang, w1, w2, ..., n): windows padded with empty words.  The rows that begin
    with a phrase add up to its count if that is at least ``least``, and all rows of
    a language to the number of its words."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = max(1, -(-size // range_bytes))
    level, finished = map_batches(texts, window_counter(parts, longest), BLOCK_COLUMNS), []
    for width in range(longest, 0, -1):
        folded = level.groupBy("lang", "part").applyInArrow(folder_of(width, least, parts), BLOCK_COLUMNS)
        level = stored(folded, f"{folder}/width-{width}")
        finished.append(level.filter("part = -1"))
        level = level.filter("part >= 0")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1):
            windows, counts = unpacked(batch)
            yield pa.RecordBatch.from_arrays([pa.repeat(batch.column("lang")[0], len(windows)), windows, pa.array(counts[1])],
                                             names=["lang", "window", "n"])

    words = F.split("window", " ")
    return (reduce(DataFrame.unionByName, finished).mapInArrow(unpack, "lang string, window string, n long")
            .select("lang", *[F.coalesce(F.get(words, k), F.lit("")).alias(f"w{k + 1}") for k in range(longest)], "n"))


def phrase_counts(windows: DataFrame) -> DataFrame:
    """(lang, phrase, words, n) of all phrases; the empty phrase counts all words."""
    words = [c for c in windows.columns if c.startswith("w")]
    summed = windows.rollup("lang", *words).agg(F.sum("n").alias("n"))
    size = F.size(F.array_compact(F.array(*words)))
    # A padded word only fills the window: the shorter prefix counts the phrase.
    return (summed.filter("lang IS NOT NULL").withColumn("words", size)
                  .filter(~F.array_contains(F.array(*[F.coalesce(w, F.lit("-")) for w in words]), ""))
                  .select("lang", F.concat_ws(" ", *words).alias("phrase"), "words", "n"))


def cut_phrase(first: Column, count: Column) -> Column:
    """``count`` words of the column ``phrase`` from word ``first`` on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def collocations(docs: DataFrame, folder: str, longest: int = LONGEST, least: int = LEAST,
                 share_percent: int = SHARE_PERCENT, reported: int = REPORTED, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The ``reported`` strongest phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n``
    the words of the language.  The score is a million times a² / (l * r), rounded down.
    A phrase goes if a longer one that holds it occurs ``share_percent`` as often.
    """
    counts = stored(phrase_counts(frequent_windows(docs, folder, longest, least, range_bytes)), f"{folder}/phrases")
    phrases = counts.filter((F.col("words") >= 2) & (F.col("n") >= least))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    a, l, r = (F.col(c).cast(EXACT) for c in "nlr")
    cuts = (cuts.withColumn("first", cut_phrase(F.lit(1), F.col("k"))).withColumn("rest", cut_phrase(F.col("k") + 1, F.col("words")))
                .join(left, ["lang", "first"]).join(right, ["lang", "rest"])
                .withColumn("above", a * a * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("below", l * r))
    scored = (cuts.groupBy("lang", "phrase", F.col("n").alias("a"))
                  .agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")))
    inside = (phrases.filter("words > 2")
                     .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
                     .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
                     .groupBy("lang", cut_phrase(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = (scored.join(inside, ["lang", "phrase"], "left")
                    .filter(100 * F.coalesce("longer", F.lit(0)) < share_percent * F.col("a"))
                    .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= reported))
    total = counts.filter("words = 0").select("lang", "n")
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a",
                                             "cut.l", "cut.r", "n", "cut.score")
