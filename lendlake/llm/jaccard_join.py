"""Near-duplicate documents: an exact Jaccard join on word shingles.

A document's set holds its distinct shingles of five words.  Two documents link
when their sets' intersection is at least ``percent`` of their union.

1. One scan makes the sets.  Equal sets are folded in each batch, and the hash of
   every shingle goes to the task that owns its range, packed in blocks of bytes.
   The owners report which shingles occur in more than one set.  A set can only
   have a partner if enough of its shingles do, which leaves few sets.
2. The sets that are left get their shingles ordered from rare to frequent.  Linked
   sets share one of their first few, so following those from set to set gives
   *families*; only sets of one family can link.
3. Each family is joined where it lies.  Its index lists, for each shingle, the
   sets that hold it, ordered by how much of the set lies behind that position;
   what is too short to reach the needed overlap is skipped at once.  When a set
   has a partner, the partner's overlaps with all others are derived from the
   set's own ones: only the lists of shingles that one has and the other lacks
   are read.
4. A family too large for one task is cut into blocks, and each pair of blocks is
   joined by a task of its own.

No pair of documents is ever written out: tasks return, for each set, its number
of links and its component there.

Defined cases: null and empty texts have no shingles and link with nothing, not
even each other.  With fewer than five words, the whole sequence is the one shingle.
Rows with repeated or null doc_ids are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.tables import in_slices, map_batches, release_shuffles, stored
from lendlake.operators.identity import min_label_components

WORDS, PERCENT = 5, 75
BLOCK_SHINGLES = 8_000_000
# Text whose shingles one hash range holds: some ten million of them.
RANGE_BYTES = 64 << 20
SCANNED_ROWS = 2500
FILTER_BITS = 1 << 23
EVEN_BITS = np.uint64(0x9E3779B97F4A7C15)

# Rows about documents have part -1; the others carry packed shingles, with the
# batch's first row number.
SCANNED = ("part int, row long, doc_id long, n_shingles long, first long, set_a long, set_b long, "
           "copies long, low long, repeated long, shingles binary, owners binary")
SCAN_TYPES = [pa.int32(), *[pa.int64()] * 9, pa.binary(), pa.binary()]
SCAN_NAMES = [c.split()[0] for c in SCANNED.split(", ")]


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * EVEN_BITS
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``text``, letter case of A-Z aside."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    width = min(words, len(found))
    if not width:
        return hashes
    shingles = np.full(len(found) - width + 1, width, np.uint64)
    for at in range(width):
        shingles = mixed(shingles + hashes[at:at + len(shingles)])
    return np.unique(shingles)


def set_key(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that equal sets share."""
    digest = xxhash.xxh128_digest(shingles.tobytes())
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def packed_owners(place: np.ndarray) -> bytes:
    """Sorted owners as pairs of place in the batch, from 1, and run length;
    place 0 stands for no owner."""
    return np.stack(np.unique(place, return_counts=True), axis=1).astype("<u4").tobytes()


def unpacked_owners(packed: bytes, base: int) -> np.ndarray:
    place, length = np.frombuffer(packed, "<u4").reshape(-1, 2).astype(np.int64).T
    return np.repeat(np.where(place > 0, place - 1 + base, -1), length)


def scanner(parts: int, words: int):
    """A batch function from documents to rows of ``SCANNED``."""
    # The least hash of each range.
    bounds = np.array([-(-(n << 32) // parts) << 32 for n in range(parts)], np.uint64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in in_slices(batches, SCANNED_ROWS):
            base, docs, sets, first_of = number, [], [], {}
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                shingles = shingle_set(text, words)
                key = set_key(shingles) if len(shingles) else (number, -1)
                first = first_of.setdefault(key, len(docs))
                if first == len(docs):
                    sets.append((len(docs) + 1, shingles))
                    docs.append([-1, number, doc_id, len(shingles), number, *key, 1, doc_id, 0, None, None])
                else:
                    lead = docs[first]
                    lead[7] += 1
                    lead[8] = doc_id if lead[8] is None else lead[8] if doc_id is None else min(lead[8], doc_id)
                    docs.append([-1, number, doc_id, len(shingles), lead[1], None, None, None, None, None, None, None])
                number += 1
            if not docs:
                continue
            # A batch has about a million shingles, so each array goes as soon as it can.
            owner = np.repeat(np.array([n for n, _ in sets], np.uint32), [len(s) for _, s in sets])
            values = np.concatenate([s for _, s in sets])
            del sets
            order = np.argsort(values, kind="stable")
            values, owner = values[order], owner[order]
            del order
            fresh = np.append(True, values[1:] != values[:-1])[:len(values)]
            again = ~fresh | ~np.append(fresh[1:], True)[:len(values)]
            # Shingles that repeat within the batch are counted here and sent once, without owner.
            places, counts = np.unique(owner[again], return_counts=True)
            for place, count in zip(places.tolist(), counts.tolist()):
                docs[place - 1][9] = count
            owner[again] = 0
            values, owner = values[fresh], owner[fresh]
            edges, packed = np.append(np.searchsorted(values, bounds), len(values)), []
            for n, (a, b) in enumerate(zip(edges, edges[1:])):
                if a < b:
                    order = np.argsort(owner[a:b], kind="stable")
                    packed.append([n, base, *[None] * 8, values[a:b][order].astype("<u4").tobytes(),
                                   packed_owners(owner[a:b][order])])
            del values, owner
            for rows in (docs, packed):
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), SCAN_TYPES)], names=SCAN_NAMES)
    return scan


def count_repeated(blocks: pd.DataFrame) -> pd.DataFrame:
    """How many shingles of each set also occur in another block, packed as one row
    for each batch of documents.  Only 32 bits of each hash are compared: a chance
    match keeps a set that could go."""
    shingles = np.frombuffer(b"".join(blocks["shingles"]), "<u4")
    owners = np.concatenate([unpacked_owners(o, b) for o, b in zip(blocks["owners"], blocks["row"])])
    order = np.argsort(shingles, kind="stable")
    same = shingles[order][1:] == shingles[order][:-1]
    again = np.append(same, False) | np.append(False, same)
    rows, counts = np.unique(owners[order[again]], return_counts=True)
    bases = np.unique(blocks["row"])
    edges = np.append(np.searchsorted(rows, bases), len(rows))
    packed = [(base, np.stack([rows[a:b] - base, counts[a:b]], axis=1).astype("<u4").tobytes())
              for base, a, b in zip(bases.tolist(), edges, edges[1:]) if a < b]
    return pd.DataFrame(packed, columns=["base", "counts"])


def add_counts(key: tuple, packed: pd.DataFrame) -> pd.DataFrame:
    """The counts of one batch's sets, over all blocks."""
    place, count = np.frombuffer(b"".join(packed["counts"]), "<u4").reshape(-1, 2).astype(np.int64).T
    total = np.bincount(place, count).astype(np.int64)
    places = np.flatnonzero(total)
    return pd.DataFrame({"first": key[0] + places, "elsewhere": total[places]})


class Family:
    """The sets that may link with each other, and their index."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, token, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(held), np.int64)
        rank[np.argsort(held, kind="stable")] = np.arange(len(held))
        token = rank[token]
        order = np.lexsort((token, owner))
        token, owner = token[order], owner[order]
        self.ends = np.cumsum(self.sizes)
        self.tokens = np.split(token, self.ends[:-1])
        behind = self.ends[owner] - np.arange(len(owner))
        # One sorted key orders the lists by shingle and then by what lies behind.
        self.width = int(self.sizes.max()) + 1
        key = token * self.width - behind
        order = np.argsort(key, kind="stable")
        self.key, self.holder = key[order], owner[order]

    def lists(self, tokens: np.ndarray, behind: int = 0) -> np.ndarray:
        """Sets in the lists of ``tokens`` with at least ``behind`` shingles from
        there on; the rest of each list is skipped."""
        starts = np.searchsorted(self.key, tokens * self.width - self.width, side="right")
        counts = np.searchsorted(self.key, tokens * self.width - behind, side="right") - starts
        begins = np.cumsum(counts) - counts
        return self.holder[np.repeat(starts - begins, counts) + np.arange(counts.sum())]

    def overlaps(self, tokens: np.ndarray) -> np.ndarray:
        return np.bincount(self.lists(tokens), minlength=len(self.sizes))

    def may_link(self, one: int) -> bool:
        need = -(-self.percent * int(self.sizes[one]) // 100)
        found = self.lists(self.tokens[one][:self.sizes[one] - need + 1], need)
        return bool((found != one).any())

    def derived(self, one: int, other: int, overlaps: np.ndarray) -> np.ndarray:
        """Overlaps of ``one`` with all sets, from those of ``other``."""
        a, b = self.tokens[one], self.tokens[other]
        return (overlaps + self.overlaps(np.setdiff1d(a, b, assume_unique=True))
                - self.overlaps(np.setdiff1d(b, a, assume_unique=True)))

    def join(self, sides: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each set's number of linked documents and the first set of its
        component.  Between two blocks (sides 1 and 2) only links across count."""
        across = sides.max() > 0
        root, links = np.full(len(self.sizes), -1), np.zeros(len(self.sizes), np.int64)
        for start in range(len(root)):
            if root[start] >= 0:
                continue
            root[start] = start
            if not self.may_link(start):
                continue
            waiting = [(start, None, None)]
            while waiting:
                one, known, overlaps = waiting.pop()
                overlaps = self.overlaps(self.tokens[one]) if known is None else self.derived(one, known, overlaps)
                linked = 100 * overlaps >= self.percent * (self.sizes + self.sizes[one] - overlaps)
                linked[one] = False
                if across:
                    linked &= sides != sides[one]
                links[one] = copies[linked].sum()
                new = np.flatnonzero(linked & (root < 0))
                root[new] = start
                waiting += [(int(n), one, overlaps) for n in new]
        return links, root


def family_joiner(percent: int):
    """A batch function over sets that arrive family by family."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, rows = None, []

        def joined() -> pa.RecordBatch:
            ids = np.array([r[1] for r in rows])
            family = Family([r[4] for r in rows], percent)
            links, root = family.join(np.array([r[2] for r in rows]), np.array([r[3] for r in rows]))
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(ids[root])],
                                              names=["set", "links", "root"])

        for batch in batches:
            # As Python numbers, shingles would take five times the memory.
            shingles = (held.values.to_numpy() for held in batch.column("shingles"))
            for row in zip(*(c.to_pylist() for c in batch.columns[:4]), shingles):
                if row[0] != task and rows:
                    yield joined()
                    rows = []
                task = row[0]
                rows.append(row)
        if rows:
            yield joined()
    return join


def possible_sets(scanned: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """All different sets, and those that may have a partner."""
    firsts = scanned.filter("part = -1 AND first = row AND n_shingles > 0")
    elsewhere = (scanned.filter("part >= 0").select("part", "row", "shingles", "owners")
                        .groupBy("part").applyInPandas(count_repeated, "base long, counts binary")
                        .groupBy("base").applyInPandas(add_counts, "first long, elsewhere long"))
    enough = 100 * (F.col("repeated") + F.coalesce("elsewhere", F.lit(0))) >= percent * F.col("n_shingles")
    sets = (firsts.join(elsewhere, "first", "left").groupBy("set_a", "set_b")
                  .agg(F.min(F.struct("first", "doc_id")).alias("lead"), F.sum("copies").alias("copies"),
                       F.min("low").alias("low"), F.max(enough).alias("possible")))
    sets = sets.select("set_a", "set_b", F.col("lead.first").alias("set"), F.col("lead.doc_id").alias("lead_id"),
                       "copies", "low", "possible")
    return firsts.select("first", "set_a", "set_b"), sets


def shingles_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(set, copies, shingles) of the wanted sets, read from the documents again.
    A filter of fixed size spares most others the work; the join is exact."""
    place = F.pmod(F.xxhash64("lead_id"), F.lit(FILTER_BITS))
    maps = (wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    held = {r.bucket: bytes(r.bits) for r in maps}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket, bit = batch.column("bucket").to_pylist(), batch.column("bit").to_pylist()
            rows = [n for n, (k, b) in enumerate(zip(bucket, bit)) if k in held and held[k][b >> 3] >> (b & 7) & 1]
            for at in range(0, len(rows), 500):
                sets = [shingle_set(t, words) for t in batch.column("text").take(rows[at:at + 500]).to_pylist()]
                keys = [set_key(s) for s in sets]
                yield pa.RecordBatch.from_arrays([
                    pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()),
                    pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    names=["set_a", "set_b", "shingles"])

    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    found = docs.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"), "text")
    return (map_batches(found, read, "set_a long, set_b long, shingles array<long>")
                 .join(wanted, ["set_a", "set_b"]).dropDuplicates(["set_a", "set_b"]).select("set", "copies", "shingles"))


def families(sets: DataFrame, percent: int) -> DataFrame:
    """(set, family): sets that can link have the same family."""
    shingles = sets.select("set", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("held")).filter("held > 1")
    rare = Window.partitionBy("set").orderBy("held", "shingle")
    # Shingles of one set alone come first in that order and can't be shared.
    own = F.col("n") - F.count("*").over(Window.partitionBy("set"))
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    edges = (shingles.join(shared, "shingle")
                     .select("set", "shingle", (F.row_number().over(rare) + own).alias("place"), first.alias("first"))
                     .filter("place <= first"))
    found = min_label_components(sets.select("set"), edges, "set", "shingle")
    return found.select(F.col("node").alias("set"), F.col("label").alias("family"))


def family_links(sets: DataFrame, family: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """(set, links, root) from the join of each family or pair of its blocks."""
    sized = sets.select("set", F.size("shingles").alias("n")).join(family, "set")
    blocks = (sized.groupBy("family").agg(F.ceil(F.sum("n") / block_shingles).alias("blocks"), F.count("*").alias("sets"))
                   .filter("sets > 1"))
    own = F.pmod(F.xxhash64("set"), F.col("blocks"))
    # A block meets itself and every other block of its family once.
    tasks = (sized.join(blocks, "family").withColumn("own", own)
                  .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                  .withColumn("task", F.xxhash64("family", F.least("own", "other"), F.greatest("own", "other")))
                  .withColumn("side", F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)))
    # The shingles themselves travel only once the tasks are known.
    dealt = (tasks.select("task", "set", "side").join(sets, "set").select("task", "set", "side", "copies", "shingles")
                  .repartition("task").sortWithinPartitions("task", "set"))
    return map_batches(dealt, family_joiner(percent), "set long, links long, root long")


def hash_ranges(docs: DataFrame, range_bytes: int) -> int:
    """Into how many ranges shingles are dealt, so that each fits in a task's memory
    however large the input is; at least one for each shuffle partition."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // range_bytes))


def near_duplicates(docs: DataFrame, folder: str, percent: int = PERCENT, words: int = WORDS,
                    block_shingles: int = BLOCK_SHINGLES, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row for each document: doc_id, n_shingles, component_id (the smallest
    doc_id that links reach) and n_links (documents it links with)."""
    release_shuffles(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scanned = stored(map_batches(docs, scanner(hash_ranges(docs, range_bytes), words), SCANNED), f"{folder}/scanned")
    firsts, sets = possible_sets(scanned, percent)
    sets = stored(sets, f"{folder}/sets")
    release_shuffles(docs.sparkSession)
    held = stored(shingles_of(docs, sets.filter("possible"), words), f"{folder}/shingles")
    release_shuffles(docs.sparkSession)
    family = stored(families(held, percent), f"{folder}/families")
    release_shuffles(docs.sparkSession)
    links = stored(family_links(held, family, percent, block_shingles), f"{folder}/links")
    component = min_label_components(links.select("set"), links.filter("links > 0"), "set", "root")
    component = component.select(F.col("node").alias("set"), "label")
    counted = links.groupBy("set").agg(F.sum("links").alias("links"))
    placed = (sets.select("set", "set_a", "set_b", "copies", "low").join(component, "set", "left").join(counted, "set", "left")
                  .withColumn("label", F.coalesce("label", "set")))
    lowest = placed.groupBy("label").agg(F.min("low").alias("component_id"))
    verdict = (placed.join(lowest, "label").join(firsts, ["set_a", "set_b"])
                     .select("first", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (scanned.filter("part = -1").select("doc_id", "n_shingles", "first").join(verdict, "first", "left")
                   .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                           F.coalesce("n_links", F.lit(0)).alias("n_links")))


def one_of_each(docs: DataFrame, folder: str, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """The rows of ``docs``, all columns, without further members of a group of
    near-duplicates.  A row is known by a hash of its doc_id and text, so rows
    without doc_id or with a repeated one are kept apart.  Of rows that have both in
    common one stays, also without text."""
    key = F.xxhash64("doc_id", "text")
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), folder, percent, words)
    leads = stored(found.filter("doc_id = component_id").groupBy(F.col("doc_id").alias("_lead")).agg(F.count("*").alias("_rows")),
                   f"{folder}/leads")
    # The short side is hashed: sorting would hold whole texts in memory.
    kept = docs.join(leads.hint("shuffle_hash"), key == F.col("_lead"), "left_semi")
    if leads.filter("_rows > 1").isEmpty():
        return kept
    return kept.withColumn("_lead", key).dropDuplicates(["_lead"]).drop("_lead")
