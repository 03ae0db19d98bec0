"""Document fingerprints: SimHash over word pairs, and search within a Hamming radius.

Each term of a text, a pair of neighbouring words, votes on 256 bits with the bits of
its hashes: one is a vote for, zero a vote against.  The majority makes the fingerprint,
so texts that share terms share bits.  Short texts have few word pairs and also vote
with their four-character pieces, at half the weight.

Votes are counted in packed form: four counters of 16 bits share one 64-bit sum, so 64
sums hold all counters.  A long text votes in parts whose counters can't overflow.

Two fingerprints that differ in at most ``radius`` bits agree in one of ``radius`` + 1
blocks.  Each block in turn leads a table of all fingerprints, in which only those
that agree there are compared.

Everything is a DataFrame expression.  Defined cases: a null text counts as empty and
votes with one empty term.  Rows with the same doc_id and text count as one and are
returned as often as they occur; without doc_id they come last in the order.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.tables import release_shuffles, stored
from lendlake.operators.keys import index_rows

HASHES, LANES, LANE_BITS = 4, 4, 16
BITS = HASHES * LANES * LANE_BITS
ONE_IN_EACH_LANE = sum(1 << LANE_BITS * lane for lane in range(LANES))
PAIR_WEIGHT, PIECE_WEIGHT = 2, 1
SHORT_CHARS, PIECE_CHARS = 200, 4
# Terms of one part of a text: their weight fits the highest counter's 15 bits.
PART_TERMS = ((1 << LANE_BITS - 1) - 1) // PAIR_WEIGHT
RADIUS = 10
ROW = ["id", "text_key"]


def short_pieces(text: Column) -> Column:
    """The pieces of a short text, each alone in ``a``; null for other texts."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - PIECE_CHARS + 1, F.lit(1)))
    pieces = F.transform(starts, lambda at: F.struct(F.substring(text, at, F.lit(PIECE_CHARS)).alias("a"),
                                                     F.lit(None).cast("string").alias("b")))
    return F.when(F.length(text) < SHORT_CHARS, pieces)


def terms(words: Column, pieces: Column) -> Column:
    """Pairs (a, b) of neighbouring words; the last word stands alone in ``a``.  The
    pieces of a short text follow."""
    pairs = F.arrays_zip(words.alias("a"), F.slice(words, 2, F.size(words)).alias("b"))
    return F.when(pieces.isNull(), pairs).otherwise(F.concat(pairs, pieces))


def fingerprints(texts: DataFrame) -> DataFrame:
    """``texts`` with the fingerprint of its column ``text`` as four integers, ``bits``,
    in its place.  The other columns tell the texts apart."""
    keys = [c for c in texts.columns if c != "text"]
    weight = F.when(F.col("term.b").isNull(), PIECE_WEIGHT).otherwise(PAIR_WEIGHT).cast("long")
    # As columns of their own, words are split once, and no lambda keeps the explode from being compiled.
    cut = texts.select(*keys, F.split("text", "[\\x20\\x09-\\x0D]+").alias("words"), short_pieces(F.col("text")).alias("pieces"))
    voting = (cut.select(*keys, F.posexplode(terms(F.col("words"), F.col("pieces"))).alias("at", "term"))
                 .select(*keys, F.floor(F.col("at") / PART_TERMS).alias("part"), weight.alias("weight"),
                         *[F.xxhash64(F.lit(k), "term.a", "term.b").alias(f"h{k}") for k in range(HASHES)]))
    sums = [F.sum(F.shiftrightunsigned(f"h{k}", bit).bitwiseAND(F.lit(ONE_IN_EACH_LANE)) * F.col("weight")).alias(f"s{k}_{bit}")
            for k in range(HASHES) for bit in range(LANE_BITS)]
    parts = voting.groupBy(*keys, "part").agg(F.sum("weight").alias("weight"), *sums)
    packed = F.array(*[f"s{k}_{bit}" for k in range(HASHES) for bit in range(LANE_BITS)])
    counted = parts.select(*keys, F.struct("weight", packed.alias("sums")).alias("part")).groupBy(*keys).agg(F.collect_list("part").alias("parts"))
    total = F.aggregate("parts", F.lit(0).cast("long"), lambda held, part: held + part["weight"])

    def votes(lane: int) -> Column:
        """How much weight is for each bit of this lane, over all parts."""
        none = F.array_repeat(F.lit(0).cast("long"), HASHES * LANE_BITS)
        return F.aggregate("parts", none, lambda held, part: F.zip_with(
            held, part["sums"], lambda a, b: a + F.shiftrightunsigned(b, LANE_BITS * lane).bitwiseAND(F.lit((1 << LANE_BITS) - 1))))

    won = F.transform(F.concat(*[votes(lane) for lane in range(LANES)]), lambda n: F.when(2 * n > F.col("total"), "1").otherwise("0"))
    whole = counted.withColumn("total", total).select(*keys, F.array_join(won, "").alias("won"))
    return whole.select(*keys, F.array(*[F.conv(F.substring("won", 64 * k + 1, 64), 2, -10).cast("long")
                                         for k in range(BITS // 64)]).alias("bits"))


def as_text(bits: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(bits[k]), 16, "0") for k in range(BITS // 64)]))


def difference(one: Column, other: Column) -> list[Column]:
    """The bits in which two fingerprints differ, as four integers."""
    return [one[k].bitwiseXOR(other[k]) for k in range(BITS // 64)]


def distance(one: Column, other: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return reduce(Column.__add__, map(F.bit_count, difference(one, other)))


def likeness(one: Column, other: Column) -> Column:
    """The cosine of the angle between the texts' terms, as the differing bits tell
    it: 1 for equal fingerprints, about 0 for unrelated texts."""
    return F.greatest(F.cos(distance(one, other) * (math.pi / BITS)), F.lit(0.0))


def blocks(bits: list[Column], count: int) -> Column:
    """A fingerprint cut into ``count`` blocks of nearly equal length, as integers."""
    digits = F.concat(*[F.lpad(F.bin(part), 64, "0") for part in bits])
    edges = [BITS * k // count for k in range(count + 1)]
    return F.array(*[F.conv(F.substring(digits, a + 1, b - a), 2, -10).cast("long") for a, b in zip(edges, edges[1:])])


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(query, found, distance): all fingerprints of ``prints`` that differ from one of
    ``queries`` in at most ``radius`` bits, itself included.  Both tables hold
    different fingerprints in a column ``bits``."""
    def tables(rows: DataFrame, name: str) -> DataFrame:
        cut = blocks([F.col("bits")[k] for k in range(BITS // 64)], radius + 1)
        return rows.select(F.col("bits").alias(name), F.posexplode(cut).alias("table", "block"))

    # A pair that agrees in several blocks counts in the first of their tables.
    query, found = F.col("query"), F.col("found")
    agreeing = F.array_position(blocks(difference(query, found), radius + 1), 0) - 1
    return (tables(queries, "query").join(tables(prints, "found"), ["table", "block"])
                .withColumn("distance", distance(query, found)).filter(F.col("distance") <= radius)
                .filter(agreeing == F.col("table")).select("query", "found", "distance"))


def document_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, id, text_key, text); id and text_key are never null and tell different
    rows apart."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("doc_id", "text").alias("text_key"), "text")


def half_replaced(rows: DataFrame, line: DataFrame, count: int) -> DataFrame:
    """Each text's edited form: its second half makes way for the start of the next
    document's text.  ``line`` numbers the rows from 1, and the last borrows from the first."""
    half = F.floor(F.col("n_chars") / 2)
    lent = (line.select(F.col("id").alias("to_id"), F.col("text_key").alias("to_key"), half.alias("half"),
                        (F.col("place") % max(count, 1) + 1).alias("place"))
                .join(line.select("place", *ROW), "place"))
    start = rows.join(lent, ROW).select(F.col("to_id").alias("id"), F.col("to_key").alias("text_key"), "half",
                                        F.substring("text", F.lit(1), F.col("half").cast("int")).alias("start"))
    kept = F.substring("text", F.lit(1), (F.length("text") - F.col("half")).cast("int"))
    return rows.join(start, ROW).select(*ROW, "text", F.concat(kept, "start").alias("edited"))


def edit_fingerprints(docs: DataFrame, folder: str, asks: Column, radius: int = RADIUS) -> DataFrame:
    """How well fingerprints tell an edited text from an unrelated one.

    One row for each document: its fingerprint, that of its text with the second half
    replaced by the next document's start (in descending doc_id order), and their
    likeness; ``near_next`` is the likeness to the next document.  Rows that ``asks``
    picks also have the number of documents within the radius, themselves included.
    """
    rows = document_rows(docs)
    sized = (rows.select("doc_id", *ROW, F.length("text").cast("long").alias("n_chars"))
                 .groupBy("doc_id", *ROW, "n_chars").agg(F.count("*").alias("copies"))
                 .withColumn("missing", F.col("doc_id").isNull()).withColumn("order", F.bitwise_not("id")))
    line = stored(index_rows(sized, ["missing", "order", "text_key"], "place", f"{folder}/order"), f"{folder}/line")
    count, copies = line.agg(F.count("*"), F.max("copies")).first()
    if (copies or 1) > 1:
        rows = rows.dropDuplicates(ROW)
    both = half_replaced(rows.drop("doc_id"), line, count)
    texts = both.select(*ROW, F.sha2("edited", 256).alias("edited_sha256"),
                        F.explode(F.array(F.struct(F.lit(False).alias("is_edited"), "text"),
                                          F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("version"))
    prints = stored(fingerprints(texts.select(*ROW, "edited_sha256", "version.*")), f"{folder}/fingerprints")
    release_shuffles(docs.sparkSession)
    own = prints.filter("NOT is_edited").select(*ROW, "edited_sha256", "bits")
    edited = prints.filter("is_edited").select(*ROW, F.col("bits").alias("edited_bits"))
    placed = stored(line.join(own, ROW).join(edited, ROW), f"{folder}/placed")
    following = placed.select(F.when(F.col("place") == 1, count).otherwise(F.col("place") - 1).alias("place"), F.col("bits").alias("next_bits"))
    different = placed.groupBy("bits").agg(F.sum("copies").alias("held"))
    near = (within_radius(placed.filter(asks).select("bits").distinct(), different, radius)
            .join(different.withColumnRenamed("bits", "found"), "found").groupBy(F.col("query").alias("bits")).agg(F.sum("held").alias("n_near")))
    return (placed.join(following, "place").join(near, "bits", "left")
                  .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
                  .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("bits")).alias("fingerprint"),
                          as_text(F.col("edited_bits")).alias("edited_fingerprint"),
                          likeness(F.col("bits"), F.col("edited_bits")).alias("near_edited"),
                          likeness(F.col("bits"), F.col("next_bits")).alias("near_next"),
                          F.when(asks, F.col("n_near")).alias("n_near")))
