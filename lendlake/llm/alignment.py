"""Which tokens of two tokenizers cover the same text.

A byte-level vocabulary (A) and a piece vocabulary (B) cut the same bytes, a space
and the text.  Where a token of A and one of B end at the same byte, both token
sequences are cut; the tokens between two cuts form a *group*, and its last two
tokens are *linked*.

Most groups hold one token of each side.  Such a stretch keeps the distance between
the two positions, so it lies on a diagonal: the arrays of token ends are compared
there in steps that double while they agree and halve where they don't.  At the
first difference the side that is behind moves on until both ends meet, which gives
one irregular group and the next diagonal.

Two linked tokens end together, so the bytes of the shorter one end the longer one.
The vocabularies thus bound the number of different links, and the table of their
counts stays small on any corpus: it goes to every task.

Defined cases: a null or empty text has no tokens, nor has one whose pieces don't
join to the same bytes (the piece vocabulary turns some characters into others).
Very long texts are aligned whole; repeated rows and rows without doc_id count each.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.byte_ranks import rank_encoder
from lendlake.llm.tables import in_slices, map_batches, stored

BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>").fullmatch
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
Run = tuple[int, int, int]


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both arrays of the ends that they share; the last ends are equal.
    Both arrays ascend."""
    a, b = ends_a.astype("<u8").tobytes(), ends_b.astype("<u8").tobytes()
    at_a, at_b = memoryview(a).cast("Q"), memoryview(b).cast("Q")
    runs: list[Run] = []        # first position in a, distance to that in b, length
    one, shift, count = 0, 0, len(at_a)
    while one < count:
        start, step, grows = one, 1, True
        while step:
            other = one + shift
            if a[8 * one:8 * (one + step)] == b[8 * other:8 * (other + step)]:
                one = min(one + step, count)
                grows = grows and one < count
            else:
                grows = False
            step = 2 * step if grows else step // 2
        if one > start:
            runs.append((start, shift, one - start))
        if one < count:
            other = one + shift
            end_a, end_b = at_a[one], at_b[other]
            while end_a != end_b:
                if end_a < end_b:
                    one += 1
                    end_a = at_a[one]
                else:
                    other += 1
                    end_b = at_b[other]
            shift = other - one
            runs.append((one, shift, 1))
            one += 1
    first, shifts, length = np.array(runs, np.int64).reshape(-1, 3).T
    found = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
    return found, found + np.repeat(shifts, length)


class Aligner:
    """Both vocabularies, with the bytes of their tokens."""

    def __init__(self, path_a: str, path_b: str):
        self.encoder = rank_encoder(path_a, read_special=False)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=path_b)
        pieces = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        self.bytes_b = [bytes.fromhex(m[1]) if (m := BYTE_PIECE(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.bytes_a = [b""] * (max(self.encoder.ranks.values()) + 1)
        for token, n in self.encoder.ranks.items():
            self.bytes_a[n] = token
        self.length_a, self.length_b = (np.array(list(map(len, t)), np.int64) for t in (self.bytes_a, self.bytes_b))
        self.size = max(len(self.bytes_a), len(self.bytes_b))
        # Every id as text before each of the three signs that may follow it.
        self.signed = np.array([f"{n}{sign}" for sign in ",|;" for n in range(self.size)], object)

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of A and B; none if either doesn't join to a space and the text."""
        whole = " " + text if text else ""
        a, b = self.encoder.encode(whole).astype(np.int64), self.pieces.encode(text or "")
        for ids, table in ((a.tolist(), self.bytes_a), (b, self.bytes_b)):
            if b"".join([table[n] for n in ids]) != whole.encode():
                return np.empty(0, np.int64), np.empty(0, np.int64)
        return a, np.array(b, np.int64)

    def described(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """All groups as text, such as ``5,7|6;8|9,4``."""
        text = np.empty(len(a) + len(b), np.int64)
        sign_a, sign_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        sign_a[last_a], sign_b[last_b] = 1, 2
        group_a, group_b = np.cumsum(sign_a) - sign_a, (np.cumsum(sign_b) - sign_b) // 2
        # Before a token of A come the B tokens of earlier groups; before one of B, also its own group's A tokens.
        text[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = a + self.size * sign_a
        text[np.arange(len(b)) + last_a[group_b] + 1] = b + self.size * sign_b
        return "".join(self.signed[text].tolist())[:-1]

    def row(self, text: str | None) -> tuple[int, int, int, str, bytes]:
        """The values of ``ALIGNED`` after the doc_id."""
        a, b = self.tokens(text)
        if not len(a):
            return 0, 0, 0, "", b""
        last_a, last_b = common_ends(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]))
        digest = hashlib.sha256(self.described(a, b, last_a, last_b).encode()).hexdigest()
        return len(a), len(b), len(last_a), digest, (a[last_a] << 32 | b[last_b]).astype("<i8").tobytes()


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner for each worker process."""
    return Aligner(path_a, path_b)


def aligned(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Groups and links of each document; ``links`` packs one 64-bit integer for each
    link, the id of A in its upper half and that of B in its lower one."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = aligner(path_a, path_b).row
        for batch in in_slices(batches, 500):
            rows = [(doc_id, *row(text)) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns))]
            if rows:
                types = [*[pa.int64()] * 4, pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=[c.split()[0] for c in ALIGNED.split(", ")])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), align, ALIGNED)


def summed(links: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different links, in order, and their counts together."""
    links, place = np.unique(links, return_inverse=True)
    return links, np.bincount(place, counts, len(links)).astype(np.int64)


def link_counts(links: DataFrame) -> DataFrame:
    """(link, count): how often each link occurs in the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in in_slices(batches, 500):
            here = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i8")
            found = summed(np.append(found[0], here), np.append(found[1], np.ones(len(here), np.int64)))
        yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["link", "count"])

    return (links.select("links").mapInArrow(count, "link long, count long")
                 .groupBy("link").agg(F.sum("count").alias("count")))


def weighed(rows: DataFrame, links: np.ndarray, counts: np.ndarray) -> DataFrame:
    """``rows`` of ``aligned`` with their links' counts.  ``links`` ascends."""
    highest = np.zeros(int((links & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, links & 0xFFFFFFFF, counts)
    best = counts == highest[links & 0xFFFFFFFF]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 500):
            held = [np.searchsorted(links, np.frombuffer(b, "<i8")) for b in batch.column("links").to_pylist()]
            new = {"n_links": list(map(len, held)), "n_best": [int(best[h].sum()) for h in held],
                   "count_sum": [int(counts[h].sum()) for h in held]}
            names = [c.split()[0] for c in COUNTED.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(new[n], pa.int64()) if n in new else batch.column(n) for n in names], names=names)

    return rows.mapInArrow(weigh, COUNTED)


def token_alignment(docs: DataFrame, folder: str, path_a: str, path_b: str) -> DataFrame:
    """One row for each document: its tokens in both vocabularies, its groups and
    links, how many links are their B token's most frequent one in the corpus (ties
    included), and the corpus-wide counts of its links, added up."""
    rows = stored(aligned(docs, path_a, path_b), f"{folder}/aligned")
    found = link_counts(rows).orderBy("link").toPandas()
    return weighed(rows, found["link"].to_numpy(np.int64), found["count"].to_numpy(np.int64))
