"""Byte-pair encoding over a trie of distinct words, and decoding.

Greedy merging has a useful property: the encoding of a prefix fixes the
encoding of the next longer one but for its last token.  The last token of a
prefix is the one vocabulary entry that ends it and that merging would keep
apart from the last token of what lies before it.  So one token for each trie
node is enough to encode every word through that node.

The distinct new words of a batch are sorted, which is the order of a depth-first
walk of their trie: the states of the shared prefix are kept from one word to
the next, and each node is worked out once.  Ids equal those of the
``tokenizers`` library for a byte-level vocabulary with
``add_special_tokens=False``; its special tokens are recognised inside a text.

Defined cases: a null text counts as empty and has no ids.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.tables import map_batches
from lendlake.llm.words import SYMBOLS

# How a byte-level vocabulary cuts text before merging.
UNITS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+").findall
SPACE_RUN = re.compile(r"\s\s").search
REMEMBERED = 1_200_000
NEVER = float("inf")


class TrieEncoder:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        byte_of = {ord(s): b for b, s in SYMBOLS.items()}
        names = stored["model"]["vocab"]
        self.bytes_of = {i: name.translate(byte_of).encode("latin-1") for name, i in names.items()}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.bytes_of |= {i: name.encode() for name, i in self.special.items()}
        self.id_of = {b: i for i, b in self.bytes_of.items() if i not in self.special.values()}
        self.longest = max(map(len, self.id_of))
        self.decimal = {i: str(i) for i in self.bytes_of}
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        self.rank = {(names[a], names[b]): n for n, (a, b) in enumerate(merges)}
        self.made_of = {names[a + b]: (names[a], names[b], n) for n, (a, b) in reversed(list(enumerate(merges)))}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        self.apart: dict[int, bool] = {}
        self.whole: dict[int, bool] = {}
        self.edges: tuple[dict[int, list], dict[int, list]] = {}, {}
        self.words: dict[str, bytes] = {}    # " " + word
        self.units: dict[str, bytes] = {}    # exactly this text

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that successively hold the first (side 0) or last (side 1)
        byte of ``token`` while it is merged, each with the rank of the merge
        that ends it."""
        known = self.edges[side].get(token)
        if known is None:
            parts = self.made_of.get(token)
            known = [(token, NEVER)]
            if parts:
                *shorter, (inner, _) = self.edge(parts[side], side)
                known = [*shorter, (inner, parts[2]), *known]
            self.edges[side][token] = known
        return known

    def joined(self, left: int, right: int) -> tuple[int, int] | None:
        """The two tokens by which merging ``left + right`` from bytes first joins
        them; None if they stay apart."""
        lefts, rights, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            rank = self.rank.get((a, b), NEVER)
            # Of equal merges the leftmost goes first.
            if rank < a_ends and rank <= b_ends and rank < NEVER:
                return a, b
            if a_ends == b_ends == NEVER:
                return None
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def is_whole(self, token: int) -> bool:
        """Whether merging the bytes of ``token`` ends in ``token`` itself: its two
        parts must come about first, and then join."""
        known = self.whole.get(token)
        if known is None:
            left, right, _ = self.made_of.get(token, (None, None, None))
            known = self.whole[token] = left is None or (
                self.is_whole(left) and self.is_whole(right) and self.joined(left, right) == (left, right))
        return known

    def follows(self, left: int, token: int) -> bool:
        """Whether ``token`` can be the next one after ``left``, or the first after -1."""
        return self.is_whole(token) and (left < 0 or self.joined(left, token) is None)

    def last_token(self, word: bytes, end: int, last: list[int], likely: int) -> tuple[int, int]:
        """The last token of ``word[:end]`` and its start, given the last tokens of
        all shorter prefixes.  Exactly one start is right; most often it is
        ``likely``, that of the shorter prefix's last token, or a later one."""
        token_at, known = self.id_of.get, self.apart.get
        for start in chain(range(likely, end), range(likely - 1, max(0, end - self.longest) - 1, -1)):
            token = token_at(word[start:end])
            if token is None:
                continue
            pair = last[start] << 32 | token
            kept = known(pair)
            if kept is None:
                kept = self.apart[pair] = self.follows(last[start], token)
            if kept:
                return token, start
        raise ValueError(f"the vocabulary lacks a byte of {word!r}")

    def walk(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Ids of each word, in the order of a depth-first walk of their trie."""
        token_at, known = self.id_of.get, self.apart.get
        # By prefix length: its last token and where that starts.
        before, last, starts = b"", [-1], [0]
        for word in sorted(words):
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], starts[shared + 1:]
            start = starts[shared]
            for end in range(shared + 1, len(word) + 1):
                # Most bytes lengthen the last token; the others need a search.
                token = token_at(word[start:end])
                if token is None or not known(last[start] << 32 | token):
                    token, start = self.last_token(word, end, last, start)
                last.append(token)
                starts.append(start)
            ids, end = [], len(word)
            while end:
                ids.append(last[end])
                end = starts[end]
            before = word
            yield word, ids[::-1]

    def cut(self, text: str) -> tuple[list[str], list[str]]:
        """``text`` as exact units and, after them, words that follow a space."""
        if "<|" in text or SPACE_RUN(text) or text[-1:].isspace():
            return [u for piece in self.split_special(text) if piece
                    for u in ([piece] if piece in self.special else UNITS(piece))], []
        first, *words = text.split(" ")
        return UNITS(first), words

    def learn(self, plans: list[tuple[list[str], list[str]]]) -> None:
        """Encode the words and units of ``plans`` that are new."""
        if len(self.words) > REMEMBERED:
            self.words = {}
        if len(self.units) > REMEMBERED:
            self.units = {}
        if len(self.apart) > 4 * REMEMBERED:
            self.apart = {}
        self.units.update((s, array("I", [i]).tobytes()) for s, i in self.special.items())
        words = {w for _, rest in plans for w in rest if w not in self.words}
        exact = {u for units, _ in plans for u in units if u not in self.units}
        # Plain letters are one unit with the space before them.
        cuts = {w: [" " + w] if w.isascii() and w.isalpha() else UNITS(" " + w) for w in words}
        new = {u for own in cuts.values() for u in own if u not in self.units} | exact
        self.units.update((word.decode(), array("I", ids).tobytes())
                          for word, ids in self.walk([u.encode() for u in new]))
        ids_of = self.units.__getitem__
        self.words.update((w, b"".join(map(ids_of, own))) for w, own in cuts.items())

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Native unsigned 32-bit ids of each text."""
        plans = [self.cut(text or "") for text in texts]
        self.learn(plans)
        unit, word = self.units.__getitem__, self.words.__getitem__
        return [b"".join(map(unit, exact)) + b"".join(map(word, rest)) for exact, rest in plans]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def trie_encoder(path: str) -> TrieEncoder:
    """One encoder for each worker process and vocabulary file."""
    return TrieEncoder(path)


def _batch_function(step, names: list[str], types: list[pa.DataType]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Few texts at a time: their ids take more room than the texts.
            for at in range(0, batch.num_rows, 1000):
                columns = step(*[c.to_pylist() for c in batch.slice(at, 1000).columns])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
    return run


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, ids) for each document."""
    def step(doc_ids, texts):
        return doc_ids, [memoryview(ids).cast("I").tolist() for ids in trie_encoder(vocabulary).encode_batch(texts)]

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                       _batch_function(step, ["doc_id", "ids"], [pa.int64(), pa.list_(pa.int64())]),
                       "doc_id long, ids array<long>")


def decoded(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, text) from (doc_id, ids); null ids give an empty text."""
    def step(doc_ids, ids):
        return doc_ids, [trie_encoder(vocabulary).decode(i or []) for i in ids]

    return map_batches(tokens.select("doc_id", "ids"),
                       _batch_function(step, ["doc_id", "text"], [pa.int64(), pa.string()]), "doc_id long, text string")


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """For each document the number of its ids, the SHA-256 of the ids in
    decimal, joined by commas, and that of the text decoded from them."""
    def step(doc_ids, texts):
        encoder, counts, id_hashes, text_hashes = trie_encoder(vocabulary), [], [], []
        for ids in encoder.encode_batch(texts):
            ids = memoryview(ids).cast("I").tolist()
            counts.append(len(ids))
            id_hashes.append(hashlib.sha256(",".join(map(encoder.decimal.__getitem__, ids)).encode()).hexdigest())
            text_hashes.append(hashlib.sha256(encoder.decode(ids).encode()).hexdigest())
        return doc_ids, counts, id_hashes, text_hashes

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                       _batch_function(step, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                                       [pa.int64(), pa.int64(), pa.string(), pa.string()]),
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
