"""Language identification by prediction by partial matching.

For each language, a byte context tree counts which byte followed each context
of up to ``order`` bytes in sample texts.  The statistics are then frozen.  A
byte costs ``-log2`` of its share in the longest known context; if that context
never saw it, the context's escape probability is paid and the next shorter one
is asked, down to a uniform byte.  The language with the shortest total code for
the whole text wins.

The tree is kept as one table for each context length: the code length, in every
language, of each byte string that any language has seen.

Defined cases: a text that is null or has no letter is ``und``, with score 0.
Ties go to the first language in alphabetical order.  Sample rows without text or
language are left out; without any sample row, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.tables import kept_rows, map_batches

ORDER = 4
SAMPLE_TEXTS = 400
UNKNOWN = "und"
BLOCK_BYTES = 1 << 18
# Letters in a known language take two to four bits a byte, foreign ones more than six.
FOREIGN_BITS = 6.0
PREDICTED = "doc_id long, lang_pred string, score double, bits_per_byte double"


def grams(data: np.ndarray, length: int) -> np.ndarray:
    """The number made of the last ``length`` bytes, at each byte."""
    codes = np.zeros(len(data), np.uint64)
    for back in range(length):
        codes[back:] |= data[:len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    return codes


def joined(texts: list[str], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, each after ``order`` line ends as its first context,
    and where each text begins and ends."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([len(r) + order for r in raw])
    data = np.frombuffer(b"".join([b"\n" * order + r for r in raw]), np.uint8)
    return data, ends - [len(r) for r in raw], ends


class CodeTable:
    """Code lengths by byte string, found through a direct table of slots."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        self.shift = np.uint64(64 - max(12, len(keys).bit_length() + 2))
        self.slots = np.zeros(1 << int(64 - self.shift), np.int32)
        self.slots[self.slot(keys)] = np.arange(len(keys))

    def slot(self, codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each code, and whether the table has it."""
        at = self.slots[self.slot(codes)]
        missed = np.flatnonzero(self.keys[at] != codes)
        # Another string took the slot, or the table lacks this one.
        at[missed] = np.minimum(np.searchsorted(self.keys, codes[missed]), len(self.keys) - 1)
        found = np.ones(len(codes), bool)
        found[missed] = self.keys[at[missed]] == codes[missed]
        return at, found


@dataclass
class ContextModel:
    languages: list[str]
    codes: list[CodeTable]      # by context length: bits of (context, byte)
    escapes: list[CodeTable]    # by context length: bits of leaving the context

    @property
    def order(self) -> int:
        return len(self.codes) - 1

    def bits(self, data: np.ndarray) -> np.ndarray:
        """Code length of each byte in each language, with the bytes before it
        as context."""
        return self._bits(grams(data, self.order + 1), self.order)

    def _bits(self, codes: np.ndarray, order: int) -> np.ndarray:
        if order < 0:
            return np.full((len(codes), len(self.languages)), 8, np.float32)
        codes = codes & np.uint64((1 << 8 * (order + 1)) - 1)
        at, found = self.codes[order].find(codes)
        bits = self.codes[order].values[at]
        new = np.flatnonzero(~found)
        if len(new):
            bits[new] = self._bits(codes[new], order - 1)
            context, known = self.escapes[order].find(codes[new] >> np.uint64(8))
            bits[new] += np.where(known[:, None], self.escapes[order].values[context], 0)
        return bits


def train(texts: dict[str, list[str]], order: int = ORDER) -> ContextModel:
    """Count the contexts of each language's sample texts and freeze them."""
    languages = sorted(texts)
    model = ContextModel(languages, [], [])
    samples = []
    for language in languages:
        data, starts, ends = joined(texts[language], order)
        within = np.zeros(len(data) + 1, np.int64)
        np.add.at(within, starts, 1)
        np.add.at(within, ends, -1)
        samples.append((data, np.cumsum(within)[:-1] > 0))
    for k in range(order + 1):
        counted = [np.unique(grams(data, k + 1)[inside], return_counts=True) for data, inside in samples]
        keys = np.unique(np.concatenate([c[0] for c in counted]))
        contexts = np.unique(keys >> np.uint64(8))
        counts, totals, kinds = (np.zeros((n, len(languages))) for n in (len(keys), len(contexts), len(contexts)))
        for column, (own, count) in enumerate(counted):
            counts[np.searchsorted(keys, own), column] = count
            context = np.searchsorted(contexts, own >> np.uint64(8))
            np.add.at(totals[:, column], context, count)
            np.add.at(kinds[:, column], context, 1)
        known = totals > 0
        weight = np.where(known, totals + kinds, 1)
        escape = np.where(known, -np.log2(np.where(known, kinds, 1) / weight), 0)
        context = np.searchsorted(contexts, keys >> np.uint64(8))
        shorter = model._bits(keys, k - 1)
        seen = counts > 0
        bits = np.where(seen, -np.log2(np.where(seen, counts, 1) / weight[context]), escape[context] + shorter)
        model.codes.append(CodeTable(keys, bits.astype(np.float32)))
        model.escapes.append(CodeTable(contexts, escape.astype(np.float32)))
    return model


def sample_texts(docs: DataFrame, learn_from: Column, texts: int = SAMPLE_TEXTS) -> dict[str, list[str]]:
    """At most ``texts`` whole texts of each language, chosen by a hash."""
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = docs.filter(learn_from & F.col("lang").isNotNull() & (F.length("text") > 0))
    chosen = usable.select("doc_id", "lang").withColumn("n", F.row_number().over(pick)).filter(F.col("n") <= texts)
    # A few hundred ids for each language: small enough to send everywhere.
    rows = usable.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text").toPandas()
    return {lang: group["text"].tolist() for lang, group in rows.groupby("lang")}


def word_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes are letters of words.  ASCII letters in one piece with a digit
    belong to a key or an identifier, not to a word."""
    space, small = data <= 32, data | 32
    first = np.flatnonzero(np.append(True, space[1:] != space[:-1]))
    coded = np.logical_or.reduceat((data >= 48) & (data <= 57), first)
    coded = np.repeat(coded, np.diff(np.append(first, len(data))))
    return (data >= 128) | ((small >= 97) & (small <= 122) & ~coded)


def total_bits(model: ContextModel, data: np.ndarray, starts: np.ndarray,
               ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code length of each text in each language, the same for its words' letters
    alone, and the number of these; worked out a block at a time."""
    width, letters = len(model.languages), word_letters(data)
    total = np.zeros((len(starts), 2 * width + 1))
    # Even stretches are texts; odd ones lie between them and are left out.
    edges = np.stack([starts, ends], axis=1).ravel()
    for at in range(model.order, len(data), BLOCK_BYTES):
        block = data[at - model.order:at + BLOCK_BYTES]
        bits = model.bits(block)[model.order:]
        letter = letters[at:at + len(bits), None].astype(np.float32)
        bits = np.concatenate([bits, bits * letter, letter], axis=1)
        stretch = np.searchsorted(edges, np.arange(at, at + len(bits)), side="right") - 1
        first = np.flatnonzero(np.append(True, stretch[1:] != stretch[:-1]))
        sums, own = np.add.reduceat(bits, first, axis=0, dtype=np.float64), stretch[first]
        total[own[own % 2 == 0] // 2] += sums[own % 2 == 0]
    return total[:, :width], total[:, width:-1], total[:, -1]


def judge(model: ContextModel | None, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Language, its posterior probability, its bits per byte and those per byte of
    the words' letters, by text.  Without such letters the last two are the same."""
    languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    rates, letter_rates = np.full((2, len(texts)), 8.0)
    rows = [n for n, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
    if rows:
        data, starts, ends = joined([texts[n] for n in rows], model.order)
        total, in_letters, letters = total_bits(model, data, starts, ends)
        least, best = total.min(axis=1), total.argmin(axis=1)
        scores[rows] = 1 / np.exp2(np.maximum(least[:, None] - total, -1000)).sum(axis=1)
        rates[rows] = least / (ends - starts)
        letter_rates[rows] = np.where(letters > 0, in_letters[np.arange(len(rows)), best] / np.maximum(letters, 1), rates[rows])
        for n, language in zip(rows, best):
            languages[n] = model.languages[language]
    return languages, scores, rates, letter_rates


def predicted(docs: DataFrame, model: ContextModel | None) -> DataFrame:
    """For each document the language with the shortest code, its posterior
    probability among the model's languages and its bits per byte."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A hundred texts at a time keep the tables of code lengths small.
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                columns = map(pa.array, judge(shared.value, part.column(1).to_pylist())[:3])
                yield pa.RecordBatch.from_arrays([part.column(0), *columns],
                                                 names=["doc_id", "lang_pred", "score", "bits_per_byte"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, PREDICTED)


def recognised_documents(docs: DataFrame, model: ContextModel | None, most_bits: float = FOREIGN_BITS) -> DataFrame:
    """The rows of ``docs``, all columns, in one of the model's languages: those
    with letters whose code takes at most ``most_bits`` bits a byte.  Numbers and keys
    do not count, as they look the same in every language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def known(texts: list[str | None]) -> list[bool]:
        languages, _, _, rates = judge(shared.value, texts)
        return [language != UNKNOWN and rate <= most_bits for language, rate in zip(languages, rates)]

    return kept_rows(docs, known)


def fit(docs: DataFrame, learn_from: Column, order: int = ORDER) -> ContextModel | None:
    texts = sample_texts(docs, learn_from)
    return train(texts, order) if texts else None
