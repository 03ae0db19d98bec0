"""Document quality from a small convolutional network over bytes.

Each byte has a learned vector; one more input tells whether the four bytes that
end there also stood a short way before, which shows stuttering text.  Learned
filters slide over the text in overlapping chunks of bytes that cover all of it.
Each filter keeps its largest answer over the document, and a hidden layer
combines these into one probability.

Training needs gradients only where a filter had its largest answer, so it is
quick even over whole documents.

Defined cases: a null or empty text is scored as one chunk of padding.  Sample
rows without label or text are left out; without any, every score is 1, so that
nothing is rejected unseen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.tables import kept_rows, map_batches

CHUNK, STEP = 16, 8
DIMENSIONS, FILTERS, HIDDEN = 8, 48, 16
SAMPLE_TEXTS = 2000
BATCHES = 320
PREDICTED_GOOD = 0.3
NEAREST, FARTHEST = 2, 24
BLOCK_CHUNKS = 1 << 14


def chunk_inputs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and repeat flags of each chunk (rows of ``CHUNK``), and the first
    chunk of each text."""
    bytes_of, starts, count = [], [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass")
        chunks = max(1, -(-(len(raw) - CHUNK) // STEP) + 1)
        bytes_of.append(raw + bytes((chunks - 1) * STEP + CHUNK - len(raw) + STEP))
        starts.append(count)
        # The bytes between two texts make one more chunk, which is left out.
        count += (len(bytes_of[-1])) // STEP
    data = np.frombuffer(b"".join(bytes_of) + bytes(CHUNK), np.uint8)
    four = sum(np.roll(data, back).astype(np.uint32) << np.uint32(8 * back) for back in range(4))
    repeats = np.zeros(len(data), bool)
    for back in range(NEAREST, FARTHEST + 1):
        repeats[back:] |= four[back:] == four[:-back]
    repeats &= data > 0
    rows = np.lib.stride_tricks.sliding_window_view(data, CHUNK)[::STEP][:count]
    flags = np.lib.stride_tricks.sliding_window_view(repeats, CHUNK)[::STEP][:count]
    return rows, flags, np.array(starts)


@dataclass
class ByteNetwork:
    vectors: np.ndarray     # (256, DIMENSIONS)
    filters: np.ndarray     # (CHUNK * (DIMENSIONS + 1), FILTERS)
    hidden: np.ndarray      # (FILTERS + 1, HIDDEN)
    output: np.ndarray      # (HIDDEN + 1,)

    def inputs(self, rows: np.ndarray, flags: np.ndarray) -> np.ndarray:
        return np.concatenate([self.vectors[rows].reshape(len(rows), -1), flags], axis=1, dtype=np.float32)

    def answers(self, rows: np.ndarray, flags: np.ndarray) -> np.ndarray:
        return self.inputs(rows, flags) @ self.filters

    def combine(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Features and hidden values, each with a constant, and probabilities."""
        one = np.ones((len(pooled), 1), np.float32)
        features = np.hstack([np.tanh(pooled), one])
        hidden = np.hstack([np.maximum(features @ self.hidden, 0), one])
        return features, hidden, 1 / (1 + np.exp(-np.clip(hidden @ self.output, -30, 30)))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        rows, flags, starts = chunk_inputs(texts)
        chunks = np.diff(np.append(starts, len(rows)))
        text = np.repeat(np.arange(len(texts)), chunks)
        between = np.zeros(len(rows), bool)
        between[(starts + chunks - 1)[chunks > 1]] = True
        pooled = np.full((len(texts), FILTERS), -np.inf, np.float32)
        for at in range(0, len(rows), BLOCK_CHUNKS):
            block = slice(at, at + BLOCK_CHUNKS)
            answers = self.answers(rows[block], flags[block])
            answers[between[block]] = -np.inf
            first = np.flatnonzero(np.append(True, text[block][1:] != text[block][:-1]))
            own = text[block][first]
            pooled[own] = np.maximum(pooled[own], np.maximum.reduceat(answers, first, axis=0))
        return self.combine(pooled)[2].astype(float)


def train(texts: list[str], labels: np.ndarray, batches: int = BATCHES, seed: int = 0) -> ByteNetwork:
    """Fit the network by Adam on ``batches`` batches of 32 whole texts."""
    draw = np.random.default_rng(seed)
    shapes = ((256, DIMENSIONS), (CHUNK * (DIMENSIONS + 1), FILTERS), (FILTERS + 1, HIDDEN), (HIDDEN + 1,))
    scales = (0.5, 0.1, 0.2, 0.2)
    weights = [draw.normal(0, s, shape).astype(np.float32) for s, shape in zip(scales, shapes)]
    net, moments = ByteNetwork(*weights), [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    turns = -(-32 * batches // len(texts))
    order = np.concatenate([draw.permutation(len(texts)) for _ in range(turns)])
    for step, chosen in enumerate(order[:32 * batches].reshape(-1, 32), 1):
        rows, flags, starts = chunk_inputs([texts[n] for n in chosen])
        answers, ends = net.answers(rows, flags), np.append(starts[1:], len(rows))
        best = np.stack([a + answers[a:max(a + 1, b - 1)].argmax(axis=0) for a, b in zip(starts, ends)])
        features, hidden, p = net.combine(answers[best, np.arange(FILTERS)])
        # Backwards from the log loss.
        d_out = ((p - labels[chosen]) / len(chosen)).astype(np.float32)
        d_hidden = np.outer(d_out, net.output[:-1]) * (hidden[:, :-1] > 0)
        d_pooled = (d_hidden @ net.hidden[:-1].T) * (1 - features[:, :-1] ** 2)
        used = best.ravel()
        inputs = net.inputs(rows[used], flags[used]).reshape(*best.shape, -1)
        d_filters = np.einsum("nf,nfi->if", d_pooled, inputs)
        d_inputs = d_pooled[:, :, None] * net.filters.T[None, :, :CHUNK * DIMENSIONS]
        d_vectors = np.zeros_like(net.vectors)
        np.add.at(d_vectors, rows[used].ravel(), d_inputs.reshape(-1, DIMENSIONS))
        for w, (m, v), g in zip(weights, moments, (d_vectors, d_filters, features.T @ d_hidden, hidden.T @ d_out)):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> ByteNetwork | None:
    """Train on at most ``sample`` labelled documents, chosen by a hash.
    ``labels`` has doc_id and quality (0 or 1); repeated labels are averaged."""
    chosen = (labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
                    .groupBy("doc_id").agg(F.avg("quality").alias("quality"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.filter(F.length("text") > 0).select("doc_id", "text").join(chosen, "doc_id")
                .orderBy("doc_id", "text").select("text", "quality").toPandas())
    return train(rows["text"].tolist(), rows["quality"].to_numpy(np.float32)) if len(rows) else None


def scored(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """(doc_id, score) with the probability of good quality."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A hundred texts at a time keep the chunks' answers small.
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores(net, part.column(1).to_pylist()))],
                                                 names=["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                       "doc_id long, score double")


def scores(net: ByteNetwork | None, texts: list[str | None]) -> np.ndarray:
    return net.scores(texts) if net else np.ones(len(texts))


def good_documents(docs: DataFrame, net: ByteNetwork | None, least: float = PREDICTED_GOOD) -> DataFrame:
    """The rows of ``docs``, all columns, of good quality."""
    return kept_rows(docs, lambda texts: scores(net, texts) >= least)
