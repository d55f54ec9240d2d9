"""Document quality by a small convolutional network over bytes.

Filters slide over overlapping chunks that cover the whole text; each keeps its
strongest response in a chunk, and the mean over the chunks gives one
probability.  The network is trained from a bounded sample of labelled
documents and then scores every document where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.frames import free_names, load

WIDTH = 4  # bytes that a filter sees
CHUNK = 256
STEP = CHUNK - WIDTH + 1  # neighbouring chunks share the bytes of one filter
FILTERS = 8
MAX_EXAMPLES = 4000
CHUNKS_PER_EXAMPLE = 12
KEEP_FROM = 0.3
SLICE_BYTES = 1 << 20


def chunks(data: bytes) -> np.ndarray:
    """The overlapping chunks of a text, zero-padded at its end; one chunk at least."""
    n = max(1, -(-(len(data) - WIDTH + 1) // STEP))
    padded = np.zeros((n - 1) * STEP + CHUNK, np.uint8)
    padded[:len(data)] = np.frombuffer(data, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


@dataclass
class ByteNetwork:
    """``filters`` (WIDTH, 256, FILTERS) holds each filter's weight of a byte at a place."""

    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: float

    def features(self, x: np.ndarray) -> np.ndarray:
        """Max-pooled filter responses of chunks (n, CHUNK)."""
        # Two neighbouring bytes are one index, which halves the lookups.
        pair = x[:, :-1].astype(np.uint16) << 8 | x[:, 1:]
        a, b = ((f[0][:, None] + f[1][None]).reshape(-1, f.shape[-1]) for f in (self.filters[:2], self.filters[2:]))
        pooled = np.empty((len(x), a.shape[1]), np.float32)
        for i in range(0, len(x), 64):  # small blocks stay in the processor's cache
            p = pair[i:i + 64]
            pooled[i:i + 64] = (a.take(p[:, :-2], axis=0) + b.take(p[:, 2:], axis=0)).max(axis=1)
        return np.maximum(pooled + self.bias, 0)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """One probability for each text."""
        parts = [chunks(t) for t in texts]
        starts = np.cumsum([0, *map(len, parts)])[:-1]
        f = np.add.reduceat(self.features(np.concatenate(parts)), starts, axis=0)
        f /= np.array([len(p) for p in parts], np.float32)[:, None]
        return 1 / (1 + np.exp(-np.clip(f @ self.out + self.out_bias, -30, 30).astype(np.float64)))


def train(examples: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 32,
          rate: float = 0.01, seed: int = 0) -> ByteNetwork:
    """Fit the network by Adam; an example is a document's chunks (n, CHUNK)."""
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
              rng.normal(0, 0.5, FILTERS).astype(np.float32), np.zeros(1, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    places, step = np.arange(CHUNK - WIDTH + 1), 0
    for _ in range(epochs):
        order = rng.permutation(len(examples))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            x = np.concatenate([examples[i] for i in some])
            doc = np.repeat(np.arange(len(some)), [len(examples[i]) for i in some])
            share = (1 / np.bincount(doc))[doc].astype(np.float32)[:, None]
            filters, bias, out, out_bias = params
            response = sum(filters[j][x[:, places + j]] for j in range(WIDTH))
            best = response.argmax(axis=1)
            pooled = np.maximum(np.take_along_axis(response, best[:, None], axis=1)[:, 0] + bias, 0)
            f = np.zeros((len(some), FILTERS), np.float32)
            np.add.at(f, doc, pooled * share)
            p = 1 / (1 + np.exp(-np.clip(f @ out + out_bias, -30, 30)))
            error = ((p - labels[some]) / len(some)).astype(np.float32)
            back = (error[doc][:, None] * share * out) * (pooled > 0)
            grads = [np.zeros_like(filters), back.sum(axis=0), f.T @ error, error.sum(keepdims=True)]
            for j in range(WIDTH):
                byte = np.take_along_axis(x, best + j, axis=1)
                np.add.at(grads[0][j], (byte, np.arange(FILTERS)[None]), back)
            step += 1
            for p_, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p_ -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ByteNetwork(params[0], params[1], params[2], float(params[3][0]))


def _spread_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to CHUNKS_PER_EXAMPLE chunks of each text, spread evenly over all of it."""
    for b in batches:
        data = []
        for text in b.column(0).to_pylist():
            c = chunks((text or "").encode())
            picked = np.unique(np.linspace(0, len(c) - 1, CHUNKS_PER_EXAMPLE).astype(int))
            data.append(c[picked].tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(data, pa.binary()), b.column(1)], ["data", "label"])


def held_out(ident: Column) -> Column:
    """Whether a document belongs to the fifth that is kept for testing."""
    return F.crc32(ident.cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_examples: int = MAX_EXAMPLES) -> ByteNetwork | None:
    """A network from at most ``max_examples`` labelled documents outside the test fifth; None without any."""
    known = (labels.where(~held_out(F.col(id_col)) & F.col(label_col).isin(0, 1))
             .select(F.col(id_col).alias("known_id"), F.col(label_col).cast("int").alias("label")).distinct()
             .orderBy(F.xxhash64("known_id"), "label").limit(max_examples))
    rows = (docs.select(id_col, text_col).join(known, F.col(id_col) == F.col("known_id")).select(F.col(text_col), "label")
            .mapInArrow(_spread_chunks, "data binary, label int").toPandas())
    if rows.empty:
        return None
    rows = rows.sort_values(["data", "label"])  # the same rows train the same network
    return train([np.frombuffer(d, np.uint8).reshape(-1, CHUNK) for d in rows["data"]],
                 rows["label"].to_numpy(np.float32))


def score_quality(docs: DataFrame, model: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality from the whole text.

    NULL counts as empty.  Without a model every score is 0.5.  An input column
    named ``score`` is replaced; an empty table stays empty.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.5))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in texts:
            data = [(t or "").encode() for t in column]
            out, at = [], 0
            while at < len(data):
                end, size = at, 0
                while end < len(data) and (end == at or size + len(data[end]) <= SLICE_BYTES):
                    size += len(data[end])
                    end += 1
                out.append(model.score(data[at:end]))
                at = end
            yield pd.Series(np.concatenate(out) if out else [])

    return docs.withColumn("score", score(F.col(text_col)))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality network accepts."""
    (score,) = free_names(docs, "score")
    scored = score_quality(docs.select(F.struct("*").alias("row"), F.col("text")), fit_quality(docs, labels))
    return scored.withColumnRenamed("score", score).where(F.col(score) >= KEEP_FROM).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and whether it passes."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, load(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
