"""Drawing the documents that look most like a target collection.

Every run of one to three words falls into one of 10,000 buckets.  A bucket gains
weight when it is more common in the target than among the documents.  A document
weighs the gains of all its runs, and adding Gumbel noise to that weight turns
the highest scores into a random draw in proportion to importance.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.frames import free_names, load, written
from logweave.operators.ranking import sort_with_position

BUCKETS = 10_000
LONGEST_RUN = 3
# Every byte of a text in UTF-8: A-Z in lower case, other ASCII signs than digits and letters blank.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
SLICE_BYTES = 1 << 20


def _slices(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded size."""
    clean, at = text.translate(WORD_BYTES), 0
    while at < len(clean):
        end = clean.find(b" ", at + SLICE_BYTES)
        end = len(clean) if end < 0 else end
        yield clean[at:end].split()
        at = end


def run_hashes(words: list[bytes], before: list[bytes]) -> Iterator[Iterable[int]]:
    """Hashes of the runs of one, two and three words that end in ``words``, which follow ``before``.

    A run's hash continues that of the run without its last word.
    """
    words = before + words
    hashes = list(map(crc32, words))
    yield hashes[len(before):]
    spaced = [b" " + w for w in words]
    for longer in range(1, LONGEST_RUN):
        hashes = list(map(crc32, spaced[longer:], hashes))
        yield hashes[max(len(before) - longer, 0):]


def run_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Numbers of words and buckets of the runs that end in them, slice by slice of a text."""
    before: list[bytes] = []
    for words in _slices(text):
        runs = np.fromiter(chain.from_iterable(run_hashes(words, before)), np.int64)
        yield len(words), runs % BUCKETS
        before = (before + words)[1 - LONGEST_RUN:]


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[int] = Counter()
    for batch in batches:
        for text in batch.column(0):
            for _, buckets in run_buckets(text.as_py() or b""):
                counts.update(buckets.tolist())
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())],
                                     ["bucket", "n"])


def bucket_counts(texts: DataFrame, text_col: str = "text") -> list[int]:
    """Runs of all texts in each bucket; every task adds up its own before the shuffle."""
    counts = texts.select(F.col(text_col).cast("binary")).mapInArrow(_bucket_counts, "bucket long, n long")
    found = dict(counts.groupBy("bucket").agg(F.sum("n")).collect())  # at most one row for each bucket
    return [found.get(b, 0) for b in range(BUCKETS)]


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """1000 times the logarithm of how much more common each bucket is in the target, rounded down."""
    all_source, all_target = float(sum(source) + len(source)), float(sum(target) + len(target))
    return [math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
            for s, t in zip(source, target)]


def gumbel(ident: object, seed: int) -> int:
    """Repeatable noise for a document: 1000 times a standard Gumbel value, rounded down."""
    digest = hashlib.sha256(f"{seed}:{'' if ident is None else ident}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def _scores(gains: list[int], seed: int):
    table = np.array(gains, np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for ident, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n_words = n_runs = weight = 0
                for words, buckets in run_buckets(text.as_py() or b""):
                    n_words, n_runs, weight = n_words + words, n_runs + len(buckets), weight + int(table[buckets].sum())
                rows.append((n_words, n_runs, weight, weight + gumbel(ident, seed)))
            numbers = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *numbers],
                                             [batch.schema.names[0], "n_words", "n_features", "weight", "score"])

    return score


def importance_ranks(docs: DataFrame, target: DataFrame, share: float = 0.05, min_words: int = 20, seed: int = 42,
                     id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """One row for each document: its id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``min_words`` words, the ``share`` with the
    highest scores get the ranks 1, 2, 3...; equal scores go by the smaller id.  The
    others have no rank.  NULL and empty texts have no words and weigh 0; repeated
    rows count and are drawn each by itself; a NULL id is hashed like an empty one.
    An empty target or table is allowed.  Other columns are not carried.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, target_col))
    kind = docs.schema[id_col].dataType.simpleString()
    scored = written(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary")).mapInArrow(
        _scores(gains, seed), f"id {kind}, n_words long, n_features long, weight long, score long"), "scores")
    fits = F.col("n_words") >= min_words
    drawn = int(Fraction(str(share)) * scored.where(fits).count())
    ranked = sort_with_position(scored, [fits.desc(), F.desc("score"), F.asc("id")], "rank", "long")
    return ranked.withColumn("rank", F.when(fits & (F.col("rank") <= drawn), F.col("rank"))) \
        .withColumnRenamed("id", id_col)


def draw_like(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The drawn documents with all their columns; rows that share a drawn id come together."""
    drawn = importance_ranks(docs, target, id_col=id_col, **options).where("rank is not null")
    name, = free_names(docs, "drawn")
    return docs.join(drawn.select(F.col(id_col).alias(name)), F.col(id_col).eqNullSafe(F.col(name)), "left_semi")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twentieth of all documents that looks most like the benchmark, and every document's score."""
    return importance_ranks(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark")).drop("n_words")
