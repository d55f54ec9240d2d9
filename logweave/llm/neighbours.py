"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Each table cuts Gaussian projections into slots; a bucket is one combination of
slots.  The nearer a bucket lies to a query, the likelier it holds a neighbour, so
a query visits all buckets within a radius.  The radius is fitted on a bounded
sample of queries whose exact neighbours are known; where it would take in as
much as the whole table, every vector is compared.  Candidates are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logweave.llm.frames import load, partitions, written

TABLES = 2
SLOTS = 3.0  # about so many slots hold one projection
BUCKET_ROWS = 1000
MAX_FUNCTIONS = 8
SAMPLE_QUERIES = 64
SAMPLE_RECALL = 0.97
PART_ROWS = 20_000
SLOT_BITS = 7  # of a bucket's number, for each function
TABLE_BITS = SLOT_BITS * MAX_FUNCTIONS


def unit(v: np.ndarray, longest: float) -> np.ndarray:
    """Vectors scaled to at most length 1 and filled up to it, so that the largest
    inner product with a query is the smallest distance."""
    v = v / longest
    return np.hstack([v, np.sqrt(np.maximum(0, 1 - (v * v).sum(axis=1, keepdims=True)))])


@dataclass
class Hashing:
    """Projections (tables, functions, dimensions + 1), offsets, slot width and a query's squared radius in slots."""

    axes: np.ndarray
    offsets: np.ndarray
    width: float
    longest: float
    radius: float = np.inf

    @classmethod
    def draw(cls, dims: int, functions: int, longest: float, seed: int = 0) -> Hashing:
        rng = np.random.default_rng(seed)
        width = 4 / SLOTS / np.sqrt(dims)  # a unit vector's projection spreads over about four deviations
        tables = TABLES if functions else 1
        axes = rng.normal(0, 1 / np.sqrt(dims), (tables, functions, dims + 1))
        return cls(axes, rng.uniform(0, 1, (tables, functions)), width, longest)

    def places(self, v: np.ndarray, query: bool = False) -> np.ndarray:
        """Slot coordinates (n, tables, functions) before rounding."""
        if query:
            v = np.hstack([v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-300), np.zeros((len(v), 1))])
        else:
            v = unit(v, self.longest)
        return np.einsum("nd,tkd->ntk", v, self.axes) / self.width + self.offsets

    def buckets(self, v: np.ndarray) -> np.ndarray:
        """The number of each vector's bucket in every table (n, tables); the outermost slots hold all beyond them."""
        half = 1 << SLOT_BITS - 1
        slots = np.clip(np.floor(self.places(v)), -half, half - 1).astype(np.int64) + half
        out = np.zeros(slots.shape[:2], np.int64) + (np.arange(slots.shape[1]) << TABLE_BITS)
        for j in range(slots.shape[2]):
            out += slots[..., j] << SLOT_BITS * j
        return out

    def gaps(self, at: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Squared distances in slots from queries at ``at`` (n, tables, functions) to ``buckets`` (n or 1, m)."""
        query, table = np.arange(len(at))[:, None], buckets >> TABLE_BITS
        out = np.zeros((len(at), buckets.shape[1]))
        for j in range(at.shape[2]):
            slot = (buckets >> SLOT_BITS * j & (1 << SLOT_BITS) - 1) - (1 << SLOT_BITS - 1)
            low = slot - at[query, table, j]
            out += np.maximum(0, np.maximum(low, -low - 1)) ** 2
        return out


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
            k: int) -> list[np.ndarray]:
    """Each query's ``k`` best other vectors as columns (query id, id, score); ties go to the smaller id.

    Every product is summed in the same order, so equal vectors have equal scores.
    """
    out = []
    for i in range(0, len(queries), 256):
        scores = np.einsum("id,jd->ij", queries[i:i + 256], vectors)
        scores[query_ids[i:i + 256, None] == ids] = -np.inf
        if len(ids) > k:
            least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k, None]
        else:
            least = -np.inf
        q, v = np.nonzero((scores >= least) & (scores > -np.inf))
        out.append(best([query_ids[i + q], ids[v], scores[q, v]], k))
    return [np.concatenate(c) for c in zip(*out)]


def best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The ``k`` best distinct results of each query."""
    q, v, s = found
    order = np.lexsort((v, -s, q))
    q, v, s = q[order], v[order], s[order]
    new = np.ones(len(q), bool)
    new[1:] = (q[1:] != q[:-1]) | (v[1:] != v[:-1])
    q, v, s = q[new], v[new], s[new]
    first = np.searchsorted(q, q)
    keep = np.arange(len(q)) - first < k
    return [q[keep], v[keep], s[keep]]


def _search(k: int, hashing: Hashing):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if vectors.num_rows and queries.num_rows:
            v, ids, buckets = _matrix(vectors["v"]), vectors["id"].to_numpy(), vectors["bucket"].to_numpy()
            order = np.lexsort((ids, buckets))
            v, ids, buckets = v[order], ids[order], buckets[order]
            q, query_ids = _matrix(queries["v"]), queries["id"].to_numpy()
            at = hashing.places(q, query=True)
            pieces, size = [found], 0
            starts = np.flatnonzero(np.diff(buckets, prepend=-1))
            for lo, hi in zip(starts, np.append(starts[1:], len(buckets))):
                who = np.flatnonzero(hashing.gaps(at, buckets[None, lo:lo + 1])[:, 0] <= hashing.radius)
                if len(who):
                    pieces.append(nearest(q[who], query_ids[who], v[lo:hi], ids[lo:hi], k))
                    size += len(pieces[-1][0])
                if size > 2_000_000:
                    pieces, size = [best([np.concatenate(c) for c in zip(*pieces)], k)], 0
            found = best([np.concatenate(c) for c in zip(*pieces)], k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    return search


def placed_in(vectors: DataFrame, hashing: Hashing) -> DataFrame:
    """``vectors`` (id, v) with ``bucket``, one row for each table."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                buckets = pa.array(list(hashing.buckets(_matrix(b.column("v")))), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*b.columns, buckets], ["id", "v", "buckets"])

    return (vectors.mapInArrow(hashed, "id long, v array<double>, buckets array<long>")
            .select("id", "v", F.explode("buckets").alias("bucket")))


def fit_hashing(vectors: DataFrame, rows: int, longest: float, k: int) -> Hashing:
    """Hash functions for ``rows`` vectors, and how far from a query buckets are visited.

    The exact neighbours of at most SAMPLE_QUERIES vectors, found in one pass,
    tell which radius reaches SAMPLE_RECALL of them.  If its buckets hold as many
    rows as there are vectors, one table without a limit costs no more and misses nothing.
    """
    sample = vectors.orderBy(F.xxhash64("id")).limit(SAMPLE_QUERIES).toArrow()
    q, ids = _matrix(sample["v"]), sample["id"].to_numpy()
    functions = min(MAX_FUNCTIONS, max(0, round(np.log(rows / BUCKET_ROWS) / np.log(SLOTS))))
    hashing = Hashing.draw(q.shape[1], functions, longest)
    if not functions:
        return hashing

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            v, own = _matrix(b.column("v")), b.column("id").to_numpy()
            a, o, s = nearest(q, ids, v, own, k)
            at = np.argsort(own, kind="stable")
            rows_ = v[at[np.searchsorted(own, o, sorter=at)]]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(s), pa.array(list(rows_), pa.list_(pa.float64()))],
                                             ["q", "s", "v"])

    order = W.partitionBy("q").orderBy(F.desc("s"))
    near = (vectors.mapInArrow(exact, "q long, s double, v array<double>")
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).toArrow())
    asked = {i: n for n, i in enumerate(ids)}
    at = hashing.places(q, query=True)
    needed = hashing.gaps(at[[asked[i] for i in near["q"].to_pylist()]], hashing.buckets(_matrix(near["v"]))).min(axis=1)
    hashing.radius = float(np.quantile(needed, SAMPLE_RECALL, method="higher")) + 1e-9

    sizes = placed_in(vectors, hashing).groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).toArrow()
    buckets, held = sizes["bucket"].to_numpy(), sizes["n"].to_numpy()
    visited = np.mean([held[hashing.gaps(a[None], buckets[None])[0] <= hashing.radius].sum() for a in at])
    if visited >= rows:
        hashing.axes, hashing.offsets, hashing.radius = hashing.axes[:1], hashing.offsets[:1], np.inf
    return hashing


def search_neighbours(vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id",
                      vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``is_query`` holds.

    Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision.  Rows with a NULL id and vectors that are NULL,
    empty, all zero, of another length than most or hold NULL or non-finite values take no part.
    Ids are taken as unique; repeated rows count once.
    """
    v = F.col(vector_col).cast("array<double>")
    usable = (vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v"), F.expr(is_query).alias("asks"))
              .where("id is not null and v is not null and exists(v, x -> x <> 0)")
              .where("forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))
    usable = written(usable, "vectors")
    sizes = usable.groupBy(F.size("v").alias("d")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("squares")).orderBy(F.desc("n"), "d").first()
    if sizes is None:
        return usable.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"),
                             F.lit(0.0).alias("score"))
    usable = usable.where(F.size("v") == sizes.d)
    hashing = fit_hashing(usable.select("id", "v"), sizes.n, float(np.sqrt(sizes.squares)) * (1 + 1e-12), k)

    # Buckets are dealt over parts; one with many vectors fills several.
    placed = placed_in(usable.select("id", "v"), hashing)
    counts = placed.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).alias("shares"))
    counts = written(counts, "buckets")
    parts = max(partitions(vectors.sparkSession), TABLES * sizes.n // PART_ROWS)
    part = F.pmod(F.xxhash64("bucket", "share"), F.lit(parts)).alias("part")
    left = (placed.join(counts, "bucket").withColumn("share", F.pmod(F.xxhash64("id"), F.col("shares")))
            .select(part, "bucket", "id", "v"))
    dealt = (counts.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
             .select(part, "bucket").distinct().orderBy("part").toArrow())
    buckets, (used, starts) = dealt["bucket"].to_numpy(), np.unique(dealt["part"].to_numpy(), return_index=True)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every part that holds a bucket within its radius."""
        step = max(1, 2_000_000 // len(buckets))
        for b in batches:
            for i in range(0, b.num_rows, step):
                some = b.slice(i, step)
                near = hashing.gaps(hashing.places(_matrix(some.column("v")), query=True), buckets[None]) <= hashing.radius
                who, where = np.nonzero(np.logical_or.reduceat(near, starts, axis=1))
                for j in range(0, len(who), 10_000):
                    rows = some.take(pa.array(who[j:j + 10_000]))
                    yield pa.RecordBatch.from_arrays([pa.array(used[where[j:j + 10_000]]), *rows.columns], ["part", "id", "v"])

    right = usable.where("asks").select("id", "v").mapInArrow(sent, "part long, id long, v array<double>")
    found = left.groupBy("part").cogroup(right.groupBy("part")).applyInArrow(
        _search(k, hashing), "query_id long, vec_id long, score double").distinct()
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return search_neighbours(load(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")
