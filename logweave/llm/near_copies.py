"""Near duplicates: documents whose word 5-grams have a Jaccard similarity of 0.8 or more.

Documents with the same set of 5-grams are one node from the start.  Nodes that
agree in a band of MinHash values are candidates; their remaining values are
compared a few at a time, and a pair is dropped as soon as the posterior
probability that it reaches the threshold is below a tolerance.  What survives
is gathered into small groups, in which the 5-gram sets are compared exactly.
Pairs never leave a task: it returns one row for each node and its links.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.components import components
from logweave.llm.frames import load, partitions, written

WORDS = 5
THRESHOLD = 0.8
ROWS = 5
BANDS = 25
HASHES = ROWS * BANDS
STEP = 25  # values compared before each decision
TOLERANCE = 1e-4
GROUP = 512  # larger groups are compared part by part

_rng = np.random.default_rng(20)
_ODD = _rng.integers(0, 1 << 63, 300, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE, _GRAM = _ODD[:256], _ODD[256:256 + WORDS]
_BASE = int(_ODD[270])
_SLOPE = (_rng.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFT = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)[:, None]
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() or b == 95 for b in range(256)])
_OTHER_SIGNS = re.compile(r"[^\w\x00-\x7f]+")


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as far as needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = 1 << n.bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        return cls.up, cls.down


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of five words.

    Words are runs of letters, digits and underscores in lower case.  A text of
    one to four words has one hash for all of them; without a word it has none.
    """
    text = (text or "").lower()
    if not text.isascii():
        text = _OTHER_SIGNS.sub(" ", text)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _IN_WORD[data]
    edges = np.flatnonzero(np.diff(inside))
    if not len(edges):
        return np.empty(0, np.uint64)
    starts, ends = edges[::2], edges[1::2]
    up, down = _Powers.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=sums[1:])
    words = _mix((sums[ends] - sums[starts]) * down[starts])
    n = len(words) - WORDS + 1
    if n < 1:
        return _mix((words * _GRAM[:len(words)]).sum(keepdims=True, dtype=np.uint64))
    return np.unique(_mix(sum(words[j:j + n] * _GRAM[j] for j in range(WORDS))))


def minhashes(grams: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    x, out = (grams >> np.uint64(32)).astype(np.uint32), np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(x), 512):
        np.minimum(out, (x[None, i:i + 512] * _SLOPE + _SHIFT).min(axis=1), out=out)
    return out


def least_matches(threshold: float = THRESHOLD) -> list[tuple[int, int]]:
    """(values compared, matches below which a pair is dropped).

    With a uniform prior, the chance that the similarity is at least t after m
    matches in n is the binomial probability of at most m successes in n + 1.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        chance, m = 0.0, -1
        while chance < TOLERANCE:
            m += 1
            chance += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append((n, m))
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        nodes, bands, low = [], [], []
        for text in b.column("text"):
            grams = shingles(text.as_py())
            nodes.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None)
            h = minhashes(grams)
            bands.append(_mix((h.reshape(BANDS, ROWS) * _GRAM[:ROWS]).sum(axis=1, dtype=np.uint64)).view(np.int64))
            low.append((h >> np.uint32(12)).astype(np.uint8).tobytes())
        keys = pa.ListArray.from_arrays(np.arange(0, len(nodes) * BANDS + 1, BANDS, dtype=np.int32),
                                        np.concatenate(bands) if bands else np.empty(0, np.int64))
        yield pa.RecordBatch.from_arrays(
            [b.column("id"), b.column("text_key"), pa.array(nodes, pa.binary()), keys, pa.array(low, pa.binary())],
            ["id", "text_key", "node", "bands", "low"])


def _in_parts(members: DataFrame, key: str) -> DataFrame:
    """Members of each ``key``, at most about GROUP together: larger groups meet as pairs of parts."""
    sizes = members.groupBy(key).agg(F.count(F.lit(1)).alias("m")).where("m > 1")
    return (members.join(sizes, key)
            .withColumn("parts", F.ceil(F.col("m") / GROUP).cast("int"))
            .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("first", F.least("part", "other")).withColumn("second", F.greatest("part", "other"))
            .drop("m", "parts", "other"))


def _grouped(rows: DataFrame, key: str) -> DataFrame:
    group = [key, "first", "second"]
    return rows.repartition(partitions(rows.sparkSession), *group).sortWithinPartitions(*group)


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups with the first row of each, from rows sorted by group."""
    rest = None
    for b in batches:
        if not b.num_rows:
            continue
        t = pa.Table.from_batches([b])
        t = pa.concat_tables([rest, t]) if rest is not None else t
        columns = [t.column(c).to_numpy() for c in (key, "first", "second")]
        new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        if len(new):
            yield t.slice(0, new[-1]), np.concatenate([[0], new[:-1]])
            rest = t.slice(new[-1])
        else:
            rest = t
    if rest is not None:
        yield rest, np.zeros(1, np.int64)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row connected to each of ``n`` rows by the pairs ``a``, ``b``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _links(nodes: pa.ChunkedArray, root: np.ndarray) -> pa.RecordBatch:
    moved = np.flatnonzero(root != np.arange(len(root)))
    flat = nodes.combine_chunks()
    return pa.RecordBatch.from_arrays([flat.take(pa.array(moved)), flat.take(pa.array(root[moved]))], ["a", "b"])


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect the rows of each bucket whose MinHash values do not rule out the threshold."""
    steps = least_matches()
    for table, starts in _whole_groups(batches, "band"):
        n = table.num_rows
        low = np.frombuffer(b"".join(table.column("low").to_pylist()), np.uint8).reshape(n, HASHES)
        ends = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n)))
        partners, at, kept = ends - np.arange(n) - 1, 0, []
        while at < n:  # about two million pairs at a time
            upto = max(at + 1, int(np.searchsorted(np.cumsum(partners[at:]), 2_000_000)) + at)
            c = partners[at:upto]
            a = np.repeat(np.arange(at, at + len(c)), c)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(c) - c, c)
            same = np.zeros(len(a), np.int32)
            for done, least in steps:
                cols = slice(done - STEP, done)
                same += (low[a, cols] == low[b, cols]).sum(axis=1, dtype=np.int32)
                stay = same >= least
                a, b, same = a[stay], b[stay], same[stay]
            kept.append((a, b))
            at = upto
        yield _links(table.column("node"), _roots(n, *(np.concatenate(x) for x in zip(*kept))))


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of every two sets."""
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for c in range(0, len(values), 8192):
        lo, hi = np.searchsorted(column, [c, c + 8192])
        some = np.zeros((len(sets), min(8192, len(values) - c)), np.float32)
        some[row[lo:hi], column[lo:hi] - c] = 1
        out += some @ some.T
    return out


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact similarities in each group: every node's linked documents and its smallest linked row."""
    for table, starts in _whole_groups(batches, "root"):
        for lo, hi in zip(starts, np.append(starts[1:], table.num_rows)):
            t = table.slice(lo, hi - lo)
            sets = [np.frombuffer(g, np.uint64) for g in t.column("grams").to_pylist()]
            sizes, part = np.array([len(s) for s in sets]), t.column("part").to_numpy()
            common = _shared(sets)
            linked = common >= THRESHOLD * (sizes[:, None] + sizes - common) - 1e-6
            np.fill_diagonal(linked, False)
            if t.column("first")[0] != t.column("second")[0]:  # pairs inside a part are counted elsewhere
                linked &= part[:, None] != part
            links = linked @ t.column("copies").to_numpy()
            root = _roots(len(sets), *np.nonzero(linked))
            nodes = t.column("node").combine_chunks()
            yield pa.RecordBatch.from_arrays([nodes, nodes.take(pa.array(root)), pa.array(links, pa.int64())],
                                             ["a", "b", "links"])


def _gram_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        grams = pa.array([shingles(t).tobytes() for t in b.column("text").to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([grams, *b.columns[1:]], ["grams", *b.schema.names[1:]])


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs`` with its class of near duplicates.

    Columns: the id, ``text_key`` (a hash of the text), ``class_id`` (smallest id
    of the class), ``links`` (other documents of similarity 0.8 or more) and
    ``kept`` (true for one document of each class; rows equal in id and text share
    the answer).  Classes are the connected components of the links.  Texts
    without a word, NULL included, have no links and are classes of their own.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    source = source.withColumn("text_key", F.xxhash64("text"))
    sketch = written(source.mapInArrow(
        _sketch, f"id {kind}, text_key long, node binary, bands array<long>, low binary"), "sketches")
    own = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")  # rows with an id come first
    nodes = written(sketch.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min(own).alias("first_row"),
        F.first("bands").alias("bands"), F.first("low").alias("low")), "nodes")

    buckets = _in_parts(nodes.select("node", F.explode("bands").alias("band")), "band")
    likely = _grouped(buckets.join(nodes.select("node", "low"), "node"), "band").select(
        "band", "first", "second", "node", "low").mapInArrow(_likely, "a binary, b binary")
    groups = components(likely)
    groups = written(groups.union(groups.select("root", "root").distinct()), "groups")

    rows = groups.join(nodes.select("node", "copies", F.col("first_row.id").alias("first_id"),
                                    F.col("first_row.text_key").alias("first_key")), "node")
    first = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key"))
    texts = source.join(rows, first).dropDuplicates(["node"])
    sets = texts.select("text", "root", "node", "copies").mapInArrow(
        _gram_sets, "grams binary, root binary, node binary, copies long")
    checked = written(_grouped(_in_parts(sets, "root"), "root").select(
        "root", "first", "second", "part", "node", "copies", "grams").mapInArrow(
        _verified, "a binary, b binary, links long"), "links")

    classes = components(checked)
    links = checked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    of_node = (nodes.select("node", "copies", "first_row")
               .join(links, "node", "left").join(classes, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    firsts = of_node.groupBy("root").agg(F.min("first_row").alias("class_row"))
    of_node = written(of_node.join(firsts, "root").select(
        "node", "class_row", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "classes")
    return (sketch.select("id", "text_key", "node").join(of_node, "node", "left")
            .select(F.col("id").alias(id_col), "text_key",
                    F.when(F.col("class_row").isNull(), F.col("id")).otherwise(F.col("class_row.id")).alias("class_id"),
                    F.coalesce("links", F.lit(0)).cast("long").alias("links"),
                    F.coalesce(own.eqNullSafe(F.col("class_row")), F.lit(True)).alias("kept")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near duplicates."""
    gone = near_groups(docs, id_col, text_col).where("not kept").select(F.col(id_col).alias("id"), "text_key")
    same = docs[id_col].eqNullSafe(gone["id"]) & (F.xxhash64(docs[text_col]) == gone["text_key"])
    return docs.join(gone, same, "left_anti")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_groups(load(spark, tables_dir, "documents")).drop("text_key")
