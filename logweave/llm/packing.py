"""Packing tokenized documents into training sequences of one length.

Documents above a third of a sequence pair at most twice in one, each with the
largest partner that fits; shorter ones go into the smallest gap that holds them.
Only the number of pieces of each length matters for that, so the plan is made
from one histogram and pieces find their places by their rank among equal
lengths.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logweave.llm.frames import load, written

CAPACITY = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"  # the same vocabulary
# The split rule that belongs to this vocabulary.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The one token of this vocabulary that a text can spell out.
SPELLED = {"<|endoftext|>": 50256}
SLICE_CHARS = 1 << 20


def text_encoder(tokenizer_dir: str) -> Callable[[str], bytes]:
    """A function that gives the byte-level BPE ids of a text as little-endian 32-bit numbers.

    The fast encoder cannot split runs of about a million spaces; texts with such
    runs go through the slower one.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(tokenizer_dir, VOCABULARY), "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    bpe = tiktoken.Encoding("texts", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens=SPELLED)

    @cache
    def slow() -> Tokenizer:
        return Tokenizer.from_file(os.path.join(tokenizer_dir, TOKENIZER))

    def encode(text: str) -> bytes:
        try:
            ids = bpe.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            ids = np.array(slow().encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4").tobytes()

    return encode


def _pieces(tokenizer_dir: str, capacity: int, end_id: int):
    """Cut each document's ids into pieces, numbered among the pieces of equal length of this task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(tokenizer_dir), end_id.to_bytes(4, "little")
        seen, part = [0] * (capacity + 1), TaskContext.get().partitionId()
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for ident, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or ""
                ids, at = encode(text) + end, 0
                total, ident = len(ids) // 4, ident.as_py()
                piece, length = 0, total % capacity or capacity
                while at < total:
                    chunk = ids[4 * at:4 * (at + length)]
                    rows.append((ident, piece, at, length, chunk, zlib.crc32(chunk), part, seen[length]))
                    seen[length] += 1
                    at, piece, length = at + length, piece + 1, capacity
                size += len(text)
                if size > SLICE_CHARS:
                    yield _batch(rows, batch.schema.field(0).type)
                    rows, size = [], 0
        if rows:
            yield _batch(rows, batch.schema.field(0).type)

    return cut


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]
    names = ["id", "piece", "start", "length", "ids", "ids_crc32", "part", "nth"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def best_fit(counts: Mapping[int, int], capacity: int) -> tuple[list[tuple[int, int, int, int]], int]:
    """Places for ``counts[length]`` pieces of each length, and the number of sequences.

    A run ``(length, first, sequence, offset)`` puts the pieces of that length
    from rank ``first`` on, up to the next run, into successive sequences.
    """
    left = {n: c for n, c in counts.items() if c}
    rank = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    open_gaps = sequences = 0  # bit g of open_gaps: some sequence has g places left

    def put(length: int, times: int, sequence: int, offset: int) -> None:
        runs.append((length, rank[length], sequence, offset))
        rank[length] += times
        left[length] -= times

    def leave(gap: int, sequence: int, times: int) -> None:
        nonlocal open_gaps
        if gap:
            gaps.setdefault(gap, []).append((sequence, times))
            open_gaps |= 1 << gap

    third = capacity // 3
    large = sorted(n for n in left if n > third)
    for a in reversed(large):
        while left[a]:
            at = bisect_right(large, min(a, capacity - a)) - 1
            while at >= 0 and left[large[at]] < 1 + (large[at] == a):
                at -= 1
            b = large[at] if at >= 0 else 0
            times = left[a] if not b else left[a] // 2 if a == b else min(left[a], left[b])
            put(a, times, sequences, 0)
            if b:
                put(b, times, sequences, a)
            leave(capacity - a - b, sequences, times)
            sequences += times

    for s in sorted((n for n in left if n <= third), reverse=True):
        while left[s]:
            fits = open_gaps >> s
            if fits:
                gap = s + (fits & -fits).bit_length() - 1
                sequence, free = gaps[gap].pop()
                if not gaps[gap]:
                    open_gaps &= ~(1 << gap)
                times = min(free, left[s])
                put(s, times, sequence, capacity - gap)
                leave(gap - s, sequence, times)
                leave(gap if free > times else 0, sequence + times, free - times)
            else:
                each = min(capacity // s, left[s])
                times = left[s] // each
                for k in range(each):
                    put(s, times, sequences, k * s)
                leave(capacity - each * s, sequences, times)
                sequences += times
    return runs, sequences


def pack_documents(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The documents' token pieces with their places in sequences of ``capacity`` tokens.

    A text (NULL: empty) becomes its token ids and ``end_id``.  Longer documents
    are cut into full pieces, of which the first may be shorter.  Columns: the id,
    ``piece``, ``start``, ``length``, ``ids`` (little-endian 32-bit), ``ids_crc32``,
    ``sequence_id`` and ``offset``.  Repeated rows are packed as often as they
    occur; other columns are not carried; an empty table gives no pieces.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    pieces = written(docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        _pieces(tokenizer_dir, capacity, end_id),
        f"id {kind}, piece int, start long, length long, ids binary, ids_crc32 long, part int, nth long"), "pieces")

    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = {r.length: r.n for r in parts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs, _ = best_fit(counts, capacity)
    if not runs:
        runs = [(1, 0, 0, 0)]
    runs.sort()
    before = parts.withColumn("before", F.sum("n").over(W.partitionBy("length").orderBy("part")) - F.col("n"))

    # One number orders pieces and runs by length and rank; the last run not above a piece holds it.
    starts, sequences, offsets = (
        F.split(F.lit(",".join(map(str, x))), ",").cast("array<bigint>")
        for x in ([(r[0] << 48) + r[1] for r in runs], [r[2] for r in runs], [r[3] for r in runs]))
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(len(runs).bit_length()))))
    run = F.aggregate(steps, F.lit(-1), lambda at, step: F.when(
        F.get(starts, at + step) <= F.col("place"), at + step).otherwise(at))
    return (pieces.join(before.drop("n"), ["length", "part"])
            .withColumn("place", F.shiftleft("length", 48) + F.col("before") + F.col("nth"))
            .withColumn("run", run)
            .select(F.col("id").alias(id_col), "piece", "start", "length", "ids", "ids_crc32",
                    (F.get(sequences, F.col("run")) + F.col("place") - F.get(starts, F.col("run"))).alias("sequence_id"),
                    F.get(offsets, F.col("run")).alias("offset")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    docs = load(spark, tables_dir, "documents")
    return pack_documents(docs, os.environ["TOKENIZER_DIR"]).drop("ids")
