"""How the tokens of two tokenizers correspond.

Both tokenizers cut the same bytes, so tokens of one overlap tokens of the other.
The smallest runs of tokens that cover the same bytes on both sides are found by
pointer jumping.  How many documents link two tokens tells usual pairs from
accidental ones, for carrying embeddings or token scores from one model to another.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.frames import joined, load, most_frequent, written
from logweave.llm.text_pieces import numbered

BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"  # the same vocabulary
PIECE_MODEL = "piece_bpe_32k.model"
# The split rule that belongs to the byte-level vocabulary.
PRETOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LINK = np.dtype([("a", "<u2"), ("b", "<u2"), ("starts", "u1")])
SLICE_PIECES = 1 << 14
SLICE_BYTES = 1 << 24
SLICE_PAIRS = 1 << 21
HOT_PAIRS = 1 << 19
A_STARTS, B_STARTS, GROUP_STARTS = 1, 2, 4


class Tokenizers:
    """Token ids and token bytes of both vocabularies."""

    def __init__(self, tokenizer_dir: str):
        import sentencepiece
        import tiktoken

        self.folder = tokenizer_dir
        with open(os.path.join(tokenizer_dir, BYTE_RANKS), "rb") as f:
            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
        self.byte_level = tiktoken.Encoding("bytes", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={})
        self.piece_level = sentencepiece.SentencePieceProcessor(
            model_file=os.path.join(tokenizer_dir, PIECE_MODEL))
        self.a_bytes = pa.array(sorted(ranks, key=ranks.__getitem__), pa.large_binary())
        self.b_bytes = pa.array(map(self._piece, range(self.piece_level.get_piece_size())), pa.large_binary())
        self.a_sizes, self.b_sizes = (pc.binary_length(x).to_numpy() for x in (self.a_bytes, self.b_bytes))

    def _piece(self, ident: int) -> bytes:
        piece = self.piece_level.id_to_piece(ident)
        if self.piece_level.is_byte(ident):
            return bytes([int(piece[3:-1], 16)])
        return piece.replace("▁", " ").encode()

    @cached_property
    def _patient(self):
        from tokenizers import Tokenizer

        found = Tokenizer.from_file(os.path.join(self.folder, BYTE_TOKENIZER))
        found.encode_special_tokens = True
        return found

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of ``text``, which begins with a space, in both vocabularies; None if one of them cannot spell it."""
        try:
            a = np.array(self.byte_level.encode_ordinary(text), np.int32)
        except ValueError:  # a run of about a million spaces
            a = np.array(self._patient.encode(text, add_special_tokens=False).ids, np.int32)
        b = np.array(self.piece_level.encode(text[1:]), np.int32)  # adds the space itself
        written_out = text.encode()
        return (a, b) if all(joined(*x) == written_out for x in ((self.a_bytes, a), (self.b_bytes, b))) else None


def last_overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """For each A token, the A token that ends its group.

    Every token points to the token of the other side that overlaps it and reaches
    farthest right; an A token that ends together with a B token points to itself.
    Following two pointers at once, again and again, leads each to the end of its group.
    """
    n = len(a_ends)
    at_b, at_a = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    pointers = np.concatenate([np.where(b_ends[at_b] == a_ends, np.arange(n), n + at_b), at_a])
    while True:
        farther = pointers[pointers]
        if np.array_equal(farther, pointers):
            return pointers[:n]
        pointers = farther


def _changes(places: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], places[1:] != places[:-1]])


def links(both: Tokenizers, pieces: list[str]) -> list[bytes | None]:
    """The pairs of overlapping tokens of each piece, as ``LINK`` records in text order.

    None stands for a piece that one vocabulary cannot spell exactly.  All pieces
    are aligned at once: their tokens never reach from one piece into the next.
    """
    ids = both.encode("".join(pieces))
    if ids is None:
        half = len(pieces) // 2
        return links(both, pieces[:half]) + links(both, pieces[half:]) if half else [None]
    a, b = ids
    a_ends, b_ends = np.cumsum(both.a_sizes[a]), np.cumsum(both.b_sizes[b])
    groups = last_overlaps(a_ends, b_ends)
    ends = np.union1d(a_ends, b_ends)  # each stretch between two ends belongs to one pair
    at_a, at_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
    found = np.empty(len(ends), LINK)
    found["a"], found["b"] = a[at_a], b[at_b]
    found["starts"] = _changes(at_a) * A_STARTS + _changes(at_b) * B_STARTS + _changes(groups[at_a]) * GROUP_STARTS
    cuts = np.searchsorted(ends, np.cumsum([len(p.encode()) for p in pieces]), "right") * LINK.itemsize
    data = found.tobytes()
    return [data[i:j] for i, j in zip([0, *cuts.tolist()], cuts.tolist())]


def piece_links(both: Tokenizers, pieces: list[str]) -> list[bytes | None]:
    """:func:`links` for pieces in any order, in slices; those with white space at an edge stand alone."""
    alone = [p[1:2].isspace() or p[-1].isspace() for p in pieces]
    inner = [p for p, edge in zip(pieces, alone) if not edge]
    found = iter([x for at in range(0, len(inner), SLICE_PIECES) for x in links(both, inner[at:at + SLICE_PIECES])])
    return [links(both, [p])[0] if edge else next(found) for p, edge in zip(pieces, alone)]


def _aligned(tokenizer_dir: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = Tokenizers(tokenizer_dir)
        for batch in batches:
            pieces, numbers, ends = numbered(t.is_valid and t.as_py() and " " + t.as_py() for t in batch.column(1))
            found = piece_links(both, pieces)
            unknown = np.array([x is None for x in found], bool)
            table, first, size = pa.array([x or b"" for x in found], pa.large_binary()), 0, 0
            rows: list[bytes] = []
            for at, (i, j) in enumerate(zip(ends, ends[1:]), 1):
                own = numbers[i:j]
                rows.append(b"" if unknown[own].any() else bytes(joined(table, own)))
                size += len(rows[-1])
                if size > SLICE_BYTES or at == len(batch):
                    yield pa.RecordBatch.from_arrays([batch.column(0)[first:at], pa.array(rows, pa.binary())],
                                                     ["id", "links"])
                    first, size, rows = at, 0, []

    return align


def aligned_tokens(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row, id, links`` for each document: the token pairs that overlap, in text order.

    ``links`` are records of three little-endian numbers (see ``LINK``): the id in the
    byte-level vocabulary, the id in the piece vocabulary, and what starts with this
    pair: 1 for the first token, plus 2 for the second, plus 4 for a group.  The text is
    encoded with a space in front.  NULL and empty texts, and texts that one vocabulary cannot spell exactly, have no pairs.  Repeated rows
    stay, each with a ``row`` number of its own; other columns are not carried.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col)).mapInArrow(
        _aligned(tokenizer_dir), f"id {kind}, links binary")
    return written(found.select(F.monotonically_increasing_id().alias("row"), "*"), "aligned")


def _documents(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """The pairs of each row, as one number a pair, with what starts there."""
    for data in batch.column("links"):
        links_ = np.frombuffer(data.as_buffer(), LINK)
        yield (links_["a"].astype(np.int64) << 32) | links_["b"], links_["starts"]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0

    def counted() -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(waiting or [np.empty(0, np.int64)]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], ["pair", "n"])

    for batch in batches:
        for pairs, _ in _documents(batch):
            waiting.append(np.unique(pairs))
            size += len(waiting[-1])
            if size > SLICE_PAIRS:
                yield counted()
                waiting, size = [], 0
    yield counted()


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n, best``: in how many documents each pair is linked, and if no pair of its A token is in more.

    ``pair`` is the A id times 2^32 plus the B id.
    """
    counts = aligned.select("links").mapInArrow(_count_pairs, "pair long, n long") \
        .groupBy("pair").agg(F.sum("n").alias("n"))
    # An A token has at most as many partners as the other vocabulary has tokens.
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    return written(counts.withColumn("best", F.col("n") == most), "pairs")


def _summaries(known: object, tokenizer_dir: str):
    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = known.value
        both = Tokenizers(tokenizer_dir)
        size = max(len(both.a_bytes), len(both.b_bytes))
        names = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(size)], pa.large_binary())
        for batch in batches:
            rows = []
            for found, starts in _documents(batch):
                place = np.minimum(np.searchsorted(pairs, found), len(pairs) - 1)
                hit = pairs[place] == found if len(pairs) else np.zeros(len(found), bool)
                place, (rare, times) = place[hit], np.unique(found[~hit], return_counts=True)
                rows.append((*_groups(found, starts, names, size), len(found), int(best[place].sum()),
                             int(counts[place].sum()), [{"pair": p, "times": t} for p, t in zip(rare.tolist(), times.tolist())]))
            kinds = [pa.int64()] * 3 + [pa.string()] + [pa.int64()] * 3 + [RARE]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["row", "id", "n_a", "n_b", "n_groups", "groups_sha256", "n_links", "n_best", "count_sum", "rare"])

    return summarize


RARE = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))


def _groups(pairs: np.ndarray, starts: np.ndarray, names: pa.Array, size: int) -> tuple[int, int, int, str]:
    """Numbers of A tokens, B tokens and groups, and the digest of the groups written as ``a1,a2|b1;a3|b2,b3``."""
    if not len(pairs):
        return 0, 0, 0, ""
    group = np.cumsum(starts & GROUP_STARTS > 0)
    of_a, of_b = starts & A_STARTS > 0, starts & B_STARTS > 0
    side = np.concatenate([2 * group[of_a], 2 * group[of_b] + 1])
    order = np.argsort(side, kind="stable")
    tokens, side = np.concatenate([pairs[of_a] >> 32, pairs[of_b] & 0xFFFFFFFF])[order], side[order]
    last = np.concatenate([side[1:] != side[:-1], [True]])
    text = joined(names, tokens + size * (last * (1 + side % 2)))
    return int(of_a.sum()), int(of_b.sum()), int(group[-1]), hashlib.sha256(text[:-1]).hexdigest()


def alignment_summary(aligned: DataFrame, counts: DataFrame, tokenizer_dir: str) -> DataFrame:
    """One row for each document: its tokens, groups and links, and how usual its links are.

    ``n_best`` is the number of links that are among the most frequent of their A
    token and ``count_sum`` adds up the documents of every link.  The most frequent
    pairs are looked up in a table of bounded size, the others by a join.
    """
    spark = aligned.sparkSession
    hot = most_frequent(counts, "n", HOT_PAIRS).orderBy("pair").toArrow()
    known = spark.sparkContext.broadcast(tuple(hot.column(c).to_numpy() for c in ("pair", "n", "best")))
    kind = aligned.schema["id"].dataType.simpleString()
    rows = written(aligned.mapInArrow(_summaries(known, tokenizer_dir), (
        f"row long, id {kind}, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, "
        "count_sum long, rare array<struct<pair: long, times: long>>")), "alignment")
    rare = rows.select("row", F.inline("rare")).join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"),
        F.sum(F.col("n") * F.col("times")).alias("more_count"))
    whole = rows.drop("rare").join(rare, "row", "left")
    return whole.select("id", "n_a", "n_b", "n_groups", "n_links",
                        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level and the piece tokens of every document correspond."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    aligned = aligned_tokens(load(spark, tables_dir, "documents"), tokenizer_dir)
    return alignment_summary(aligned, pair_counts(aligned), tokenizer_dir).withColumnRenamed("id", "doc_id")
