"""Shards of near-equal bytes by a k-d tree over document metadata.

The tree halves the bytes again and again: each node is cut at the weighted
median of the dimension in which its documents spread most.  Medians come from
sums over bins that are narrowed a few times, so any number of equal values can
be cut anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from logweave.llm.frames import free_names, load, partitions, unit_hash, written

CODES = 1 << 20
BINS = 4096
ROUNDS = 3


def positions(categories: Sequence[str], numbers: Sequence[str], tie: Column) -> list[Column]:
    """Each dimension as a double in [0, 1): a code for the value, then ``tie`` among equal values.

    Categories are coded by hash, numbers by the logarithm of their size; NULL counts as 0.
    """
    coded = [F.pmod(F.xxhash64(F.col(c)), F.lit(CODES)) for c in categories]
    for c in numbers:
        v = F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))
        coded.append(F.least(F.floor(F.log2(v + 1) * (CODES // 64)), F.lit(CODES - 1)))
    return [(c + tie) / CODES for c in coded]


@dataclass
class Level:
    """The cuts of one depth of the tree: for each node its dimension and the position where it is cut."""

    dims: list[int]
    cuts: list[float]


def _pick(values: Sequence, index: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), index)


def _descend(df: DataFrame, node: str, place: str, levels: Sequence[Level]) -> DataFrame:
    """Add ``node``, the row's leaf below ``levels``; ``place`` holds its positions."""
    df = df.withColumn(node, F.lit(0))
    for level in levels:
        at = F.get(F.col(place), _pick(level.dims, F.col(node)))
        df = df.withColumn(node, 2 * F.col(node) + (at >= _pick(level.cuts, F.col(node))).cast("int"))
    return df


def _binned(rows: DataFrame, dims: list[int], low: list[float], high: list[float]) -> DataFrame:
    """``node, bin, bytes``: the bytes in each of the bins that ``[low, high)`` of a node is cut into.

    All other rows of the node share the bin NULL.  They are not filtered out: Spark moves a
    filter below the steps that find a row's node and repeats these for each time it names the node.
    """
    at, start, end = F.col("at"), _pick(low, F.col("node")), _pick(high, F.col("node"))
    width = _pick([(h - lo) / BINS for lo, h in zip(low, high)], F.col("node"))
    bin_ = F.when((at >= start) & (at < end), F.floor((at - start) / width))
    return (rows.withColumn("at", F.get(F.col("place"), _pick(dims, F.col("node"))))
            .groupBy("node", bin_.alias("bin")).agg(F.sum("size").alias("bytes")))


def _cuts(rows: DataFrame, dims: list[int], low: list[float], high: list[float],
          wanted: list[float]) -> list[float]:
    """For each node the position below which about ``wanted`` bytes lie."""
    low, high, wanted, cuts = list(low), list(high), list(wanted), list(high)
    upto = F.sum("bytes").over(W.partitionBy("node").orderBy(F.asc_nulls_last("bin")))
    for _ in range(ROUNDS):
        width = [(h - lo) / BINS for lo, h in zip(low, high)]
        found = (_binned(rows, dims, low, high)
                 .withColumn("before", upto - F.col("bytes"))
                 .where(F.col("bin").isNotNull())
                 .where(F.col("before") <= _pick(wanted, F.col("node")))
                 .groupBy("node").agg(F.max(F.struct("bin", "before", "bytes")).alias("m"))
                 .select("node", "m.*").collect())
        for r in found:
            low[r.node] += r.bin * width[r.node]
            high[r.node] = low[r.node] + width[r.node]
            wanted[r.node] -= r.before
            cuts[r.node] = high[r.node] if 2 * wanted[r.node] > r.bytes else low[r.node]
    return cuts


def fit_tree(rows: DataFrame, shards: int) -> tuple[list[Level], list[int]]:
    """The tree for ``rows`` (``size``, ``place``) and the first shard of each leaf.

    Only a few numbers for each node reach the caller, never rows.
    """
    levels: list[Level] = []
    leaves, scale = [shards], None
    while max(leaves) > 1:
        n, seen = len(leaves), _descend(rows, "node", "place", levels)
        dims = len(rows.select("place").first()[0]) if scale is None else len(scale)
        spans = {r.node: r for r in seen.groupBy("node").agg(
            F.sum("size").alias("bytes"),
            F.array(*(F.min(F.col("place")[d]) for d in range(dims))).alias("low"),
            F.array(*(F.max(F.col("place")[d]) for d in range(dims))).alias("high")).collect()}
        if scale is None:
            scale = [max(h - lo, 1e-12) for lo, h in zip(spans[0].low, spans[0].high)]
        pick, low, high, wanted = [0] * n, [0.0] * n, [1.0] * n, [0.0] * n
        for i, r in spans.items():
            d = pick[i] = max(range(dims), key=lambda k: (r.high[k] - r.low[k]) / scale[k])
            low[i], high[i] = r.low[d], r.high[d] + 1e-12
            wanted[i] = r.bytes * (leaves[i] - leaves[i] // 2) / leaves[i]
        cuts = _cuts(seen, pick, low, high, wanted)
        levels.append(Level(pick, [c if k > 1 else 2.0 for c, k in zip(cuts, leaves)]))
        leaves = [x for k in leaves for x in ((k - k // 2, k // 2) if k > 1 else (k, 0))]
    return levels, [sum(leaves[:i]) for i in range(len(leaves))]


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
              id_col: str = "doc_id", text_col: str = "text", categories: Sequence[str] = ("source", "lang"),
              numbers: Sequence[str] = ("n_chars",)) -> DataFrame:
    """Every row of ``docs`` with ``size`` (UTF-8 bytes of the text plus 1) and ``shard`` (from 0).

    Give the number of shards or the bytes that one should reach.  Shards differ
    by about one document.  Rows equal in id and text stay together.  Input
    columns named ``size`` or ``shard`` are replaced; an empty table stays empty.
    """
    docs = docs.drop("size", "shard")
    place, node = free_names(docs, "place", "node")
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = (docs.withColumn("size", F.octet_length(text).cast("long") + 1)
             .withColumn(place, F.array(*positions(categories, numbers, unit_hash(F.col(id_col), F.crc32(text))))))
    rows = written(sized.select("size", F.col(place).alias("place")), "kd-positions")
    total = rows.agg(F.sum("size")).first()[0]
    if not total:
        return docs.withColumns({"size": F.lit(0).cast("long"), "shard": F.lit(0)})
    shards = shards or max(1, -(-total // (target_bytes or total)))
    levels, first = fit_tree(rows, shards)
    return (_descend(sized, node, place, levels)
            .withColumn("shard", _pick(first, F.col(node))).drop(place, node))


def number_rows(df: DataFrame, group: str, order: Sequence[Column], out: str, groups: int) -> DataFrame:
    """Add ``out``, a gapless number from 0 for the rows of each group.

    A group is cut by hash into chunks of which each is numbered on its own,
    after the rows of the chunks before it.
    """
    chunk, before = free_names(df, "chunk", "rows_before")
    chunks = max(1, 4 * partitions(df.sparkSession) // groups)
    df = df.withColumn(chunk, F.pmod(F.xxhash64(*order), F.lit(chunks)))
    counts = df.groupBy(group, chunk).agg(F.count(F.lit(1)).alias(before))
    w = W.partitionBy(group).orderBy(chunk)
    starts = counts.withColumn(before, F.sum(before).over(w) - F.col(before))
    in_chunk = F.row_number().over(W.partitionBy(group, chunk).orderBy(*order))
    return (df.withColumn(out, in_chunk)  # at most ``chunks`` starts for each group
            .join(F.broadcast(starts), [group, chunk])
            .withColumn(out, F.col(before) + F.col(out) - 1).drop(chunk, before))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Every document's place in one of 16 shards of near-equal bytes."""
    docs = load(spark, tables_dir, "documents")
    placed = kd_shards(docs, shards).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard")
    placed = written(placed, "kd-shards")  # numbering reads its rows twice, so texts are left behind first
    return (number_rows(placed, "shard", [F.col("doc_id"), F.col("text_crc32")], "slot", shards)
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
