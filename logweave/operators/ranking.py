"""Top-k, top-n per group and total orders with an explicit position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.config import checkpoint_root


def _cols(cols):
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: list[Column | str], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` plans a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so nothing large is sorted
    or collected.  Ties must be broken inside ``order`` for a stable result.
    """
    order = _cols(order)
    top = df.orderBy(*order).limit(k)
    # At most k rows remain, so ranking them in one partition is cheap.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column | str], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """At most ``n`` rows per group by ``order``; ties do not extend the result.

    ``row_number() <= n`` lets Spark insert a group limit before the
    shuffle, so each group ships at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .where(F.col(rank_col) <= n))


def sort_with_position(df: DataFrame, order: list[Column | str], pos_col: str = "pos",
                       pos_type: str = "int") -> DataFrame:
    """Total order with consecutive 1-based positions, without a one-task window.

    ``orderBy`` range-partitions and sorts the rows; right after the sort,
    ``monotonically_increasing_id`` encodes the partition index (high bits)
    and the row's place inside its partition (low 33 bits).  Each
    partition's offset is the number of rows in the partitions before it:
    one small count per partition, broadcast back.  The sorted rows and
    their ids are checkpointed once, so the sort runs once and both uses
    read the same ids.
    """
    order = _cols(order)
    checkpoint_root(df.sparkSession)
    ids = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    local = (ids.withColumn("_part", F.shiftright(F.col("_id"), 33))
                .withColumn("_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    out = local.join(F.broadcast(offsets), "_part", "left")
    return (out.withColumn(pos_col, (F.col("_offset") + F.col("_local") + 1).cast(pos_type))
               .drop("_id", "_part", "_local", "_offset"))


def sort_by(df: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """Total sort in mixed directions, e.g. ``[("score", "desc"), ("age", "asc")]``."""
    cols = [F.desc(c) if d.lower() == "desc" else F.asc(c) for c, d in keys]
    return df.orderBy(*cols)


def first_rows(df: DataFrame, order: list[Column | str], n: int = 50) -> DataFrame:
    """The first ``n`` rows in the given order (a per-partition top-n, then a merge)."""
    return df.orderBy(*_cols(order)).limit(n)
