"""Running aggregates along an order within a group, safe for hot groups.

A plain window ``partitionBy(group).orderBy(t)`` sends a whole group to one
task.  Log groups are very uneven (one NAT address can carry a large share
of all rows), so the group is cut into fixed-width buckets of the order
key:

1. rows are hash-partitioned by ``(group, bucket)`` and a window computes
   the running aggregate inside each bucket;
2. the same rows are reduced to one summary per bucket (partial
   aggregation before the shuffle), and a small window over the summaries
   of a group gives the aggregate of all earlier buckets;
3. the two parts are combined per row.

Only per-bucket summaries are ever grouped by the whole group, so the
largest task holds one bucket of one group.  The aggregate must be
associative and commutative: max, min or sum (max/min of a struct compare
field by field, which makes "latest by time, then seq" a max).

Both the window and the bucket summaries read the same rows.  Left to the
optimizer, each would prune the input differently and scan and parse it
twice, so the narrow input rows are checkpointed once into the
folder named by ``spark.checkpoint.dir``; that also cuts the lineage, so a
lost executor does not send the job back to the raw logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.config import checkpoint_root

_AGGS = {
    "max": (F.max, F.max, lambda a, b: F.greatest(a, b)),
    "min": (F.min, F.min, lambda a, b: F.least(a, b)),
    "sum": (F.sum, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
}


def prefix_aggregate(df: DataFrame, group_cols: list[str], order_col: str, value: Column | str,
                     agg: str, out_col: str, bucket_width: int,
                     tiebreak: list[Column | str] | None = None,
                     include_current: bool = True, checkpoint_input: bool = True) -> DataFrame:
    """Add ``out_col``: ``agg`` of ``value`` over the rows of the same group
    that come before the row (and the row itself when ``include_current``).

    Rows are ordered by the integral ``order_col`` then ``tiebreak``; rows
    whose value is NULL take part in the order but add nothing.
    ``bucket_width`` is in units of ``order_col``: smaller buckets mean
    smaller tasks for hot groups and more bucket summaries.  Pass
    ``checkpoint_input=False`` when ``df`` is cheap to read twice (for
    example a plain Parquet scan).
    """
    if agg not in _AGGS:
        raise ValueError(f"unsupported aggregate {agg!r}")
    inner, outer, combine = _AGGS[agg]
    val = F.col(value) if isinstance(value, str) else value
    keys = list(group_cols) + ["_bucket"]
    data = (df.withColumn("_value", val)
              .withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)).cast("long")))
    if checkpoint_input:
        checkpoint_root(df.sparkSession)
        data = data.checkpoint(eager=True)
    order = [F.col(order_col)] + [F.col(c) if isinstance(c, str) else c for c in (tiebreak or [])]
    frame = (Window.partitionBy(*keys).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1))
    within = data.withColumn("_within", inner("_value").over(frame))

    # Only rows with a value need the (possibly sort-based) aggregate; the
    # others just mark that their bucket exists.
    valued = data.where(F.col("_value").isNotNull()).groupBy(*keys) \
        .agg(inner("_value").alias("_bucket_value"))
    marks = data.where(F.col("_value").isNull()).select(*keys).distinct() \
        .withColumn("_bucket_value", F.lit(None).cast(valued.schema["_bucket_value"].dataType))
    per_bucket = valued.unionByName(marks).groupBy(*keys).agg(inner("_bucket_value").alias("_bucket_value"))
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rangeBetween(
        Window.unboundedPreceding, -1)
    before = per_bucket.select(*keys, outer("_bucket_value").over(earlier).alias("_before"))

    out = (within.join(before, keys, "left")
                 .withColumn(out_col, combine(F.col("_within"), F.col("_before")))
                 .drop("_value", "_bucket", "_within", "_before"))
    return out
