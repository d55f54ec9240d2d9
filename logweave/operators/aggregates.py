"""Grouped counts and sums, tag unions, heartbeat timeouts and sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows per key (partial counts are combined before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def silent_keys(df: DataFrame, key: str, ts: str, as_of, timeout_seconds: float) -> DataFrame:
    """Keys whose latest ``ts`` is strictly more than the timeout before ``as_of``."""
    last = df.groupBy(key).agg(F.max(ts).alias("last_seen"))
    limit = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(timeout_seconds).cast("decimal(18,6)"))
    return last.where(F.col("last_seen") < limit)


def approx_distinct(df: DataFrame, keys: list[str], col: str, name: str, log_size: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct ``col`` values per key.

    The sketch has 2^``log_size`` places (14: about 0.7% standard error, and
    nearly exact for small groups) and merges before the shuffle.
    """
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(col, log_size)).cast("double").alias(name))
