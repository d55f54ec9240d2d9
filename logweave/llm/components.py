"""Connected components of a graph given as edges, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.frames import written


def _distinct(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` (its component's smallest node) for every node of an edge, roots left out.

    ``edges`` has the columns ``a`` and ``b``.  Each round links every node to
    the smallest neighbour of its neighbours; rounds end when nothing changes,
    which takes about the logarithm of the longest chain.  Every round is written
    to the shared work folder.
    """
    now = written(_distinct(edges.select("a", "b")), "edges")
    mark = None
    while True:
        seen = tuple(now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
        if seen == mark or not seen[0]:
            return now.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        mark = seen
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = _distinct(both.where("b > a").join(least, "a").select("b", F.col("m").alias("c")).toDF("a", "b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        lowest = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(lowest, "a")
        now = written(_distinct(small.select("b", "m").union(small.select("a", "m")).toDF("a", "b")), "edges")
