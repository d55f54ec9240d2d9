"""The most frequent values of an endless stream, in bounded memory."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.functions.fields import field, split_line
from logweave.operators import ranking
from logweave.plans import layouts as L
from logweave.streaming.jobs import start_batches

SHARDS = 16
TRACKED = 1 << 17  # values a sketch can hold; its counts are off by less than 3.5 / TRACKED of all rows


class FrequentValues:
    """Micro-batch handler that keeps the ``k`` most frequent values of ``col`` current in ``output``.

    Each value belongs to one of ``SHARDS`` sketches, so tasks share the merging.  After
    every batch the sketches are stored in ``state`` under ``_batch=<id>``, and the next
    batch adds its own to them: a repeated batch counts nothing twice.
    """

    def __init__(self, state: str, output: str, col: str, k: int):
        self.state, self.output, self.col, self.k = state, output, col, k

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, path = batch.sparkSession, posixpath.join(self.state, f"_batch={batch_id}")
        sketches = batch.groupBy(F.pmod(F.xxhash64(self.col), F.lit(SHARDS)).alias("shard")).agg(
            F.expr(f"approx_top_k_accumulate(`{self.col}`, {TRACKED})").alias("sketch"))
        if batch_id:
            before = spark.read.schema(sketches.schema).parquet(posixpath.join(self.state, f"_batch={batch_id - 1}"))
            sketches = before.unionByName(sketches).groupBy("shard").agg(
                F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
        sketches.write.mode("overwrite").parquet(path)
        stored = spark.read.schema(sketches.schema).parquet(path)
        top = stored.select(F.expr(f"inline(approx_top_k_estimate(sketch, {self.k}))")).toDF(self.col, "n")
        ranking.top_k(top, [F.desc("n"), F.asc(self.col)], self.k).write.mode("overwrite").parquet(self.output)


def start_top_urls(action_lines: DataFrame, state: str, output: str, checkpoint: str, k: int = 100,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep the ``k`` most visited URLs of streamed action-log lines in ``output``: ``url, n, rank``.

    The state has a fixed size, however many URLs appear.
    """
    urls = action_lines.select(field(split_line("line", ","), L.ACTION_FIELDS["url"]).alias("url")).where("url <> ''")
    return start_batches(urls, FrequentValues(state, output, "url", k), checkpoint, trigger)


def read_top_urls(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)
