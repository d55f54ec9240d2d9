"""The bucketed running aggregate equals a plain window, whatever the buckets."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logweave.operators.ordered import prefix_aggregate


@pytest.mark.parametrize("agg,include", [("max", True), ("min", False), ("sum", True), ("max", False)])
@pytest.mark.parametrize("bucket", [1, 7, 1000])
def test_matches_single_window(spark, agg, include, bucket):
    rnd = random.Random(bucket)
    rows = [(rnd.choice(["hot"] * 8 + ["a", "b"]), rnd.randrange(-50, 200), i,
             None if rnd.random() < 0.2 else rnd.randrange(1000)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, t long, seq long, v long").repartition(5)
    got = prefix_aggregate(df, ["g"], "t", "v", agg, "r", bucket, tiebreak=["seq"], include_current=include)
    frame = Window.partitionBy("g").orderBy("t", "seq").rowsBetween(Window.unboundedPreceding,
                                                                    0 if include else -1)
    fn = {"max": F.max, "min": F.min, "sum": F.sum}[agg]
    exp = df.withColumn("r", fn("v").over(frame))
    if agg == "sum":
        exp = exp.withColumn("r", F.coalesce("r", F.lit(0)))
    g = {r["seq"]: r["r"] for r in got.collect()}
    e = {r["seq"]: r["r"] for r in exp.collect()}
    assert g == e


def test_hot_group_is_spread_over_tasks(spark):
    """One key with a third of the rows: no task holds more than a fraction of it."""
    hot = spark.range(0, 30000).select(F.lit("nat").alias("g"), (F.col("id") * 7).alias("t"),
                                       F.col("id").alias("seq"), F.col("id").alias("v"))
    rest = spark.range(0, 60000).select((F.col("id") % 500).cast("string").alias("g"),
                                        (F.col("id") * 3).alias("t"), (F.col("id") + 10**6).alias("seq"),
                                        F.col("id").alias("v"))
    df = hot.unionByName(rest)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = prefix_aggregate(df, ["g"], "t", "v", "max", "r", 900, tiebreak=["seq"])
        per_task = (out.where(F.col("g") == "nat").groupBy(F.spark_partition_id().alias("p"))
                       .count().collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(per_task) > 1
    assert max(r["count"] for r in per_task) < 30000 / 2
    check = out.where(F.col("g") == "nat").agg(F.max(F.col("r") - F.col("v")).alias("d")).first()["d"]
    assert check == 0  # values grow with time, so the running max is the row's own value
