"""Ranges of all widths, nested and overlapping, against a plain comparison of all rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from logweave.functions import times
from logweave.operators import joins

TOP = (1 << 32) - 1


def _ranges():
    rng = random.Random(1)
    out = [(0, TOP, "all"), (-5, TOP + 9, "beyond"), (7, 3, "reversed"), (None, 4, "open"), (5, 5, "one"), (5, 5, "one more")]
    for i in range(150):
        lo, width = rng.randrange(TOP), 2 ** rng.randrange(33)
        out.append((lo, min(lo + width, TOP), f"r{i}"))
    return out


def test_lookup_equals_a_plain_join(spark):
    ranges = _ranges()
    rng = random.Random(2)
    keys = [None, -1, 0, 5, TOP, TOP + 3, TOP + 20] + [rng.randrange(TOP) for _ in range(200)]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key long, n int")
    table = spark.createDataFrame(ranges, "lo long, hi long, name string")
    hits = [(k, i, *r) for i, k in enumerate(keys) for r in ranges if None not in (k, r[0]) and r[0] <= k <= r[1]]
    assert Counter(map(tuple, joins.range_lookup(df, "key", table).collect())) == Counter(hits)
    found = {h[1] for h in hits}
    missed = [(k, i, None, None, None) for i, k in enumerate(keys) if i not in found]
    assert missed
    assert Counter(map(tuple, joins.range_lookup(df, "key", table, how="left").collect())) == Counter(hits + missed)
    most = joins.range_bins(table, "lo", "hi", 16).groupBy("name").count().agg(F.max("count")).first()[0]
    assert most <= 64


def test_overlaps_equal_a_plain_comparison(spark):
    ranges = sorted(r for r in _ranges() if r[0] is not None and r[0] <= r[1])
    table = spark.createDataFrame(ranges, "lo long, hi long, name string")
    got = joins.overlapping_pairs(table, ["lo", "hi", "name"]).select("name_a", "name_b").collect()
    assert Counter(map(tuple, got)) == Counter(
        (a[2], b[2]) for i, a in enumerate(ranges) for b in ranges[i + 1:] if a[0] <= b[1] and b[0] <= a[1])


def test_day_numbers_of_any_time(spark):
    values = [0, 1741000000000, -1, 9999999999999999, 2**63 - 1, -2**63]
    df = spark.createDataFrame([(v,) for v in values], "ms long").select(times.day_number(F.col("ms"), 8))
    assert [r[0] for r in df.collect()] == [19700101, 20250303, 19700101, None, None, None]
