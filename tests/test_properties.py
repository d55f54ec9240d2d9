"""Parsing primitives agree with plain Python on generated text."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweave.functions import text as T
from logweave.functions.fields import split_line
from logweave.functions.network import ip_number

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

lines = st.lists(st.text(alphabet=st.sampled_from(list("ab,|\t ，.") + ["é", "1"]), max_size=30),
                 min_size=20, max_size=60)


def run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@SETTINGS
@given(values=lines, sep=st.sampled_from([",", "|", "\t"]))
def test_split_matches_python(spark, values, sep):
    got = run(spark, values, lambda c: split_line(c, sep))
    assert got == [v.split(sep) for v in values]


@SETTINGS
@given(values=lines)
def test_words_match_rule(spark, values):
    def rule(v):
        t = v.rstrip(" ")
        return t.split(" ") if t else None

    assert run(spark, values, T.words) == [rule(v) for v in values]


octet = st.one_of(st.integers(0, 300).map(str), st.sampled_from(["", "01", "007", " 1", "1a", "1000"]))
addresses = st.lists(st.lists(octet, min_size=3, max_size=5).map(".".join), min_size=20, max_size=60)


@SETTINGS
@given(values=addresses)
def test_ip_numbers_match_python(spark, values):
    def rule(v):
        parts = v.split(".")
        if len(parts) != 4 or not all(p.isdigit() and p.isascii() and 1 <= len(p) <= 3 for p in parts):
            return None
        nums = [int(p) for p in parts]
        if any(n > 255 for n in nums):
            return None
        return (nums[0] << 24) + (nums[1] << 16) + (nums[2] << 8) + nums[3]

    assert run(spark, values, ip_number) == [rule(v) for v in values]
