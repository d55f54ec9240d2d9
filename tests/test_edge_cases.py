"""Inputs that jobs must survive: late and missing rows, reruns of a day, odd numbers.  All lines are made up."""

import datetime

import pytest
from pyspark.sql import functions as F

from logweave.functions import network, text, times
from logweave.operators import aggregates
from logweave.plans import attribution, layouts, regions, sites, weblog

LOG = "seq long, log_day string, line string"
NOW = {"availableNow": True}


def visit(seq, day, date, time, ip="10.0.0.1", url="http://shop.example/cart"):
    f = [""] * 65
    f[17], f[49], f[27], f[59], f[64] = date, time, "shop.example", url, ip
    return seq, day, ",".join(f)


def shopper_rules():
    return [{"59": {"002": "/cart", "tags": "shopper"}}]


@pytest.fixture()
def midnight(spark):
    """A login collected the day before the first visit."""
    actions = spark.createDataFrame([visit(1, "2025-03-04", "20250304", "00:10:00")], LOG)
    logins = spark.createDataFrame([(1, "2025-03-03", "10.0.0.1,2025-03-03 23:30:00,111")], LOG)
    return actions, logins


def test_login_before_the_first_action_day_counts(spark, midnight, tmp_dir, monkeypatch):
    for name, df in zip(("action_log", "login_log"), midnight):
        df.write.parquet(f"{tmp_dir}/{name}.parquet")
    monkeypatch.setattr(attribution.user_tags, "__defaults__", (shopper_rules(), "first", False))
    assert [tuple(r) for r in attribution.user_interest_tags_asof(spark, tmp_dir).collect()] == [("111", ["shopper"])]


def test_profile_day_without_tags(spark, tmp_dir):
    logins = spark.createDataFrame([(1, "2025-03-04", "10.0.0.1,2025-03-04 00:05:00,111")], LOG)
    tagged = spark.createDataFrame([visit(1, "2025-03-04", "20250304", "00:10:00")], LOG)
    plain = spark.createDataFrame([visit(1, "2025-03-04", "20250304", "00:10:00", url="http://x.example/")], LOG)
    run = lambda a: attribution.upsert_day(spark, a, logins, "2025-03-04", tmp_dir + "/p", shopper_rules()).count()
    assert [run(plain), run(tagged), run(plain)] == [0, 1, 0]


def test_rerun_replaces_quarantine(spark, tmp_dir):
    table, bad = tmp_dir + "/t", tmp_dir + "/q"
    good = visit(1, "2025-03-04", "20250304", "00:10:00")
    count = lambda path: spark.read.schema("seq long, log_day string").parquet(path).count()
    for rows, expected in (([good, (2, "2025-03-04", "cut,line")], (1, 1)), ([good], (1, 0)),
                           ([(2, "2025-03-04", "cut,line")], (0, 1))):
        weblog.convert_action_log(spark.createDataFrame(rows, LOG), table, bad)
        assert (count(table), count(bad)) == expected


def test_ranges_beyond_32_bits(spark):
    lines = ["a|b|0|1000000000000000000|x|y|wide|z", "a|b|-5|3|x|y|low|z", "a|b|9999999999|99999999999|x|y|high|z"]
    ranges = spark.createDataFrame([(x,) for x in lines], "line string")
    access = spark.createDataFrame([(1, "2025-03-03 10:00:00|0.0.0.2|GET|/|200|1|a")], "seq long, line string")
    got = regions.regions(access, ranges).collect()
    assert sorted((r["lo"], r["hi"], r["province"]) for r in got) == [(-5, 3, "low"), (0, 10**18, "wide")]
    pairs = {(r["province_a"], r["province_b"]) for r in regions.range_overlaps(ranges).collect()}
    assert pairs == {("low", "wide"), ("wide", "high")}


def test_strict_values(spark):
    one = lambda expr, value: spark.createDataFrame([(value,)], "v string").select(expr(F.col("v"))).first()[0]
    assert one(text.words, "a \n  ") == ["a", "\n"]
    assert one(network.ip_number, "1.2.3.4\n") is None and one(network.ip_number, "1.2.3.4") == 16909060
    assert one(times.dashed_ts, "2025-03-03 10:00:00\n") is None
    assert not one(layouts.is_finite_number, "1e999") and not one(layouts.is_finite_number, "8\n")
    assert one(layouts.is_finite_number, "-1.5e3")
    assert one(lambda c: text.last_value(c, "USERIP"), "USERIP=USERIP=1.1.1.1,") == "1.1.1.1"
    assert one(lambda c: text.last_value(c, "USERIP"), "USERIP=1,USERIP=2") == "1"
    assert one(text.decode_form, "a%EF%BF%BDb") == "a�b" and one(text.decode_form, "a%FFb") is None


def test_small_groups_are_estimated_well(spark):
    df = spark.range(19 * 500).selectExpr("id % 500 as g", "cast(id as string) as v")
    got = aggregates.approx_distinct(df, ["g"], "v", "n").collect()
    assert all(abs(r["n"] - 19) <= 0.05 * 19 for r in got)


def test_course_lines_with_commas_in_the_agent(spark, tmp_dir):
    line = "7,web,2025-03-03 10:00:00,1.2.3.4,GET,200,9x,/a,-,-,en,http,{},111"
    rows = [(1, line.format("Moz")), (2, line.format("Moz, like,Gecko")), (3, "cut,line"),
            (4, line.format("x").replace("10:00", "25:00"))]
    log = spark.createDataFrame(rows, "seq long, line string")
    sites.convert_course_log(log, tmp_dir + "/t", tmp_dir + "/q")
    good = spark.read.parquet(tmp_dir + "/t").orderBy("seq").collect()
    assert [(r["agent"], r["sno"], r["status"], r["bytes"]) for r in good] == [
        ("Moz", "111", 200, None), ("Moz, like,Gecko", "111", 200, None)]
    assert {r["seq"]: r["reason"] for r in spark.read.parquet(tmp_dir + "/q").collect()} == {
        3: "too few fields", 4: "invalid time"}
