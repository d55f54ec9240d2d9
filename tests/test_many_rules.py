"""Thousands of literals at once, mini-batches, and log days taken in one by one, on made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest

from logweave.operators import literals, regression
from logweave.plans import activity, rule_audit
from logweave.sources import sinks
from tests.builders import actions_df, logins_df, visit


@pytest.mark.parametrize("block_chars", [1 << 22, 20_000])
def test_ten_thousand_rules_equal_one_by_one(spark, monkeypatch, block_chars):
    monkeypatch.setattr(literals, "BLOCK_CHARS", block_chars)
    rng = random.Random(8)
    part = lambda: rng.choice(["/news", "/a", "?q=", ".html", "é", "%2F", "*"]) + str(rng.randrange(300))
    rules = list({part() + rng.choice(["", part()]) for _ in range(14_000)})[:10_000] + ["", None, "no match at all"]
    urls = ["http://x" + "".join(part() for _ in range(rng.randrange(5))) for _ in range(150)] + ["", "http://x"] * 2
    actions = actions_df(spark, [visit(i, "2025-03-03", "bad date", "", "1.1.1.1", url=u) for i, u in enumerate(urls)])
    hits = [{r for r in rules if r and r in u} for u in urls]
    visits, sole = Counter(r for h in hits for r in h), Counter(r for h in hits if len(h) == 1 for r in h)
    table = spark.createDataFrame([(r, f"tag{len(r or '') % 4}") for r in rules], "literal string, tag string")
    got = rule_audit.audit_rules(actions, table.union(table.limit(3)))
    assert {tuple(r) for r in got.collect()} == {(r, visits[r], sole[r]) for r in rules if r}
    tags = {r.url: (r.visits, r.tags) for r in rule_audit.tag_by_table(actions, table).collect()}
    assert tags == {u: (urls.count(u), sorted({f"tag{len(r) % 4}" for r in h})) for u, h in zip(urls, hits) if h}


def test_no_rules_and_no_visits(spark):
    rules = spark.createDataFrame([("a",)], "literal string")
    none = actions_df(spark, [])
    assert [tuple(r) for r in rule_audit.audit_rules(none, rules).collect()] == [("a", 0, 0)]
    assert rule_audit.audit_rules(none, rules.where("false")).count() == 0


def test_mini_batches(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 3))
    y = x @ [1.0, -2.0, 0.5] + rng.normal(scale=0.01, size=4000)
    df = spark.createDataFrame([(float(b), [float(v) for v in a]) for a, b in zip(x, y)], "label double, features array<double>")
    fit = lambda d, **kw: regression.fit_linear(d, dim=3, solver="sgd", **kw)
    weights, _ = fit(df, fraction=0.1)
    assert np.allclose(weights, [1.0, -2.0, 0.5], atol=0.02)
    assert np.allclose(weights, fit(df.repartition(7), fraction=0.1)[0], atol=1e-9)  # other partitions, same draws
    assert not np.allclose(weights, fit(df, fraction=0.1, seed=7)[0], atol=1e-9)
    whole, steps = regression.minibatch_descent(df, "features", "label", 3, 1.0)
    assert np.allclose(whole, fit(df)[0]) and steps == fit(df)[1]
    assert np.allclose(regression.minibatch_descent(df, "features", "label", 3, 1e-9)[0], 0)


def test_log_days_in_any_order_and_twice(spark, tmp_dir):
    day = lambda d: f"2025-03-{d:02}"
    logins = [(d * 10 + i, day(d), "1.1.1.1", f"{day(d - (i == 2))} 10:00:00", f" u{(d * 3 + i) % 7} " if i else "u0")
              for d in range(2, 31, 3) for i in range(3)] + [(1, day(30), "1.1.1.1", f"{day(30)} 10:00:00", "  ")]
    table = logins_df(spark, logins)
    active = {}
    for _, _, _, at, uid in logins:
        if uid.strip():
            active.setdefault(int(at[8:10]), set()).add(uid.strip())
    expected = sorted((d, *(len(set().union(*(u for e, u in active.items() if d - n < e <= d))) for n in (1, 7, 28))) for d in active)
    days = sinks.partition_values(table, "log_day")
    for log_day in [*days[::-1], days[0]]:
        activity.take_in_logins(table.where(table.log_day == log_day), tmp_dir + "/days")
    got = activity.rolling_active(spark, tmp_dir + "/days").collect()
    assert sorted((r.day.day, r.active_1, r.active_7, r.active_28) for r in got) == expected


def test_a_hot_key_gets_several_files(spark, tmp_dir):
    import glob

    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(200_000, numPartitions=8).selectExpr("if(id % 10 < 8, 'hot', concat('k', id % 5)) as k", "uuid() as v")
        sinks.write_by_key(rows, tmp_dir + "/out", "k", sort=["v"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(glob.glob(tmp_dir + "/out/k=hot/*.parquet")) > 1
    assert spark.read.parquet(tmp_dir + "/out").count() == 200_000
