"""Jobs on small made-up inputs with known answers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweave.functions import rules as R
from logweave.plans import (accounting, attribution, learning, regions, sqltasks,
                            stations, weblog)
from tests.builders import actions_df, logins_df, visit

IP = "10.0.0.9"


def attributed(spark, logins, visit_time, visit_day="20250303", rule="latest"):
    a = actions_df(spark, [visit(1, "2025-03-03", visit_day, visit_time, IP)])
    lg = logins_df(spark, [(i + 10, "2025-03-03", IP, t, u) for i, (u, t) in enumerate(logins)])
    rows = attribution.attributed_visits(a, lg, rule).collect()
    return rows[0]["uid"] if rows else None


D = "2025-03-03 "


@pytest.mark.parametrize("logins,visit_time,first,latest", [
    ([("a", D + "08:00:00")], "10:00:00", "a", "a"),
    ([("a", D + "08:00:00")], "10:00:01", None, None),
    ([("a", D + "08:00:00"), ("b", D + "09:00:00")], "09:30:00", "a", "b"),
    ([("b", D + "09:00:00"), ("a", D + "08:00:00")], "09:30:00", "b", "b"),
    ([("a", D + "20:00:00")], "09:00:00", "a", None),
    ([("a", D + "09:00:00")], "09:00:00", "a", "a"),
])
def test_attribution_rules(spark, logins, visit_time, first, latest):
    assert attributed(spark, logins, visit_time, rule="first") == first
    assert attributed(spark, logins, visit_time, rule="latest") == latest


def test_latest_crosses_midnight_first_does_not(spark):
    logins = [("a", "2025-03-02 23:30:00")]
    assert attributed(spark, logins, "00:10:00", rule="first") is None
    assert attributed(spark, logins, "00:10:00", rule="latest") == "a"


def test_latest_prefers_larger_seq_at_equal_time(spark):
    logins = [("a", D + "09:00:00"), ("b", D + "09:00:00")]
    assert attributed(spark, logins, "09:30:00", rule="latest") == "b"


def test_busy_address_spans_buckets(spark):
    """One address with many logins and visits over a day equals a brute force answer."""
    import random

    rnd = random.Random(7)
    logins = [(i + 100, "2025-03-03", IP, f"2025-03-03 {rnd.randrange(24):02d}:{rnd.randrange(60):02d}:00",
               f"u{rnd.randrange(5)}") for i in range(120)]
    visits = [visit(i, "2025-03-03", "20250303", f"{rnd.randrange(24):02d}:{rnd.randrange(60):02d}:30", IP)
              for i in range(300)]
    got = {r["seq"]: (r["uid"], r["login_seq"]) for r in
           attribution.attributed_visits(actions_df(spark, visits), logins_df(spark, logins), "latest").collect()}
    got_first = {r["seq"]: (r["uid"], r["login_seq"]) for r in
                 attribution.attributed_visits(actions_df(spark, visits), logins_df(spark, logins), "first").collect()}

    def secs(hms):
        h, m, s = map(int, hms.split(":"))
        return h * 3600 + m * 60 + s

    exp, exp_first = {}, {}
    for seq, _, line in visits:
        v = secs(line.split(",")[49])
        cands = [(secs(t[11:]), s, u) for s, _, _, t, u in logins if 0 <= v - secs(t[11:]) <= 7200]
        if cands:
            t, s, u = max(cands)
            exp[seq] = (u, s)
        cands = [(s, u) for s, _, _, t, u in logins if v - secs(t[11:]) <= 7200]
        if cands:
            s, u = min(cands)
            exp_first[seq] = (u, s)
    assert got == exp
    assert got_first == exp_first


def test_tag_rules(spark):
    line = ",".join([""] * 59 + ["news.example/cart"] + [""] * 5)
    a = actions_df(spark, [(1, "2025-03-03", line)])
    tags = attribution.tagged_rows(a, R.DEFAULT_TAG_RULES).first()["tags"]
    assert tags == ["daily", "reader", "shopper"]
    never = [{"59": {"003": "x", "tags": "t"}}]
    assert attribution.tagged_rows(a, never).count() == 0
    with pytest.raises(ValueError):
        R.parse_tag_rules([{"59": {"001": "news"}}])


def test_export_rules(spark):
    rows = [(1, "2025-03-03", "a,b,c"), (2, "2025-03-03", "a,x")]
    a = actions_df(spark, rows)
    assert weblog.export_rows(a, [], ["0"]).count() == 2
    assert weblog.export_rows(a, [{"0": {"003": ""}}], ["0"]).count() == 2
    # a missing position fails even a not-contains test
    assert [r["seq"] for r in weblog.export_rows(a, [{"2": {"003": "zz"}}], ["0"]).collect()] == [1]
    out = weblog.export_rows(a, [{"1": {"001": "^b$"}}], ["0", "2"], leading_sep=True).first()
    assert out["export"] == ",a,c"
    with pytest.raises(ValueError):
        R.parse_export_rules([{"1": {"002": "b"}, "2": {"002": "c"}}])


def test_dwell_units_and_ranking(spark):
    # Two subscribers, three stations; ids and times are made up.
    stays = {
        "u1": {"A": [("082400", "170000")], "B": [("075100", "081300"), ("175000", "220000")],
               "C": [("081200", "081900"), ("171000", "171600")]},
        "u2": {"A": [("082500", "180000")], "B": [("075000", "081000"), ("182000", "230000")],
               "C": [("081100", "082000"), ("180500", "181500")]},
    }
    rows, seq = [], 0
    for m, st in stays.items():
        for s, pairs in st.items():
            for a, b in pairs:
                rows += [(seq, "f", f"{m},20250303{a},{s},1"), (seq + 1, "f", f"{m},20250303{b},{s},0")]
                seq += 2
    ev = spark.createDataFrame(rows, "seq long, file_name string, line string")
    d = {(r["mobile"], r["station"]): (r["dwell_packed"], r["dwell_seconds"], r["balanced"])
         for r in stations.dwell(ev).collect()}
    assert d[("u1", "A")] == (87600, 30960, True)
    assert d[("u1", "B")] == (51200, 16320, True)
    assert d[("u2", "C")] == (1900, 1140, True)
    top = {(r["mobile"], r["rank"]): r["station"] for r in stations.top_stations(ev, "packed").collect()}
    assert top == {("u1", 1): "A", ("u1", 2): "B", ("u2", 1): "A", ("u2", 2): "B"}
    locs = spark.createDataFrame([("B,1.0,2.0,9",), ("C,3.0,4.0,9",), ("bad",)], "line string")
    top = {(r["mobile"], r["rank"]): r["station"] for r in stations.top_locations(ev, locs).collect()}
    assert top == {("u1", 1): "B", ("u1", 2): "C", ("u2", 1): "B", ("u2", 2): "C"}
    stays_out = stations.stays(ev).collect()
    assert len(stays_out) == 10 and all(r["seconds"] > 0 for r in stays_out)


def test_stays_pair_only_adjacent_enter_leave(spark):
    rows = [(1, "f", "m,20250303080000,S,1"), (2, "f", "m,20250303080000,S,1"),
            (3, "f", "m,20250303090000,S,0"), (4, "f", "m,20250303100000,S,0"),
            (5, "f", "m,20250303100000,S,1")]
    ev = spark.createDataFrame(rows, "seq long, file_name string, line string")
    out = stations.stays(ev).collect()
    # At 10:00 the enter sorts before the leave, so they form a zero-length stay.
    assert sorted((str(r["enter_ts"]), str(r["leave_ts"]), r["seconds"]) for r in out) == \
        [("2025-03-03 08:00:00", "2025-03-03 09:00:00", 3600), ("2025-03-03 10:00:00", "2025-03-03 10:00:00", 0)]


def test_range_lookup_bounds(spark):
    ranges = spark.createDataFrame([("x|y|10|20|a|b|North",), ("x|y|15|16|a|b|South",), ("bad|line",),
                                    ("x|y|zz|20|a|b|East",)], "line string")
    acc = spark.createDataFrame([(i, f"t|0.0.0.{n}|GET") for i, n in enumerate([9, 10, 20, 21, 15])] +
                                [(9, "t|bad|GET")], "seq long, line string")
    inner = sorted((r["ip_number"], r["province"]) for r in regions.regions(acc, ranges).collect())
    assert inner == [(10, "North"), (15, "North"), (15, "South"), (20, "North")]
    left = regions.regions(acc, ranges, "left").collect()
    assert len(left) == 7 and sum(r["province"] is None for r in left) == 3
    assert regions.range_overlaps(ranges).count() == 1


def test_top_urls_per_host_has_no_host_limit(spark):
    rows = []
    for h in range(6):
        for u in range(3):
            for k in range(u + 1):
                rows.append((len(rows), "2025-03-03", ",".join([""] * 59 + [f"http://h{h}.x/{u}"] + [""] * 5)))
    out = weblog.rank_urls_per_host(actions_df(spark, rows)).collect()
    assert len(out) == 12
    assert {r["url"] for r in out if r["rank"] == 1} == {f"http://h{h}.x/2" for h in range(6)}


def test_sort_with_positions(spark):
    roster = spark.createDataFrame([("f", "1,a,28,c,90"), ("f", "2,b,27,c,90"), ("f", "3,c,27,c,98"),
                                    ("f", "4,d,x,c,99")], "file_name string, line string")
    out = sqltasks.sorted_students(roster).orderBy("pos").collect()
    assert [(r["pos"], r["sno"]) for r in out] == [(1, "3"), (2, "2"), (3, "1")]


def test_sort_positions_are_global_over_many_partitions(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 97).alias("k")).repartition(13)
    from logweave.operators.ranking import sort_with_position

    out = sort_with_position(df, [F.desc("k"), F.asc("id")]).collect()
    pos = sorted(r["pos"] for r in out)
    assert pos == list(range(1, 5001))
    best = min(out, key=lambda r: r["pos"])
    assert best["k"] == 96 and best["id"] == 96


def test_sql_task_is_lenient_and_isolated(spark):
    lines = [("a.txt", "1,x,9,c,1"), ("a.txt", "2,y,10,c,2"), ("b.txt", "3,z")]
    spark.createDataFrame(lines, "file_name string, line string").write.mode("overwrite") \
        .parquet("/tmp/logweave-roster-small")
    reader = lambda s: s.read.parquet("/tmp/logweave-roster-small")
    task = sqltasks.SqlTask(("a.txt",), "sno,name,age,city,score", "people",
                            "select max(age) as m, count(1) as n from people")
    row = sqltasks.task_result(spark, reader, task).first()
    assert row["m"] == "9" and row["n"] == 2
    assert not spark.catalog.tableExists("people")
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    task = sqltasks.SqlTask(None, "sno,name,age", "p", "select sno, age, cast(name as int) as k from p")
    lines_out = {r["line"] for r in sqltasks.task_lines(sqltasks.task_result(spark, reader, task)).collect()}
    assert lines_out == {"1,9,null", "2,10,null", "3,null,null"}


def test_session_fields(spark):
    # made-up accounting lines, including a broken logout time and a missing final comma
    rows = [(1, "USERIP=0.0.0.0,USERIP=10.0.0.1,LOGINTIME=1740965031937,LOGOUTTIME=x,ACCOUNTID=7,"),
            (2, "USERIP=10.0.0.2,LOGINTIME=5"), (3, "")]
    out = {r["seq"]: r for r in accounting.sessions(spark.createDataFrame(rows, "seq long, line string")).collect()}
    assert (out[1]["user_ip"], out[1]["login_ms"], out[1]["logout_ms"], out[1]["account"], out[1]["login_day"]) == \
        ("10.0.0.1", 1740965031937, 0, "7", 20250303)
    # LOGINTIME has no comma after it, so it does not count
    assert (out[2]["user_ip"], out[2]["login_ms"]) == ("10.0.0.2", 0)
    assert out[3]["login_day"] is None


def test_regression_matches_numpy(spark):
    x = [(1.0, 0.0), (0.0, 1.0), (1.0, 1.0), (-1.0, 1.0)]
    y = [2.0, -1.0, 1.0, -3.0]
    # made-up points plus a NaN label, a doubled space and an empty line
    lines = [(f"{b},{a[0]} {a[1]}",) for a, b in zip(x, y)] + [("nan,1 2",), ("1,1  2",), ("",)]
    pts = spark.createDataFrame(lines, "line string")
    w, rmse, n = learning.fit(learning.labeled_points(pts, 2), 2)
    assert n == 4
    assert np.allclose(w, [2.0, -1.0]) and rmse < 1e-9
    sgd = learning.sgd_fit(pts, dim=2).first()
    # plain NumPy version of the same iteration
    X, Y, v = np.array(x), np.array(y), np.zeros(2)
    for t in range(1, 101):
        nv = v - (1 / np.sqrt(t)) * X.T @ (X @ v - Y) / 4
        stop = t > 1 and np.linalg.norm(nv - v) < 0.001 * max(np.linalg.norm(nv), 1)
        v = nv
        if stop:
            break
    assert np.allclose(sgd["weights"], v) and sgd["iterations"] == t
    assert np.allclose(sgd["weights"], [1.992992, -0.996496], atol=1e-6)


def test_regression_report_saves_a_model_that_scores_the_same(spark, tables_dir, tmp_dir):
    from logweave.sources.tables import load_table

    pts = load_table(spark, tables_dir, "points")
    model, rmse = learning.run_regression_report(pts, tmp_dir + "/model", show=3)
    report = learning.report(pts).first()
    assert abs(rmse - report["rmse"]) < 1e-9
    assert np.allclose(list(model.coefficients), report["weights"], atol=1e-9)
    preds = learning.predictions(pts)
    mse = preds.select(F.avg((F.col("prediction") - F.col("label")) ** 2)).first()[0]
    assert abs(mse - report["rmse"] ** 2) < 1e-9


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_attribution_random_days_and_addresses(spark, seed):
    """Both rules equal a brute force over several addresses and days, near midnight too."""
    import datetime as dt
    import random

    rnd = random.Random(seed)
    ips = ["10.0.0.1", "10.0.0.2", "10.250.0.1"]
    base = dt.datetime(2025, 3, 3)

    def when():
        return base + dt.timedelta(seconds=rnd.choice([rnd.randrange(3 * 86400),
                                                       86400 - rnd.randrange(3 * 3600),
                                                       86400 + rnd.randrange(3 * 3600)]))

    logins = [(1000 + i, "2025-03-03", rnd.choice(ips), when().strftime("%Y-%m-%d %H:%M:%S"),
               f"u{rnd.randrange(6)}") for i in range(150)]
    visits = []
    for i in range(400):
        t = when()
        visits.append(visit(i, "2025-03-03", t.strftime("%Y%m%d"), t.strftime("%H:%M:%S"), rnd.choice(ips)))
    a, lg = actions_df(spark, visits), logins_df(spark, logins)
    got = {r["seq"]: (r["uid"], r["login_seq"]) for r in attribution.attributed_visits(a, lg, "latest").collect()}
    got_first = {r["seq"]: (r["uid"], r["login_seq"]) for r in attribution.attributed_visits(a, lg, "first").collect()}
    lt = [(s, ip, dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S"), u) for s, _, ip, t, u in logins]
    exp, exp_first = {}, {}
    for seq, _, line in visits:
        f = line.split(",")
        v = dt.datetime.strptime(f[17] + f[49], "%Y%m%d%H:%M:%S")
        near = [(t, s, u) for s, ip, t, u in lt if ip == f[64] and dt.timedelta(0) <= v - t <= dt.timedelta(hours=2)]
        if near:
            t, s, u = max(near)
            exp[seq] = (u, s)
        day = [(s, u) for s, ip, t, u in lt if ip == f[64] and t.date() == v.date() and v - t <= dt.timedelta(hours=2)]
        if day:
            s, u = min(day)
            exp_first[seq] = (u, s)
    assert got == exp
    assert got_first == exp_first


def test_range_lookup_without_broadcast_matches(spark, tables_dir):
    """Forcing the shuffle path (no broadcast) gives the same rows."""
    from logweave.operators.joins import range_lookup
    from logweave.plans import layouts
    from logweave.sources.tables import load_table

    acc = layouts.accesses(load_table(spark, tables_dir, "access_log"))
    ranges = layouts.ip_ranges(load_table(spark, tables_dir, "ip_ranges"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = range_lookup(acc, "ip_number", ranges, how="left")
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        rows_shuffled = sorted(map(tuple, shuffled.collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan and "NestedLoop" not in plan
    broadcast = range_lookup(acc, "ip_number", ranges, how="left")
    assert rows_shuffled == sorted(map(tuple, broadcast.collect()), key=repr)
