"""Readers and writers: day ranges, task folders, per-key folders, list stores."""

import json
import os

import pytest
from pyspark.sql import functions as F

from logweave.plans import attribution, sites, sqltasks, weblog
from logweave.sources import sinks
from logweave.sources.lists import FileListStore
from logweave.sources.tables import day_list, filter_day_range, read_day_range
from tests.builders import actions_df, visit


def test_day_list_inclusive_and_reversed():
    assert day_list("2016-02-28", "2016-03-01") == ["2016-02-28", "2016-02-29", "2016-03-01"]
    with pytest.raises(ValueError):
        day_list("2016-03-01", "2016-02-28")


def test_read_day_range_fails_on_missing_day(spark, tmp_dir):
    for d in ["2025-03-03", "2025-03-05"]:
        os.makedirs(f"{tmp_dir}/{d}")
        with open(f"{tmp_dir}/{d}/part.txt", "w") as fh:
            fh.write(f"line of {d}\n")
    with pytest.raises(Exception):
        read_day_range(spark, tmp_dir + "/", "2025-03-03", "2025-03-05").count()
    df = read_day_range(spark, tmp_dir + "/", "2025-03-03", "2025-03-05", skip_missing=True)
    assert sorted(r["log_day"] for r in df.collect()) == ["2025-03-03", "2025-03-05"]


def test_filter_day_range_requires_days(spark):
    df = actions_df(spark, [visit(1, "2025-03-03", "20250303", "10:00:00", "1.1.1.1")])
    assert filter_day_range(df, "2025-03-03", "2025-03-03", require_all=True).count() == 1
    with pytest.raises(FileNotFoundError):
        filter_day_range(df, "2025-03-03", "2025-03-04", require_all=True)


def test_json_lines_replace_only_their_task(spark, tmp_dir):
    a = spark.createDataFrame([("u1", ["x"])], "stuNum string, tags array<string>")
    b = spark.createDataFrame([("u2", ["y", "z"])], "stuNum string, tags array<string>")
    sinks.write_json_lines(a, tmp_dir, "sibling")
    sinks.write_json_lines(a, tmp_dir, "t1")
    path = sinks.write_json_lines(b, tmp_dir, "t1")
    files = [f for f in os.listdir(path) if f.endswith(".json")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as fh:
        assert [json.loads(x) for x in fh] == [{"stuNum": "u2", "tags": ["y", "z"]}]
    assert spark.read.json(tmp_dir + "/sibling").count() == 1
    for bad in ["", "..", "a/b"]:
        with pytest.raises(ValueError):
            sinks.task_output_path(tmp_dir, bad)


def test_user_tags_task_end_to_end(spark, tmp_dir):
    import base64

    acts, logs = tmp_dir + "/actions/", tmp_dir + "/logins/"
    for d, vis in [("2025-03-03", "09:30:00"), ("2025-03-04", "10:00:00")]:
        os.makedirs(acts + d)
        os.makedirs(logs + d)
        with open(acts + d + "/a.txt", "w") as fh:
            fh.write(visit(0, d, d.replace("-", ""), vis, "10.1.1.1", url="http://x/news/cart")[2] + "\n")
        with open(logs + d + "/l.txt", "w") as fh:
            fh.write(f"10.1.1.1,{d} 09:00:00,s{d[-1]}\n")
    rules = base64.b64encode(json.dumps({"condition": [{"59": {"001": "news", "tags": "reader"}},
                                                       {"59": {"002": "/cart", "tags": "shopper"}}]})
                             .encode()).decode()
    out = attribution.run_user_tags_task(spark, "7", "2025-03-03", "2025-03-04", acts, logs, rules,
                                         tmp_dir + "/result")
    got = {r["stuNum"]: r["tags"] for r in spark.read.json(out).collect()}
    assert got == {"s3": ["reader", "shopper"], "s4": ["reader", "shopper"]}
    with pytest.raises(ValueError):
        attribution.run_user_tags_task(spark, "7", "2025-03-04", "2025-03-03", acts, logs, rules,
                                       tmp_dir + "/result")
    bad_rules = base64.b64encode(json.dumps({"condition": [{"59": {"001": "news"}}]}).encode()).decode()
    with pytest.raises(ValueError):
        attribution.run_user_tags_task(spark, "8", "2025-03-03", "2025-03-04", acts, logs, bad_rules,
                                       tmp_dir + "/result")


def test_export_appends(spark, tmp_dir):
    a = actions_df(spark, [(1, "d", "a,b,c")])
    for _ in range(2):
        weblog.run_rule_export(a, tmp_dir, "t", "[]", '["0", "2"]')
    assert sorted(r[0] for r in spark.read.text(tmp_dir + "/t").collect()) == ["a,c", "a,c"]
    with pytest.raises(ValueError):
        weblog.run_rule_export(a, tmp_dir, "t", '[{"0": {"002": "a"}, "1": {"002": "b"}}]', '["0"]')


def test_one_folder_per_host(spark, tables_dir, tmp_dir):
    from logweave.sources.tables import load_table

    weblog.write_top_urls_per_host(load_table(spark, tables_dir, "action_log"), tmp_dir + "/by_host")
    folders = [d for d in os.listdir(tmp_dir + "/by_host") if d.startswith("host=")]
    hosts = weblog.top_urls_per_host(spark, tables_dir).select("host").distinct().count()
    assert len(folders) == hosts


def test_partition_rerun_replaces_one_day(spark, tmp_dir):
    rows = [visit(1, "2025-03-03", "20250303", "10:00:00", "1.1.1.1"),
            visit(2, "2025-03-04", "20250304", "10:00:00", "1.1.1.1"),
            (3, "2025-03-04", "short,line")]
    a = actions_df(spark, rows)
    weblog.convert_action_log(a, tmp_dir + "/t", tmp_dir + "/q")
    weblog.convert_action_log(a.where(F.col("log_day") == "2025-03-04"), tmp_dir + "/t", tmp_dir + "/q")
    t = spark.read.parquet(tmp_dir + "/t")
    assert sorted(r["seq"] for r in t.collect()) == [1, 2]
    q = spark.read.parquet(tmp_dir + "/q").collect()
    assert [(r["seq"], r["reason"]) for r in q] == [(3, "too few fields")]


def test_list_store_receives_documents(spark, tables_dir, tmp_dir):
    from logweave.sources.tables import load_table

    store_root = tmp_dir + "/lists"
    factory = lambda: FileListStore(store_root)
    url_log = load_table(spark, tables_dir, "url_log")
    sites.publish_site_visits(url_log, factory)
    expected = sites.site_visits(url_log)
    store = FileListStore(store_root)
    for row in expected.groupBy("match_host").count().collect():
        docs = [json.loads(d) for d in store.read(row["match_host"])]
        assert len(docs) == row["count"]
        assert set(docs[0]) == {"create_time", "url", "account", "ip", "match_host"}
    sites.publish_course_resources(load_table(spark, tables_dir, "course_log"), "courses", factory)
    assert len(store.read("courses")) == sites.course_resource_access(spark, tables_dir).count()


def test_sql_task_pushes_lines(spark, tables_dir, tmp_dir):
    factory = lambda: FileListStore(tmp_dir + "/lists")
    task = json.dumps({"files": None, "fields": "sno,name,age,city,score", "table_name": "roster",
                       "query_sql": "select city, count(1) as n from roster group by city",
                       "dump_redis_key": "roster_by_city"})
    out = sqltasks.run_task(spark, sqltasks.roster_reader(tables_dir), task, factory)
    pushed = FileListStore(tmp_dir + "/lists").read("roster_by_city")
    assert sorted(pushed) == sorted(r["line"] for r in out.collect())


def test_first_login_follows_file_order_across_files(spark, tmp_dir):
    """Logins in two files of one day: the earlier file's login wins even if it is smaller."""
    import base64

    acts, logs = tmp_dir + "/a/", tmp_dir + "/l/"
    os.makedirs(acts + "2025-03-03")
    os.makedirs(logs + "2025-03-03")
    with open(acts + "2025-03-03/a.txt", "w") as fh:
        fh.write(visit(0, "2025-03-03", "20250303", "09:30:00", "10.1.1.1", url="http://x/news")[2] + "\n")
    with open(logs + "2025-03-03/part-0.txt", "w") as fh:
        fh.write("10.1.1.1,2025-03-03 09:00:00,first\n")
    with open(logs + "2025-03-03/part-1.txt", "w") as fh:
        # a larger file listed second; made-up padding lines from another address
        fh.write("10.1.1.1,2025-03-03 09:10:00,second\n" + "10.9.9.9,2025-03-03 01:00:00,pad\n" * 200)
    rules = base64.b64encode(json.dumps({"condition": [{"59": {"001": "news", "tags": "reader"}}]})
                             .encode()).decode()
    out = attribution.run_user_tags_task(spark, "1", "2025-03-03", "2025-03-03", acts, logs, rules,
                                         tmp_dir + "/r")
    assert [r["stuNum"] for r in spark.read.json(out).collect()] == ["first"]


def test_write_by_key_spreads_a_hot_key(spark, tmp_dir):
    rows = [("hot", i) for i in range(2000)] + [("cold", 1)]
    df = spark.createDataFrame(rows, "k string, v int")
    # adaptive execution would merge these tiny partitions into one
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_by_key(df, tmp_dir + "/out", "k", files_per_key=4)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = [f for f in os.listdir(tmp_dir + "/out/k=hot") if f.endswith(".parquet")]
    assert 1 < len(files) <= 4
    assert spark.read.parquet(tmp_dir + "/out").count() == 2001


def test_profile_upsert_is_idempotent(spark, tables_dir, tmp_dir):
    from logweave.sources.tables import load_table

    a = load_table(spark, tables_dir, "action_log")
    lg = load_table(spark, tables_dir, "login_log")
    store = tmp_dir + "/profile"

    def snapshot(df):
        return sorted((r["stuNum"], tuple(r["tags"]), r["first_day"], r["last_day"]) for r in df.collect())

    attribution.upsert_day(spark, a, lg, "2025-03-04", store)
    first = snapshot(attribution.upsert_day(spark, a, lg, "2025-03-05", store))
    again = snapshot(attribution.upsert_day(spark, a, lg, "2025-03-04", store))
    assert first == again
    days = attribution.daily_tag_results(a.where("log_day in ('2025-03-04', '2025-03-05')"),
                                         lg.where("log_day in ('2025-03-04', '2025-03-05')"))
    assert snapshot(attribution.merge_profiles(days)) == first


def test_table_conversions_round_trip(spark, tables_dir, tmp_dir):
    from logweave.plans import learning, stations
    from logweave.sources.tables import load_table

    def count(path):
        return spark.read.parquet(path).count()

    lg = load_table(spark, tables_dir, "login_log")
    attribution.convert_login_log(lg, tmp_dir + "/logins", tmp_dir + "/logins_bad")
    assert count(tmp_dir + "/logins") + count(tmp_dir + "/logins_bad") == lg.count()
    ev = load_table(spark, tables_dir, "station_events")
    stations.convert_station_events(ev, tmp_dir + "/events", tmp_dir + "/events_bad")
    assert count(tmp_dir + "/events") + count(tmp_dir + "/events_bad") == ev.count()
    pts = load_table(spark, tables_dir, "points")
    learning.write_points(pts, tmp_dir + "/points", tmp_dir + "/points_bad")
    assert count(tmp_dir + "/points") + count(tmp_dir + "/points_bad") == pts.count()
    url = load_table(spark, tables_dir, "url_log")
    sites.convert_url_log(url, tmp_dir + "/url", tmp_dir + "/url_bad")
    assert count(tmp_dir + "/url") + count(tmp_dir + "/url_bad") == url.count()
    a = load_table(spark, tables_dir, "action_log")
    weblog.write_deduped(a, tmp_dir + "/dedup")
    assert count(tmp_dir + "/dedup") == weblog.action_log_dedupe(spark, tables_dir).count()
    stations.write_top_locations(ev, load_table(spark, tables_dir, "stations"), tmp_dir + "/top")
    lines = [r[0] for r in spark.read.text(tmp_dir + "/top").collect()]
    assert len(lines) == stations.top_dwell_locations(spark, tables_dir).count()
    assert all(len(x.split(",")) == 6 for x in lines)


def test_sql_task_over_text_files(spark, tmp_dir):
    for name, body in [("a.txt", "1,x,20,c\n2,y,30,c\n"), ("b.txt", "3,z,40,d\n")]:
        with open(os.path.join(tmp_dir, name), "w") as fh:
            fh.write(body)
    task = json.dumps({"files": ["a.txt"], "fields": "sno,name,age,city", "table_name": "t",
                       "query_sql": "select city, count(1) as n from t group by city", "dump_redis_key": "k"})
    reader = sqltasks.text_files_reader([os.path.join(tmp_dir, "a.txt"), os.path.join(tmp_dir, "b.txt")])
    out = sqltasks.run_task(spark, reader, task, lambda: FileListStore(tmp_dir + "/lists"))
    assert [r["line"] for r in out.collect()] == ["c,2"]
    assert FileListStore(tmp_dir + "/lists").read("k") == ["c,2"]


def test_command_line_jobs(spark, tables_dir, tmp_dir):
    from logweave.cli import main

    assert main(["top-urls-per-host", tables_dir, tmp_dir + "/urls"], spark=spark) == 0
    assert any(d.startswith("host=") for d in os.listdir(tmp_dir + "/urls"))
    assert main(["rule-export", tables_dir, tmp_dir + "/exp", "t", "[]", '["17"]'], spark=spark) == 0
    from logweave.sources.tables import load_table

    assert spark.read.text(tmp_dir + "/exp/t").count() == load_table(spark, tables_dir, "action_log").count()


def test_redis_store_needs_its_client_module():
    import importlib.util

    from logweave.sources.lists import RedisListStore

    if importlib.util.find_spec("redis") is None:
        with pytest.raises(RuntimeError):
            RedisListStore("localhost", 6379)


def test_sql_task_command(spark, tmp_dir):
    from logweave.cli import main

    with open(os.path.join(tmp_dir, "r.txt"), "w") as fh:
        fh.write("1,a\n2,a\n")
    with open(os.path.join(tmp_dir, "files.txt"), "w") as fh:
        fh.write(os.path.join(tmp_dir, "r.txt") + "\n")
    task = json.dumps({"files": None, "fields": "id,name", "table_name": "t",
                       "query_sql": "select name, count(1) from t group by name", "dump_redis_key": "k"})
    assert main(["sql-task", os.path.join(tmp_dir, "files.txt"), task, tmp_dir + "/lists"], spark=spark) == 0
    assert FileListStore(tmp_dir + "/lists").read("k") == ["a,2"]


def test_read_day_range_file_per_day(spark, tmp_dir):
    for d in ["2016-02-28", "2016-02-29", "2016-03-01"]:
        with open(f"{tmp_dir}/log-{d}.txt", "w") as fh:
            fh.write(f"a {d}\nb {d}\n")
    df = read_day_range(spark, tmp_dir + "/log-{day}.txt", "2016-02-28", "2016-03-01")
    got = sorted((r["log_day"], r["line"]) for r in df.collect())
    assert [g[0] for g in got] == ["2016-02-28"] * 2 + ["2016-02-29"] * 2 + ["2016-03-01"] * 2
    assert all(line.endswith(day) for day, line in got)


def test_user_tags_command(spark, tmp_dir):
    import base64

    from logweave.cli import main

    acts, logs = tmp_dir + "/a/", tmp_dir + "/l/"
    os.makedirs(acts + "2025-03-03")
    os.makedirs(logs + "2025-03-03")
    with open(acts + "2025-03-03/a.txt", "w") as fh:
        fh.write(visit(0, "2025-03-03", "20250303", "09:30:00", "10.1.1.1", url="http://x/cart")[2] + "\n")
    with open(logs + "2025-03-03/l.txt", "w") as fh:
        fh.write("10.1.1.1,2025-03-03 09:00:00,s1\n")
    rules = base64.b64encode(json.dumps({"condition": [{"59": {"002": "/cart", "tags": "shopper"}}]})
                             .encode()).decode()
    args = ["user-tags", "t9", "2025-03-03", "2025-03-03", acts, logs, rules, tmp_dir + "/r", "--rule", "latest"]
    assert main(args, spark=spark) == 0
    got = [(r["stuNum"], r["tags"]) for r in spark.read.json(tmp_dir + "/r/t9").collect()]
    assert got == [("s1", ["shopper"])]
