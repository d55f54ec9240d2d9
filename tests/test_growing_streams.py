"""Streams that stop and go on: outages, frequent URLs and growing files, on made-up rows."""

import datetime
import os
import random
from collections import Counter

import pytest

from logweave.streaming import frequent, outages
from logweave.streaming.sources import folder_stream
from tests.builders import action_line

NOW = {"availableNow": True}


def _feed(spark, rows, schema, folder, parts):
    """Hand the rows to a folder stream in ``parts`` files, one after the other."""
    for i in range(parts):
        some = spark.createDataFrame(rows[len(rows) * i // parts:len(rows) * (i + 1) // parts], schema)
        some.coalesce(1).write.mode("append").parquet(folder)
        yield folder_stream(spark, folder, some.schema, max_files_per_trigger=1)


@pytest.mark.parametrize("parts", [1, 4])
def test_outages_are_reported_once(spark, tmp_dir, parts):
    start, rng = datetime.datetime(2025, 3, 3), random.Random(4)
    at, rows = 0, []
    for _ in range(400):
        at += rng.choice([0, 1, 100_000, 4_000_000, 15_000_000, 15_000_001])
        topic, key = rng.choice([("device-heartbeat", d) for d in ("a", "b", "c", "a b", None)] + [("text-lines", "a")])
        rows.append((topic, key, start + datetime.timedelta(microseconds=at)))
    expected = set()
    for device in {r[1] for r in rows} - {None}:
        beats = [r[2] for r in rows if r[:2] == ("device-heartbeat", device)]
        for last, back in zip(beats, [*beats[1:], None]):
            if (back or rows[-1][2]) - last > datetime.timedelta(seconds=15):
                expected.add((device, last, back))
    reports = []
    for stream in _feed(spark, rows, "topic string, msg_key string, ingest_ts timestamp_ntz", tmp_dir + "/in", parts):
        outages.start_outage_watch(stream, tmp_dir + "/state", tmp_dir + "/out", tmp_dir + "/ck",
                                   trigger=NOW).awaitTermination()
        reports.append(outages.read_outages(spark, tmp_dir + "/out").count())
    assert sorted(map(repr, map(tuple, outages.read_outages(spark, tmp_dir + "/out").collect()))) == sorted(map(repr, expected))
    assert reports == sorted(reports) and len(expected) > 20
    log = Counter((r.device, r.last_seen, r.returned) for r in spark.read.parquet(tmp_dir + "/out").collect())
    assert max(log.values()) == 1


def test_an_outage_shows_before_the_device_returns(spark, tmp_dir):
    t = datetime.datetime(2025, 3, 3)
    later = lambda s: t + datetime.timedelta(seconds=s)
    rows = [("device-heartbeat", "a", t), ("text-lines", None, later(20)), ("text-lines", None, later(30)),
            ("device-heartbeat", "a", later(40))]
    seen = []
    for stream in _feed(spark, rows, "topic string, msg_key string, ingest_ts timestamp_ntz", tmp_dir + "/in", 4):
        outages.start_outage_watch(stream, tmp_dir + "/state", tmp_dir + "/out", tmp_dir + "/ck",
                                   trigger=NOW).awaitTermination()
        seen.append([tuple(r) for r in outages.read_outages(spark, tmp_dir + "/out").collect()])
    assert seen == [[], [("a", t, None)], [("a", t, None)], [("a", t, later(40))]]


def test_top_urls_stay_within_the_error(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(frequent, "TRACKED", 1 << 10)
    rng = random.Random(6)
    urls = [f"http://u/{int(rng.choice([rng.paretovariate(0.7), rng.randrange(10**9)]))}" for _ in range(30_000)] + [""]
    for stream in _feed(spark, [(action_line({59: u}),) for u in urls] + [("short,line",)], "line string", tmp_dir + "/in", 3):
        frequent.start_top_urls(stream, tmp_dir + "/state", tmp_dir + "/out", tmp_dir + "/ck", k=20,
                                trigger=NOW).awaitTermination()
    got = sorted(map(tuple, frequent.read_top_urls(spark, tmp_dir + "/out").select("rank", "url", "n").collect()))
    counts, error = Counter(u for u in urls if u), 3.5 / 1024 * len(urls)
    assert len(counts) > 5 * 1024 and [r[0] for r in got] == list(range(1, 21))
    assert got == [(i + 1, u, n) for i, (u, n) in enumerate(sorted(((r[1], r[2]) for r in got), key=lambda x: (-x[1], x[0])))]
    assert all(abs(counts[u] - n) <= error for _, u, n in got)
    listed = {u for _, u, _ in got}
    assert max(n for u, n in counts.items() if u not in listed) <= min(counts[u] for u in listed) + 2 * error
