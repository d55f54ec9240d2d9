"""Jobs over several logs, day files, cross-validation and the location stream."""

import os
from collections import defaultdict

import numpy as np
import pytest

from logweave.plans import attribution, audiences, learning
from logweave.sources.tables import load_table, numbered_lines
from tests.helpers import plan_text

EVENT = "seq long, file_name string, line string"


def test_segments_are_near_their_centres(spark, tables_dir):
    logs = [load_table(spark, tables_dir, name) for name in ("action_log", "login_log")]
    shares = {r["uid"]: np.array(r["shares"]) for r in audiences.browsing_hours(*logs).collect()}
    found = {r["uid"]: r["segment"] for r in audiences.segments(*logs, k=5).collect()}
    assert found.keys() == shares.keys() and set(found.values()) == set(range(5))
    members = defaultdict(list)
    for uid, segment in found.items():
        members[segment].append(shares[uid])
    centres = np.array([np.mean(members[s], axis=0) for s in range(5)])
    for uid, x in shares.items():
        distances = np.linalg.norm(centres - x, axis=1)
        assert distances[found[uid]] <= distances.min() + 0.01


def test_no_students_no_segments(spark):
    empty = spark.createDataFrame([], "seq long, log_day string, line string")
    assert audiences.segments(empty, empty).count() == 0


def test_cross_validation_matches_numpy(spark, tables_dir):
    table = load_table(spark, tables_dir, "points")
    valid = learning.points_checked(table).where("reason is null").collect()
    place = {line: i + 1 for i, line in enumerate(sorted({r["line"] for r in valid}, key=str.encode))}
    fold = np.array([place[r["line"]] % 5 for r in valid])
    x, y = np.array([r["features"] for r in valid]), np.array([r["label"] for r in valid])
    got = {r["fold"]: r for r in learning.cross_validation(table).collect()}
    assert got.keys() == set(fold.tolist())
    for f, row in got.items():
        w = np.linalg.lstsq(x[fold != f], y[fold != f], rcond=None)[0]
        error = np.sqrt(np.mean((x[fold == f] @ w - y[fold == f]) ** 2))
        assert (row["n_train"], row["n_test"]) == ((fold != f).sum(), (fold == f).sum())
        assert row["rmse"] == pytest.approx(error, rel=1e-9)


def test_day_lines_in_file_order(spark, tmp_dir):
    # Made-up lines: empty and repeated ones stay, and files count by name.
    files = {"web-2025-03-04/b": "c\n\nc\n", "web-2025-03-04/a": "z,\n a \n", "web-2025-03-06/a": "d\n",
             "login-2025-03-04.txt": "l\n", "login-2025-03-06.txt": "m\n"}
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{tmp_dir}/{name}"), exist_ok=True)
        with open(f"{tmp_dir}/{name}", "w") as out:
            out.write(text)
    bases = tmp_dir + "/web-", tmp_dir + "/login-{day}.txt"
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4b")  # several splits a file
    try:
        rows = sorted(map(tuple, attribution.day_lines(spark, *bases).collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first = [("action", "2025-03-04", i + 1, line) for i, line in enumerate(["z,", " a ", "c", "", "c"])]
    assert rows == [*first, ("action", "2025-03-06", 1, "d"), ("login", "2025-03-04", 1, "l"),
                    ("login", "2025-03-06", 1, "m")]
    one_day = attribution.day_lines(spark, *bases, "2025-03-05", "2025-03-06", skip_missing=True)
    assert sorted(r["line"] for r in one_day.collect()) == ["d", "m"]
    with pytest.raises(ValueError):
        attribution.day_lines(spark, *bases, "2025-03-06", "2025-03-04")
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        attribution.day_lines(spark, *bases, "2025-03-04", "2025-03-06").collect()


def test_lines_are_numbered_where_they_are_read(spark, tmp_dir):
    # Made-up days, each of two files that Spark reads in tasks of several files.
    for day in ("2025-03-04", "2025-03-05"):
        os.makedirs(f"{tmp_dir}/{day}")
        for name, lines in (("a", 3), ("b", 400)):
            with open(f"{tmp_dir}/{day}/{name}", "w") as out:
                out.writelines(f"{name}{i}\n" for i in range(lines))
    lines = numbered_lines(spark, tmp_dir + "/")
    to_scan, found, _ = plan_text(lines).partition("FileScan text [value")
    assert found and "Exchange" not in to_scan
    day = [*(f"a{i}" for i in range(3)), *(f"b{i}" for i in range(400))]
    for where in ("true", "log_day = '2025-03-05'", "pos > 2 and line like 'b%'"):
        expected = spark.createDataFrame([(d, i + 1, x) for d in ("2025-03-04", "2025-03-05") for i, x in enumerate(day)],
                                         lines.schema).where(where)
        assert sorted(map(tuple, lines.where(where).collect())) == sorted(map(tuple, expected.collect()))
