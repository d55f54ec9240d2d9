"""DataFrame-level operators on small made-up rows."""

import os

from logweave.operators import ranking, regression
from logweave.operators.joins import join_locations
from logweave.sources.tables import read_labeled_points, read_table, split_fields


def test_sort_and_first_rows(spark):
    df = spark.createDataFrame([(1, 90, 28), (2, 90, 27), (3, 98, 27)], "id int, score int, age int")
    assert [r["id"] for r in ranking.sort_by(df, [("score", "desc"), ("age", "asc")]).collect()] == [3, 2, 1]
    assert [r["id"] for r in ranking.first_rows(df, ["id"], 2).collect()] == [1, 2]


def test_join_locations_multiplies_and_drops(spark):
    d = spark.createDataFrame([("m", "A", 5), ("m", "Z", 9)], "mobile string, station string, dwell long")
    st = spark.createDataFrame([("A", "1", "2"), ("A", "3", "4")], "station string, lon string, lat string")
    assert join_locations(d, st).count() == 2


def test_text_readers(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "a.txt"), "w") as fh:
        fh.write("1,x\n2\n,\n")
    t = read_table(spark, os.path.join(tmp_dir, "a.txt"), "id,name,extra").collect()
    assert sorted((r["id"], r["name"], r["extra"]) for r in t) == [("", "", None), ("1", "x", None), ("2", None, None)]
    f = split_fields(spark.read.text(os.path.join(tmp_dir, "a.txt")), ",").collect()
    assert sorted(len(r["fields"]) for r in f) == [1, 2, 2]
    with open(os.path.join(tmp_dir, "p.txt"), "w") as fh:
        fh.write("1.5,1 2\nnan,1 2\n2,1  2\n")
    pts = read_labeled_points(spark, os.path.join(tmp_dir, "p.txt"), dim=2).collect()
    assert [(r["label"], r["features"]) for r in pts] == [(1.5, [1.0, 2.0])]


def test_model_round_trip(spark, tmp_dir):
    rows = [(2.0, [1.0, 0.0]), (-1.0, [0.0, 1.0]), (1.0, [1.0, 1.0]), (-3.0, [-1.0, 1.0])]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    model = regression.fit_ml_model(df, "features", "label")
    regression.save_model(model, tmp_dir + "/m")
    again = regression.load_model(tmp_dir + "/m")
    a = regression.predict_linear(model, df).select("prediction").collect()
    b = regression.predict_linear(again, df).select("prediction").collect()
    assert a == b
    assert regression.rmse(regression.predict_linear(again, df)).first()["rmse"] < 1e-9


def test_fit_linear_solvers(spark):
    rows = [(2.0, [1.0, 0.0]), (-1.0, [0.0, 1.0]), (1.0, [1.0, 1.0]), (-3.0, [-1.0, 1.0])]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    w, _ = regression.fit_linear(df, dim=2)
    assert abs(w[0] - 2) < 1e-9 and abs(w[1] + 1) < 1e-9
    w, n = regression.fit_linear(df, dim=2, solver="sgd")
    assert abs(w[0] - 1.992992) < 1e-6 and n > 1
    import pytest

    with pytest.raises(ValueError):
        regression.fit_linear(df, dim=2, fraction=0.5)
