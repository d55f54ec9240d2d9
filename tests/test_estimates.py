"""Jobs without an exact answer, checked against exact or brute-force values."""

import numpy as np

from logweave.plans import attribution, learning, stations, weblog
from logweave.sources.tables import load_table


def test_approx_active_users_within_five_percent(spark, tables_dir, duck):
    exact = {r[0]: r[1] for r in duck.execute(attribution.DAILY_ACTIVE_USERS_SQL).fetchall()}
    approx = {r["visit_date"]: r["users"] for r in attribution.approx_daily_active_users(spark, tables_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_clients_within_five_percent(spark, tables_dir, duck):
    exact = dict(duck.execute("""
        select f[28], count(distinct f[65]) from (select string_split(line, ',') as f from action_log)
        where len(f) >= 65 and f[28] <> '' and f[65] <> '' group by 1""").fetchall())
    approx = {r["host"]: r["clients"] for r in weblog.approx_distinct_clients_per_host(spark, tables_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_approx_median_rank(spark, tables_dir):
    dwell = stations.dwell_time(spark, tables_dir).where("balanced").collect()
    per_station = {}
    for r in dwell:
        per_station.setdefault(r["station"], []).append(r["dwell_seconds"])
    got = {r["station"]: (r["subscribers"], r["median_dwell"])
           for r in stations.approx_dwell_median(spark, tables_dir).collect()}
    assert set(got) == set(per_station)
    for st, vals in per_station.items():
        vals.sort()
        m = len(vals)
        n, med = got[st]
        assert n == m and med in vals
        ranks = [i + 1 for i, v in enumerate(vals) if v == med]
        assert any(abs(r - m / 2) <= 0.01 * m + 1 for r in ranks)


def _numpy_points(spark, tables_dir):
    rows = learning.labeled_points(load_table(spark, tables_dir, "points")).collect()
    x = np.array([r["features"] for r in rows])
    y = np.array([r["label"] for r in rows])
    return x, y


def test_regression_report_matches_numpy(spark, tables_dir):
    x, y = _numpy_points(spark, tables_dir)
    w, *_ = np.linalg.lstsq(x, y, rcond=None)
    rep = learning.regression_report(spark, tables_dir).first()
    assert rep["n_train"] == len(y)
    assert np.allclose(rep["weights"], w, atol=1e-9)
    assert abs(rep["rmse"] - np.sqrt(np.mean((x @ w - y) ** 2))) < 1e-9
    preds = learning.points_predictions(spark, tables_dir).collect()
    assert len(preds) == len(y)
    assert abs(np.mean([(r["prediction"] - r["label"]) ** 2 for r in preds]) - rep["rmse"] ** 2) < 1e-9


def test_gradient_descent_iterates_match_numpy(spark, tables_dir):
    x, y = _numpy_points(spark, tables_dir)
    n, w, done = len(y), np.zeros(x.shape[1]), 0
    for t in range(1, 101):
        new = w - (1 / np.sqrt(t)) * x.T @ (x @ w - y) / n
        done = t
        stop = t > 1 and np.linalg.norm(new - w) < 0.001 * max(np.linalg.norm(new), 1)
        w = new
        if stop:
            break
    got = learning.fit_linear_sgd(spark, tables_dir).first()
    assert got["iterations"] == done
    assert np.allclose(got["weights"], w, atol=1e-9)
