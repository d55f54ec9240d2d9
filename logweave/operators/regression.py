"""Least-squares linear models without intercept.

Both solvers read the training rows once: the 8x8 Gram matrix ``X^T X``,
``X^T y``, ``y^T y`` and the row count are summed in one distributed
aggregate (partial sums merge before the shuffle), and the small system is
solved or iterated on the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def _sums(features: str, label: str, dim: int, copies: Column) -> list[Column]:
    """The sums behind :func:`gram`; each row counts ``copies`` times."""
    x = [F.get(F.col(features), i) for i in range(dim)]
    y = F.col(label)
    sums = [F.sum(x[i] * x[j] * copies).alias(f"g{i}_{j}") for i in range(dim) for j in range(i, dim)]
    sums += [F.sum(x[i] * y * copies).alias(f"b{i}") for i in range(dim)]
    return sums + [F.sum(y * y * copies).alias("yy"), F.sum(copies).alias("n")]


def _matrices(row: Row, dim: int) -> tuple[np.ndarray, np.ndarray, float, int]:
    g = np.zeros((dim, dim))
    for i in range(dim):
        for j in range(i, dim):
            g[i, j] = g[j, i] = row[f"g{i}_{j}"] or 0.0
    b = np.array([row[f"b{i}"] or 0.0 for i in range(dim)])
    return g, b, float(row["yy"] or 0.0), int(row["n"] or 0)


def gram(df: DataFrame, features: str, label: str, dim: int) -> tuple[np.ndarray, np.ndarray, float, int]:
    """``(X^T X, X^T y, y^T y, n)`` of an array-of-doubles feature column."""
    return _matrices(df.agg(*_sums(features, label, dim, F.lit(1))).first(), dim)


def fold_errors(df: DataFrame, features: str, label: str, dim: int, fold: str, copies: str) -> DataFrame:
    """Per fold: rows of the other folds, own rows, and the RMSE on the own rows of
    the least-squares model fitted to the others.

    ``fold`` has a few different values; a row counts ``copies`` times.
    """
    sums = df.groupBy(fold).agg(*_sums(features, label, dim, F.col(copies))).collect()  # one row for each fold
    parts = {r[fold]: _matrices(r, dim) for r in sums}
    models = []
    for f in parts:
        others = [p for k, p in parts.items() if k != f]
        g = sum((p[0] for p in others), np.zeros((dim, dim)))
        b = sum((p[1] for p in others), np.zeros(dim))
        models.append((f, sum(p[3] for p in others), [float(w) for w in solve_least_squares(g, b)]))
    schema = f"{fold} {df.schema[fold].dataType.simpleString()}, n_train bigint, _weights array<double>"
    weights = df.sparkSession.createDataFrame(models, schema)
    products = F.zip_with(features, "_weights", lambda x, w: x * w)
    error = F.aggregate(products, F.lit(0.0), lambda total, x: total + x) - F.col(label)
    return df.join(F.broadcast(weights), fold).groupBy(fold, "n_train").agg(
        F.sum(copies).alias("n_test"), F.sqrt(F.sum(error * error * F.col(copies)) / F.sum(copies)).alias("rmse"))


def solve_least_squares(g: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimizer of ``||Xw - y||^2`` from the normal equations."""
    w, *_ = np.linalg.lstsq(g, b, rcond=None)
    return w


def rmse_from_gram(w: np.ndarray, g: np.ndarray, b: np.ndarray, yy: float, n: int) -> float:
    """Training RMSE ``sqrt(sum((Xw - y)^2) / n)`` from the same sums."""
    sse = float(w @ g @ w - 2 * w @ b + yy)
    return math.sqrt(max(sse, 0.0) / n) if n else float("nan")


def gradient_descent(g: np.ndarray, b: np.ndarray, n: int, iterations: int = 100, step: float = 1.0,
                     tolerance: float = 0.001) -> tuple[np.ndarray, int]:
    """Full-batch gradient descent from ``w = 0``.

    Update ``w <- w - (step / sqrt(t)) * X^T (X w - y) / n`` for
    ``t = 1..iterations``; from the second update on, stop once
    ``||w_new - w|| < tolerance * max(||w_new||, 1)``.  The gradient
    ``X^T X w - X^T y`` uses the precomputed sums, so every iteration costs
    a small matrix product instead of a pass over the data.
    """
    w = np.zeros(len(b))
    done = 0
    for t in range(1, iterations + 1):
        grad = (g @ w - b) / n
        new = w - (step / math.sqrt(t)) * grad
        done = t
        converged = t > 1 and np.linalg.norm(new - w) < tolerance * max(np.linalg.norm(new), 1.0)
        w = new
        if converged:
            break
    return w, done


def minibatch_descent(df: DataFrame, features: str, label: str, dim: int, fraction: float, iterations: int = 100,
                      step: float = 1.0, tolerance: float = 0.001, seed: int = 42) -> tuple[np.ndarray, int]:
    """:func:`gradient_descent` whose every step uses a fresh random ``fraction`` of the rows.

    Which rows a step draws depends only on their values, the step and the seed, not
    on the weights.  So one pass over the data sums up the matrices of all steps.  Equal
    rows are drawn together, and a step that draws none leaves the weights as they are.
    """
    steps = F.sequence(F.lit(1), F.lit(iterations))
    share = lambda t: F.pmod(F.xxhash64(F.lit(seed), t, F.col(label), F.col(features)), F.lit(1 << 30)) / float(1 << 30)
    drawn = df.withColumn("_step", F.explode(F.filter(steps, lambda t: share(t) < fraction)))
    sums = drawn.groupBy("_step").agg(*_sums(features, label, dim, F.lit(1))).collect()  # one row for each step
    by_step = {r["_step"]: _matrices(r, dim) for r in sums}
    w = np.zeros(dim)
    for t in range(1, iterations + 1):
        if t in by_step:
            g, b, _, n = by_step[t]
            new = w - (step / math.sqrt(t)) * (g @ w - b) / n
            converged = t > 1 and np.linalg.norm(new - w) < tolerance * max(np.linalg.norm(new), 1.0)
            w = new
            if converged:
                return w, t
    return w, iterations


def predict(df: DataFrame, features: str, weights, out: str = "prediction") -> DataFrame:
    """Add ``w . x`` as ``out``."""
    expr = None
    for i, wi in enumerate(weights):
        term = F.get(F.col(features), i) * F.lit(float(wi))
        expr = term if expr is None else expr + term
    return df.withColumn(out, expr)


def fit_ml_model(df: DataFrame, features: str, label: str):
    """MLlib ``LinearRegression`` (normal equations, no intercept, no
    regularization) for saving, reloading and scoring with ``transform``."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression

    data = df.select(array_to_vector(F.col(features)).alias("features"), F.col(label).alias("label"))
    lr = LinearRegression(fitIntercept=False, regParam=0.0, elasticNetParam=0.0,
                          standardization=False, solver="normal")
    return lr.fit(data)


def rmse(df: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row: ``sqrt(mean((prediction - label)^2))``."""
    return df.agg(F.sqrt(F.avg((F.col(prediction) - F.col(label)) ** 2)).alias("rmse"))


def save_model(model, path: str) -> None:
    """Save a fitted MLlib linear model (replacing ``path``)."""
    model.write().overwrite().save(path)


def load_model(path: str):
    """Load a model saved by :func:`save_model`."""
    from pyspark.ml.regression import LinearRegressionModel

    return LinearRegressionModel.load(path)


def predict_linear(model, df: DataFrame, features: str = "features") -> DataFrame:
    """Score rows with an MLlib model; ``features`` may be an array of doubles."""
    from pyspark.ml.functions import array_to_vector

    data = df.withColumn("_features_vec", array_to_vector(F.col(features)))
    model = model.copy()
    model.setFeaturesCol("_features_vec")
    return model.transform(data).drop("_features_vec")


def fit_linear(df: DataFrame, features: str = "features", label: str = "label", dim: int = 8,
               solver: str = "normal", iterations: int = 100, step: float = 1.0,
               fraction: float = 1.0, seed: int = 42) -> tuple[np.ndarray, int]:
    """Least-squares weights without intercept: ``(weights, updates)``.

    ``solver="normal"`` solves the normal equations (``updates`` is 0);
    ``solver="sgd"`` runs the full-batch gradient descent of
    :func:`gradient_descent`, or with a ``fraction`` below 1 that of
    :func:`minibatch_descent`.
    """
    if not 0 < fraction <= 1 or (solver == "normal" and fraction < 1):
        raise ValueError("fraction must be above 0 and at most 1, and 1 for the normal equations")
    if solver == "sgd" and fraction < 1:
        return minibatch_descent(df, features, label, dim, fraction, iterations, step, seed=seed)
    g, b, _, n = gram(df, features, label, dim)
    if solver == "normal":
        return solve_least_squares(g, b), 0
    if solver == "sgd":
        return gradient_descent(g, b, n, iterations, step)
    raise ValueError("solver must be 'normal' or 'sgd'")
