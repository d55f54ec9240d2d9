"""Labeled-point parsing and least-squares linear regression without
intercept: exact fit, full-batch gradient-descent iterates, training
error, predictions, and a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import ranking
from logweave.operators import regression as REG
from logweave.plans import layouts as L
from logweave.sources.tables import load_table

DIM = 8


def points_checked(points: DataFrame, dim: int = DIM, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line with ``label``, ``features`` (NULL when invalid), ``reason`` and the columns of ``keep``.

    A valid line has exactly one ','; before it a finite decimal label,
    after it exactly ``dim`` finite decimals separated by single spaces.
    """
    line = F.col("line")
    parts = F.split(line, ",", -1)
    label_txt = F.get(parts, 0)
    feats_txt = F.split(F.get(parts, 1), " ", -1)
    all_numbers = F.forall(feats_txt, lambda x: L.is_finite_number(x))
    reason = (F.when(F.size(parts) != 2, F.lit("not one comma"))
               .when(~L.is_finite_number(label_txt), F.lit("bad label"))
               .when(F.size(feats_txt) != dim, F.lit("wrong feature count"))
               .when(~all_numbers, F.lit("bad feature")))
    return points.select(
        line, *keep, reason.alias("reason"),
        F.when(reason.isNull(), label_txt.cast("double")).alias("label"),
        F.when(reason.isNull(), F.transform(feats_txt, lambda x: x.cast("double"))).alias("features"))


def labeled_points(points: DataFrame, dim: int = DIM) -> DataFrame:
    """Valid points: ``label double, features array<double>``."""
    return points_checked(points, dim).where(F.col("reason").isNull()).select("label", "features")


def labeled_points_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labeled_points(load_table(spark, tables_dir, "points"))


def write_points(points: DataFrame, table_path: str, quarantine_path: str, dim: int = DIM) -> None:
    """Write parsed points and set the unparsable lines aside with a reason."""
    checked = points_checked(points, dim)
    checked.where(F.col("reason").isNull()).select("label", "features").write.mode("overwrite") \
        .parquet(table_path)
    checked.where(F.col("reason").isNotNull()).select("line", "reason").write.mode("overwrite") \
        .parquet(quarantine_path)


def fit(points_df: DataFrame, dim: int = DIM):
    """Exact least-squares weights, training RMSE and row count from one pass."""
    g, b, yy, n = REG.gram(points_df, "features", "label", dim)
    w = REG.solve_least_squares(g, b)
    return w, REG.rmse_from_gram(w, g, b, yy, n), n


def report(points: DataFrame, dim: int = DIM) -> DataFrame:
    """One row: ``n_train, weights, rmse``."""
    spark = points.sparkSession
    w, rmse, n = fit(labeled_points(points, dim), dim)
    return spark.createDataFrame([(n, [float(x) for x in w], float(rmse))],
                                 "n_train bigint, weights array<double>, rmse double")


def regression_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report(load_table(spark, tables_dir, "points"))


def sgd_fit(points: DataFrame, iterations: int = 100, step: float = 1.0, dim: int = DIM) -> DataFrame:
    """One row: weights and number of updates of the full-batch gradient descent."""
    spark = points.sparkSession
    g, b, _, n = REG.gram(labeled_points(points, dim), "features", "label", dim)
    w, done = REG.gradient_descent(g, b, n, iterations, step)
    return spark.createDataFrame([([float(x) for x in w], int(done))],
                                 "weights array<double>, iterations int")


def fit_linear_sgd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sgd_fit(load_table(spark, tables_dir, "points"))


def minibatch_fit(points: DataFrame, fraction: float = 0.1, iterations: int = 100, step: float = 1.0,
                  seed: int = 42, dim: int = DIM) -> DataFrame:
    """One row: weights, number of updates, and error on all points of the descent over random parts of the points."""
    pts = labeled_points(points, dim)
    w, done = REG.fit_linear(pts, dim=dim, solver="sgd", iterations=iterations, step=step, fraction=fraction, seed=seed)
    rmse = REG.rmse_from_gram(w, *REG.gram(pts, "features", "label", dim))
    return points.sparkSession.createDataFrame([([float(x) for x in w], int(done), rmse)],
                                               "weights array<double>, iterations int, rmse double")


def fit_linear_minibatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minibatch_fit(load_table(spark, tables_dir, "points"))


def predictions(points: DataFrame, dim: int = DIM) -> DataFrame:
    """``label, prediction`` for every training row under the least-squares fit."""
    pts = labeled_points(points, dim)
    w, _, _ = fit(pts, dim)
    return REG.predict(pts, "features", w).select("label", "prediction")


def points_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predictions(load_table(spark, tables_dir, "points"))


def cross_validation(points: DataFrame, folds: int = 5, dim: int = DIM) -> DataFrame:
    """Prediction error on points the model was not fitted to: ``fold, n_train, n_test, rmse``.

    The different valid lines, in byte order, go to the folds in turn, so copies
    of a line are never in both the fitted and the tested part.
    """
    valid = points_checked(points, dim).where(F.col("reason").isNull())
    lines = ranking.sort_with_position(valid.groupBy("line").agg(F.count(F.lit(1)).alias("copies")), ["line"],
                                       pos_type="long")
    lines = lines.withColumn("fold", (F.col("pos") % folds).cast("int"))
    return REG.fold_errors(points_checked(lines, dim, ("fold", "copies")), "features", "label", dim, "fold",
                           "copies")


def regression_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_validation(load_table(spark, tables_dir, "points"))


def run_regression_report(points: DataFrame, model_path: str, show: int = 50, dim: int = DIM):
    """The report job: fit, show the first ``show`` (prediction, label) pairs,
    print the training RMSE, save the model and check the reloaded copy.

    Returns ``(model, rmse)``.
    """
    from pyspark.ml.functions import array_to_vector

    pts = labeled_points(points, dim).cache()
    model = REG.fit_ml_model(pts, "features", "label")
    data = pts.select(array_to_vector("features").alias("features"), "label")
    scored = model.transform(data)
    scored.select("prediction", "label").show(show, truncate=False)
    rmse = scored.select(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]
    print(f"training rmse = {rmse}")
    REG.save_model(model, model_path)
    again = REG.load_model(model_path)
    check = (again.transform(scored.select("features", "label", F.col("prediction").alias("first")))
                  .agg(F.max(F.abs(F.col("prediction") - F.col("first")))).first()[0])
    if list(again.coefficients) != list(model.coefficients) or (check or 0.0) != 0.0:
        raise RuntimeError("reloaded model does not score like the saved one")
    pts.unpersist()
    return model, rmse


# DuckDB statements of the expected result, used by the tests.
LABELED_POINTS_TABLE_SQL = """
with p as (select string_split(line, ',') as parts from points),
q as (select parts[1] as l, string_split(parts[2], ' ') as fs from p where len(parts) = 2)
select cast(l as double) as label, list_transform(fs, lambda x: cast(x as double)) as features from q
where regexp_full_match(l, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') and len(fs) = 8
  and list_bool_and(list_transform(fs, lambda x:
        regexp_full_match(x, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')))
"""
