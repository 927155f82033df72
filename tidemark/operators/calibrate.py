"""True rates from model scores.

A model trained on balanced classes ranks well but its scores are no rates.
Per model run, the non-decreasing function closest to the outcomes of held-out
rows maps its scores to rates: an isotonic regression, fitted on one row per
distinct score and saved for scores to come.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.tables import collect_small


def fit_calibrations(rows: DataFrame, run_col: str, score: str = "score", label: str = "survived") -> dict[int, IsotonicRegressionModel]:
    """One function per run. Between two scores it is linear, beyond the lowest
    and the highest it stays level."""
    seen = rows.groupBy(F.col(run_col).alias("run"), F.col(score).cast("double").alias("score")).agg(
        F.avg(F.col(label).cast("double")).alias("rate"), F.count("*").cast("double").alias("rows")).cache()
    fit = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="rows")
    found = {r["run"]: fit.fit(seen.filter(F.col("run") == r["run"])) for r in collect_small(seen.select("run").distinct())}
    seen.unpersist()
    return found


def save_calibrations(models: dict[int, IsotonicRegressionModel], folder: str) -> None:
    for run, model in models.items():
        model.save(f"{folder}/{run}")


def load_calibration(spark: SparkSession, folder: str, run: int) -> IsotonicRegressionModel:
    return IsotonicRegressionModel.load(f"{folder}/{run}")


def calibrate(rows: DataFrame, models: dict[int, IsotonicRegressionModel], run_col: str, score: str = "score",
              out: str = "calibrated") -> DataFrame:
    """``rows`` with the rate that each score stands for; NULL for runs without
    a function."""
    unknown = rows.filter(~F.col(run_col).isin(list(models))).withColumn(out, F.lit(None).cast("double"))
    for run, model in models.items():
        own = rows.filter(F.col(run_col) == run).withColumn("_score", F.col(score).cast("double"))
        model = model.setFeaturesCol("_score").setPredictionCol(out)
        unknown = unknown.unionByName(model.transform(own).drop("_score"))
    return unknown


def squared_errors(rows: DataFrame, run_col: str, score: str = "score", label: str = "survived", out: str = "calibrated") -> DataFrame:
    """Mean squared error of scores and of calibrated rates per run."""
    error = lambda c: F.avg((F.col(c) - F.col(label)) ** 2)
    return rows.groupBy(run_col).agg(F.count("*").alias("rows"), error(score).alias("error_before"), error(out).alias("error_after"))
