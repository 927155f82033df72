"""The notebook recipe: raw manifest to a grid-searched logistic model on
eleven hand-picked features, and its author's other treatments.

As the staged recipe up to scaling, except that missing fares take the
mean fare of the elderly-solo cohort within each split and destinations
keep only values seen more than ten times in training rows. Variance,
mutual information, Lasso and Boruta results are recorded, not applied;
ADASYN balances the training rows, correlated pairs are reported, a grid
search over C, penalty and class weighting is recorded, and the final model
is a balanced L2 logistic regression with C = 1 on the hand-picked features.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.select import boruta, correlation_prune, lasso_importance, mutual_information, variance_threshold
from tidemark.operators.split import assign_folds
from tidemark.operators.train import LogisticFit, grid_search, train_logistic
from tidemark.plans.recipe import (
    FARE_BANDS, MODEL_FEATURES, NOTEBOOK, FilledRows, Preparation, Recipe, balance, feature_columns, holdout_metrics,
)
from tidemark.session import checkpoint_dir, cut_lineage, side_by_side
from tidemark.sources.sinks import fresh_folder, write_table

#: The notebook recipe with one treatment of fare or deck changed.
TRIALS = {
    "baseline": NOTEBOOK,
    "log_fare": replace(NOTEBOOK, fare="log"),
    "winsorize_fare": replace(NOTEBOOK, fare="percentile"),
    "clip_fare_iqr": replace(NOTEBOOK, fare="iqr"),
    "clip_fare_sigma": replace(NOTEBOOK, fare="sigma"),
    "remove_fare_outliers": replace(NOTEBOOK, fare="remove"),
    "robust_scale": replace(NOTEBOOK, fare_scale="robust"),
    "fare_quartile_bins": replace(
        NOTEBOOK, fare="bands", features=tuple(f for f in MODEL_FEATURES if f != "fare") + FARE_BANDS),
    "impute_deck_cluster_mode": replace(NOTEBOOK, deck="clusters"),
}


def train_folds(balanced: DataFrame, k: int = 5) -> DataFrame:
    """Stratified folds of the original training rows; synthetic rows take
    their parent's fold."""
    originals = balanced.filter(~F.col("is_synthetic")).select(F.col("row_id").alias("passenger_id"), "survived")
    folds = assign_folds(originals, "survived", "passenger_id", k).select(
        F.col("passenger_id").alias("_fid"), "fold_stratified", "fold_plain")
    key = F.coalesce(F.col("parent_id"), F.col("row_id"))
    return balanced.join(folds, key == F.col("_fid"), "left").drop("_fid")


def train(recipe: Recipe, balanced: DataFrame, names: list[str]) -> LogisticFit:
    """The balanced L2 logistic model (C = 1) on the recipe's own features."""
    rows = feature_columns(balanced, names, recipe.features, ["survived"])
    return train_logistic(rows, recipe.features, "survived", 1.0, "l2", "balanced")


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None, grid: dict | None = None) -> tuple[DataFrame, dict]:
    """The whole notebook recipe; reports, model and metrics are saved in a new
    folder under ``out_dir`` (default: the checkpoint folder)."""
    prep = Preparation(NOTEBOOK)
    x = prep.fit(FilledRows.of_manifest(spark, data_dir))
    names, balanced = prep.feature_cols, balance(x)
    target = fresh_folder(out_dir or f"{checkpoint_dir(spark).rstrip('/')}/notebook_model")
    rows = cut_lineage(feature_columns(train_folds(balanced), names, names, ["row_id", "survived", "fold_stratified", "fold_plain"]))
    variance = variance_threshold(rows, names, 0.01)
    mi = mutual_information(rows, names, "survived")
    lasso = lasso_importance(rows, names, "survived", "fold_plain")
    ranks = boruta(rows, names, "survived", "row_id")
    report = (mi.join(lasso.select("feature", F.col("importance").alias("lasso")), "feature", "full")
              .join(ranks.select("feature", F.col("rank").alias("boruta_rank")), "feature", "full")
              .join(variance.select("feature", "variance"), "feature", "full"))
    write_table(report, f"{target}/importance_report")
    write_table(correlation_prune(rows, names, "survived", 0.8), f"{target}/correlation_prune")
    chosen = [f for f in MODEL_FEATURES if f in names]  # others are zero in every training row
    search = grid_search(rows, chosen, "survived", "fold_stratified", **(grid or {}))
    write_table(search, f"{target}/grid_search")
    fit = train(NOTEBOOK, balanced, names)
    fit.save(f"{target}/model")
    write_table(holdout_metrics(fit, x, names), f"{target}/metrics")
    return spark.read.parquet(f"{target}/metrics"), {"fit": fit, "grid": search}


def compare_treatments(spark: SparkSession, data_dir: str, trials: dict[str, Recipe] | None = None) -> DataFrame:
    """Rows, accuracy and ROC AUC per recipe and holdout split, and the change
    in accuracy from ``baseline``. All recipes share one split and the steps
    before their own treatment."""
    filled, trials = FilledRows.of_manifest(spark, data_dir), trials or TRIALS
    for recipe in trials.values():
        filled.decks(recipe.fare_fill, recipe.deck)  # shared, so filled before the recipes part

    def score(name: str) -> DataFrame:
        prep = Preparation(trials[name])
        x = prep.fit(filled)
        fit = train(trials[name], balance(x), prep.feature_cols)
        return cut_lineage(holdout_metrics(fit, x, prep.feature_cols)).withColumn("recipe", F.lit(name))

    results = reduce(DataFrame.unionByName, side_by_side(spark, [partial(score, name) for name in trials]))
    plain = results.filter(F.col("recipe") == "baseline").select("split", F.col("accuracy").alias("plain"))
    return results.join(F.broadcast(plain), "split", "left").select(
        "recipe", "split", "rows", "accuracy", "roc_auc", (F.col("accuracy") - F.col("plain")).alias("accuracy_change"))
