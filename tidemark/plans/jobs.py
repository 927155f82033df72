"""Jobs over the passenger tables, each a function of (spark, data_dir).

``data_dir`` is a folder holding ``manifest.parquet``, ``pending_manifest
.parquet``, ``model_scores.parquet`` and ``model_weights.parquet``. Every job
returns a lazy DataFrame; fitted scalars are computed eagerly along the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.impute import GroupMedianImputer
from tidemark.plans import base
from tidemark.session import cut_lineage, store_rows


def load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest read with its declared schema, NaN as NULL, once per record."""
    return base.manifest(spark, data_dir)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """passenger_id, survived and split (train/val/test, 70/15/15 by class)."""
    return base.split_manifest(spark, data_dir).select("passenger_id", "survived", "split")


def impute_age_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age filled by the (pclass, sex) median of the row's own split, then by
    the split's median of the group-filled column; with a filled flag."""
    df = base.split_manifest(spark, data_dir)
    model = GroupMedianImputer("age", ["pclass", "sex"], "per_split").fit(df)
    return model.transform(df, filled_col="filled").select("passenger_id", "split", "age", "filled")


def split_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: rows, positives, ages filled and mean age after the fill."""
    df = base.split_manifest(spark, data_dir)
    model = GroupMedianImputer("age", ["pclass", "sex"], "per_split").fit(df)
    filled = model.transform(df, filled_col="filled")
    return filled.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("survived").cast("long").alias("positives"),
        F.count(F.when(F.col("filled"), F.lit(1))).alias("ages_filled"),
        F.avg("age").alias("mean_age"),
    )


# --- profiling of the raw manifest -------------------------------------------

from tidemark.operators import metrics as _metrics
from tidemark.operators import outliers as _outliers
from tidemark.operators import profile as _profile
from tidemark.operators.derive import band, extract_prefix, extract_title as _extract_title
from tidemark.operators.derive import frequent_values, group_rare, key_frequency
from tidemark.operators.derive import COMMON_DESTINATIONS
from tidemark.operators.encode import OneHot, Scaler
from tidemark.operators.impute import (
    CohortMeanImputer,
    MedianImputer,
    impute_constant,
    impute_from_key,
    impute_nearest_group,
    most_frequent,
)
from tidemark.operators.scoring import score_with_weights as _score_with_weights
from tidemark.operators.split import assign_folds as _assign_folds
from tidemark.functions.stats import quantiles as _quantiles

NUMERIC_FEATURES = ("pclass", "age", "sibsp", "parch", "fare")


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, each column's type and whether it has a missing value."""
    return _profile.overview(base.manifest(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percentage per column, most missing first."""
    return _profile.null_profile(base.manifest(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of numeric columns."""
    df = base.manifest(spark, data_dir)
    return _profile.describe(df, _profile.numeric_columns(df, exclude=["passenger_id"]))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each value of the nominal and key columns."""
    df = base.manifest(spark, data_dir)
    return _profile.value_counts(df, ["sex", "embarked", "ticket", "cabin", "boat", "home_dest"])


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per survived class."""
    return _profile.class_distribution(base.manifest(spark, data_dir), "survived")


def columns_by_role(spark: SparkSession, data_dir: str, prefixes=()) -> DataFrame:
    """Numeric, indicator (by name prefix) and other columns."""
    return _profile.columns_by_role(base.manifest(spark, data_dir), prefixes, exclude=["passenger_id"])


def rows_missing_embarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose port is missing, every column unchanged."""
    return base.manifest(spark, data_dir, where=F.col("embarked").isNull())


def cohort_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Third-class men over 60 travelling alone from S."""
    return base.manifest(spark, data_dir, where=base.elderly_solo()).select("passenger_id", "age", "fare")


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first rows in key order (a top-n, not a full sort)."""
    return base.manifest(spark, data_dir).orderBy("passenger_id").limit(n)


def drop_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row without the outcome-leaking columns."""
    return base.manifest(spark, data_dir).drop(*base.LEAKAGE_COLUMNS)


def extract_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title from the name; uncommon or missing titles become Rare."""
    return _extract_title(base.manifest(spark, data_dir)).select("passenger_id", "title")


def extract_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deck letter from the cabin; the cabin column is dropped."""
    return base.extract_deck(base.manifest(spark, data_dir)).select("passenger_id", "deck")


def ticket_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers sharing each row's ticket over the whole table."""
    return key_frequency(base.manifest(spark, data_dir), "ticket", "ticket_count").select(
        "passenger_id", "ticket_count")


def impute_home_dest_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing destination from the lowest-id passenger of the same ticket
    with a known one, else Unknown."""
    df = base.manifest(spark, data_dir)
    return impute_from_key(df, "home_dest", "ticket", "passenger_id", "Unknown").select(
        "passenger_id", "home_dest")


def ticket_destination_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets whose passengers give two or more distinct destinations."""
    df = base.manifest(spark, data_dir).filter(F.col("ticket").isNotNull())
    return (
        df.groupBy("ticket")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("home_dest").alias("known"),
            F.countDistinct("home_dest").alias("destinations"),
            F.count(F.when(F.col("home_dest").isNull(), F.lit(1))).alias("missing"),
        )
        .filter(F.col("destinations") >= 2)
    )


def group_rare_home_dest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations after the ticket fill, uncommon ones grouped as Other."""
    df = base.manifest(spark, data_dir)
    df = impute_from_key(df, "home_dest", "ticket", "passenger_id", "Unknown")
    return group_rare(df, "home_dest", COMMON_DESTINATIONS, "Other").select("passenger_id", "home_dest")


def impute_embarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing port filled with S."""
    return impute_constant(base.manifest(spark, data_dir), "embarked", "S").select("passenger_id", "embarked")


def impute_embarked_nearest_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing port set to the port whose mean fare within the passenger's
    class is closest to the passenger's fare."""
    df = base.manifest(spark, data_dir)
    return impute_nearest_group(df, "embarked", "pclass", "fare").select("passenger_id", "embarked")


def log_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + fare)."""
    return _outliers.log1p_column(base.manifest(spark, data_dir), "fare", "fare_log").select(
        "passenger_id", "fare_log")


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with fare strictly outside the IQR fences of all rows."""
    return _outliers.iqr_outliers(base.manifest(spark, data_dir), "fare", "passenger_id")


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers for age and fare."""
    return _profile.box_stats(base.manifest(spark, data_dir), ["age", "fare"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns."""
    return _profile.correlation_matrix(
        base.manifest(spark, data_dir), ["survived", "pclass", "age", "sibsp", "parch", "fare"])


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """2-D bin counts for each pair of numeric features."""
    return _profile.pair_density(base.manifest(spark, data_dir), list(NUMERIC_FEATURES))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of age and fare (rank error 1e-4 n)."""
    return _profile.approx_quantiles(base.manifest(spark, data_dir), ["age", "fare"])


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns, fare IQR outliers and the survived class counts."""
    df = base.manifest(spark, data_dir)
    numeric = _profile.numeric_columns(df, exclude=["passenger_id"])
    f = _outliers.iqr_fences(df, "fare")
    x = F.col("fare")
    if f["lower"] is None:
        outlier = F.lit(False)
    else:
        outlier = (x < F.lit(f["lower"])) | (x > F.lit(f["upper"]))
    counts = df.agg(
        F.count(F.when(outlier, F.lit(1))).alias("_out"),
        F.count(F.when(F.col("survived") == 0, F.lit(1))).alias("_c0"),
        F.count(F.when(F.col("survived") == 1, F.lit(1))).alias("_c1"),
    )
    lit = lambda v: F.lit(v).cast("double")
    structs = [F.struct(F.lit("numeric_column").alias("section"), F.lit(c).alias("item"), lit(None).alias("value"))
               for c in numeric]
    for item in ("q1", "q3", "iqr", "lower", "upper"):
        structs.append(F.struct(F.lit("fare_outliers").alias("section"), F.lit(item).alias("item"), lit(f[item]).alias("value")))
    structs.append(F.struct(F.lit("fare_outliers").alias("section"), F.lit("count").alias("item"), F.col("_out").cast("double").alias("value")))
    for v in (0, 1):
        structs.append(F.struct(F.lit("class_count").alias("section"), F.lit(str(v)).alias("item"), F.col(f"_c{v}").cast("double").alias("value")))
    return counts.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


# --- jobs over the split manifest -------------------------------------------


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sizes and shares and class shares overall and per split."""
    return _profile.split_balance(base.split_manifest(spark, data_dir), "survived")


def compare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample std, min and max of each numeric feature per split."""
    return _profile.compare_splits(base.split_manifest(spark, data_dir), list(NUMERIC_FEATURES))


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and count of known ages by split, class and sex."""
    return _profile.group_stats(base.split_manifest(spark, data_dir), ["pclass", "sex"], "age")


def target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate and rows per category of sex, class, port and deck per split."""
    df = extract_prefix(base.split_manifest(spark, data_dir), "cabin", "deck")
    return _profile.target_rate(df, ["sex", "pclass", "embarked", "deck"], "survived")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of age and fare per split."""
    return _profile.histogram(base.split_manifest(spark, data_dir), ["age", "fare"], 30)


def impute_fare_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing fare filled with the median fare of the row's split."""
    df = base.split_manifest(spark, data_dir)
    return MedianImputer(["fare"], "per_split").fit(df).transform(df).select("passenger_id", "split", "fare")


def impute_fare_cohort_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing fare filled with the cohort's mean fare within each split."""
    df = base.split_manifest(spark, data_dir)
    return CohortMeanImputer("fare", base.elderly_solo(), "per_split").fit(df).transform(df).select(
        "passenger_id", "split", "fare")


def impute_embarked_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing port filled with the most frequent training port."""
    df = base.split_manifest(spark, data_dir)
    mode = most_frequent(df.filter(F.col("split") == "train"), "embarked")
    out = impute_constant(df, "embarked", mode) if mode is not None else df
    return out.select("passenger_id", "split", "embarked")


def frequent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations seen at least 11 times among training rows."""
    df = base.split_manifest(spark, data_dir).filter(F.col("split") == "train")
    return frequent_values(df, "home_dest", 11)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights over training rows: n / (2 n_class)."""
    train = base.split_manifest(spark, data_dir).filter(F.col("split") == "train")
    from tidemark.operators.train import class_weights as _cw
    return _cw(train, "survived")


def clip_fare_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares capped at IQR fences fitted on training rows."""
    df = base.split_manifest(spark, data_dir)
    return _outliers.Clipper("fare", "iqr", 1.5).fit_transform(df, "fare_clipped").select(
        "passenger_id", "split", "fare_clipped")


def clip_fare_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares capped at three training standard deviations around the mean."""
    df = base.split_manifest(spark, data_dir)
    return _outliers.Clipper("fare", "sigma", 3.0).fit_transform(df, "fare_clipped").select(
        "passenger_id", "split", "fare_clipped")


def winsorize_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares capped at the training 5th and 95th percentiles."""
    df = base.split_manifest(spark, data_dir)
    return _outliers.Clipper("fare", "percentile", lower=0.05, upper=0.95).fit_transform(df, "fare_capped").select(
        "passenger_id", "split", "fare_capped")


def remove_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows and training rows inside the training IQR fences."""
    df = base.split_manifest(spark, data_dir)
    return _outliers.remove_outliers(df, "fare").select("passenger_id", "split", "fare")


def fare_quartile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare band 0-3 from training quartiles, open at both ends."""
    df = base.split_manifest(spark, data_dir)
    edges = _quantiles(df.filter(F.col("split") == "train"), ["fare"], [0.25, 0.5, 0.75])["fare"]
    if edges[0] is None:
        col = F.lit(None).cast("int")
    else:
        col = band("fare", edges)
    return df.select("passenger_id", "split", col.alias("fare_band"))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex and port indicators from sorted training categories, first dropped."""
    df = impute_constant(base.split_manifest(spark, data_dir), "embarked", "S").select(
        "passenger_id", "split", "sex", "embarked")
    return OneHot(["sex", "embarked"]).fit(df).transform(df)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and fare (after the per-split fills) standardized on training rows."""
    df = base.impute_age_fare(base.split_manifest(spark, data_dir)).select("passenger_id", "split", "age", "fare")
    return Scaler(["age", "fare"], "standard").fit(df).transform(df)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, family counts and ticket count scaled to the training range."""
    df = key_frequency(base.split_manifest(spark, data_dir), "ticket", "ticket_count").select(
        "passenger_id", "split", "pclass", "sibsp", "parch", "ticket_count")
    return Scaler(["pclass", "sibsp", "parch", "ticket_count"], "minmax").fit(df).transform(df)


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and fare centred on the training median, divided by the training IQR."""
    df = base.impute_age_fare(base.split_manifest(spark, data_dir)).select("passenger_id", "split", "age", "fare")
    return Scaler(["age", "fare"], "robust").fit(df).transform(df)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds over training rows, stratified by survived and plain."""
    train = base.split_manifest(spark, data_dir).filter(F.col("split") == "train")
    return _assign_folds(train.select("passenger_id", "survived")).select(
        "passenger_id", "fold_stratified", "fold_plain")


def discrete_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact mutual information of categorical features with survived, in nats."""
    from tidemark.operators.select import discrete_mutual_information as _dmi
    df = _extract_title(base.split_manifest(spark, data_dir)).filter(F.col("split") == "train")
    return _dmi(df, ["pclass", "sex", "embarked", "sibsp", "parch", "title"], "survived")


# --- jobs over scored runs ----------------------------------------------------

RUN_SPLIT = ["run_id", "split"]


def accuracy_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, correct predictions and accuracy per run and split."""
    return _metrics.accuracy(base.model_scores(spark, data_dir), RUN_SPLIT)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by actual and predicted class per run and split."""
    return _metrics.confusion_matrix(base.model_scores(spark, data_dir), RUN_SPLIT)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with averages."""
    return _metrics.classification_report(base.model_scores(spark, data_dir), RUN_SPLIT)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per run and split."""
    return _metrics.roc_curve(base.model_scores(spark, data_dir), RUN_SPLIT)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per run and split."""
    return _metrics.roc_auc(base.model_scores(spark, data_dir), RUN_SPLIT)


def evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, per-class scores and ROC AUC of each run on val and test."""
    scores = base.model_scores(spark, data_dir).filter(F.col("split").isin("val", "test"))
    return _metrics.evaluate(scores, RUN_SPLIT)


def score_with_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pending passenger scored by every saved logistic model."""
    return _score_with_weights(base.pending(spark, data_dir), base.model_weights(spark, data_dir))


def write_prepared_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the split manifest partitioned by split and read it back."""
    from tidemark.sources.sinks import write_table
    from tidemark.session import checkpoint_dir
    df = base.split_manifest(spark, data_dir)
    from tidemark.sources.sinks import fresh_folder
    target = fresh_folder(out_dir or f"{checkpoint_dir(spark).rstrip('/')}/prepared_splits")
    write_table(df, target, partition_by=["split"])
    back = spark.read.parquet(target)
    return back.select(*df.columns)


# --- selection and models on the nine encoded features ----------------------------


def _nine_train(spark: SparkSession, data_dir: str) -> DataFrame:
    df = base.nine_features_of_manifest(spark, data_dir)
    return df.filter(F.col("split") == "train")


def variance_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance of each encoded feature on training rows; kept above 0.01."""
    from tidemark.operators.select import variance_threshold as _vt
    return _vt(_nine_train(spark, data_dir), list(base.NINE), 0.01)


def redundant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded feature pairs with |r| >= 0.8 on training rows."""
    from tidemark.operators.select import redundant_pairs as _rp
    return _rp(_nine_train(spark, data_dir), list(base.NINE), 0.8)


def correlation_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep/drop flags after pruning the weaker feature of each redundant pair."""
    from tidemark.operators.select import correlation_prune as _cp
    return _cp(_nine_train(spark, data_dir), list(base.NINE), "survived", 0.8)


def mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-neighbour MI of each encoded feature with survived, in nats."""
    from tidemark.operators.select import mutual_information as _mi
    return _mi(_nine_train(spark, data_dir), list(base.NINE), "survived")


def mutual_info_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen best features by MI (all nine here), in score order."""
    from tidemark.operators.select import mutual_information as _mi, top_features
    return top_features(_mi(_nine_train(spark, data_dir), list(base.NINE), "survived"), 15)


def _nine_train_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _nine_train(spark, data_dir)
    return _assign_folds(train)


def lasso_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """|w| of a cross-validated lasso of survived on the encoded features."""
    from tidemark.operators.select import lasso_importance as _li
    return _li(_nine_train_folds(spark, data_dir), list(base.NINE), "survived", "fold_plain")


def train_logistic(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Coefficients of the balanced L2 logistic model (C = 1) on training
    rows; the fitted model is saved for scoring."""
    from tidemark.operators.train import train_logistic as _tl
    from tidemark.session import checkpoint_dir
    fit = _tl(_nine_train(spark, data_dir), list(base.NINE), "survived", 1.0, "l2", "balanced")
    from tidemark.sources.sinks import fresh_folder
    fit.save(fresh_folder(model_dir or f"{checkpoint_dir(spark).rstrip('/')}/models/train_logistic"))
    coef = fit.coefficients
    return spark.createDataFrame([(f, coef[f]) for f in list(base.NINE) + ["intercept"]],
                                 "feature string, coefficient double")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 100-tree balanced forest on training rows scoring val and test rows."""
    from tidemark.operators.forest import forest_scores, train_forest as _tf
    df = base.nine_features_of_manifest(spark, data_dir)
    model = _tf(df.filter(F.col("split") == "train"), list(base.NINE), "survived", id_col="passenger_id")
    return forest_scores(model, df.filter(F.col("split") != "train"), ["passenger_id", "split"])


def boruta_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boruta rank of each encoded feature; keep marks rank <= 4."""
    from tidemark.operators.select import boruta
    return boruta(_nine_train(spark, data_dir), list(base.NINE), "survived", "passenger_id")


def importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """MI, lasso importance and Boruta rank per encoded feature, joined by name."""
    from tidemark.operators.select import boruta, lasso_importance as _li, mutual_information as _mi
    train = _assign_folds(_nine_train(spark, data_dir)).cache()
    cols = list(base.NINE)
    mi = _mi(train, cols, "survived")
    lasso = _li(train, cols, "survived", "fold_plain").select("feature", F.col("importance").alias("lasso"))
    ranks = boruta(train, cols, "survived", "passenger_id").select(
        "feature", F.col("rank").alias("boruta_rank"), F.col("keep").alias("boruta_keep"))
    return mi.join(lasso, "feature", "full").join(ranks, "feature", "full").orderBy(F.col("mi").desc(), "feature")


# --- neighbour imputation, resampling and the composed recipes ---------------------


def _deck_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split manifest with deck from the cabin and age and fare filled as the
    per-split imputers fill them (leftovers from training medians)."""
    df = extract_prefix(base.split_manifest(spark, data_dir), "cabin", "deck")
    df = cut_lineage(df.select("passenger_id", "split", "pclass", "sex", "fare", "age", "deck"))
    df = base.impute_age_fare(df)
    df = MedianImputer(["age", "fare"], "train").fit(df).transform(df)
    return cut_lineage(df.select("passenger_id", "split", "pclass", "fare", "age", "deck"))


def impute_deck_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing deck from the 5 nearest training passengers with a known deck."""
    from tidemark.operators.impute_knn import KNNCategoryImputer
    df = _deck_frame(spark, data_dir)
    model = KNNCategoryImputer("deck", ["pclass", "fare", "age"]).fit(df)
    return model.transform(df).select("passenger_id", "split", "deck")


def impute_deck_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deck imputation with a single round: neighbours are searched only
    in each query's own cell, so one across its border may be missed."""
    from tidemark.operators.impute_knn import KNNCategoryImputer
    df = _deck_frame(spark, data_dir)
    model = KNNCategoryImputer("deck", ["pclass", "fare", "age"]).fit(df)
    return model.transform(df, approximate=True).select("passenger_id", "split", "deck")


def impute_deck_cluster_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing deck from the most common deck of the row's k-means cluster."""
    from tidemark.operators.impute_knn import ClusterModeImputer
    df = _deck_frame(spark, data_dir)
    return ClusterModeImputer("deck", ["pclass", "fare", "age"], k=4).fit_transform(df).select(
        "passenger_id", "split", "deck")


def remaining_nulls_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs left per split and column after the staged imputations."""
    from tidemark.operators.impute_knn import KNNCategoryImputer
    from tidemark.plans import recipe
    df = recipe.FilledRows.of_manifest(spark, data_dir).rows
    x = cut_lineage(recipe.impute_per_split(df, from_train=False))
    x = KNNCategoryImputer("deck", list(recipe.DECK_FEATURES)).fit(x).transform(x)
    cols = ["survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked", "home_dest", "title",
            "ticket_count", "deck"]
    counts = x.groupBy("split").agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in cols])
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in cols]
    return counts.select("split", F.explode(F.array(*structs)).alias("_s")).select("split", "_s.*")


def _adasyn_train(spark: SparkSession, data_dir: str) -> DataFrame:
    from tidemark.operators.resample import adasyn
    train = base.split_manifest(spark, data_dir).filter(F.col("split") == "train")
    # the fill and the search read these rows several times
    train = cut_lineage(train.select("passenger_id", "survived", *NUMERIC_FEATURES))
    train = MedianImputer(["age", "fare"], "all").fit(train).transform(train)
    cols = list(NUMERIC_FEATURES)
    train = train.select("passenger_id", "survived", *[F.col(c).cast("double").alias(c) for c in cols])
    return adasyn(train, cols, "survived", "passenger_id", 5, base.SEED)


def adasyn_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows plus ADASYN children of the minority class."""
    return _adasyn_train(spark, data_dir).select(
        "row_id", "parent_id", "is_synthetic", "survived", *NUMERIC_FEATURES)


def resample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts and shares of training rows before and after ADASYN."""
    from tidemark.operators.resample import resample_report as _rr
    return _rr(_adasyn_train(spark, data_dir), "survived")


def staged_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-stage recipe; validation and test rows, accuracy, ROC AUC."""
    from tidemark.plans import staged
    result, _ = staged.run(spark, data_dir)
    return result


def prepare_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All-numeric prepared rows of every split, written partitioned by split
    and read back."""
    from tidemark.plans import recipe
    from tidemark.session import checkpoint_dir
    from tidemark.sources.sinks import write_table
    prep = recipe.Preparation(recipe.STAGED)
    x = prep.fit(recipe.FilledRows.of_manifest(spark, data_dir))
    out = recipe.feature_columns(x, prep.feature_cols, prep.feature_cols)
    from tidemark.sources.sinks import fresh_folder
    target = fresh_folder(out_dir or f"{checkpoint_dir(spark).rstrip('/')}/prepared_features")
    write_table(out, target, partition_by=["split"])
    return spark.read.parquet(target).select(*out.columns)


def score_pending(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every pending passenger scored by the staged model, with training
    parameters only; the scores are written to a table and read back."""
    from tidemark.plans import staged
    from tidemark.session import checkpoint_dir
    from tidemark.sources.sinks import write_table
    _, state = staged.run(spark, data_dir)
    out = staged.score_new(state["prep"], state["fit"], base.pending(spark, data_dir))
    from tidemark.sources.sinks import fresh_folder
    target = fresh_folder(out_dir or f"{checkpoint_dir(spark).rstrip('/')}/pending_scores")
    write_table(out, target)
    return spark.read.parquet(target)


def select_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven hand-picked features of the notebook recipe, every split."""
    from tidemark.plans import recipe
    prep = recipe.Preparation(recipe.NOTEBOOK)
    x = prep.fit(recipe.FilledRows.of_manifest(spark, data_dir))
    return recipe.feature_columns(x, prep.feature_cols, recipe.MODEL_FEATURES)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold accuracy of 24 logistic candidates on the nine encoded
    features after ADASYN; synthetic rows follow their parent's fold."""
    from tidemark.operators.resample import adasyn
    from tidemark.operators.train import grid_search as _gs
    from tidemark.plans import notebook
    rows = cut_lineage(base.split_manifest(spark, data_dir).drop("name", "cabin", "boat", "body", "home_dest", "recorded_at"))
    df = base.impute_age_fare(rows)
    df = MedianImputer(["age", "fare"], "train").fit(df).transform(df)
    raw = df.select("passenger_id", *[F.col(c).cast("double").alias(f"_raw_{c}") for c in NUMERIC_FEATURES])
    nine = base.nine_features(rows).join(raw, "passenger_id")
    train = cut_lineage(nine.filter(F.col("split") == "train"))
    balanced = adasyn(train, [f"_raw_{c}" for c in NUMERIC_FEATURES], "survived", "passenger_id", 5, base.SEED,
                      interpolate=list(base.NINE))
    return _gs(notebook.train_folds(cut_lineage(balanced)), list(base.NINE), "survived", "fold_stratified")


def notebook_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notebook recipe; validation and test rows, accuracy, ROC AUC."""
    from tidemark.plans import notebook
    result, _ = notebook.run(spark, data_dir)
    return result


def recipe_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notebook recipe rerun with each alternative treatment of fare and
    deck, and its change in accuracy."""
    from tidemark.plans import notebook
    return notebook.compare_treatments(spark, data_dir)


def cross_validate_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold quality of the staged recipe, every step learned anew without
    the fold being scored."""
    from tidemark.plans import staged
    return staged.cross_validate(spark, data_dir)


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk W per numeric feature over all rows; p from a hash sample
    of at most 5,000."""
    from tidemark.operators.normality import normality_test as _nt
    # the lookup and the test read their rows several times
    df = store_rows(base.manifest(spark, data_dir).select("passenger_id", "ticket", *NUMERIC_FEATURES))
    df = store_rows(key_frequency(df, "ticket", "ticket_count").drop("ticket"))
    return _nt(df, [*NUMERIC_FEATURES, "ticket_count"], "passenger_id")


def errors_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each scored run fails on holdout rows: errors, accuracy and ROC
    AUC by sex, class, port and deck."""
    people = base.extract_deck(base.manifest(spark, data_dir)).select("passenger_id", "sex", "pclass", "embarked", "deck")
    scores = base.model_scores(spark, data_dir).filter(F.col("split").isin("val", "test"))
    scored = scores.select("run_id", "split", "passenger_id", "survived", "predicted", "score").join(people, "passenger_id", "left")
    return _metrics.errors_by_value(scored, ["run_id", "split"], ["sex", "pclass", "embarked", "deck"])


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one scored run is really better than another, on passengers
    that both held out."""
    from tidemark.operators.compare import compare_runs as _compare
    return _compare(base.model_scores(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Survival rates that the scores of test rows stand for, learned on
    validation rows. Each run's function and its squared errors are saved in a
    new folder under ``out_dir`` (default: the checkpoint folder)."""
    from tidemark.operators import calibrate
    from tidemark.session import checkpoint_dir
    from tidemark.sources.sinks import fresh_folder, write_table
    scores = base.model_scores(spark, data_dir)
    models = calibrate.fit_calibrations(scores.filter(F.col("split") == "val"), "run_id")
    found = calibrate.calibrate(scores.filter(F.col("split") == "test"), models, "run_id")
    target = fresh_folder(out_dir or f"{checkpoint_dir(spark).rstrip('/')}/calibration")
    calibrate.save_calibrations(models, f"{target}/functions")
    write_table(calibrate.squared_errors(found, "run_id"), f"{target}/errors")
    return found.select("score_id", "run_id", "score", "calibrated")


def pending_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the pending passengers differ from the labelled manifest, per
    feature, before they are scored."""
    from tidemark.operators.drift import feature_drift

    def derived(df: DataFrame) -> DataFrame:
        return key_frequency(base.extract_deck(_extract_title(df)), "ticket", "ticket_count")

    drift = feature_drift(derived(base.manifest(spark, data_dir)), derived(base.pending(spark, data_dir)),
                          [*NUMERIC_FEATURES, "ticket_count"], ["sex", "embarked", "title", "deck", "home_dest"])
    return drift.withColumnsRenamed({"known_missing": "manifest_missing", "arrived_missing": "pending_missing"})


def score_arrivals(spark: SparkSession, data_dir: str, model_dir: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Pending passengers read as a stream and scored with the saved staged
    model in ``model_dir``, or else one saved earlier for the same tables; if
    there is none, the recipe runs and saves it first."""
    from tidemark.plans import staged
    from tidemark.session import checkpoint_dir
    from tidemark.sources.sinks import fresh_folder
    from tidemark.streaming import scoring
    model_dir = model_dir or staged.saved_model(spark, data_dir) or staged.run(spark, data_dir)[1]["folder"]
    work_dir = work_dir or fresh_folder(f"{checkpoint_dir(spark).rstrip('/')}/arrivals")
    return scoring.score_arrivals(spark, f"{data_dir.rstrip('/')}/pending_manifest*.parquet", model_dir, work_dir)
