"""Passenger recipes as data, and the steps they share.

A :class:`Recipe` names its choices; :class:`FilledRows` holds the steps that
recipes have in common, each run once; :class:`Preparation` fits everything
learned on training rows and turns rows into one array of features, however
many indicators the categories need. Balancing, training and holdout metrics
take it from there. Training rows are those whose ``split`` is ``train``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.stats import quantiles
from tidemark.operators import metrics
from tidemark.operators.derive import (
    COMMON_DESTINATIONS, band, extract_prefix, extract_title, frequent_values, group_rare, key_frequency,
)
from tidemark.operators.encode import OneHot, OneHotModel, Scaler, ScalerModel
from tidemark.operators.impute import (
    CohortMeanImputer, GroupMedianImputer, GroupMedianModel, MedianImputer, ScopedFillModel, impute_constant, impute_from_key,
)
from tidemark.operators.impute_knn import ClusterModeImputer, KNNCategoryImputer, KNNCategoryModel
from tidemark.operators.outliers import Clipper, clip_expr, log1p_column, remove_outliers
from tidemark.operators.resample import adasyn_vectors
from tidemark.operators.train import LogisticFit
from tidemark.plans import base
from tidemark.session import cut_lineage, store_rows

DECK_FEATURES = ("pclass", "fare", "age")
ENCODED = ("embarked", "deck", "home_dest", "title", "sex")
NUMERIC = ("pclass", "age", "sibsp", "parch", "fare", "ticket_count")
MINMAX = ("pclass", "sibsp", "parch", "ticket_count")
KEYS = ("passenger_id", "split", "survived")
FARE_BANDS = ("fare_band_1", "fare_band_2", "fare_band_3")

#: The eleven features that the notebook recipe keeps for its model.
MODEL_FEATURES = (
    "sex_male", "age", "sibsp", "parch", "ticket_count", "fare", "pclass",
    "title_Mr", "deck_B", "deck_G", "home_dest_Montreal, PQ",
)


@dataclass(frozen=True)
class Recipe:
    """Choices that tell one recipe from another.

    ``fare_fill``: ``median`` or ``cohort`` (elderly men travelling alone).
    ``fare``, after all filling: ``plain``, ``log``, ``percentile``, ``iqr`` or
    ``sigma`` (caps), ``remove`` (training outliers go) or ``bands``
    (quartile indicators in place of the fare). ``fare_scale``: ``standard`` or
    ``robust``. ``deck``: ``neighbours`` or ``clusters``. ``frequent``:
    destinations seen at least so often stay; None keeps the common ones.
    ``features``: those of the model; None selects them by score.
    """

    fare_fill: str = "median"
    fare: str = "plain"
    fare_scale: str = "standard"
    deck: str = "neighbours"
    frequent: int | None = None
    features: tuple[str, ...] | None = None


STAGED = Recipe()
NOTEBOOK = Recipe(fare_fill="cohort", frequent=11, features=MODEL_FEATURES)


def impute_per_split(df: DataFrame, fare_fill: str = "median", from_train: bool = True) -> DataFrame:
    """Age and fare from each split's own rows, then, unless ``from_train`` is
    off, any NULL left from training medians; port S; deck letter from the
    cabin."""
    df = GroupMedianImputer("age", ["pclass", "sex"], "per_split").fit(df).transform(df)
    if fare_fill == "median":
        df = MedianImputer(["fare"], "per_split").fit(df).transform(df)
    else:
        df = CohortMeanImputer("fare", base.elderly_solo(), "per_split").fit(df).transform(df)
    if from_train:
        df = MedianImputer(["age", "fare"], "train").fit(df).transform(df)
    df = impute_constant(df, "embarked", "S")
    return extract_prefix(df, "cabin", "deck")


def derived_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest with its derived columns. Each lookup reads all rows, so
    they are deduplicated and kept once before, and once after."""
    rows = store_rows(base.manifest(spark, data_dir).drop(*base.LEAKAGE_COLUMNS, "recorded_at"))
    return store_rows(base.derive_staged(rows))


class FilledRows:
    """Derived rows with their split, filled in the ways that recipes ask for;
    each way is computed once."""

    def __init__(self, rows: DataFrame):
        self.rows, self._fares, self._decks = store_rows(rows), {}, {}

    @classmethod
    def of_manifest(cls, spark: SparkSession, data_dir: str) -> "FilledRows":
        return cls(base.split_rows(derived_rows(spark, data_dir)))

    def fares(self, how: str) -> DataFrame:
        if how not in self._fares:
            self._fares[how] = store_rows(impute_per_split(self.rows, how))
        return self._fares[how]

    def decks(self, fare_fill: str, how: str) -> tuple[DataFrame, KNNCategoryModel | None]:
        """Rows without missing values, and the neighbours that filled decks."""
        if (fare_fill, how) not in self._decks:
            rows, model = self.fares(fare_fill), None
            if how == "neighbours":
                model = KNNCategoryImputer("deck", list(DECK_FEATURES)).fit(rows)
                rows = model.transform(rows)
            else:
                rows = ClusterModeImputer("deck", list(DECK_FEATURES), k=4).fit_transform(rows)
            self._decks[fare_fill, how] = store_rows(rows), model
        return self._decks[fare_fill, how]


def treat_fare(df: DataFrame, how: str) -> DataFrame:
    """The fare changed as a recipe says, with limits learned on training rows."""
    if how in ("plain", "bands"):
        return df
    if how == "log":
        return log1p_column(df, "fare", "fare")
    if how == "remove":
        return remove_outliers(df, "fare")
    return df.withColumn("fare", clip_expr("fare", *Clipper("fare", how, k=3.0 if how == "sigma" else 1.5).fit(df)))


class Preparation:
    """Everything a recipe learns on training rows before its model."""

    def __init__(self, recipe: Recipe):
        self.recipe, self.destinations = recipe, COMMON_DESTINATIONS

    def fit(self, filled: FilledRows) -> DataFrame:
        """Learn from the training rows and return all rows prepared:
        passenger_id, split, survived and the array ``features``."""
        recipe = self.recipe
        x, self.deck = filled.decks(recipe.fare_fill, recipe.deck)
        x = treat_fare(x, recipe.fare)
        train = x.filter(F.col("split") == "train")
        if recipe.frequent is not None:
            seen = frequent_values(train, "home_dest", recipe.frequent).collect()  # one indicator each
            self.destinations = tuple(sorted(r["home_dest"] for r in seen))
        self.edges = quantiles(train, ["fare"], [0.25, 0.5, 0.75])["fare"] if recipe.fare == "bands" else []
        self.onehot = OneHot(list(ENCODED)).fit(group_rare(x, "home_dest", self.destinations, "Other"))
        self.scalers = [Scaler(["age"], "standard").fit(x), Scaler(["fare"], recipe.fare_scale).fit(x),
                        Scaler(list(MINMAX), "minmax").fit(x)]
        return cut_lineage(self._features(x, KEYS))

    @property
    def feature_cols(self) -> list[str]:
        """The names of ``features``, in order."""
        numeric = [c for c in NUMERIC if c != "fare" or self.recipe.fare != "bands"]
        return numeric + (list(FARE_BANDS) if self.recipe.fare == "bands" else []) + self.onehot.output_cols

    def _features(self, x: DataFrame, keep: Sequence[str]) -> DataFrame:
        x = group_rare(x, "home_dest", self.destinations, "Other")
        if self.recipe.fare == "bands":
            at = band("fare", self.edges)
            x = x.select("*", *[(at == i + 1).cast("double").alias(name) for i, name in enumerate(FARE_BANDS)])
        for scaler in self.scalers:
            x = scaler.transform(x)
        numeric = self.feature_cols[: len(self.feature_cols) - len(self.onehot.output_cols)]
        values = F.array(*[F.col(c).cast("double") for c in numeric])
        return x.select(*keep, F.concat(values, self.onehot.vector()).alias("features"))

    def fit_new(self, filled: FilledRows) -> "Preparation":
        """Learn also the medians that fill rows outside the manifest."""
        self.age_train = GroupMedianImputer("age", ["pclass", "sex"], "train").fit(filled.rows)
        self.fare_train = MedianImputer(["fare"], "train").fit(filled.rows)
        return self

    def prepare_new(self, df: DataFrame) -> DataFrame:
        """Prepare rows outside the manifest with training parameters only:
        passenger_id and ``features``. Only ticket counts and destinations of
        the same ticket come from the new rows themselves. Recipes that change
        fares or fill decks from clusters cannot take new rows."""
        if self.recipe.fare not in ("plain", "bands") or self.deck is None:
            raise ValueError(f"no preparation of new rows for {self.recipe}")
        x = df.withColumn("split", F.lit("new"))
        x = impute_from_key(x, "home_dest", "ticket", "passenger_id", "Unknown")
        x = key_frequency(extract_title(x), "ticket", "ticket_count").drop("name", "ticket")
        x = self.fare_train.transform(self.age_train.transform(x))
        x = extract_prefix(impute_constant(x, "embarked", "S"), "cabin", "deck")
        return self._features(self.deck.transform(x), ["passenger_id"])

    def save(self, folder: str) -> None:
        """Write every fitted part as tables under the new ``folder``."""
        self.age_train.medians.coalesce(1).write.parquet(f"{folder}/age_medians")
        self.deck.refs.write.parquet(f"{folder}/deck_neighbours")
        record = {
            "recipe": asdict(self.recipe), "destinations": self.destinations, "vocabulary": self.onehot.vocab,
            "edges": self.edges, "scalers": [s.params for s in self.scalers], "deck": self.deck.scaler.params,
            "fare": [values for _, values in self.fare_train.values],
            "age": [{"_fallback": median} for _, median in self.age_train.fallbacks],
        }
        self.deck.refs.sparkSession.createDataFrame([(json.dumps(record),)], "record string").coalesce(1).write.text(
            f"{folder}/parameters")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preparation":
        """A saved preparation, ready for :meth:`prepare_new`."""
        record = json.loads(spark.read.text(f"{folder}/parameters").first()[0])
        chosen = record["recipe"]["features"]
        prep = cls(Recipe(**record["recipe"] | {"features": chosen and tuple(chosen)}))
        prep.destinations, prep.edges = tuple(record["destinations"]), record["edges"]
        prep.age_train = GroupMedianModel(GroupMedianImputer("age", ["pclass", "sex"], "train"),
                                          spark.read.parquet(f"{folder}/age_medians"), record["age"], [])
        prep.fare_train = ScopedFillModel(["fare"], [], record["fare"])
        neighbours = spark.read.parquet(f"{folder}/deck_neighbours")
        prep.deck = KNNCategoryModel(KNNCategoryImputer("deck", list(DECK_FEATURES)), ScalerModel(record["deck"]),
                                     neighbours, neighbours.count())
        prep.onehot, prep.scalers = OneHotModel(record["vocabulary"]), [ScalerModel(p) for p in record["scalers"]]
        return prep


def feature_columns(df: DataFrame, names: Sequence[str], wanted: Sequence[str], keep: Sequence[str] = KEYS) -> DataFrame:
    """Entries of the array ``features``, named ``names``, as columns; a wanted
    one that no training row led to is all zeros."""
    place = {name: i for i, name in enumerate(names)}
    return df.select(*keep, *[(F.col("features")[place[w]] if w in place else F.lit(0.0)).alias(w) for w in wanted])


def balance(x: DataFrame, seed: int = base.SEED) -> DataFrame:
    """Training rows with synthetic minority rows; neighbours and children go by
    all encoded and scaled features."""
    train = x.filter(F.col("split") == "train")
    return cut_lineage(adasyn_vectors(train, "features", "survived", "passenger_id", 5, seed))


def holdout_metrics(fit: LogisticFit, x: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows, accuracy and ROC AUC of each split but the training rows."""
    scored = fit.score(feature_columns(x.filter(F.col("split") != "train"), names, fit.features), prob="score", pred="predicted")
    accuracy = metrics.accuracy(scored, ["split"]).select("split", "rows", "accuracy")
    return accuracy.join(metrics.roc_auc(scored, ["split"]), "split", "left")
