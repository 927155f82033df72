"""Shared preparation steps of the passenger recipes.

Each function takes and returns a DataFrame; fitted steps take the split
column into account so statistics come from the rows the recipe intends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.derive import extract_prefix, extract_title, key_frequency
from tidemark.operators.encode import OneHot, Scaler
from tidemark.operators.impute import (
    GroupMedianImputer,
    MedianImputer,
    impute_constant,
    impute_from_key,
)
from tidemark.operators.split import stratified_split
from tidemark.session import cut_lineage, store_rows
from tidemark.sources.tables import load_manifest, load_model_scores, load_model_weights, load_pending

LEAKAGE_COLUMNS = ("boat", "body")
SEED = 42


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def manifest(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    return load_manifest(spark, table_path(data_dir, "manifest"), where=where)


def pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_pending(spark, table_path(data_dir, "pending_manifest"))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model_scores(spark, table_path(data_dir, "model_scores"))


def model_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_model_weights(spark, table_path(data_dir, "model_weights"))


def split_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest with the 70/15/15 stratified split, seed 42."""
    return split_rows(manifest(spark, data_dir))


def split_rows(df: DataFrame) -> DataFrame:
    """The 70/15/15 stratified split, seed 42."""
    return stratified_split(df, "survived", "passenger_id", SEED)


def elderly_solo() -> Column:
    """Third-class men over 60 travelling alone who embarked at S; a NULL in
    any tested column never matches."""
    return (
        (F.col("pclass") == 3) & (F.col("sex") == "male") & (F.col("sibsp") == 0)
        & (F.col("parch") == 0) & (F.col("embarked") == "S") & (F.col("age") > 60)
    )


def impute_age_fare(df: DataFrame, scope: str = "per_split") -> DataFrame:
    """Age by (pclass, sex) median then column median; fare by median."""
    df = GroupMedianImputer("age", ["pclass", "sex"], scope).fit(df).transform(df)
    return MedianImputer(["fare"], scope).fit(df).transform(df)


def nine_features(df: DataFrame) -> DataFrame:
    """The compact encoded feature set used by the selection and model jobs:
    sex and port indicators (port NULL read as S), standardized age and fare
    after the per-split fills, and min-max scaled class, family counts and
    ticket count. Columns: passenger_id, split, survived and the features."""
    df = cut_lineage(key_frequency(df.select(*NINE_SOURCES, "split"), "ticket", "ticket_count"))
    df = impute_age_fare(df)
    df = impute_constant(df, "embarked", "S")
    df = df.select(
        "passenger_id", "split", "survived", "sex", "embarked",
        "age", "fare", "pclass", "sibsp", "parch", "ticket_count",
    )
    df = OneHot(["sex", "embarked"]).fit(df).transform(df)
    df = Scaler(["age", "fare"], "standard").fit(df).transform(df)
    df = Scaler(["pclass", "sibsp", "parch", "ticket_count"], "minmax").fit(df).transform(df)
    indicators = [c for c in df.columns if c.startswith("sex_") or c.startswith("embarked_")]
    # several fitted steps read this frame; materialise it once
    return cut_lineage(df).select(
        "passenger_id", "split", "survived", *indicators,
        "age", "fare", "pclass", "sibsp", "parch", "ticket_count",
    )


def nine_features_of_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`nine_features` of the split manifest. The split and the ticket
    count read the rows several times, so they are deduplicated and kept first."""
    return nine_features(split_rows(store_rows(manifest(spark, data_dir).select(*NINE_SOURCES))))


#: The columns that the nine features come from.
NINE_SOURCES = ("passenger_id", "survived", "ticket", "sex", "embarked", "age", "fare", "pclass", "sibsp", "parch")
NINE = ("sex_male", "embarked_Q", "embarked_S", "age", "fare", "pclass", "sibsp", "parch", "ticket_count")


def derive_staged(df: DataFrame) -> DataFrame:
    """Stage 3 of the staged recipe: drop leakage, fill destination by ticket,
    title, ticket count, then drop name and ticket."""
    df = df.drop(*LEAKAGE_COLUMNS)
    df = impute_from_key(df, "home_dest", "ticket", "passenger_id", "Unknown")
    df = extract_title(df)
    df = key_frequency(df, "ticket", "ticket_count")
    return df.drop("name", "ticket")


def extract_deck(df: DataFrame) -> DataFrame:
    return extract_prefix(df, "cabin", "deck")
