"""Scoring rows with fixed logistic coefficients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.tables import collect_small


def raw_inputs() -> dict[str, Column]:
    """Inputs a saved passenger model may weigh, as expressions over raw columns."""
    return {
        "pclass": F.col("pclass").cast("double"),
        "age": F.col("age"),
        "sibsp": F.col("sibsp").cast("double"),
        "parch": F.col("parch").cast("double"),
        "fare": F.col("fare"),
        "sex_male": F.when(F.col("sex") == "male", F.lit(1.0)).otherwise(F.lit(0.0)),
        "embarked_C": F.when(F.col("embarked") == "C", F.lit(1.0)).otherwise(F.lit(0.0)),
        "embarked_Q": F.when(F.col("embarked") == "Q", F.lit(1.0)).otherwise(F.lit(0.0)),
    }


def logistic(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def score_with_weights(rows: DataFrame, weights: DataFrame, id_col: str = "passenger_id",
                       inputs: dict[str, Column] | None = None, max_rows: int = 100_000) -> DataFrame:
    """One row per (model_id, row): the logistic probability and the 0.5
    decision. A missing input the model weighs gives NULL; an input the model
    does not weigh counts 0.

    The coefficient table is checked and inlined, so every model scores in
    the same projection of one scan.
    """
    inputs = inputs if inputs is not None else raw_inputs()
    models: dict = {}
    for r in collect_small(weights, max_rows):
        models.setdefault(r["model_id"], {})[r["feature"]] = r["weight"]
    structs = []
    for model_id in sorted(models):
        w = models[model_id]
        z = F.lit(float(w.get("intercept", 0.0)))
        for feature, weight in sorted(w.items()):
            if feature == "intercept":
                continue
            if feature not in inputs:
                raise ValueError(f"model {model_id} weighs unknown input {feature}")
            z = z + F.lit(float(weight)) * inputs[feature]
        structs.append(F.struct(F.lit(model_id).cast("long").alias("model_id"), logistic(z).alias("probability")))
    if not structs:
        return rows.sparkSession.createDataFrame([], f"model_id bigint, {id_col} bigint, probability double, predicted int")
    out = rows.select(F.col(id_col), F.explode(F.array(*structs)).alias("_m"))
    return out.select(
        "_m.model_id", id_col, "_m.probability",
        F.when(F.col("_m.probability").isNotNull(), (F.col("_m.probability") > 0.5).cast("int")).alias("predicted"),
    )
