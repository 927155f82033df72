"""Reading the passenger tables with declared schemas.

Readers validate the file schema against the declared one before any job
runs (a footer read only), keep the declared columns in declared order, turn
NaN in floating columns into NULL, and, for the manifest, keep each passenger
record once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("passenger_id", T.LongType()),
        T.StructField("survived", T.IntegerType()),
        T.StructField("pclass", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("sibsp", T.IntegerType()),
        T.StructField("parch", T.IntegerType()),
        T.StructField("ticket", T.StringType()),
        T.StructField("fare", T.DoubleType()),
        T.StructField("cabin", T.StringType()),
        T.StructField("embarked", T.StringType()),
        T.StructField("boat", T.StringType()),
        T.StructField("body", T.LongType()),
        T.StructField("home_dest", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

# Records still to be scored: the manifest without the outcome columns.
PENDING_SCHEMA = T.StructType(
    [f for f in MANIFEST_SCHEMA.fields if f.name not in ("survived", "boat", "body")]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("passenger_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("survived", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("predicted", T.IntegerType()),
    ]
)

MODEL_WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("feature", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)


class SchemaMismatch(ValueError):
    """A required column is absent or has another type."""


def validate_schema(found: T.StructType, declared: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present
    with its declared type. Extra columns are allowed."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif by_name[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Read NaN as missing in every floating column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType))
            cols.append(c.alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def load_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read ``path`` in ``fmt``, validated against ``schema``.

    For Parquet and ORC the file schema is checked first; for text formats
    the declared schema is imposed on read. Only declared columns are kept,
    so column pruning reaches the scan.
    """
    if fmt in ("parquet", "orc"):
        raw = spark.read.format(fmt).load(path)
        validate_schema(raw.schema, schema)
    elif fmt == "csv":
        # columns go by their names in the header, not by position
        found = spark.read.option("header", True).csv(path)
        absent = [f.name for f in schema.fields if f.name not in found.columns]
        if absent:
            raise SchemaMismatch("; ".join(f"missing column {c}" for c in absent))
        types = {f.name: f.dataType for f in schema.fields}
        ordered = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in found.columns])
        raw = spark.read.schema(ordered).option("header", True).csv(path)
    elif fmt == "json":
        raw = spark.read.schema(schema).json(path)
    else:
        raise ValueError(f"unsupported format {fmt}")
    return nan_to_null(raw.select(*[F.col(f.name) for f in schema.fields]))


def load_manifest(spark: SparkSession, path: str, fmt: str = "parquet", where: Column | None = None) -> DataFrame:
    """The labelled manifest, one row per passenger_id.

    Repeated records are exact copies, so keeping one row per key keeps each
    record once; this is one hash shuffle on passenger_id. Because copies are
    identical, a row filter ``where`` gives the same rows before or after
    that shuffle; it is applied before, where the scan can push it down and
    only matching rows are shuffled.
    """
    df = load_table(spark, path, MANIFEST_SCHEMA, fmt)
    if where is not None:
        df = df.filter(where)
    return df.dropDuplicates(["passenger_id"])


def load_pending(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Records to score (unique passenger_id, no outcome columns)."""
    return load_table(spark, path, PENDING_SCHEMA, fmt)


def load_model_scores(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scores earlier model runs gave to manifest passengers."""
    return load_table(spark, path, MODEL_SCORES_SCHEMA, fmt)


def load_model_weights(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Saved logistic coefficients, one row per (model_id, feature)."""
    return load_table(spark, path, MODEL_WEIGHTS_SCHEMA, fmt).dropDuplicates(
        ["model_id", "feature"]
    )
