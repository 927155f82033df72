"""Encoding and scaling fitted on training rows.

Fitted parameters are a handful of scalars or a bounded vocabulary; they are
collected once and applied as column expressions in a single projection, so
encoding and scaling add no shuffle and stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.stats import moments, quantiles



def col(name: str):
    """A column by its exact name; dots, commas and spaces are literal."""
    return F.col("`" + name.replace("`", "``") + "`")


def _train(df: DataFrame, split_col: str | None) -> DataFrame:
    return df if split_col is None else df.filter(F.col(split_col) == "train")


class OneHotModel:
    """Indicator columns named ``{col}_{value}`` for every fitted category
    but the first; a value unseen in training gives zeros everywhere."""

    def __init__(self, vocab: dict[str, list]):
        self.vocab = vocab

    @property
    def output_cols(self) -> list[str]:
        return [name for col in self.vocab for name, _ in self._indicators(col)]

    def _indicators(self, col: str):
        return [(f"{col}_{'nan' if v is None else v}", v) for v in self.vocab[col][1:]]

    def vector(self) -> Column:
        """All indicators as one array of doubles, in the order of
        ``output_cols``; its plan does not grow with the categories."""
        parts = []
        for name, values in self.vocab.items():
            width, known = max(len(values) - 1, 0), [v for v in values if v is not None]
            at = F.array_position(F.lit(known), col(name).cast("string")) if known else F.lit(0)
            at = F.coalesce(at, F.lit(len(values) if None in values else 0)).cast("int")
            zeros = lambda n: F.array_repeat(F.lit(0.0), n)
            parts.append(F.when(at > 1, F.concat(zeros(at - 2), F.array(F.lit(1.0)), zeros(F.lit(width + 1) - at)))
                         .otherwise(zeros(F.lit(width))))
        return F.concat(*parts) if parts else F.array().cast("array<double>")

    def transform(self, df: DataFrame) -> DataFrame:
        keep = [c for c in df.columns if c not in self.vocab]
        new = []
        for name_in, values in self.vocab.items():
            if name_in not in df.columns:
                continue
            for name, v in self._indicators(name_in):
                hit = col(name_in).cast("string").eqNullSafe(F.lit(v))
                new.append(F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)).alias(name))
        return df.select(*[col(c) for c in keep], *new)


class OneHot:
    """Categories are the distinct training values sorted by code point, with
    NULL (when seen) last; the first category is dropped. Absent columns are
    skipped."""

    def __init__(self, cols: Sequence[str], split_col: str | None = "split"):
        self.cols, self.split_col = list(cols), split_col

    def fit(self, df: DataFrame) -> OneHotModel:
        cols = [c for c in self.cols if c in df.columns]
        vocab: dict[str, list] = {c: [] for c in cols}
        if cols:
            pairs = _train(df, self.split_col).select(
                F.explode(
                    F.array(*[F.struct(F.lit(c).alias("c"), col(c).cast("string").alias("v")) for c in cols])
                ).alias("p")
            ).select("p.c", "p.v").distinct()
            for r in pairs.collect():  # as many values as the result gets columns
                vocab[r["c"]].append(r["v"])
        for c in cols:
            vals = vocab[c]
            vocab[c] = sorted(v for v in vals if v is not None) + ([None] if None in vals else [])
        return OneHotModel(vocab)


class ScalerModel:
    def __init__(self, params: dict[str, tuple[float, float]]):
        self.params = params

    def transform(self, df: DataFrame) -> DataFrame:
        out = []
        for c in df.columns:
            if c in self.params:
                centre, scale = self.params[c]
                x = col(c).cast("double")
                out.append(((x - F.lit(centre)) / F.lit(scale)).alias(c))
            else:
                out.append(col(c))
        return df.select(*out)


class Scaler:
    """``standard``: (x - mean) / population std; ``minmax``: (x - min) /
    (max - min); ``robust``: (x - median) / IQR. A zero spread divides by 1.
    Holdout values are not clipped."""

    KINDS = ("standard", "minmax", "robust")

    def __init__(self, cols: Sequence[str], kind: str = "standard", split_col: str | None = "split"):
        if kind not in self.KINDS:
            raise ValueError(f"unknown scaler {kind}")
        self.cols, self.kind, self.split_col = list(cols), kind, split_col

    def fit(self, df: DataFrame) -> ScalerModel:
        train = _train(df, self.split_col)
        params = {}
        if self.kind == "robust":
            qs = quantiles(train, self.cols, [0.25, 0.5, 0.75])
            for c in self.cols:
                q1, q2, q3 = qs[c]
                spread = (q3 - q1) if q1 is not None else None
                params[c] = (q2 or 0.0, spread if spread else 1.0)
        else:
            ms = moments(train, self.cols)
            for c in self.cols:
                m = ms[c]
                if self.kind == "standard":
                    centre, spread = m["mean"], m["std_pop"]
                else:
                    centre = m["min"]
                    spread = None if m["min"] is None else m["max"] - m["min"]
                params[c] = (float(centre or 0.0), float(spread) if spread else 1.0)
        return ScalerModel(params)
