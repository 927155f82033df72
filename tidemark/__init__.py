"""tidemark: Spark-native profiling, feature preparation and binary classification.

The package turns a raw passenger manifest (or any table with a binary label)
into profiled, split, imputed, encoded and scaled features, trains and scores
logistic and forest models with MLlib, and evaluates scored runs. Every step is
a DataFrame transformation or an aggregate that Spark partitions and shuffles;
only fitted scalars (medians, means, vocabularies, cut points) reach the
driver.

Layout:
  sources/    reading and writing tables with declared schemas
  functions/  column expressions and distributed building blocks
              (hash draws, running totals, skew-safe lookups, quantiles)
  operators/  profiling, outliers, derivation, splitting, imputation,
              encoding, scaling, resampling, selection, training, metrics
  plans/      composed jobs: the staged and notebook recipes, scoring,
              and the per-table jobs that take (spark, data_dir)
  streaming/  scoring newly arriving records with a saved preparation
"""

__version__ = "0.1.0"
