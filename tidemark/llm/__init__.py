"""Text-corpus operators: near-duplicate joins, repeated-passage removal,
benchmark decontamination, language-model scoring, vector search, language
identification, web archives, toxicity, personal data and sequence packing.

Each module holds one operator with a general interface and one job function
taking ``(spark, data_dir)`` that applies it to a whole table.
"""
