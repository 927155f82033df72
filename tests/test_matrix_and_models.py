"""Matrix sums, file headers, column names with dots, one-class weights and
forests under different partitionings."""

import numpy as np
import pytest
from pyspark.sql import types as T
from tidemark.sources.tables import SchemaMismatch, load_table


def test_csv_columns_follow_the_header(spark, tmp_path):
    (tmp_path / "t.csv").write_text("b,a\n1,x\n")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.IntegerType())])
    assert tuple(load_table(spark, str(tmp_path), schema, "csv").first()) == ("x", 1)
    with pytest.raises(SchemaMismatch):
        load_table(spark, str(tmp_path), T.StructType([T.StructField("z", T.StringType())]), "csv")
