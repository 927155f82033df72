"""Jobs compared with their reference SQL in DuckDB, on the small and odd
tables."""

import math
import os

import duckdb
import pytest

from tidemark.plans import jobs, oracles

TABLES = ("manifest", "pending_manifest", "model_scores", "model_weights")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(oracles.ORACLES))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    expected = [tuple(map(_norm, r)) for r in con.execute(oracles.ORACLES[name]).fetchall()]
    got = [tuple(map(_norm, tuple(r))) for r in getattr(jobs, name)(spark, data_dir).collect()]
    assert sorted(got, key=_key) == sorted(expected, key=_key)
