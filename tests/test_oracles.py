"""Compare Spark jobs with independent DuckDB SQL over the same raw tables."""

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest

from tenantwise.operators.sql import oracle, oracle_names
from tenantwise.plans import jobs
from tenantwise.sources.schemas import RAW_TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(microsecond=0)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) for x in row)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", oracle_names())
def test_job_matches_sql(spark, duck, data_dir, name):
    got_df = getattr(jobs, name)(spark, f"{data_dir}/sf0.01")
    cols = got_df.columns
    want = duck.execute(oracle(name)).fetchall()
    want_cols = [d[0] for d in duck.description]
    assert want_cols == cols
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert got == exp
