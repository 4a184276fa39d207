"""Every job with a fixed result against its DuckDB statement, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pytest

from payrecon import jobs
from payrecon.plans.statements import QUERY_SQL

TABLES = ("staging_booking_tb", "staging_financials_tb", "staging_jobs_tb", "staging_stocktaker_tb", "paysheet_files")

# Jobs of this package stated in QUERY_SQL; streams are checked with their batch twins.
BATCH_JOBS = {name: getattr(jobs, name) for name in QUERY_SQL if hasattr(jobs, name)}
BATCH_JOBS["read_staging_table"] = jobs.read_staging


def normal(value):
    if value is None:
        return ("null",)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, (int, float, decimal.Decimal)):
        v = float(value)
        if math.isnan(v):
            return ("nan",)
        return ("num", v if math.isinf(v) else round(v, 6))
    if isinstance(value, (dt.datetime, dt.date)):
        return ("time", value.isoformat())
    return ("text", str(value))


def multiset(rows):
    return sorted(tuple(normal(v) for v in row) for row in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"{path} is missing")
    return str(path)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_job_matches_statement(spark, folder, duck, name):
    df = BATCH_JOBS[name](spark, folder)
    result = duck.execute(QUERY_SQL[name])
    assert df.columns == [d[0] for d in result.description]
    assert multiset(df.collect()) == multiset(result.fetchall())
