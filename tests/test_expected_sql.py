"""Each job with expected-result SQL returns exactly what DuckDB computes from the same tables."""

import math
import os

import duckdb
import pytest

from postlens.plans import match_jobs, posts, text_jobs
from postlens.plans.oracle import oracle_queries

TABLES = ["feed_posts", "search_rules", "lexicon_entries"]
JOBS = {}
for module in (posts, text_jobs, match_jobs):
    for name in oracle_queries():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    d = os.path.join(data_root, "sf0.001")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return con


def test_every_sql_has_a_job():
    assert set(oracle_queries()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_equals_expected_sql(spark, duck, small, name):
    got = rows(JOBS[name](spark, small).collect())
    expected = rows(duck.sql(oracle_queries()[name]).fetchall())
    assert got == expected
    assert len(got) > 0
