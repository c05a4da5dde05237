"""Every job that has a SQL statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from sparkmine.plans import graph, kmeans, papers, streams, tweets
from tests.compare import assert_same_rows, rows_of_duckdb, rows_of_spark
from tests.conftest import duckdb_over

MODULES = (tweets, graph, kmeans, papers, streams)


def _pairs():
    for module in MODULES:
        for name in sorted(vars(module)):
            sql = getattr(module, f"{name.upper()}_SQL", None)
            if callable(getattr(module, name)) and isinstance(sql, str):
                yield pytest.param(module, name, sql, id=name)


@pytest.fixture(scope="module")
def duck(sf001):
    return duckdb_over(sf001)


@pytest.mark.parametrize("module,name,sql", list(_pairs()))
def test_job_matches_sql(spark, sf001, duck, module, name, sql):
    ours = rows_of_spark(getattr(module, name)(spark, sf001))
    theirs = rows_of_duckdb(duck, sql)
    assert ours, f"{name} returned no rows"
    assert_same_rows(ours, theirs)


@pytest.mark.parametrize("name", ["scan_delimited_tweets", "retweet_totals"])
def test_retweet_jobs_on_repeated_rows(spark, name):
    """The copy of the tables with repeated rows: repeats count every time."""
    from tests.conftest import scale_dir

    odd = scale_dir("odd")
    ours = rows_of_spark(getattr(tweets, name)(spark, odd))
    theirs = rows_of_duckdb(duckdb_over(odd), getattr(tweets, f"{name.upper()}_SQL"))
    assert_same_rows(ours, theirs)
