"""Every query that has a reference SQL file gives the same rows as DuckDB running it.

The SQL files state the results independently of the Spark code (DuckDB's
regex engine and functions), over the raw tables of two data sets: a regular
one and a small one full of NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from quarry.jobs import loan_jobs, weblog_jobs
from quarry.plans.sql import all_queries
from tests.compare import as_bag, diff, duckdb_rows

SQL = all_queries()
TABLES = ("access_log", "small_loans", "large_loans")


def job(name: str):
    return getattr(weblog_jobs, name, None) or getattr(loan_jobs, name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, name, dataset):
    folder = data_dir(dataset)
    result = job(name)(spark, folder)
    cols, expected = duckdb_rows(SQL[name], {t: f"{folder}/{t}.parquet" for t in TABLES})
    assert [c.lower() for c in result.columns] == [c.lower() for c in cols]
    want, got = as_bag(expected), as_bag(result.collect())
    assert want == got, diff(want, got)
