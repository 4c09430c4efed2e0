"""Every job with reference SQL returns exactly the rows the SQL returns on DuckDB.

Runs on the smallest landed tables and on the dirty copy (nulls, repeated
rows and keys), with tiny scan blocks so ordered scans carry across blocks."""

from __future__ import annotations

import pytest

from rallylog.testing import diff, duckdb_views, normalize
from tests.sql_pairs import PAIRS


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = data_root / request.param
    if not path.exists():
        pytest.skip(f"{path} is missing")
    return str(path), duckdb_views(str(path))


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, tables, name, job, sql):
    path, con = tables
    got = normalize(job(spark, path).collect())
    expected = normalize(con.sql(sql).fetchall())
    report = diff(got, expected)
    assert not report, f"{name}: {report}"
