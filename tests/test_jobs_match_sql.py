"""Each job with a DuckDB statement returns the same rows as that statement.

The statements restate each job's result in plain SQL over the same input
tables; they run on the smallest tables and on the copy with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from geopanel.plans import county
from geopanel.plans import sql as job_sql
from tests.conftest import assert_same_rows, data_dir, duck, rows_of

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_dir(request.param)


LIBRARY_JOBS = [n for n in job_sql.names()
                if getattr(getattr(county, n, None), "__module__", None) == county.__name__]


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_job_matches_sql(spark, folder, name):
    job = getattr(county, name)
    got = rows_of(job(spark, folder))
    expected = duck(folder).execute(job_sql.load(name)).fetchall()
    assert_same_rows(got, expected, digits=4)
