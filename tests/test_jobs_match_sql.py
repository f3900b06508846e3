"""Every named job equals its plain-SQL statement, on a clean and on an odd sample."""

from __future__ import annotations

import pytest

from salesmart.plans import jobs, jobs_sql
from tests.conftest import assert_same_rows, duck, rows_of, sample

SAMPLES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SAMPLES)
def folder(request):
    return sample(request.param)


@pytest.mark.parametrize("name", sorted(jobs_sql.STATEMENTS))
def test_job_matches_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    expected_cols = None
    con = duck(folder)
    result = con.execute(jobs_sql.STATEMENTS[name])
    expected_cols = [d[0] for d in result.description]
    expected = [tuple(r) for r in result.fetchall()]
    assert df.columns == expected_cols
    assert_same_rows(rows_of(df), expected, ordered=name in jobs_sql.ORDERED)
