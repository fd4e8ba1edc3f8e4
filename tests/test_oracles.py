"""Every job that has reference SQL returns exactly the rows the SQL states,
on the small tables and on the odd tables (nulls, copies, repeated keys)."""

from __future__ import annotations

import pytest

from orderflow import jobs, sql

from .oracle import assert_same, duck

NAMES = sql.names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_job_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    con = duck(data_dir)
    assert_same(df, con, sql.query(name))
