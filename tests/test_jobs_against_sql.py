"""Tests that each job with a reference SQL query returns the same result as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from buyerscope.plans.launcher import all_jobs
from tests.tables import assert_matches_sql


def find_jobs_with_sql():
    for name, job in all_jobs().items():
        sql_module = f"{job.__module__}_sql"
        if find_spec(sql_module) and (
            sql := vars(import_module(sql_module)).get(name.upper())
        ):
            yield pytest.param(job, sql, id=name)


@pytest.mark.parametrize(("job", "sql"), list(find_jobs_with_sql()))
def test_job_matches_reference_sql_on_edge_cases(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


@pytest.mark.parametrize(("job", "sql"), list(find_jobs_with_sql()))
def test_job_matches_reference_sql(spark, tiny, job, sql):
    assert_matches_sql(job(spark, tiny), sql, tiny)
