"""Tests that every job with a reference SQL statement returns the same rows and schema."""

from __future__ import annotations

import re
from functools import cache

import pytest

from outlay.plans.parallel import JobPool
from outlay.registry import get_all_jobs
from outlay.sql_statements import SqlStatements
from tests.support import ReferenceDatabase, assert_matches, get_executed_plan

JOBS = {name: job for name, job in get_all_jobs().items() if name in SqlStatements()}

get_reference_database = cache(ReferenceDatabase)


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the selected jobs concurrently, since each is mostly idle on small tables."""

    def run_job(job: str, data_dir: str):
        df = JOBS[job](spark, data_dir)
        df.collect()
        return df

    selected_tests = request.session.items
    cases = [
        item.callspec.params for item in selected_tests if item.module is request.module
    ]
    with JobPool(spark, 8) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(
                run_job, case["job"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(request, results, job, tables):
    expected = get_reference_database(request.getfixturevalue(tables))[job]
    actual = results[job, tables].result()
    assert_matches(actual, expected)
    assert not re.search("Cartesian|NestedLoop|Python", get_executed_plan(actual))
