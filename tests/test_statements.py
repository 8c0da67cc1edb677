"""Tests that each job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rimecast.jobs import JOBS
from rimecast.statements import has_statement
from tests.support import assert_same_rows, run_reference_sql


@pytest.fixture(scope="module")
def running(request, spark, awkward_dir):
    """Run the selected jobs in a thread pool, since query planning dominates runtime on tables this small."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda job: job(spark, awkward_dir).toArrow(), JOBS[name])
        for name in reversed(job_names)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in JOBS if has_statement(name)])
def test_job_matches_reference_sql(running, awkward_dir, name):
    expected = run_reference_sql(name, awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(running[name].result(), expected)
