"""Check that each job with a reference SQL query matches it exactly on sample and edge-case tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from nearwise.jobs import JOBS
from tests.comparing import assert_same_rows, collect_rows, run_sql

STATEMENTS = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected jobs. Small jobs mostly wait on Spark, so several run concurrently."""
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(params["name"], params["tables"]) for params in selected_params]

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, tables): pool.submit(run_job, name, request.getfixturevalue(tables))
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_job_matches_reference_sql(results, request, name, tables):
    result = results[name, tables].result()
    expected = run_sql(request.getfixturevalue(tables), STATEMENTS[name])
    assert result.column_names == expected.column_names
    assert len(expected) > 0
    assert_same_rows(collect_rows(result), expected)
