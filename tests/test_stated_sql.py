"""Tests that every job with reference SQL returns the same result as that SQL on sample and edge-case data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from tests.support import assert_rows_equal, run_sql
from tillworks.operators import hot_keys
from tillworks.plans import get_all_jobs, load_sql

JOBS = {name: job for name, job in get_all_jobs().items() if load_sql(name)}


def _run_job(job, session, data_dir):
    result_df = job(session, data_dir)
    return (
        result_df.dtypes,
        result_df.collect(),
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.fixture(scope="module")
def setups(spark, strained, sample_dir, awkward_dir):
    return {"sample": (spark, sample_dir), "awkward": (strained, awkward_dir)}


@pytest.fixture(scope="module")
def outcomes(request, setups):
    """Yield futures for the selected jobs, run concurrently since each leaves most cores idle on small tables."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    # Disable sampling so that hot keys are detected even in small tables.
    with mock.patch.object(hot_keys, "SAMPLE_FRACTION", 1.0), ThreadPoolExecutor(
        5
    ) as pool:
        yield {
            (c["name"], c["setup"]): pool.submit(
                _run_job, JOBS[c["name"]], *setups[c["setup"]]
            )
            for c in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", ["sample", "awkward"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(outcomes, setups, name, setup):
    dtypes, rows, plan = outcomes[name, setup].result()
    expected_dtypes, expected_rows = run_sql(setups[setup][1], load_sql(name))
    assert dtypes == expected_dtypes
    assert_rows_equal(rows, expected_rows)
    assert rows
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
