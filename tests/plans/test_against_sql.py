"""Compare every batch job with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clipyard.plans.index import batch_jobs, expected_sql
from tests.support import assert_matches_sql, plan_of, watching_actions

JOBS = batch_jobs()

# Physical operators that do not scale to large tables.
_FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def _assert_no_forbidden_operators(frame):
    plan = plan_of(frame)
    assert not [operator for operator in _FORBIDDEN_OPERATORS if operator in plan]


def _check_job(spark, job, data_dir):
    result_df = job(spark, data_dir)
    if sql := expected_sql(job):
        assert_matches_sql(result_df, sql, data_dir)
    else:
        result_df.collect()


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def checks(request, spark):
    """Submit the selected checks for one data directory and yield their futures by job name.

    The checks run concurrently because each spends most of its time waiting. Query plans are
    validated for both the final result and every intermediate write.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_tests]
    job_names = [case["name"] for case in cases if case["checks"] == request.param]
    with watching_actions(_assert_no_forbidden_operators), ThreadPoolExecutor(
        6
    ) as pool:
        yield {
            name: pool.submit(_check_job, spark, JOBS[name], data_dir)
            for name in job_names
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_avoids_forbidden_operators_and_matches_reference_sql(name, checks):
    checks[name].result()
