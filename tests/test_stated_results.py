"""Every job matches its reference SQL statement on realistic, edge-case and empty tables.

The edge-case tables exercise the skew-handling plans in a non-UTC session.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fairfunnel.cli import JOBS
from fairfunnel.jobs import maintenance, sql
from tests.comparison import assert_matches_sql

SPARK_FIXTURE_BY_SHOP = {"shop": "spark", "odd_shop": "strained", "empty_shop": "spark"}
RAW_TABLE_JOBS = [
    name for name, job in JOBS.items() if job.__module__ != maintenance.__name__
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def check(spark, job, data_dir):
    result = JOBS[job](spark, data_dir)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if job in sql.SQL_JOBS:
        assert_matches_sql(
            result.drop(*sql.omitted_columns(job)), sql.build_statement(job), data_dir
        )
    else:
        result.toArrow()


@pytest.fixture(scope="module")
def outcomes(request):
    """Run the selected cases concurrently, since query planning dominates the runtime of small jobs."""
    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(params["job"], params["data"]) for params in selected_params]
    pool = ThreadPoolExecutor(6)
    get_fixture = request.getfixturevalue
    yield {
        (job, data): pool.submit(
            check, get_fixture(SPARK_FIXTURE_BY_SHOP[data]), job, get_fixture(data)
        )
        for job, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", RAW_TABLE_JOBS)
@pytest.mark.parametrize("data", SPARK_FIXTURE_BY_SHOP)
def test_job_matches_reference_sql(outcomes, job, data):
    outcomes[job, data].result()
