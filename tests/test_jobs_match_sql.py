"""Tests that every job with a reference SQL query matches that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from ratecast.cli import discover_jobs
from tests.comparison import assert_same_rows, run_sql


def sql_of(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


parametrize_jobs = pytest.mark.parametrize(
    "job", list(filter(sql_of, discover_jobs().values())), ids=lambda job: job.__name__
)


def run_jobs_concurrently(request, spark, source):
    """Run the jobs for the selected tests that use the requesting fixture.

    Jobs run concurrently because a single job leaves most cores idle on small tables.
    """

    def run_job(job):
        result_df = job(spark, source)
        return result_df, result_df.toArrow()

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(run_job, job)
            for job in (test.callspec.params["job"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_tables):
    return run_jobs_concurrently(request, spark, sample_tables)


@pytest.fixture(scope="module")
def odd_runs(request, spark, odd_tables):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return run_jobs_concurrently(request, no_broadcast_session, odd_tables)


@parametrize_jobs
def test_matches_sql_on_sample_tables(sample_runs, sample_tables, job):
    _, arrow_table = sample_runs[job].result()
    assert_same_rows(arrow_table, run_sql(sql_of(job), sample_tables))


@parametrize_jobs
def test_matches_sql_on_edge_cases_without_broadcast_joins(
    odd_runs, odd_tables, job, capsys
):
    result_df, arrow_table = odd_runs[job].result()
    assert arrow_table.num_rows > 0
    assert_same_rows(arrow_table, run_sql(sql_of(job), odd_tables))
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [
        node
        for node in ("CartesianProduct", "Broadcast", "BatchEvalPython")
        if node in plan
    ]
