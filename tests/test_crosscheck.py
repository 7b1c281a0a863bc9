"""Cross-check every job that has a SQL equivalent against DuckDB.

Each job runs twice: on the sample tables, and on edge-case data with the large-scale code paths
enabled and a session time zone far from UTC.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import LARGE_SCALE_CONF
from tidebook.catalog import discover_jobs
from tidebook.crosscheck import load_crosscheck_sql

JOBS = discover_jobs()
SQL_BY_JOB = load_crosscheck_sql()


@pytest.fixture(scope="module")
def comparisons(request, spark, tiny_dir, awkward_dir):
    """Run the selected comparisons concurrently, each in its own Spark session, and yield their futures."""
    scenarios = {
        "sample": (tiny_dir, {}),
        "odd": (
            awkward_dir,
            LARGE_SCALE_CONF | {"spark.sql.session.timeZone": "America/Los_Angeles"},
        ),
    }

    def run_comparison(name, tables):
        data_dir, conf = scenarios[tables]
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        assert_matches_sql(JOBS[name](session, data_dir), SQL_BY_JOB[name], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
