"""Test that every job with reference SQL matches it exactly on realistic, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from kelpline.cli import JOBS
from tests.support import assert_matches_job_sql, get_job_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]
APPROXIMATE_JOBS = [
    name for name in JOBS if name not in (*JOBS_WITH_SQL, "publish_model_catalog")
]


@pytest.fixture(scope="module")
def sessions(spark, generated, messy, empty) -> dict[str, SparkSession]:
    """Create a separate session and database per data directory so the datasets can be tested concurrently."""
    sessions_by_dir = {
        data_dir: spark.newSession() for data_dir in (generated, messy, empty)
    }
    for i, session in enumerate(sessions_by_dir.values()):
        session.sql(f"CREATE DATABASE folder_{i}")
        session.catalog.setCurrentDatabase(f"folder_{i}")
    return sessions_by_dir


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(sessions, name):
    def run_and_compare(data_dir: str) -> None:
        assert_matches_job_sql(
            JOBS[name], JOBS[name](sessions[data_dir], data_dir), data_dir
        )

    with ThreadPoolExecutor() as pool:
        list(pool.map(run_and_compare, sessions))


@pytest.mark.parametrize("name", APPROXIMATE_JOBS)
def test_approximate_job_returns_no_rows_for_empty_input(spark, empty, name):
    assert JOBS[name](spark, empty).collect() == []
