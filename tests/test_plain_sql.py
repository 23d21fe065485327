"""Tests that each named job returns the same rows as its reference SQL."""

import pytest

from callsweep.catalog import NAMED_JOBS
from callsweep.parallel import run_in_parallel
from callsweep.plain_sql import load_job_sql, get_sql_path
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, get_fixture_dir

JOBS_WITH_SQL = [name for name, job in NAMED_JOBS.items() if get_sql_path(job).exists()]


@pytest.fixture(scope="module")
def spark_as_if_large(spark):
    session = spark.newSession()
    for name, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(name, value)
    return session


def test_only_estimation_and_sampling_jobs_lack_sql():
    assert NAMED_JOBS.keys() - JOBS_WITH_SQL == {
        "approx_purged_callers",
        "estimate_recording_sizes",
        "forecast_tenant_volume",
        "purge_audit_sample",
    }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_shared_edge_case_and_empty_tables(
    spark, spark_as_if_large, awkward_dir, empty_dir, name
):
    job = NAMED_JOBS[name]
    sessions = {
        get_fixture_dir("sf0.01"): spark,
        awkward_dir: spark_as_if_large,
        empty_dir: spark,
    }

    def compare_with_sql(data_dir):
        return assert_matches_sql(
            job(sessions[data_dir], data_dir), load_job_sql(job), data_dir
        )

    shared_count, edge_case_count, _ = run_in_parallel(
        spark, compare_with_sql, sessions
    )
    assert shared_count > 0 and edge_case_count > 0
