"""Test that every job with a reference SQL statement returns exactly the same result.

For jobs that depend on the current date, the SQL uses the fixed dates from ``half_year``.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfpulse.jobs import JOBS
from shelfpulse.plans import half_year
from shelfpulse.plans.statements import get_job_sql
from tests.comparing import assert_results_equal, run_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]
# This job rejects empty sources, which is covered by its own test.
JOB_REQUIRING_SOURCES = "export_all_datasets"


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(
    spark, sample_dir, awkward_dir, empty_dir, subtests, name
):
    def assert_matches_sql(data_dir):
        expected = run_sql(get_job_sql(JOBS[name]), data_dir)
        assert expected.num_rows > 0 or data_dir == empty_dir
        assert_results_equal(
            getattr(half_year, name, JOBS[name])(spark, data_dir), expected
        )

    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}
    if name != JOB_REQUIRING_SOURCES:
        data_dirs["empty"] = empty_dir
    # Jobs this small leave most cores idle, so check the datasets concurrently.
    with ThreadPoolExecutor() as pool:
        futures = {
            label: pool.submit(assert_matches_sql, path)
            for label, path in data_dirs.items()
        }
    for label, future in futures.items():
        with subtests.test(tables=label):
            future.result()
