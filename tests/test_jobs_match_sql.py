"""Tests that every job with an exact result matches the columns, types and rows of its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from millrace.operators import skew
from tests.expected_sql import EXPECTED_SQL, UNCOMPARED_COLUMNS
from tests.support import assert_matches_sql

# For the edge-case tables, treat keys with only a few rows as hot keys and use a time zone far from UTC.
STRESS_SETTINGS = {
    skew.MIN_BYTES_SETTING: "0",
    skew.SLICE_ROWS_SETTING: "3",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir):
    """Run the selected comparisons concurrently in separate Spark sessions, since each barely uses one core."""

    def compare(job, tables):
        session = spark.newSession()
        input_dir = {"sample": data_dir, "odd": odd_dir}[tables]
        for key, value in STRESS_SETTINGS.items() if tables == "odd" else ():
            session.conf.set(key, value)
        assert_matches_sql(
            job(session, input_dir).drop(*UNCOMPARED_COLUMNS.get(job, [])),
            EXPECTED_SQL[job],
            input_dir,
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["job"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
