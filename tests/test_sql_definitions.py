"""Test that every job with a SQL definition returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql_on_parquet
from tocsin.jobs import JOBS
from tocsin.sql_definitions import find_sql_files, load_sql_definition

# Maps each test scenario to the names of its Spark session and data directory fixtures.
SETTINGS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("as_if_large", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def compare(spark, data_dir, name):
    assert_same_rows(
        JOBS[name](spark, data_dir),
        run_sql_on_parquet(load_sql_definition(name), data_dir),
    )


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["setting"], case["name"]): pool.submit(
            compare,
            *map(request.getfixturevalue, SETTINGS[case["setting"]]),
            case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", SETTINGS)
@pytest.mark.parametrize("name", sorted(JOBS.keys() & find_sql_files().keys()))
def test_job_matches_sql_definition(comparisons, name, setting):
    comparisons[setting, name].result()
