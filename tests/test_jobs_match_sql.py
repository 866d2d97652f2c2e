"""Test that each named job returns the same rows as its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfspark.cli import discover_jobs
from tests.helpers import assert_matches_sql, get_reference_sql

JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}
LINK_COUNTING_JOBS = [
    "author_profiles",
    "cascade_delete",
    "coauthor_pairs",
    "divide_all_names",
    "divide_by_author_name",
    "duplicate_works",
    "load_work_authors",
    "more_by_author",
    "other_works",
    "shared_authors",
    "top_works_per_author",
    "work_cards",
]
CASES = [
    (folder, name)
    for name in JOBS
    for folder in ("sample_dir", "messy_dir", "empty_dir")
]
CASES += [("doubled_links_dir", name) for name in LINK_COUNTING_JOBS]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for item in selected_items:
        folder = item.callspec.params["folder"]
        name = item.callspec.params["name"]
        session = spark.newSession()
        # Disable partition coalescing for the messy dataset to exercise partition boundaries.
        session.conf.set(
            "spark.sql.adaptive.coalescePartitions.enabled", folder != "messy_dir"
        )
        path = request.getfixturevalue(folder)
        futures[folder, name] = pool.submit(
            assert_matches_sql, session, JOBS[name], path
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("folder", "name"), CASES)
def test_job_matches_reference_sql(comparisons, folder, name):
    comparisons[folder, name].result()
