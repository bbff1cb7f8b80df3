"""Tests that every job with an equivalent SQL query matches it on realistic, messy, sparse and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.results import assert_matches_sql
from tillhouse.jobs import JOBS, equivalent_sql

EXACT_JOBS = [name for name, job in JOBS.items() if equivalent_sql(job)]
SESSION_FOR_SHOP = {
    "sample_shop": "spark",
    "messy_shop": "shuffling_spark",
    "sparse_shop": "spark",
    "empty_shop": "spark",
}


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""

    def run_comparison(job, session, source):
        assert_matches_sql(job(session, source), job, source)

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    get_fixture = request.getfixturevalue
    yield {
        (name, shop): pool.submit(
            run_comparison,
            JOBS[name],
            get_fixture(SESSION_FOR_SHOP[shop]),
            get_fixture(shop),
        )
        for name, shop in (
            (params["name"], params["shop"]) for params in selected_params
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", SESSION_FOR_SHOP)
@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_equivalent_sql(comparisons, name, shop):
    comparisons[name, shop].result()
