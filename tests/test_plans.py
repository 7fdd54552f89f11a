"""Test plans against their reference SQL, where available, on sample and edge-case datasets."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparison import as_tuples, assert_matches_sql, run_sql
from wattledger.plans import consumption_sql, models
from wattledger.plans.catalog import PLANS

STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if plan.__module__ != models.__name__
    and (
        statement := getattr(
            import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, strained_spark, sample_folder, awkward_folder
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    setups = {
        "sample": (spark, sample_folder),
        "awkward": (strained_spark, awkward_folder),
    }

    def compare(name: str, dataset: str) -> None:
        session, folder = setups[dataset]
        assert_matches_sql(PLANS[name](session, folder), STATEMENTS[name], folder)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize(
    "name", ["yearly_consumption", "yearly_consumption_by_contract"]
)
def test_yearly_reports_are_sorted(strained_spark, awkward_folder, name):
    result = PLANS[name](strained_spark, awkward_folder).toArrow()
    expected = run_sql(getattr(consumption_sql, name.upper()), awkward_folder)
    assert as_tuples(result) == as_tuples(expected)


def test_only_approximate_ml_and_order_dependent_plans_lack_reference_sql():
    ml_plans = {
        name for name, plan in PLANS.items() if plan.__module__ == models.__name__
    }
    approx_plans = {name for name in PLANS if name.startswith("approx_")}
    assert set(PLANS) - set(STATEMENTS) == ml_plans | approx_plans | {
        "stream_billing_queue"
    }
