"""Tests comparing each plan in the catalog with its reference SQL query."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward_tables import write_tables
from tests.comparison import assert_same_rows, run_sql
from tickframe.plans import (
    files_sql,
    forecasts_sql,
    history_sql,
    market_sql,
    steps_sql,
    streams_sql,
)
from tickframe.plans.catalog import all_plans

PLANS = all_plans()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        files_sql,
        forecasts_sql,
        history_sql,
        market_sql,
        steps_sql,
        streams_sql,
    )
    for name in PLANS
    if hasattr(module, name.upper())
}

# These plans divide by a slope that can be as small as 1e-6, which amplifies rounding error.
ILL_CONDITIONED_PLANS = {
    "adjust_forecast",
    "tagged_files_to_forecast",
    "walk_forward_forecast",
}


@pytest.fixture(scope="module")
def folders(awkward_dir, tmp_path_factory) -> dict[str, str]:
    data_dirs = {
        "awkward": str(awkward_dir),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    if root := os.environ.get("TEST_DATA_DIR"):
        data_dirs["sample"] = f"{root}/sf0.001"
    return data_dirs


@pytest.fixture(scope="module")
def results(spark, folders, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected plans concurrently, since one plan on small tables leaves most cores idle."""

    def run_plan(name: str, data: str):
        return PLANS[name](spark, folders[data]).toArrow()

    items = (item for item in request.session.items if item.module is request.module)
    cases = (item.callspec.params for item in items)
    selected_cases = [case for case in cases if case["data"] in folders]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_plan, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_plan_matches_reference_sql(results, folders, name, data):
    if data not in folders:
        pytest.skip("TEST_DATA_DIR is not set")
    expected = run_sql(folders[data], SQL_STATEMENTS[name])
    assert expected.num_rows > 0 or data == "sample"
    tolerance = 1e-6 if name in ILL_CONDITIONED_PLANS else 1e-9
    assert_same_rows(results[name, data].result(), expected, rtol=tolerance)


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("data", ["empty"])
def test_empty_input_returns_no_rows(results, name, data):
    assert results[name, data].result().num_rows == 0
