"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from tickframe.plans import forecasts, history, market

SINGLE_SCAN_PLANS = [
    forecasts.causal_ols_forecast,
    forecasts.forecast_accuracy,
    forecasts.forecast_bands,
    forecasts.index_forecast,
    forecasts.minute_close_forecast,
    forecasts.window_size_search,
    history.flat_price_runs,
    history.gap_filled_minutes,
    history.lagged_price_series,
    history.unit_root_test,
    market.frequent_price_levels,
    market.index_per_second,
    market.minute_price_methods,
    market.multi_interval_bars,
]


@pytest.fixture
def final_plan(spark, awkward_dir, capsys):
    def explain(plan):
        df = plan(spark, str(awkward_dir))
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("plan", SINGLE_SCAN_PLANS)
def test_plan_scans_once_without_python_udfs_or_single_partition(final_plan, plan):
    plan_text = final_plan(plan)
    assert plan_text.count("FileScan") == 1
    assert "PushedFilters: [IsNotNull" in plan_text
    assert not re.search(
        "EvalPython|InPandas|Cartesian|NestedLoop|SinglePartition", plan_text
    )


def test_large_groups_are_reduced_before_shuffle(final_plan):
    assert re.search(
        r"WindowGroupLimit .*Partial", final_plan(forecasts.next_bars_forecast)
    )
    assert (
        "partial_count"
        in final_plan(market.minute_price_methods).rpartition("Exchange")[2]
    )


@pytest.mark.parametrize("plan", [market.second_bars_asof_index, market.index_outages])
def test_range_joins_run_as_equi_joins(final_plan, plan):
    assert not re.search("Cartesian|NestedLoop", final_plan(plan))
