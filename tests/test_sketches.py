"""Test approximate aggregations against exact values from DuckDB."""

import numpy as np
import pytest

from tests.comparison import run_sql
from tickframe.plans import forecasts, market
from tickframe.plans.forecasts_sql import ERRORS_BY_STEP
from tickframe.plans.market_sql import ACTIVE_SECONDS, TRADE_SIZES


@pytest.fixture(params=["awkward", "sample"])
def data_dir(request, awkward_dir, sample_root):
    return str(awkward_dir if request.param == "awkward" else sample_root / "sf0.01")


def assert_is_quantile(estimate, values, quantile):
    values, rank_tolerance = np.array(values), 0.002 * len(values) + 1
    assert np.isclose(values, estimate, rtol=0, atol=1e-9).any()
    assert (values < estimate - 1e-9).sum() <= quantile * len(values) + rank_tolerance
    assert (values <= estimate + 1e-9).sum() >= quantile * len(values) - rank_tolerance


def test_trade_size_quantiles(spark, data_dir):
    sizes = {
        row["symbol"]: row["volumes"]
        for row in run_sql(data_dir, TRADE_SIZES).to_pylist()
    }
    rows = market.approx_trade_size_quantiles(spark, data_dir).collect()
    assert {row.symbol: row.n_trades for row in rows} == {
        s: len(v) for s, v in sizes.items()
    }
    for row in rows:
        for percentile in (50, 90, 99):
            assert_is_quantile(
                row[f"p{percentile}"], sizes[row.symbol], percentile / 100
            )


def test_error_quantiles(spark, data_dir):
    errors = {
        row["step_no"]: row["errors"]
        for row in run_sql(data_dir, ERRORS_BY_STEP).to_pylist()
    }
    rows = forecasts.approx_error_quantiles(spark, data_dir).collect()
    assert {row.step_no: row.n_forecasts for row in rows} == {
        s: len(e) for s, e in errors.items()
    }
    for row in rows:
        for percentile in (50, 95):
            assert_is_quantile(
                row[f"p{percentile}"], errors[row.step_no], percentile / 100
            )


def test_active_seconds(spark, data_dir):
    exact = sorted(
        tuple(row.values()) for row in run_sql(data_dir, ACTIVE_SECONDS).to_pylist()
    )
    estimated = sorted(market.approx_active_seconds(spark, data_dir).collect())
    assert [row[:4] for row in estimated] == [row[:4] for row in exact]
    assert [row[4] for row in estimated] == pytest.approx(
        [row[4] for row in exact], rel=0.03, abs=1
    )
