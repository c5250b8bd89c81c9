"""Tests for series segmentation, walk-forward windows and the two-lag autoregressive forecast."""

import numpy as np
import pytest

from tests.builders import random_walk, make_series, to_sorted_pandas, collect_tuples
from tickframe.forecasting.two_lag import concat_forecasts, sort_forecasts, walk_forward
from tickframe.forecasting.windows import WindowConfig
from tickframe.operators.series import split_into_segments

# Expected results for these nine prices were calculated by hand using exact fractions.
EXAMPLE_PRICES = [10, 11, 13, 12, 14, 15, 17, 16, 18]
EXPECTED_RESULTS = {
    ("formula", "lookahead"): {
        "phi1": 1.081445,
        "phi2": 0.007470,
        "alpha": 13.544954,
        "beta": 0.432392,
        "forecast": [18.496614, 20.130059, 21.907719],
        "adjusted": [23.448273, 26.715163, 30.270485],
        "implied_error": [11.451792, 15.229490, 19.340718],
    },
    ("ols", "causal"): {
        "phi1": 0.421083,
        "phi2": 0.713549,
        "alpha": 13.483147,
        "beta": 0.549861,
        "forecast": [16.305930, 17.569383, 19.033247],
        "adjusted": [19.128712, 21.655620, 24.583346],
        "implied_error": [5.133633, 7.431404, 10.093648],
    },
}


@pytest.mark.parametrize(
    ("before", "after", "per_day"), [(0, 0, 3), (2, 1, 40), (17, 9, 1)]
)
def test_segments_partition_series_with_requested_overlap(
    spark, before, after, per_day
):
    series = make_series(spark, {"AAA": range(45)}, per_day)
    segments = sorted(
        split_into_segments(series, before, after, length=7).collect(),
        key=lambda row: row.segment,
    )
    assert [
        p for row in segments for p in row.prices[row.own_start : row.own_stop]
    ] == list(range(45))
    for row in segments:
        assert row.first_idx == max(0, 7 * row.segment - before)
        assert row.prices == list(
            range(row.first_idx, min(45, 7 * row.segment + 7 + after))
        )


@pytest.mark.parametrize(("estimator", "seed"), EXPECTED_RESULTS)
def test_walk_forward_matches_hand_calculated_results(spark, estimator, seed):
    series = make_series(spark, {"AAA": EXAMPLE_PRICES}, per_day=4)
    result = to_sorted_pandas(
        walk_forward(series, WindowConfig(6, 3), estimator, seed, adjust=True), "idx"
    )
    assert list(result.idx) == [6, 7, 8]
    assert list(result.loc[0, ["sya", "syb", "sab", "saa", "sbb"]]) == [
        677,
        624,
        577,
        630,
        534,
    ]
    for column, expected in EXPECTED_RESULTS[estimator, seed].items():
        np.testing.assert_allclose(result[column], expected, atol=1e-6, err_msg=column)


def test_series_length_determines_forecast_indices(spark):
    series = make_series(spark, {str(n): random_walk(n, n) for n in (50, 51, 600)})
    forecasts = walk_forward(series, WindowConfig(max_windows=21))
    indices_by_symbol = (
        to_sorted_pandas(forecasts, "idx").groupby("symbol").idx.agg(list)
    )
    assert indices_by_symbol.to_dict() == {"51": [50], "600": list(range(50, 575))}


@pytest.mark.parametrize(("estimator", "forecast"), [("formula", 100.0), ("ols", None)])
def test_undefined_values_are_null_for_constant_prices(spark, estimator, forecast):
    forecasts = walk_forward(
        make_series(spark, {"AAA": [100] * 51}), estimator=estimator, adjust=True
    )
    assert collect_tuples(forecasts, "forecast", "adjusted", "implied_error") == [
        (forecast, None, None)
    ]


@pytest.mark.parametrize(("size", "slide"), [(30, 7), (8, 1), (10, 40)])
def test_ols_forecast_matches_numpy_across_window_configs(spark, size, slide):
    prices = random_walk(3, 4300)
    forecasts = walk_forward(
        make_series(spark, {"AAA": prices}), WindowConfig(size, slide), "ols", "causal"
    )
    expected = []
    for start in range(size, len(prices), slide):
        train_idx = np.arange(max(2, start - size), start)
        phi = np.linalg.lstsq(
            np.column_stack([prices[train_idx - 1], prices[train_idx - 2]]),
            prices[train_idx],
        )[0]
        forecast_path = list(prices[start - 2 : start])
        for _ in prices[start : start + slide]:
            forecast_path.append(
                phi[0] * forecast_path[-1] + phi[1] * forecast_path[-2]
            )
        expected += forecast_path[2:]
    np.testing.assert_allclose(
        to_sorted_pandas(forecasts, "idx").forecast, expected, rtol=1e-8
    )


def test_only_lookahead_seed_depends_on_future_prices(spark):
    prices = random_walk(4, 75)
    series = make_series(
        spark, {"AAA": prices, "BBB": np.append(prices[:50], prices[50:] * 2)}
    )
    for seed, expected_distinct in (("causal", 25), ("lookahead", 50)):
        assert (
            len(set(collect_tuples(walk_forward(series, seed=seed), "forecast")))
            == expected_distinct
        )


def test_forecasts_are_identical_after_repartitioning(spark, configure):
    series = make_series(spark, {"AAA": random_walk(5, 400), "BBB": random_walk(6, 90)})
    baseline = collect_tuples(walk_forward(series, adjust=True))
    configure("spark.sql.shuffle.partitions", "3")
    assert collect_tuples(walk_forward(series.repartition(5), adjust=True)) == baseline


def test_forecasts_union_by_name_and_sort_by_symbol_and_idx(spark):
    first_df = spark.sql("SELECT * FROM VALUES ('B', 1), ('A', 10) AS t(symbol, idx)")
    second_df = spark.sql("SELECT * FROM VALUES (9, 'A'), (1, 'B') AS t(idx, symbol)")
    sorted_rows = sort_forecasts(concat_forecasts(first_df, second_df)).collect()
    assert [tuple(row) for row in sorted_rows] == [
        ("A", 9),
        ("A", 10),
        ("B", 1),
        ("B", 1),
    ]


def test_window_config_rejects_invalid_size():
    with pytest.raises(ValueError, match="size"):
        WindowConfig(size=2)
