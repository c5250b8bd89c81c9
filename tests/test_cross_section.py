"""Tests for cross-sectional operators against brute-force reference results."""

import tracemalloc
from itertools import product
from uuid import uuid4

import numpy as np
import pytest

from tests.awkward_tables import write_tables
from tests.builders import (
    time_after_open,
    make_bar_rows,
    make_df,
    prices_from_returns,
    random_walk,
    make_series,
    to_sorted_pandas,
    table,
    trade,
    collect_tuples,
)
from tests.comparison import assert_same_rows, run_sql
from tickframe.forecasting.analogues import nearest_blocks
from tickframe.operators.clustering import N_SLOTS, activity_profiles, cluster_profiles
from tickframe.operators.components import connected_components
from tickframe.operators.correlation import closest_peers, linked_groups
from tickframe.operators.factors import principal_factors
from tickframe.operators.relations import index_lead_test
from tickframe.plans.history_sql import CORRELATED_PEERS, CORRELATION_GROUPS
from tickframe.plans.inputs import load_series


@pytest.fixture(scope="module")
def linked_market(tmp_path_factory):
    """Write bars for a chain of correlated symbols, seven identical ones and two with no peer."""
    rng = np.random.default_rng(0)
    returns = rng.normal(0, 0.001, (16, 900))
    prices = {
        f"C{i * 5 % 12:02d}": prices_from_returns(returns[i : i + 3].sum(axis=0))
        for i in range(12)
    }
    bars_with_gaps = [
        row for row in make_bar_rows(prices, per_day=20) if rng.random() < 0.8
    ]
    other_prices = {f"T{i}": prices_from_returns(returns[15]) for i in range(7)}
    other_prices |= {"FLAT": [5] * 900, "SHORT": prices_from_returns(returns[15, :90])}
    bars = bars_with_gaps + make_bar_rows(other_prices, per_day=20)
    return write_tables(tmp_path_factory.mktemp("linked"), bar_history=bars)


@pytest.mark.parametrize(
    ("operator", "statement"),
    [(closest_peers, CORRELATED_PEERS), (linked_groups, CORRELATION_GROUPS)],
    ids=["peers", "groups"],
)
def test_correlation_matches_sql_across_tiles_and_shards(
    spark, linked_market, operator, statement
):
    result = operator(load_series(spark, linked_market), tile_symbols=4)
    assert_same_rows(result.toArrow(), run_sql(linked_market, statement))


@pytest.fixture
def round_the_clock_twins(spark):
    """Generate 16 full days of minute prices for 48 symbols in identical pairs (S00/S01, etc.)."""
    return spark.range(48 * 16 * 1440).selectExpr(
        "format_string('S%02d', id % 48) AS symbol",
        "timestampadd(MINUTE, id div 48, TIMESTAMP_NTZ '2024-01-06 00:00:00') AS ts",
        "100 + pmod(hash(id div 2), 1000) / 1000 AS price",
    )


@pytest.fixture
def python_peak_mb(spark, monkeypatch, tmp_path):
    """Return a callable reporting peak ``mapInPandas`` task memory in MB, including input batches."""
    df_class = type(spark.range(0))
    original_map_in_pandas = df_class.mapInPandas

    def traced_map_in_pandas(df, func, schema):
        def traced_func(batches):
            tracemalloc.start()
            try:
                yield from func(batches)
                (tmp_path / uuid4().hex).write_text(
                    str(tracemalloc.get_traced_memory()[1])
                )
            finally:
                tracemalloc.stop()

        return original_map_in_pandas(df, traced_func, schema)

    monkeypatch.setattr(df_class, "mapInPandas", traced_map_in_pandas)
    return lambda: max(int(path.read_text()) for path in tmp_path.iterdir()) / 1e6


def test_closest_peers_uses_bounded_memory(round_the_clock_twins, python_peak_mb):
    peers = to_sorted_pandas(closest_peers(round_the_clock_twins, count=1), "symbol")
    assert list(peers.peer) == [f"S{i ^ 1:02d}" for i in range(48)]
    assert set(peers.n_minutes) == {16 * 1440 - 1}
    np.testing.assert_allclose(peers.correlation, 1)
    assert python_peak_mb() < 12


def test_linked_groups_uses_bounded_memory(round_the_clock_twins, python_peak_mb):
    groups = collect_tuples(linked_groups(round_the_clock_twins))
    assert groups == [(f"S{i:02d}", f"S{i - i % 2:02d}", 2, 1) for i in range(48)]
    assert python_peak_mb() < 12


def test_closest_peers_handles_partially_overlapping_histories(spark, tmp_path):
    rows = make_bar_rows({f"S{i}": random_walk(i, 600) for i in range(7)}, per_day=50)
    staggered_rows = [
        row for row in rows if 0 <= row[0] - 40 * (int(row[1][1]) * 3 % 7) < 330
    ]
    data_dir = write_tables(tmp_path, bar_history=staggered_rows)
    result = closest_peers(load_series(spark, data_dir), tile_symbols=4)
    assert_same_rows(result.toArrow(), run_sql(data_dir, CORRELATED_PEERS))


def test_long_shuffled_chain_forms_single_component(spark):
    chain = [f"N{i:03d}" for i in np.random.default_rng(1).permutation(60)]
    edges = make_df(spark, symbol=[*chain[1:], "Z"], other=[*chain[:-1], "Y"])
    assert dict(collect_tuples(connected_components(edges))) == dict.fromkeys(
        chain, "N000"
    ) | {"Y": "Y", "Z": "Y"}


@pytest.mark.parametrize("slack", [1.0, 1.2])
def test_nearest_blocks_are_within_slack_of_exhaustive_search(spark, slack):
    prices = {f"S{i}": random_walk(i, 510 + 25 * i) for i in range(12)}
    prices |= {
        "LOOP": np.tile(random_walk(20, 25), 180),
        "FLAT": np.ones(60),
        "SHORT": random_walk(21, 24),
    }
    normalized_blocks = {
        (symbol, j): (block - block.mean()) / block.std()
        for symbol, values in prices.items()
        for j, block in enumerate(values[: len(values) // 25 * 25].reshape(-1, 25))
        if np.ptp(block)
    }
    result = to_sorted_pandas(
        nearest_blocks(make_series(spark, prices), slack=slack, task_blocks=10),
        "rank_no",
    )
    assert set(result.symbol) == set(prices) - {"FLAT", "SHORT"}
    for symbol, neighbours in result.groupby("symbol"):
        query_key = max(key for key in normalized_blocks if key[0] == symbol)
        exact_distances = {
            key: np.linalg.norm(block - normalized_blocks[query_key])
            for key, block in normalized_blocks.items()
            if key != query_key
        }
        matches = list(zip(neighbours.match_symbol, neighbours.match_block))
        assert len(set(matches)) == 5 and set(neighbours.query_block) == {query_key[1]}
        np.testing.assert_allclose(
            neighbours.distance,
            [exact_distances[match] for match in matches],
            atol=1e-9,
        )
        assert (
            neighbours.distance
            <= slack * np.array(sorted(exact_distances.values())[:5]) + 1e-6
        ).all()


def test_principal_factors_match_covariance_eigenvectors(spark):
    rng = np.random.default_rng(2)
    returns = rng.normal(0, 0.001, (300, 5)) @ rng.normal(size=(5, 5))
    returns[150:, 4] = 0
    prices = {
        symbol: prices_from_returns(returns[:, i])
        for i, symbol in enumerate(["A", "B.b", "C", "D", "a"])
    }
    prices |= {"a": prices["a"][:151], "SHORT": random_walk(3, 100)}
    factors = to_sorted_pandas(
        principal_factors(make_series(spark, prices, per_day=400)),
        "factor_no",
        "symbol",
    )
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(returns.T))
    for factor_no in (1, 2, 3):
        factor = factors[factors.factor_no == factor_no]
        eigenvector = eigenvectors[:, -factor_no]
        np.testing.assert_allclose(
            factor.loading, eigenvector * np.sign(max(eigenvector, key=abs)), atol=1e-8
        )
        np.testing.assert_allclose(
            factor.variance_share, eigenvalues[-factor_no] / eigenvalues.sum()
        )


def test_variance_share_is_null_for_constant_prices(spark):
    series = make_series(spark, {"FLAT": [5] * 110})
    assert collect_tuples(principal_factors(series)) == [(1, "FLAT", None, 1.0)]


def test_activity_profiles_exclude_trades_outside_session(spark):
    seconds = [-0.5, 0, 1499.5, 1500, 22_499.5, 22_500]
    rows = [trade(1, time_after_open(seconds=second)) for second in seconds] + [
        trade(1, symbol="QUIET")
    ]
    profiles = activity_profiles(table(spark, "trades", rows), min_trades=4)
    assert collect_tuples(profiles) == [("AAA", 4, [0.5, 0.25, *[0.0] * 12, 0.25])]


def run_clustering(spark, points):
    symbols = [f"S{i:04d}" for i in range(len(points))]
    profiles = make_df(
        spark, symbol=symbols, n_trades=[100] * len(points), profile=points.tolist()
    )
    return to_sorted_pandas(cluster_profiles(profiles), "symbol")


def within_cluster_sum_of_squares(points, labels):
    return sum(
        points[labels == k].var(axis=0).sum() * (labels == k).sum() for k in set(labels)
    )


def test_clustering_cost_matches_brute_force_optimum(spark):
    points = np.random.default_rng(4).dirichlet(np.ones(N_SLOTS), 8)
    optimal_cost = min(
        within_cluster_sum_of_squares(points, np.array((0, *labels)))
        for labels in product(range(4), repeat=7)
    )
    assert (run_clustering(spark, points).distance ** 2).sum() == pytest.approx(
        optimal_cost
    )


def test_clustering_converges_on_full_dataset(spark):
    rng = np.random.default_rng(5)
    points = np.repeat(rng.dirichlet(np.ones(N_SLOTS), 4), 10, axis=0) + rng.normal(
        0, 0.01, (40, N_SLOTS)
    )
    result = run_clustering(spark, points)
    centroids = np.array(
        [points[result.cluster_id == k].mean(axis=0) for k in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_array_equal(result.cluster_id, distances.argmin(axis=1))
    np.testing.assert_allclose(result.distance, distances.min(axis=1))


def test_rare_outliers_form_singleton_clusters(spark):
    points = np.random.default_rng(7).normal(1 / N_SLOTS, 0.0005, (20_000, N_SLOTS))
    points[:3] = np.eye(N_SLOTS)[:3]
    optimal_cost = within_cluster_sum_of_squares(
        points, np.minimum(np.arange(len(points)), 3)
    )
    assert (run_clustering(spark, points).distance ** 2).sum() == pytest.approx(
        optimal_cost
    )


def test_index_lead_test_matches_least_squares_including_collinear_lags(spark):
    rng = np.random.default_rng(8)
    market, noise = rng.normal(0, 0.001, (2, 2, 60))
    returns_by_symbol = {
        "LED": np.roll(market, 1) + noise,
        "FREE": noise,
        "TWIN": market,
        "FLAT": 0 * noise,
    }
    rows = [
        (symbol, day, ts, float(symbol_returns[day, ts]), float(market[day, ts]))
        for symbol, symbol_returns in returns_by_symbol.items()
        for day, ts in np.ndindex(symbol_returns.shape)
    ]
    schema = "symbol string, day int, ts int, own double, market double"
    returns_df = spark.createDataFrame(rows, schema)
    results = {row.symbol: row for row in index_lead_test(returns_df).collect()}
    for symbol, symbol_returns in returns_by_symbol.items():
        lags = [
            series[:, 2 - lag : -lag].ravel()
            for series in (symbol_returns, market)
            for lag in (1, 2)
        ]
        target, design = symbol_returns[:, 2:].ravel(), np.column_stack(
            [np.ones(116), *lags]
        )
        residuals = (
            target - x @ np.linalg.lstsq(x, target)[0] for x in (design[:, :3], design)
        )
        assert results[symbol][1:4] == pytest.approx(
            (116, *(e @ e for e in residuals)), abs=1e-15
        )
    assert results["LED"].p_value < 1e-6 < 0.01 < results["FREE"].p_value
    assert results["TWIN"][4:] == (0, 1) and results["FLAT"][4:] == (None, None)


def test_two_distinct_profiles_form_two_clusters(spark):
    points = np.repeat(
        np.random.default_rng(6).dirichlet(np.ones(N_SLOTS), 2), 7, axis=0
    )
    result = run_clustering(spark, points)
    assert set(result.cluster_id) == {0, 1} and result.distance.max() < 1e-12
