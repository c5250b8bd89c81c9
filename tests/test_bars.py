"""Test bar aggregation, index levels, symbol filtering and distributed ordering."""

from functools import reduce

import numpy as np
import pytest

from tests.builders import (
    FIRST_SESSION_OPEN,
    time_after_open,
    make_df,
    random_walk,
    to_sorted_pandas,
    table,
    trade,
    collect_tuples,
)
from tickframe.operators import bars, market_index, ordering, pairwise, universe


@pytest.fixture
def three_trades(spark):
    rows = [
        trade(10, time_after_open(seconds=1), 108.0, 30),
        trade(8, FIRST_SESSION_OPEN, 100.0, 10),
        trade(9, time_after_open(seconds=1), 102.0, 20),
    ]
    return table(spark, "trades", rows)


@pytest.mark.parametrize(("method", "price"), [("pairwise", 104.5), ("mean", 310 / 3)])
def test_minute_bars_average_in_id_order(three_trades, method, price):
    assert collect_tuples(bars.minute_bars(three_trades, method)) == [
        ("AAA", FIRST_SESSION_OPEN, 10, price, 60.0, 3)
    ]


@pytest.mark.parametrize(
    ("id_order", "winner"), [("numeric", (10, 108.0)), ("lexical", (9, 102.0))]
)
def test_second_bars_order_ids_numerically_or_lexically(three_trades, id_order, winner):
    multi_trade_bars = bars.second_bars(three_trades, id_order).where("n_trades = 2")
    assert collect_tuples(multi_trade_bars, "trade_id", "price", "volume") == [
        (*winner, 50.0)
    ]


@pytest.mark.parametrize(
    ("method", "level"), [("pairwise", 8007.0), ("mean", 24016 / 3)]
)
def test_index_ticks_average_in_arrival_order(spark, method, level):
    ticks = [
        (5, time_after_open(seconds=0.1), 8012.0),
        (1, time_after_open(seconds=0.9), 8000.0),
        (2, FIRST_SESSION_OPEN, 8004.0),
    ]
    levels = market_index.index_per_second(table(spark, "index_ticks", ticks), method)
    assert collect_tuples(levels) == [(FIRST_SESSION_OPEN, level)]


def running_pairwise_mean(prices):
    return reduce(lambda acc, price: (acc + price) / 2, prices)


def test_large_bar_exactly_matches_sequential_reduce(spark):
    prices = [1e200, *random_walk(1, 5000)]
    trades = table(
        spark, "trades", [trade(i, price=price) for i, price in enumerate(prices)]
    )
    (bar,) = bars.minute_bars(trades.repartition(3)).collect()
    assert bar.price == running_pairwise_mean(prices)
    assert bar.n_trades == bar.volume == len(prices)


def test_chunked_pairwise_mean_includes_all_trades_with_duplicate_or_sparse_ids(spark):
    chunk_size = pairwise.IDS_PER_CHUNK
    trades_by_symbol = {
        "ECHO": [(0, 1e305), *((i, 100.0) for i in range(1, 1001))],
        "COPIES": [(0, 1e305), *[(chunk_size, 100.0)] * 1000],
        "ONE_ID": [(5, price) for price in sorted(random_walk(2, 1500))],
        "SPARSE": [
            ((i - 20) * chunk_size // 3, price)
            for i, price in enumerate(random_walk(3, 41))
        ],
    }
    rows = [
        trade(i, price=p, symbol=symbol)
        for symbol, trades in trades_by_symbol.items()
        for i, p in trades
    ]
    prices = dict(
        collect_tuples(
            bars.minute_bars(table(spark, "trades", rows)), "symbol", "price"
        )
    )
    expected = {
        symbol: running_pairwise_mean(price for _, price in trades)
        for symbol, trades in trades_by_symbol.items()
    }
    assert prices == pytest.approx(expected, rel=1e-14)
    assert prices["ECHO"] == pytest.approx(9432.636)


def test_all_averaging_methods_are_exact_for_constant_price(spark):
    trades = table(spark, "trades", [trade(i, price=0.1, volume=3.0) for i in range(3)])
    assert collect_tuples(bars.compare_minute_prices(trades)) == [
        ("AAA", FIRST_SESSION_OPEN, 3, 0.1, 0.1, 0.1)
    ]


def test_invalid_options_raise_value_error(three_trades):
    with pytest.raises(ValueError, match="method"):
        bars.minute_bars(three_trades, "median")
    with pytest.raises(ValueError, match="id_order"):
        bars.second_bars(three_trades, "random")
    with pytest.raises(ValueError, match="divide a day"):
        bars.interval_bars(three_trades, [7])


def test_clean_symbols_trims_then_drops_invalid_and_is_idempotent(spark):
    raw_symbols = [
        "AAA",
        " AAA ",
        "B&B\t",
        "\x00c\r",
        "",
        "TWO WORDS",
        "3CC",
        "D\u00a0",
    ]
    cleaned_df = universe.clean_symbols(make_df(spark, symbol=raw_symbols))
    assert collect_tuples(universe.distinct_symbols(cleaned_df)) == [
        ("AAA", 2),
        ("B&B", 1),
        ("D\u00a0", 1),
        ("c", 1),
    ]
    assert collect_tuples(universe.clean_symbols(cleaned_df)) == collect_tuples(
        cleaned_df
    )


def test_symbol_filters_match_exactly_without_duplicating_rows(spark):
    df = make_df(spark, symbol=["AAA", "aaa", "AAA ", None])
    assert collect_tuples(
        universe.restrict_to_universe(df, make_df(spark, symbol=["AAA"] * 2))
    ) == [("AAA",)]
    assert collect_tuples(universe.select_symbols(df, ["aaa", "aaa"])) == [("aaa",)]


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_are_contiguous_across_partitions(spark):
    values = np.random.default_rng(0).permutation(1000)
    numbered_df = ordering.number_rows(
        make_df(spark, value=values), ["value"], "row_no"
    )
    assert numbered_df.rdd.getNumPartitions() == 8
    assert [tuple(row) for row in numbered_df.collect()] == [
        (i, i) for i in range(1000)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_cumsum_spans_partitions_with_skewed_duplicate_rows(spark):
    df = make_df(
        spark,
        key=["hot"] * 900 + ["cold"] * 3,
        value=[2] * 800 + [*range(3, 103), 1, 2, 3],
    )
    cumsum_df = ordering.with_exclusive_cumsum(
        df, ["key"], ["value"], "value", "before"
    )
    result = to_sorted_pandas(cumsum_df, "key", "value", "before")
    assert list(result.before) == list(
        result.groupby("key").value.cumsum() - result.value
    )


@pytest.fixture
def busy_day(spark, configure):
    """Return 1.5 million synthetic trades for one symbol and day, with shuffle partitions set to 1."""
    configure("spark.sql.shuffle.partitions", "1")
    return spark.range(1_500_000).selectExpr(
        "id AS trade_id",
        "'AAA' AS symbol",
        f"TIMESTAMP_NTZ '{FIRST_SESSION_OPEN}' AS ts",
        "id + 1D AS price",
        "1D AS volume",
    )


@pytest.mark.parametrize(
    "count_earlier",
    [
        lambda df: ordering.with_exclusive_cumsum(
            df, ["symbol"], ["trade_id"], "volume", "earlier"
        ),
        lambda df: ordering.number_rows(df, ["trade_id"], "earlier"),
    ],
    ids=["totals", "numbers"],
)
def test_large_input_is_split_into_bounded_partitions(busy_day, count_earlier):
    checked_df = count_earlier(busy_day).selectExpr(
        "spark_partition_id() AS task", "earlier = trade_id AS is_right"
    )
    partition_counts = to_sorted_pandas(
        checked_df.groupBy("task", "is_right").count(), "task"
    )
    assert (
        partition_counts.is_right.all() and partition_counts["count"].sum() == 1_500_000
    )
    assert partition_counts["count"].max() < 750_000


def test_volume_bars_are_contiguous_across_chunks(busy_day):
    result = to_sorted_pandas(bars.volume_bars(busy_day), "bar_no")
    assert list(result.bar_no) == list(range(150))
    assert list(result.close_price) == list(range(10_000, 1_500_001, 10_000))
    assert set(result.volume) == set(result.n_trades) == {10_000}
