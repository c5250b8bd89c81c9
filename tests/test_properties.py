"""Property-based tests comparing operators with pure Python reference implementations."""

import math
import re
from collections import defaultdict
from datetime import timedelta
from functools import reduce
from itertools import groupby
from statistics import median

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    time_after_open,
    make_df,
    make_series,
    table,
    trade,
    collect_tuples,
)
from tickframe.operators import bars, trading
from tickframe.operators.diagnostics import flat_runs
from tickframe.sources.layouts import INDEX_LAYOUT, parse_lines

# Each example runs a Spark job, so use a few examples with many rows each.
property_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)

# Trades around midnight, drawn from small value sets to produce ties in every column.
TRADES_STRATEGY = st.lists(
    st.builds(
        trade,
        trade_id=st.integers(0, 5),
        ts=st.integers(-12, 12).map(
            lambda step: time_after_open(hours=14.75, seconds=step * abs(step) * 12.5)
        ),
        price=st.sampled_from([99.0, 100.0, 100.1, 110.0]),
        volume=st.integers(1, 9).map(float),
        symbol=st.sampled_from("AB"),
    ),
    min_size=25,
    max_size=60,
)


def sort_rows(rows):
    return sorted(rows, key=repr)


@property_settings
@given(rows=TRADES_STRATEGY, split_idx=st.integers(0, 25))
def test_merged_batches_match_bars_computed_from_all_trades(spark, rows, split_idx):
    groups = defaultdict(list)
    for trade_id, symbol, _, ts, price, volume, _ in rows:
        groups[symbol, ts.replace(second=0, microsecond=0)].append(
            (trade_id, price, volume)
        )
    expected = []
    for key, group in groups.items():
        ids, prices, volumes = zip(*sorted(group))
        expected.append(
            (*key, ids[-1], reduce(lambda acc, x: (acc + x) / 2, prices), sum(volumes))
        )
    batches = (
        table(spark, "trades", batch_rows)
        for batch_rows in (rows[:split_idx], rows[split_idx:])
    )
    first_runs, second_runs = map(bars.minute_runs, batches)
    merged_runs = bars.PRICE_FOLD.merge_runs(first_runs.union(second_runs), "volume")
    merged_bars = bars.PRICE_FOLD.average(merged_runs, {"volume": F.sum})
    assert collect_tuples(merged_bars, *bars.BAR_COLUMNS) == sort_rows(expected)


@property_settings
@given(rows=TRADES_STRATEGY)
def test_spells_split_only_on_gaps_over_five_minutes(spark, rows):
    expected = []
    for symbol, ts in sorted((row[1], row[3]) for row in rows):
        if (
            expected
            and expected[-1][0] == symbol
            and ts - expected[-1][2] <= timedelta(minutes=5)
        ):
            expected[-1] = (symbol, expected[-1][1], ts, expected[-1][3] + 1)
        else:
            expected.append((symbol, ts, ts, 1))
    partial_spells = trading.aggregate_partial_spells(table(spark, "trades", rows))
    spells = trading.merge_spells_across_days(
        trading.spells_within_days(partial_spells)
    )
    assert collect_tuples(
        spells, "symbol", "start_ts", "end_ts", "n_trades"
    ) == sort_rows(expected)


@property_settings
@given(rows=TRADES_STRATEGY)
def test_price_spikes_deviate_from_intraday_trailing_median(spark, rows):
    distinct_trades = sorted(
        {(symbol, ts, trade_id, price) for trade_id, symbol, _, ts, price, *_ in rows}
    )
    expected = []
    for _, daily_trades in groupby(
        distinct_trades, lambda row: (row[0], row[1].date())
    ):
        prior_prices = []
        for row in daily_trades:
            if (
                len(prior_prices) >= 3
                and abs(row[3] / median(prior_prices[-3:]) - 1) > 0.03
            ):
                expected.append((*row, median(prior_prices[-3:])))
            prior_prices.append(row[3])
    spikes = trading.price_spikes(table(spark, "trades", rows), lookback=3)
    assert collect_tuples(spikes.drop("deviation")) == sort_rows(expected)


@property_settings
@given(
    lengths=st.lists(
        st.sampled_from([1, 4, 9, 10, 1745, 3495, 3500]), min_size=5, max_size=9
    )
)
def test_flat_runs_are_detected_across_segment_boundaries(spark, lengths):
    prices = [
        1 + run_idx % 2 for run_idx, length in enumerate(lengths) for _ in range(length)
    ]
    expected = [
        (sum(lengths[:run_idx]), n) for run_idx, n in enumerate(lengths) if n >= 10
    ]
    runs = flat_runs(make_series(spark, {"AAA": prices}))
    assert collect_tuples(runs, "start_idx", "n_bars") == sort_rows(expected)


@property_settings
@given(texts=st.sets(st.text("0919.eE-+ d", max_size=6), min_size=100))
def test_parser_accepts_value_iff_finite_decimal_number(spark, texts):
    # The lines are synthetic, and most are intentionally malformed.
    lines = {f"IDX|09:15:00|{text}": text for text in texts}
    expected = {
        line: float(text)
        for line, text in lines.items()
        if re.fullmatch(r"-?\d+(\.\d+)?([eE][-+]?\d+)?", text)
        and math.isfinite(float(text))
    }
    valid_df = parse_lines(make_df(spark, line_text=list(lines)), INDEX_LAYOUT).filter(
        "reason IS NULL"
    )
    assert dict(collect_tuples(valid_df, "line_text", "index_value")) == expected
