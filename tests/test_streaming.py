"""Tests for crash recovery and late data handling in the streaming jobs."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    time_after_open,
    make_bar_rows,
    make_df,
    random_walk,
    make_series,
    table,
    trade,
    collect_tuples,
    write_lines,
)
from tickframe import schemas
from tickframe.forecasting.two_lag import walk_forward
from tickframe.forecasting.windows import WindowConfig
from tickframe.sources.readers import stream_lines
from tickframe.streaming.bars import EnrichedBarStream, MinuteBarStream
from tickframe.streaming.base import read_parquet_stream
from tickframe.streaming.forecasts import ForecastStream
from tickframe.streaming.trades import (
    PriceBoardStream,
    SlidingVwapStream,
    TradeFileStream,
    TradingSpellStream,
)


class StreamSource:
    """A streaming file source backed by a Parquet directory for a single table."""

    def __init__(self, spark, base_dir, table_name):
        self.spark = spark
        self.path = base_dir / table_name
        self.name = table_name
        self.path.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self.path), getattr(schemas, table_name.upper())
        )

    def deliver(self, *rows):
        table(self.spark, self.name, rows).coalesce(1).write.mode("append").parquet(
            str(self.path)
        )
        return self.stream


@pytest.fixture
def trades(spark, tmp_path):
    return StreamSource(spark, tmp_path, "trades")


def crash_after(job, method_name, stream, monkeypatch):
    original = getattr(job, method_name)

    def call_then_raise(*args):
        original(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(job, method_name, call_then_raise)
        job.run(stream)


@pytest.mark.parametrize("step", ["apply", "commit"])
def test_processes_exactly_once_despite_crash_before_or_after_commit(
    spark, tmp_path, trades, monkeypatch, step
):
    job = PriceBoardStream(spark, f"{tmp_path}/store")
    crash_after(job, step, trades.deliver(trade(1, volume=5.0)), monkeypatch)
    job.run(trades.deliver(trade(2, volume=7.0), trade(3, time_after_open(days=-1))))
    job.run(trades.stream)
    assert collect_tuples(job.result(), "trade_id", "day_volume") == [(2, 12.0)]


def test_sliding_windows_recover_from_crash_and_quarantine_late_trades(
    spark, tmp_path, trades, monkeypatch
):
    job = SlidingVwapStream(spark, f"{tmp_path}/store")
    future_dated_trade = trade(
        2, time_after_open(days=1), received_at=time_after_open()
    )
    crash_after(
        job, "commit", trades.deliver(trade(1), future_dated_trade), monkeypatch
    )
    job.run(trades.stream)
    job.run(
        trades.deliver(
            trade(3, received_at=time_after_open(seconds=600)),
            trade(4, received_at=time_after_open(seconds=601)),
        )
    )
    job.run(trades.deliver(trade(5, time_after_open(hours=2))))
    counts = dict(collect_tuples(job.result(), "window_start", "n_trades"))
    assert (
        len(counts) == 15
        and [counts[time_after_open(minutes=-i)] for i in range(5)] == [2] * 5
    )
    assert collect_tuples(job.store.read("late"), "trade_id") == [(4,)]


def test_sliding_windows_include_out_of_order_files(spark, tmp_path, trades):
    job = SlidingVwapStream(spark, f"{tmp_path}/store")
    for hours in (2, 1):
        job.run(trades.deliver(trade(hours, time_after_open(hours=hours))))
    assert job.result().count() == 10


def test_minute_bar_preserves_first_trade_weight_across_batches(
    spark, tmp_path, trades
):
    job = MinuteBarStream(spark, f"{tmp_path}/store", make_df(spark, symbol=["AAA"]))
    job.run(trades.deliver(trade(0, price=1e305)))
    job.run(trades.deliver(*map(trade, range(1, 1001))))
    assert collect_tuples(job.result(), "price") == [(pytest.approx(9432.636),)]


def test_trade_files_append_to_their_date_and_invalid_lines_are_quarantined(
    spark, tmp_path
):
    # Synthetic lines; the last one is deliberately truncated.
    lines = ("1|AAA|EQ|09:15:00|1|2", "2|AA")
    input_dir = tmp_path / "inbox"
    job = TradeFileStream(spark, f"{tmp_path}/store")
    for paths in (["Jan/20240102.trd"], ["Jan.late/20240102.trd", "notes.txt"]):
        for path in paths:
            write_lines(input_dir / path, *lines)
        job.run(stream_lines(spark, str(input_dir)))
    assert collect_tuples(job.result(), "trade_date", "n_trades") == [
        (date(2024, 1, 2), 2)
    ]
    assert (
        collect_tuples(job.store.read("rejects"), "reason")
        == [("short",)] * 2 + [("undated",)] * 2
    )


def test_late_trade_merges_two_sessions(spark, tmp_path, trades):
    job = TradingSpellStream(spark, f"{tmp_path}/store")
    job.run(trades.deliver(trade(1), trade(3, time_after_open(minutes=10))))
    assert job.result().count() == 2
    job.run(
        trades.deliver(
            trade(2, time_after_open(minutes=5), received_at=time_after_open(days=30))
        )
    )
    assert collect_tuples(job.result()) == [
        ("AAA", time_after_open(), time_after_open(minutes=10), 3, 3.0)
    ]


def test_enrichment_joins_trades_and_ticks_in_either_arrival_order(
    spark, tmp_path, trades
):
    job = EnrichedBarStream(spark, f"{tmp_path}/store")
    ticks = StreamSource(spark, tmp_path, "index_ticks")
    job.run(trades.deliver(trade(1)), ticks.deliver((1, time_after_open(days=1), 20.0)))
    assert job.result().count() == 0
    job.run(
        trades.deliver(trade(2, time_after_open(days=1))),
        ticks.deliver((2, time_after_open(), 10.0)),
    )
    assert collect_tuples(job.result(), "trade_id", "index_value") == [
        (1, 10.0),
        (2, 20.0),
    ]


def test_enrichment_reads_each_input_row_once(spark, tmp_path, trades):
    job = EnrichedBarStream(spark, f"{tmp_path}/store")
    ticks = StreamSource(spark, tmp_path, "index_ticks").deliver(
        (1, time_after_open(), 10.0)
    )
    query = job.start(trades.deliver(trade(1), trade(2)), ticks, availableNow=True)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


def test_enrichment_counts_duplicates_and_skips_invalid_rows(spark, tmp_path, trades):
    job = EnrichedBarStream(spark, f"{tmp_path}/store")
    ticks = StreamSource(spark, tmp_path, "index_ticks")
    invalid = [trade(None), trade(7, symbol=None), trade(8, None), trade(9, price=None)]
    duplicate = trade(1, volume=2.0)
    tick = (1, time_after_open(), 16.0)
    job.run(
        trades.deliver(*invalid),
        ticks.deliver((2, None, 1.0), (3, time_after_open(), None)),
    )
    assert job.result().count() == 0
    job.run(trades.deliver(duplicate, duplicate), ticks.deliver(tick))
    job.run(
        trades.deliver(duplicate, *invalid),
        ticks.deliver(tick, (None, time_after_open(), 8.0)),
    )
    assert collect_tuples(job.result(), "trade_id", "volume", "index_value") == [
        (1, 6.0, 14.0)
    ]


def test_late_bar_recomputes_only_weeks_from_its_lookback_onward(spark, tmp_path):
    prices = {"AAA": random_walk(1, 300)}
    config = WindowConfig(6, 4)
    job = ForecastStream(spark, f"{tmp_path}/store", config)
    bars = StreamSource(spark, tmp_path, "bar_history")
    rows = make_bar_rows(prices, per_day=10)
    job.run(bars.deliver(*rows[:170], *rows[171:]))
    before = job.store.snapshot().folders["forecasts"]
    job.run(bars.deliver(rows[170]))
    after = job.store.snapshot().folders["forecasts"]
    assert {week for week in after if after[week] == before[week]} == {
        "2024-01-01",
        "2024-01-08",
    }
    columns = ("symbol", "idx", "ts", "forecast")
    assert collect_tuples(job.result(), *columns) == collect_tuples(
        walk_forward(make_series(spark, prices, per_day=10), config), *columns
    )
