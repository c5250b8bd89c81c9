"""Tests for stored tables and the batch jobs that update or export them."""

from datetime import date
from itertools import chain, pairwise

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    time_after_open,
    make_bar_rows,
    get_file_mtimes,
    make_df,
    read_output_lines,
    random_walk,
    make_series,
    table,
    trade,
    collect_tuples,
)
from tickframe.forecasting.two_lag import walk_forward
from tickframe.forecasting.windows import WindowConfig
from tickframe.jobs import exports
from tickframe.jobs.bar_stores import LoadedBars, TradeBars
from tickframe.jobs.forecast_stores import GrowingForecasts, MonthlyForecasts
from tickframe.jobs.screening import read_report
from tickframe.operators.bars import minute_bars
from tickframe.sources.store import (
    TIME_SLOT_SCHEMA,
    Snapshot,
    Store,
    TableSpec,
    add_time_slot_columns,
)

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def store(spark, tmp_path):
    store = Store(
        spark,
        str(tmp_path),
        days=TableSpec("n bigint, day date", "day"),
        log=TableSpec("n bigint"),
    )
    with store.change("first/load") as txn:
        txn.append("days", make_df(spark, day=[MONDAY, TUESDAY], n=[1, 2]))
    return store


def test_interrupted_transaction_leaves_all_tables_unchanged(spark, store):
    with pytest.raises(KeyboardInterrupt), store.change("second") as txn:
        txn.replace("days", make_df(spark, day=[MONDAY], n=[9]))
        txn.append("log", make_df(spark, n=[9]))
        raise KeyboardInterrupt
    assert collect_tuples(store.read("days")) == [(1, MONDAY), (2, TUESDAY)]
    assert collect_tuples(store.read("log")) == []
    assert store.has_applied("first/load") and not store.has_applied("second")


def test_replace_overwrites_only_affected_partitions_with_snapshot_isolation(
    spark, store
):
    before = store.snapshot().folders["days"]
    snapshot_df = store.read("days")
    with store.change("second") as txn:
        txn.replace("days", make_df(spark, day=[MONDAY], n=[5]))
    assert collect_tuples(store.read("days")) == [(2, TUESDAY), (5, MONDAY)]
    assert store.snapshot().folders["days"]["2024-01-02"] == before["2024-01-02"]
    assert collect_tuples(snapshot_df) == [(1, MONDAY), (2, TUESDAY)]


def test_failed_commit_does_not_mark_label_as_applied(store, monkeypatch):
    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError), store.change("lost"):
        patch.setattr("tickframe.sources.filesystem.publish_text", fail)
    assert not store.has_applied("lost")
    with store.change("next"):
        pass
    assert store.has_applied("next") and not store.has_applied("lost")


def append_mondays(spark, store):
    for n in range(3, 7):
        with store.change(f"load-{n}") as txn:
            txn.append("days", make_df(spark, day=[MONDAY], n=[n]))


def test_compaction_preserves_rows_deletes_own_dirs_and_is_idempotent(
    spark, store, tmp_path
):
    append_mondays(spark, store)
    report = store.compact().first()
    assert (report.files_before, report.files_after, report.superseded_folders) == (
        6,
        2,
        [],
    )
    assert report.bytes_after < report.bytes_before
    assert collect_tuples(store.read("days"), "n") == [(n,) for n in range(1, 7)]
    mtimes = get_file_mtimes(tmp_path)
    store.compact()
    assert get_file_mtimes(tmp_path) == mtimes


def test_compaction_reports_but_keeps_superseded_dirs_from_earlier_runs(
    spark, store, tmp_path
):
    append_mondays(spark, store)
    before = get_file_mtimes(tmp_path)
    report = Store(spark, store.root, **store.tables).compact().first()
    assert before.items() < get_file_mtimes(tmp_path).items()
    superseded_df = spark.read.parquet(
        *report.superseded_folders, recursiveFileLookup=True
    )
    assert collect_tuples(superseded_df) == [(n,) for n in (1, 3, 4, 5, 6)]
    assert not set(superseded_df.inputFiles()) & set(store.read("days").inputFiles())


def test_compaction_aborts_on_data_loss(spark, store, monkeypatch):
    append_mondays(spark, store)
    monkeypatch.setattr(
        "tickframe.sources.store.balanced", lambda df, *_: df.filter("n > 3")
    )
    with pytest.raises(RuntimeError, match="would change"):
        store.compact()
    assert collect_tuples(store.read("days"), "n") == [(n,) for n in range(1, 7)]


def test_rejects_mismatched_store_type(spark, store):
    with pytest.raises(ValueError, match="another kind"):
        LoadedBars(spark, store.root).store.compact()


def test_detects_concurrent_writer(store):
    with pytest.raises(RuntimeError, match="another job"), store.change(
        "slow"
    ), store.change("fast"):
        pass


def test_late_trade_merge_follows_trade_id_order_and_is_idempotent(spark, tmp_path):
    bars = TradeBars(spark, str(tmp_path))
    bars.merge(
        table(spark, "trades", [trade(1, price=100.0), trade(3, price=108.0)]),
        "punctual",
    )
    late_df = table(
        spark, "trades", [trade(2, price=102.0, received_at=time_after_open(days=2))]
    )
    bars.merge(late_df, "late")
    mtimes = get_file_mtimes(tmp_path)
    bars.merge(late_df, "late")
    assert get_file_mtimes(tmp_path) == mtimes
    assert collect_tuples(bars.result(), "price", "n_trades", "outcome") == [
        (104.5, 3, "updated")
    ]


def test_late_trade_ordered_before_many_stored_trades_affects_price(spark, tmp_path):
    bars = TradeBars(spark, str(tmp_path))
    bars.merge(table(spark, "trades", [trade(i) for i in range(1, 1001)]), "punctual")
    bars.merge(
        table(
            spark,
            "trades",
            [trade(0, price=1e305, received_at=time_after_open(days=1))],
        ),
        "late",
    )
    bars.store.compact()
    assert collect_tuples(bars.result(), "price", "n_trades") == [
        (pytest.approx(9432.636), 1001)
    ]


def test_merge_does_not_reread_its_own_output(spark, tmp_path, monkeypatch):
    original_append, input_files = Snapshot.append, {}

    def spy_append(snapshot, name, df):
        input_files[name] = set(df.inputFiles())
        original_append(snapshot, name, df)

    monkeypatch.setattr(Snapshot, "append", spy_append)
    bars = TradeBars(spark, str(tmp_path))
    bars.merge(table(spark, "trades", [trade(1)]), "punctual")
    assert not input_files["bars"]
    stored_files = set(bars.store.read("runs").inputFiles())
    bars.merge(
        table(spark, "trades", [trade(2, received_at=time_after_open(days=1))]), "late"
    )
    assert stored_files and input_files["bars"] == stored_files


def test_read_near_filters_by_key_before_combining(spark, tmp_path):
    seen_keys = []

    def combine(df):
        seen_keys.extend(collect_tuples(df, "key"))
        return df.distinct()

    schema = f"key string, ts timestamp_ntz, {TIME_SLOT_SCHEMA}"
    snapshot = Store(
        spark, str(tmp_path), keys=TableSpec(schema, "trade_date", combine)
    ).snapshot()
    trades = table(
        spark, "trades", [trade(1, symbol=symbol) for symbol in ("A", "A", "B", None)]
    )
    keys_df = add_time_slot_columns(trades.selectExpr("symbol AS key", "ts"))
    snapshot.append("keys", keys_df)
    matched_df = snapshot.read_near(
        "keys", keys_df.filter("key IS DISTINCT FROM 'B'"), on=["key"]
    )
    assert collect_tuples(matched_df, "key") == [("A",)] and seen_keys == [
        ("A",),
        ("A",),
    ]


def test_merge_matches_full_recompute_with_duplicate_invalid_and_empty_input(
    spark, tmp_path
):
    late = {"received_at": time_after_open(days=1)}
    first = [
        trade(1, price=1e30),
        *[trade(2, price=3.3)] * 70,
        trade(3),
        trade(3, symbol="B"),
    ]
    second = [
        *[trade(2, price=3.3, **late)] * 30,
        trade(3, **late),
        trade(3, price=7.7, **late),
    ]
    invalid = [
        trade(None),
        trade(4, symbol=None),
        trade(5, None, **late),
        trade(6, price=None),
    ]
    bars = TradeBars(spark, str(tmp_path))
    for batch_id, rows in enumerate(([], first + invalid, invalid, second)):
        bars.merge(table(spark, "trades", rows), f"delivery-{batch_id}")
    expected_df = minute_bars(table(spark, "trades", first + second))
    assert collect_tuples(bars.result(), *expected_df.columns) == collect_tuples(
        expected_df
    )
    assert collect_tuples(bars.result(), "symbol", "outcome") == [
        ("AAA", "updated"),
        ("B", "kept"),
    ]


def test_bytes_written_per_merge_do_not_grow_with_table_size(spark, tmp_path):
    bars = TradeBars(spark, str(tmp_path))
    total_bytes = [0]
    for minute in range(20):
        prices = enumerate(random_walk(minute, 100))
        rows = [
            trade(i, time_after_open(minutes=minute), price, symbol=f"S{i}")
            for i, price in prices
        ]
        bars.merge(table(spark, "trades", rows).coalesce(1), f"minute-{minute}")
        total_bytes.append(
            sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        )
    bytes_written = [after - before for before, after in pairwise(total_bytes)]
    assert max(bytes_written) < 1.1 * min(bytes_written)
    assert bars.result().count() == 2000


def test_upsert_replayed_under_new_label_leaves_bars_unchanged(spark, tmp_path):
    bars = LoadedBars(spark, str(tmp_path))
    first = table(
        spark, "bar_history", [(5, "A", time_after_open(), 1.0, -1.0, MONDAY)]
    )
    second = table(
        spark,
        "bar_history",
        [
            (4, "A", time_after_open(), 9.0, 1.0, TUESDAY),
            (9, "A", time_after_open(), 0.0, 1.0, TUESDAY),
        ],
    )
    for label, batch_df in (("first", first), ("second", second), ("again", first)):
        bars.upsert(batch_df, label)
    assert collect_tuples(bars.result()) == [
        ("A", time_after_open(), 5, 1.0, None, MONDAY)
    ]
    assert collect_tuples(bars.store.read("unusable"), "trade_id") == [(9,)]


def test_incremental_forecasts_match_full_run_and_are_append_only(spark, tmp_path):
    prices = {"AAA": random_walk(1, 40), "BBB": random_walk(2, 23)}
    config = WindowConfig(6, 4)
    forecasts = GrowingForecasts(spark, str(tmp_path), config)
    for run_no, (start, stop) in enumerate([(0, 5), (3, 21), (21, 40)]):
        before = get_file_mtimes(tmp_path)
        forecasts.extend(
            table(
                spark,
                "bar_history",
                [r for r in make_bar_rows(prices) if start <= r[0] < stop],
            ),
            run_no,
        )
        assert before.items() < get_file_mtimes(tmp_path).items()
    columns = ("symbol", "idx", "ts", "forecast")
    assert collect_tuples(forecasts.result(), *columns) == collect_tuples(
        walk_forward(make_series(spark, prices), config), *columns
    )
    assert set(
        collect_tuples(forecasts.store.read("skipped"), "trade_id", "run_no")
    ) == {(3, 1), (4, 1)}


def test_month_rerun_overwrites_only_its_partition_even_if_result_is_empty(
    spark, tmp_path
):
    bars = table(
        spark, "bar_history", make_bar_rows({"AAA": random_walk(3, 116)}, per_day=2)
    )
    forecasts = MonthlyForecasts(spark, str(tmp_path))
    forecasts.run(bars)
    before = forecasts.store.snapshot().folders["forecasts"]
    assert forecasts.months() == ["2024-01", "2024-02"]
    forecasts.run(bars.filter("trade_id < 100"), ["2024-02"])
    assert forecasts.store.snapshot().folders["forecasts"] == {
        "2024-01": before["2024-01"]
    }


def read_column_per_file(directory, column):
    return [
        pq.read_table(part)[column].to_pylist()
        for part in sorted(directory.glob("part-*"))
    ]


@pytest.mark.usefixtures("many_partitions")
def test_exported_bars_are_globally_sorted_across_files(spark, tmp_path):
    rows = make_bar_rows({"b": random_walk(4, 300), "Z": random_walk(5, 200)})
    exports.export_sorted_bars(table(spark, "bar_history", rows), f"{tmp_path}/out")
    files = read_column_per_file(tmp_path / "out", "row_no")
    assert len(files) == 8 and list(chain(*files)) == list(range(500))


def test_skewed_company_partition_is_split_into_time_sorted_files(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [trade(i, time_after_open(seconds=i * 37 % 500)) for i in range(500)] + [
        trade(None)
    ]
    exports.export_company_trades(table(spark, "trades", rows), f"{tmp_path}/out")
    files = read_column_per_file(tmp_path / "out/company=AAA", "ts")
    assert len(files) > 1 and all(
        timestamps == sorted(timestamps) for timestamps in files
    )
    assert sorted(chain(*files)) == [time_after_open(seconds=i) for i in range(500)]
    assert read_report(spark, f"{tmp_path}/out", "unusable").count() == 1


def test_liquid_lists_have_one_symbol_per_line_in_rank_order(spark, tmp_path):
    rows = [
        trade(1, volume=volume, symbol=symbol)
        for symbol, volume in zip("ABCD", [1, 9, 5, 5])
    ]
    exports.export_liquid_lists(table(spark, "trades", rows), f"{tmp_path}/out", size=2)
    assert read_output_lines(tmp_path / "out/trade_month=2024-01") == ["B", "C"]
