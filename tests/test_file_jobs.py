"""Tests for the file-based jobs, including their exact output lines. All input is synthetic."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tests.builders import (
    get_file_mtimes,
    make_df,
    read_output_lines,
    random_walk,
    collect_tuples,
    write_lines,
)
from tests.comparison import assert_same_rows, run_sql
from tickframe.jobs import auditing, forecasts, loading, preparation, screening
from tickframe.jobs.screening import MalformedLineError, read_report
from tickframe.plans import files, files_sql
from tickframe.sources import layouts, readers, writers

TRADE_LINES = (
    "8|AAA|EQ|09:15:00|100.0|10",
    "9|AAA|EQ|09:15:01|102.0|20",
    "10|AAA|EQ|09:15:01|108.0|30",
    "11|B&B|EQ|09:15:01|50.0|5",
    "12|AAA|BE|09:16:00|104.0|40",
    "13|3CC|EQ|09:16:00|7.0|1",
    "14|B&B|EQ|09:16:30|52.0|15",
    "cut off",
)
TICK_LINES = (
    "IDX|09:15:01|8000.0",
    "IDX|09:15:01|8004.0",
    "IDX|09:15:01|8012.0",
    "IDX|09:16:00|8020.0",
    "IDX|09:17:00|N/A",
)


@pytest.fixture
def delivery(tmp_path: Path) -> SimpleNamespace:
    write_lines(tmp_path / "raw/Jan/20240102.trd", *TRADE_LINES)
    write_lines(tmp_path / "raw/Jan/20240103.trd", "1|ZZZ|EQ|09:15:00|1|1")
    write_lines(tmp_path / "raw/Jan/20240104.trd", "1|AAA|EQ|09:15:00|1|1")
    write_lines(tmp_path / "index/20240102.nft", *TICK_LINES)
    write_lines(
        tmp_path / "tagged/Jan/20240102.trd/part-0",
        *[f"20240102|{x}" for x in TRADE_LINES],
    )
    entries = [
        f"/data/RAW/Jan/{day}.trd" for day in (20240102, 20240102, 20240103, 20240105)
    ]
    return SimpleNamespace(
        manifest=write_lines(tmp_path / "manifest", *entries, "heading"),
        symbols=write_lines(
            tmp_path / "symbols", "AAA", "AAA", " AAA ", "B&B\t", "", "A B", "3CC"
        ),
        **{name: str(tmp_path / name) for name in ("raw", "index", "tagged", "out")},
    )


def test_tagging_preserves_lines_order_and_file_paths(spark, delivery):
    preparation.tag_daily_files(spark, delivery.manifest, delivery.raw, delivery.out)
    month_dir = Path(delivery.out) / "Jan"
    assert sorted(day_dir.name for day_dir in month_dir.iterdir()) == [
        "20240102.trd",
        "20240103.trd",
    ]
    assert read_output_lines(month_dir / "20240102.trd") == [
        f"20240102|{line}" for line in TRADE_LINES
    ]
    assert collect_tuples(
        read_report(spark, delivery.out, "manifest"), "entry", "problem"
    ) == [
        ("/data/RAW/Jan/20240105.trd", "missing"),
        ("heading", "no_marker"),
    ]


def test_minute_bars_use_raw_symbol_list(spark, delivery):
    preparation.universe_minute_bars(
        spark, delivery.tagged, delivery.symbols, delivery.out
    )
    assert sorted(read_output_lines(Path(delivery.out) / "bar_month=2024-01")) == [
        "10|AAA|20240102||EQ|09:15|104.5|60.0",
        "12|AAA|20240102||EQ|09:16|104.0|40.0",
        "13|3CC|20240102||EQ|09:16|7.0|1.0",
    ]
    assert collect_tuples(read_report(spark, delivery.out, "rejects"), "line_text") == [
        ("20240102|cut off",)
    ]


def test_strict_mode_fails_before_writing_output(spark, delivery):
    with pytest.raises(MalformedLineError, match="cut off"):
        preparation.universe_minute_bars(
            spark, delivery.tagged, delivery.symbols, delivery.out, strict=True
        )
    with pytest.raises(MalformedLineError, match="cut off"):
        loading.load_trade_files(spark, delivery.raw, delivery.out, strict=True)
    assert not Path(delivery.out).exists()


def test_enriched_bars_use_cleaned_symbol_list_and_report_missing_index_days(
    spark, delivery
):
    preparation.enriched_second_bars(
        spark,
        delivery.manifest,
        delivery.raw,
        delivery.index,
        delivery.symbols,
        delivery.out,
    )
    assert sorted(read_output_lines(Path(delivery.out) / "trade_date=2024-01-02")) == [
        "11|B&B|EQ|20240102|09:15:01|50.0|5.0|8007.0",
        "12|AAA|EQ|20240102|09:16:00|104.0|40.0|8020.0",
        "9|AAA|EQ|20240102|09:15:01|102.0|50.0|8007.0",
    ]
    assert collect_tuples(
        read_report(spark, delivery.out, "missing_index"), "file_path"
    ) == [("/20240103.nft",)]
    assert collect_tuples(
        read_report(spark, delivery.out, "index_rejects"), "reason"
    ) == [("value",)]


def test_split_by_company_partitions_by_symbol_and_preserves_record_order(
    spark, tmp_path, delivery
):
    dump_lines = (
        "(AAA,CompactBuffer(r1, r2,, r3,,))",
        "(ZZZ,CompactBuffer(r4))",
        "(3CC,List())",
        "(AAA,cut",
    )
    write_lines(tmp_path / "dumps/Jan/20240102.trd/part-0", *dump_lines)
    preparation.split_by_company(
        spark, delivery.manifest, f"{tmp_path}/dumps", delivery.symbols, delivery.out
    )
    (partition_dir,) = Path(delivery.out).glob("source_path=*/*")
    assert partition_dir.name == "symbol=AAA"
    assert read_output_lines(partition_dir) == ["r1", " r2", "", " r3"]
    assert collect_tuples(read_report(spark, delivery.out, "rejects"), "line_text") == [
        ("(AAA,cut",)
    ]


@pytest.mark.parametrize(
    ("job", "inputs"),
    [
        (preparation.tag_daily_files, ["manifest", "raw"]),
        (preparation.universe_minute_bars, ["tagged", "symbols"]),
        (preparation.enriched_second_bars, ["manifest", "raw", "index", "symbols"]),
        (preparation.split_by_company, ["manifest", "raw", "symbols"]),
        (forecasts.walk_forward_forecast, ["tagged"]),
        (loading.load_trade_files, ["raw"]),
    ],
)
def test_jobs_fail_if_output_exists(spark, delivery, job, inputs):
    write_lines(Path(delivery.out) / "earlier", "keep me")
    mtimes_before = get_file_mtimes(Path(delivery.out))
    with pytest.raises(FileExistsError):
        job(spark, *[getattr(delivery, name) for name in inputs], delivery.out)
    assert get_file_mtimes(Path(delivery.out)) == mtimes_before


def test_loaded_and_rejected_rows_reconcile_with_input(spark, delivery):
    write_lines(Path(delivery.raw) / "notes.txt", TRADE_LINES[0])
    assert loading.load_trade_files(spark, delivery.raw, delivery.out).count() == 9
    assert (
        Path(delivery.out) / "trade_month=2024-01" / "trade_date=2024-01-04"
    ).is_dir()
    assert collect_tuples(read_report(spark, delivery.out, "rejects"), "reason") == [
        ("short",),
        ("undated",),
    ]


def test_bar_conversion_fails_on_line_count_mismatch(spark, tmp_path, monkeypatch):
    write_lines(tmp_path / "bars/part-0", *["1|AAA|20240102||EQ|10:00|1|1"] * 2, "bad")
    converted = loading.convert_bar_files(spark, f"{tmp_path}/bars", f"{tmp_path}/good")
    assert collect_tuples(converted, "n_lines") == [(2,)]
    monkeypatch.setattr(
        screening, "malformed", lambda parsed: readers.malformed(parsed).limit(0)
    )
    with pytest.raises(RuntimeError, match="2 stored and 0 rejected lines, but 3 read"):
        loading.convert_bar_files(spark, f"{tmp_path}/bars", f"{tmp_path}/lossy")


def test_recovery_quarantines_malformed_lines_and_records(spark, tmp_path, delivery):
    write_lines(
        tmp_path / "dumps/20240102.trd/part-0",
        f"(AAA,List({TRADE_LINES[0]}, junk))",
        "(cut",
    )
    loading.recover_trades_from_dumps(spark, f"{tmp_path}/dumps", delivery.out)
    assert collect_tuples(spark.read.parquet(delivery.out), "trade_id") == [(8,)]
    assert collect_tuples(read_report(spark, delivery.out, "rejects"), "line_text") == [
        ("(cut",)
    ]
    assert collect_tuples(
        read_report(spark, delivery.out, "rejected_records"), "line_text"
    ) == [("junk",)]


def test_quarantine_counts_lines_by_file_and_reason(spark, delivery):
    texts = [*TICK_LINES, "", ""]
    lines_df = make_df(
        spark, line_id=range(len(texts)), file_path=["/a"] * len(texts), line_text=texts
    )
    auditing.quarantine_lines({"ticks": (lines_df, layouts.INDEX_LAYOUT)}, delivery.out)
    assert collect_tuples(read_report(spark, delivery.out, "counts")) == [
        ("ticks", "/a", "short", 2),
        ("ticks", "/a", "value", 1),
    ]


def test_audit_reports_first_failed_check_per_file(spark, delivery):
    audit_df = auditing.audit_manifest(
        spark, delivery.manifest, delivery.raw, delivery.index, delivery.out
    )
    assert collect_tuples(
        audit_df, "file_path", "times_listed", "n_lines", "status"
    ) == [
        ("/Jan/20240102.trd", 2, 8, "ok"),
        ("/Jan/20240103.trd", 1, 1, "no_index"),
        ("/Jan/20240104.trd", 0, 1, "unlisted"),
        ("/Jan/20240105.trd", 1, 0, "missing"),
    ]
    assert collect_tuples(read_report(spark, delivery.out, "unnamed")) == [("heading",)]


def test_forecasts_are_written_as_nested_tuples_ordered_by_idx(spark, tmp_path):
    bars = [
        f"1|{symbol}|{day}||EQ|10:{minute:02d}|100|1"
        for symbol in ("AAA", "BBB")
        for day in (20240102, 20240201)
        for minute in range(40)
    ]
    write_lines(tmp_path / "bars/part-0", *bars)
    forecasts.walk_forward_forecast(
        spark,
        f"{tmp_path}/bars",
        f"{tmp_path}/out",
        size=6,
        slide=3,
        months=["2024-02"],
        symbols=["AAA"],
    )
    (partition_dir,) = (tmp_path / "out").glob("symbol=*")
    assert read_output_lines(partition_dir) == [
        f"({idx},(100.0,(100.0,null,null)))" for idx in range(6, 40)
    ]


def test_month_filter_prunes_other_partitions(spark, tmp_path):
    for month_dir in ("Feb", "bar_month=2024-02"):
        bars = [f"1|AAA|20240201||EQ|10:{minute:02d}|100|1" for minute in range(10)]
        write_lines(tmp_path / f"bars/{month_dir}/part-0", *bars, f"bad in {month_dir}")
    for month_dir in ("Mar", "bar_month=2023-02"):
        # Intentionally invalid gzip, so the job fails if it reads this file.
        write_lines(tmp_path / f"bars/{month_dir}/part-0.gz", "unreadable")
    output_path = f"{tmp_path}/out"
    forecasts.walk_forward_forecast(
        spark, f"{tmp_path}/bars", output_path, 6, 3, months=["2024-02"]
    )
    assert readers.read_forecasts(spark, output_path).count() == 4
    assert read_report(spark, output_path, "rejects").count() == 2
    assert forecasts.symbol_prices(spark, f"{tmp_path}/bars", ["Jul"]).count() == 0


@pytest.mark.parametrize("fmt", ["text", "parquet"])
def test_symbols_unsafe_as_partition_values_round_trip(spark, tmp_path, fmt):
    symbols_df = make_df(
        spark, symbol=["X" * 300, "__HIVE_DEFAULT_PARTITION__", "ABC", "abc", "~1", ""]
    )
    numeric_cols = (
        "idx actual forecast adjusted implied_error chunk place item_no".split()
    )
    string_cols = ("source_path", "file_path", "record")
    literal_exprs = [
        *(f"1 AS {name}" for name in numeric_cols),
        *(f"'/a' AS {name}" for name in string_cols),
    ]
    df = symbols_df.selectExpr("*", *literal_exprs)
    for write, read in (
        (writers.write_forecasts, readers.read_forecasts),
        (writers.write_by_company, readers.read_company_records),
    ):
        path = tmp_path / write.__name__
        write(df, str(path), fmt)
        written_df = (
            read(spark, str(path)) if fmt == "text" else spark.read.parquet(str(path))
        )
        assert collect_tuples(written_df, "symbol") == collect_tuples(symbols_df)
        partition_dirs = [*path.rglob("symbol=*"), *path.rglob("company=*")]
        assert (
            len({partition_dir.name.lower() for partition_dir in partition_dirs}) == 6
        )


def test_write_forecasts_preserves_order_across_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(writers, "ROWS_PER_BLOCK", 3)
    columns = ("idx", "actual", "forecast", "adjusted", "implied_error")
    df = spark.range(40).selectExpr(
        "'AAA' AS symbol", *(f"39 - id AS {name}" for name in columns)
    )
    writers.write_forecasts(df, f"{tmp_path}/out", "text")
    expected = [f"({i},({i},({i},{i},{i})))" for i in range(40)]
    assert read_output_lines(tmp_path / "out/symbol=AAA") == expected


def test_rerun_retries_failed_stage_and_skips_completed_stages(
    spark, tmp_path, delivery, monkeypatch
):
    prices = enumerate(random_walk(1, 60))
    write_lines(
        tmp_path / "raw/Jan/20240105.trd",
        *[f"{i}|AAA|EQ|10:{i:02d}:00|{p}|1" for i, p in prices],
    )
    job_args = (spark, delivery.manifest, delivery.raw, delivery.symbols, delivery.out)

    def fail_after_partial_write(_spark, _source, _symbols, target):
        write_lines(Path(target) / "part-0", "1|AAA|20240101||EQ|10:00|1|1")
        raise OSError("disk lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk lost"):
        patch.setattr(forecasts, "universe_minute_bars", fail_after_partial_write)
        forecasts.raw_files_to_forecast(*job_args)
    tagged_mtimes = get_file_mtimes(tmp_path / "out/tagged")

    output_path = forecasts.raw_files_to_forecast(*job_args)
    assert collect_tuples(spark.read.parquet(output_path), "idx") == [
        (idx,) for idx in range(50, 62)
    ]
    assert get_file_mtimes(tmp_path / "out/tagged") == tagged_mtimes

    completed_mtimes = get_file_mtimes(tmp_path / "out")
    assert forecasts.raw_files_to_forecast(*job_args) == output_path
    assert get_file_mtimes(tmp_path / "out") == completed_mtimes


def test_load_failure_after_writing_trades_commits_no_rows(
    spark, delivery, monkeypatch
):
    loader = loading.TradeLoad(spark, delivery.out)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(readers, "malformed", Mock(side_effect=OSError))
        loader.load(delivery.manifest, delivery.raw)
    assert list(Path(delivery.out).glob("trades/*/trade_date=*"))
    assert loader.store.read("trades").count() == 0
    loader.load(delivery.manifest, delivery.raw, files_per_commit=1)
    assert loader.store.read("trades").count() == 8


def test_resumed_load_skips_committed_files(spark, delivery):
    loader = loading.TradeLoad(spark, delivery.out)
    assert loader.load(delivery.manifest, delivery.raw, stop_after_files=1) == [
        "/Jan/20240102.trd"
    ]
    assert loader.load(delivery.manifest, delivery.raw) == ["/Jan/20240103.trd"]
    completed_mtimes = get_file_mtimes(Path(delivery.out))
    assert loader.load(delivery.manifest, delivery.raw) == []
    assert get_file_mtimes(Path(delivery.out)) == completed_mtimes
    assert collect_tuples(loader.result(), "n_trades", "n_rejected") == [(1, 0), (7, 1)]


@pytest.mark.parametrize(
    "name",
    ["tag_daily_files", "enriched_second_bars", "split_by_company", "load_index_files"],
)
@pytest.mark.usefixtures("many_partitions")
def test_multipart_input_files_match_reference_sql(spark, awkward_dir, configure, name):
    configure("spark.sql.shuffle.partitions", "40")
    result = getattr(files, name)(spark, str(awkward_dir))
    assert_same_rows(
        result.toArrow(), run_sql(awkward_dir, getattr(files_sql, name.upper()))
    )
