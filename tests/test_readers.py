"""Tests for the text file readers. All input lines, including malformed ones, are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from tests.builders import make_df, collect_tuples, write_lines
from tickframe.sources import layouts, readers
from tickframe.sources.filesystem import safe_join, list_child_names
from tickframe.sources.manifest import read_manifest
from tickframe.sources.tables import unpack_files

VALID_LINE = "8|AAA|EQ|02:30:00|100.5|1e2"


def test_read_manifest_extracts_path_after_last_marker(spark, tmp_path):
    entries = (
        "/data/RAW/RAW/Jan/20240102.trd",
        "/RAW/a.b/20240230.trd",
        "/data/raw/20240103.trd",
    )
    manifest = read_manifest(spark, write_lines(tmp_path / "manifest", *entries))
    assert collect_tuples(manifest, "file_path", "trade_date") == [
        ("/Jan/20240102.trd", date(2024, 1, 2)),
        ("/a.b/20240230.trd", None),
        (None, None),
    ]


def test_trade_timestamp_uses_file_name_date_even_in_dst_gap(spark, tmp_path):
    write_lines(
        tmp_path / "a b%" / "Mar.late" / "20240310.trd", f"{VALID_LINE}|ignored"
    )
    trades = readers.read_trades(spark, f"{tmp_path}/a b%/")
    assert collect_tuples(trades, "file_path", "trade_id", "ts", "price", "volume") == [
        ("/Mar.late/20240310.trd", 8, datetime(2024, 3, 10, 2, 30), 100.5, 100.0)
    ]


def test_on_error_mode_controls_malformed_line_handling(spark, tmp_path):
    write_lines(tmp_path / "20240102.trd", VALID_LINE, "9|AAA")
    with pytest.raises(
        PySparkException, match=r"malformed line \(short\) in /20240102.trd: 9\|AAA"
    ):
        readers.read_trades(spark, str(tmp_path)).count()
    assert readers.read_trades(spark, str(tmp_path), on_error="drop").count() == 1
    unfiltered_df = readers.read_trades(spark, str(tmp_path), on_error="keep")
    assert collect_tuples(readers.malformed(unfiltered_df)) == [
        ("/20240102.trd", "short", "9|AAA")
    ]


def test_reject_reason_identifies_first_invalid_field(spark):
    expected_reasons = {
        "20240102|1|A||00:00:00|-0|0": None,
        "20240102|1|A|EQ|09:15:00|1": "short",
        "20240230|x|A|EQ|09:15:00|1|1": "date",
        "20240102|1234567890123456789|A|EQ|09:15:00|1|1": "id",
        "20240102|1||EQ|09:15:00|1|1": "symbol",
        "20240102|1|A|EQ|09:15:60|1|1": "time",
        "20240102|1|A|EQ|09:15:00|1e400|x": "price",
        "20240102|1|A|EQ|09:15:00|1|": "volume",
        "20240102|1|A|EQ|09:15:00|1|1\u2028": "volume",
    }
    parsed_df = layouts.parse_lines(
        make_df(spark, line_text=list(expected_reasons)), layouts.TAGGED_LAYOUT
    )
    assert dict(collect_tuples(parsed_df, "line_text", "reason")) == expected_reasons


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    for day in ("20240102", "20240103"):
        lines = ["" if i % 7 == 0 else f"IDX|09:15:00|{i}" for i in range(1, 301)]
        write_lines(tmp_path / f"{day}.nft", *lines)
    assert readers.read_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 8
    ticks = readers.read_index_ticks(spark, str(tmp_path), on_error="drop").collect()
    assert len(ticks) == 2 * (300 - 42)
    assert all(tick.seq == tick.index_value for tick in ticks)


def test_read_symbols_preserves_whitespace_and_blank_lines(spark, tmp_path):
    symbols = readers.read_symbols(
        spark, write_lines(tmp_path / "list", " AAA ", "", "B&B")
    )
    assert collect_tuples(symbols) == [(" AAA ",), ("",), ("B&B",)]


def test_unpack_files_preserves_line_order(spark):
    lines_df = make_df(
        spark,
        line_id=[9, 2, 5],
        file_path=["/a b/c.txt"] * 3,
        line_text=["é", "first", ""],
    )
    restored_df = readers.read_lines(
        spark, unpack_files(spark, files=lines_df)["files"], with_order=True
    )
    rows = (
        restored_df.orderBy(*readers.LINE_ORDER)
        .select("file_path", "line_text")
        .collect()
    )
    assert rows == [("/a b/c.txt", text) for text in ("first", "", "é")]


def test_unpack_files_round_trips_special_paths_and_leading_characters(spark):
    paths = [
        "/_late/a",
        "/.old/a",
        "/M/_part-1",
        "/a.gz",
        "/a._COPYING_",
        "/x=1/%2F:~/part-1",
        "",
    ]
    texts = ["\ufeffmarked", "\x1b", "\ufeff", "plain", "", "\x1b\ufeff", "nameless"]
    lines_df = make_df(
        spark, line_id=range(len(paths)), file_path=paths, line_text=texts
    )
    root = unpack_files(spark, files=lines_df)["files"]
    assert collect_tuples(readers.read_lines(spark, root)) == collect_tuples(
        lines_df.drop("line_id")
    )
    assert collect_tuples(
        readers.read_lines(spark, root, ["/_late", "/a.gz"]), "line_text"
    ) == [("\ufeffmarked",), ("plain",)]


@pytest.mark.usefixtures("many_partitions")
def test_large_file_is_unpacked_to_part_files_and_read_as_one(spark, configure):
    configure("spark.sql.shuffle.partitions", "12")
    line_ids = range(300, 0, -1)
    texts = [f"IDX|09:15:00|{line_id}" for line_id in line_ids]
    lines_df = make_df(
        spark, line_id=line_ids, file_path=["/20240102.nft"] * 300, line_text=texts
    )
    root = unpack_files(spark, index=lines_df)["index"]
    (parts_dir,) = list_child_names(spark, root)
    assert len(list_child_names(spark, f"{root}/{parts_dir}")) == 12
    ticks = collect_tuples(
        readers.read_index_ticks(spark, root), "file_path", "seq", "index_value"
    )
    assert set(ticks) == {("/20240102.nft", line_id, line_id) for line_id in line_ids}


def test_safe_join_rejects_path_traversal():
    assert safe_join("/data/", "/Jan//x.trd") == "/data/Jan/x.trd"
    with pytest.raises(ValueError, match="outside"):
        safe_join("/data", "/Jan/../../x")
