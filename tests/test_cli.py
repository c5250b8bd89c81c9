"""Test the command-line interface. All trade records are synthetic."""

import pytest

from tests.builders import read_output_lines, table, trade, collect_tuples, write_lines
from tickframe.cli import build_parser, main

pytestmark = pytest.mark.usefixtures("spark")


def test_options_are_derived_from_job_parameters():
    command = "walk-forward-forecast in out --max-windows 21 --symbols A B --seed causal --strict"
    args = build_parser().parse_args(command.split())
    assert (args.input_root, args.size, args.max_windows) == ("in", 50, 21)
    assert (args.symbols, args.seed, args.strict) == (["A", "B"], "causal", True)


def test_job_output_can_be_read_by_downstream_job(tmp_path):
    write_lines(
        tmp_path / "raw/Jan/20240102.trd",
        "1|A|EQ|09:15:00|1|1",
        "2|A|EQ|09:15:09|2|1",
        "bad",
    )
    manifest_path = write_lines(tmp_path / "manifest", "/feed/FEED/Jan/20240102.trd")
    symbols_path = write_lines(tmp_path / "symbols", "A")
    main(
        [
            "tag-daily-files",
            manifest_path,
            f"{tmp_path}/raw",
            f"{tmp_path}/tagged",
            "--marker",
            "FEED",
        ]
    )
    main(
        ["universe-minute-bars", f"{tmp_path}/tagged", symbols_path, f"{tmp_path}/bars"]
    )
    assert read_output_lines(tmp_path / "bars/bar_month=2024-01") == [
        "2|A|20240102||EQ|09:15|1.5|2.0"
    ]


def test_stream_processes_available_input_and_writes_result(spark, tmp_path):
    table(spark, "trades", [trade(1), trade(1)]).write.parquet(f"{tmp_path}/inbox")
    stream_dirs = [f"{tmp_path}/inbox", f"{tmp_path}/store"]
    main(
        [
            "stream-trades",
            "unique-trades",
            *stream_dirs,
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/result"), "trade_id") == [
        (1,)
    ]


def test_table_arguments_are_loaded_from_paths(spark, awkward_dir, tmp_path):
    bars_path = f"{awkward_dir}/bar_history.parquet"
    main(["store-window-models", bars_path, f"{tmp_path}/models", "--size", "100"])
    assert set(collect_tuples(spark.read.parquet(f"{tmp_path}/models"), "n_train")) == {
        (98,),
        (100,),
    }


def test_plans_are_listed_and_run_by_name(awkward_dir, capsys):
    main(["plans"])
    assert "series_lengths" in capsys.readouterr().out
    main(["run", "series_lengths", str(awkward_dir)])
    assert "n_superseded" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no plan"):
        main(["run", "nothing", str(awkward_dir)])
