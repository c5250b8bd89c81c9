"""Test preference pair formatting. All chat turns are synthetic."""

import re

import pytest

from tests.llm.corpora import collect_records, add_conflicting_columns
from tickframe.llm.preferences import ChatTemplate, format_preferences

COMPACT_TEMPLATE = ChatTemplate("<", ":", ">", "\n", trained_role="bot")


def make_turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def make_chat_rows(conv_id, *texts):
    return [
        (conv_id, i, "bot" if i % 2 else "user", text) for i, text in enumerate(texts)
    ]


def collect_formatted(spark, chosen, rejected, **options):
    conflicting_cols = ("part", "side", "chosen")
    input_dfs = (
        add_conflicting_columns(make_turns(spark, rows), *conflicting_cols)
        for rows in (chosen, rejected)
    )
    return collect_records(
        format_preferences(*input_dfs, COMPACT_TEMPLATE, **options).orderBy(
            "conv_id", "part"
        )
    )


def get_trained_spans(row, side):
    return [row[side][span["start"] : span["stop"]] for span in row[f"{side}_mask"]]


def test_shared_turns_form_prompt_and_loss_mask_covers_only_responses(spark):
    chosen = make_chat_rows(1, "hi", "hello", "2+2?", "4 👍", "thanks", "bye")
    rejected = make_chat_rows(1, "hi", "hello", "2+2?", "5", "thanks")
    (row,) = collect_formatted(spark, chosen[::-1], rejected)
    assert row["prompt"] == "<user:hi>\n<bot:hello>\n<user:2+2?>\n"
    assert row["chosen"] == "<bot:4 👍>\n<user:thanks>\n<bot:bye>\n"
    assert row["rejected"] == "<bot:5>\n<user:thanks>\n"
    assert (get_trained_spans(row, "chosen"), get_trained_spans(row, "rejected")) == (
        ["4 👍>", "bye>"],
        ["5>"],
    )
    assert [row[f"n_{name}_turns"] for name in ("prompt", "chosen", "rejected")] == [
        3,
        3,
        2,
    ]


def test_handles_edge_case_conversations(spark):
    malformed_rows = [
        (4, 1, "bot", "b"),
        (4, 1, "bot", "a"),
        (4, 1, "bot", "a"),
        (4, None, None, None),
    ]
    chosen = [
        *make_chat_rows(1, "q", "a"),
        *make_chat_rows(2, "q", "a"),
        *make_chat_rows(3, "q"),
        *malformed_rows,
        *make_chat_rows(None, "lost"),
    ]
    rejected = [
        *make_chat_rows(1, "q", "a"),
        *make_chat_rows(2, "q"),
        malformed_rows[3],
        *make_chat_rows(5, "x" * 200_000),
    ]
    rows = collect_formatted(spark, chosen, rejected)
    assert [(row["prompt"], row["chosen"], row["rejected"]) for row in rows] == [
        ("<user:q>\n<bot:a>\n", "", ""),
        ("<user:q>\n", "<bot:a>\n", ""),
        ("", "<user:q>\n", ""),
        ("<unknown:>\n", "<bot:a>\n<bot:b>\n", ""),
        ("", "", f"<user:{'x' * 200_000}>\n"),
    ]
    assert collect_formatted(spark, [], []) == []


@pytest.mark.parametrize("turns_per_part", [1, 4])
def test_concatenated_parts_match_unsplit_conversation(spark, turns_per_part):
    texts = [f"t{i}" for i in range(11)]
    chosen = [row for conv_id in range(12) for row in make_chat_rows(conv_id, *texts)]
    rejected = [
        (conv_id, turn, role, "other" if turn == conv_id else text)
        for conv_id, turn, role, text in chosen
    ]
    parts = collect_formatted(spark, chosen, rejected, turns_per_part=turns_per_part)
    for unsplit in collect_formatted(spark, chosen, rejected):
        conv_parts = [part for part in parts if part["conv_id"] == unsplit["conv_id"]]
        assert unsplit["n_prompt_turns"] == unsplit["conv_id"]
        for column in ("prompt", "chosen", "rejected"):
            assert "".join(part[column] for part in conv_parts) == unsplit[column]
        responses = [
            text for part in conv_parts for text in get_trained_spans(part, "chosen")
        ]
        assert responses == get_trained_spans(unsplit, "chosen")


def test_plan_has_no_python_udfs_or_cross_joins(spark, capsys):
    turns_df = spark.range(4).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "'x' AS text"
    )
    format_preferences(turns_df, turns_df).explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_each_input_is_scanned_once(spark, tmp_path, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    input_dfs = []
    for response in ("4", "5"):
        make_turns(spark, make_chat_rows(1, "2+2?", response)).write.parquet(
            str(tmp_path / response)
        )
        input_dfs.append(spark.read.parquet(str(tmp_path / response)))
    examples_df = format_preferences(*input_dfs)
    examples_df.collect()
    examples_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == len(input_dfs)
