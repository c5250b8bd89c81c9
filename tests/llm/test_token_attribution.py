"""Test per-section token counts against hand-computed values and `tokenizers` library offsets."""

from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.builders import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    collect_records,
    add_conflicting_columns,
)
from tickframe.llm.bpe import Vocabulary, read_vocabulary
from tickframe.llm.token_attribution import (
    attribute_tokens,
    with_field_sections,
    with_paragraph_sections,
)

# This vocabulary encodes "abcd" as one token and any other text as one token per byte.
TOKENS = [*(bytes([value]) for value in range(256)), b"abcd"]
TOY_VOCABULARY = Vocabulary({token: rank for rank, token in enumerate(TOKENS)})


def make_sectioned_docs(spark, *rows):
    schema = "doc_id long, text string, sections array<struct<name: string, start: int, stop: int>>"
    return spark.createDataFrame(rows, schema).coalesce(1)


@pytest.mark.parametrize(
    ("rule", "shares"),
    [
        ("first", [1, 1, 1, 0]),
        ("majority", [0, 2, 1, 0]),
        ("proportional", [0.25, 1.75, 0.5, 0.5]),
    ],
)
def test_tokens_crossing_section_boundaries_follow_attribution_rule(
    spark, rule, shares
):
    docs = make_sectioned_docs(
        spark, (1, "abcd-abcd", [("x", 0, 1), ("y", 1, 5), ("z", 5, 7)])
    )
    rows = collect_records(attribute_tokens(docs, TOY_VOCABULARY, rule))
    assert [(row["name"], row["n_tokens"]) for row in rows] == list(
        zip([*"xyz", None], shares)
    )
    assert {(row["n_crossing"], row["doc_tokens"]) for row in rows} == {(1, 3)}


def test_invalid_sections_get_no_tokens_and_overlaps_are_not_double_counted(spark):
    sections = [("late", 2, 6), ("early", -3, 4), None]
    sections += [("open", 7, None), ("back", 8, 7), ("far", 9, 99)]
    docs = make_sectioned_docs(
        spark,
        (1, "0123456789", sections),
        (2, "é", None),
        (None, None, [("none", 0, 5)]),
    )
    rows = collect_records(
        attribute_tokens(
            add_conflicting_columns(docs, "name", "n_tokens", "entry"), TOY_VOCABULARY
        )
    )
    assert [row["n_tokens"] for row in rows] == [2, 4, 0, 0, 0, 1, 3, 2, 0, 0]
    assert [row["section_no"] for row in rows] == [*range(6), None, None, 0, None]


def test_counts_match_reference_tokenizer_offsets(spark, tokenizer_dir):
    text = f"{random_text(1, 300)} 日本語 👩\u200d👧 {random_text(2, 300)}"
    sections = [(str(start), start, start + 13) for start in range(0, len(text), 13)]
    tokenizer = Tokenizer.from_file(str(Path(tokenizer_dir, "byte_bpe_50k.json")))
    token_starts = [
        start for start, _ in tokenizer.encode(text, add_special_tokens=False).offsets
    ]
    vocabulary = read_vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir)
    rows = collect_records(
        attribute_tokens(
            make_sectioned_docs(spark, (1, text, sections)), vocabulary, "first"
        )
    )
    expected = [
        sum(low <= start < high for start in token_starts) for _, low, high in sections
    ]
    assert [row["n_tokens"] for row in rows] == [*expected, 0]


def test_paragraph_token_counts_sum_to_document_total(
    spark, vocabulary, library_encoding
):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n\nTitlé\nfirst \n\n second\n",
        "\n".join([random_text(1, 50)] * 500),
    ]
    docs = with_paragraph_sections(make_documents(spark, texts).coalesce(2))
    rows = collect_records(attribute_tokens(docs, vocabulary))
    for doc_id, text in enumerate(text or "" for text in texts):
        *section_rows, remainder_row = (row for row in rows if row["doc_id"] == doc_id)
        paragraphs = [line for line in text.split("\n") if line]
        assert [text[row["start"] : row["stop"]] for row in section_rows] == paragraphs
        assert [row["name"] for row in section_rows] == [
            "lead",
            *["body"] * len(section_rows),
        ][: len(section_rows)]
        total = sum(row["n_tokens"] for row in (*section_rows, remainder_row))
        assert (
            total
            == remainder_row["doc_tokens"]
            == len(library_encoding.encode_ordinary(text))
        )


def test_fields_become_sections_and_duplicate_rows_are_counted_separately(spark):
    docs = make_documents(
        spark, ["né", "né"], [1, 1], title=["xyz", "xyz"], note=[None, None]
    )
    counts_df = attribute_tokens(
        with_field_sections(docs, ["title", "note", "text"]), TOY_VOCABULARY
    )
    expected = [("note", 0.0), ("text", 3.0), ("title", 3.0), (None, 4.0)]
    assert collect_tuples(counts_df, "name", "n_tokens") == sorted(
        expected * 2, key=repr
    )
