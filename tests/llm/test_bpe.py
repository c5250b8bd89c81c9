"""Test tree-reduction BPE against a sequential reference implementation and tiktoken."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    collect_records,
    add_conflicting_columns,
)
from tickframe.llm import bpe
from tickframe.llm.ragged import Ragged

SINGLE_BYTES = [bytes([value]) for value in range(256)]


def reference_bpe_encode(data, ranks):
    tokens = [bytes([value]) for value in data]
    while pairs := [
        (ranks[merged], i)
        for i in range(len(tokens) - 1)
        if (merged := tokens[i] + tokens[i + 1]) in ranks
    ]:
        _, i = min(pairs)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return [ranks[token] for token in tokens]


def encode_bytes(encoder, *byte_strings):
    return encoder.reduce(Ragged.from_arrow(pa.array(byte_strings, pa.binary())))


def to_token_lists(encodings):
    return encodings.to_lists().to_pylist()


def two_letter_bytes_strategy(min_size, max_size):
    return st.text("ab", min_size=min_size, max_size=max_size).map(str.encode)


@given(
    st.lists(two_letter_bytes_strategy(2, 5), unique=True),
    *[two_letter_bytes_strategy(0, 30)] * 3,
)
@settings(deadline=None, max_examples=300)
def test_join_is_associative_and_matches_reference_for_any_ranks(
    merges, first, second, third
):
    ranks = {token: rank for rank, token in enumerate(SINGLE_BYTES + merges)}
    encoder = bpe.TreeEncoder(bpe.Vocabulary(ranks))
    a, b, c = (encode_bytes(encoder, data) for data in (first, second, third))
    expected = [reference_bpe_encode(first + second + third, ranks)]
    assert to_token_lists(encoder.join(encoder.join(a, b), c)) == expected
    assert to_token_lists(encoder.join(a, encoder.join(b, c))) == expected
    batch = (first, second, third, first + second + third)
    assert to_token_lists(encode_bytes(encoder, *batch)) == [
        reference_bpe_encode(d, ranks) for d in batch
    ]


def test_boundary_merge_can_cascade_through_entire_operand():
    overlapping_pairs = [bytes([value, value + 1]) for value in range(100)]
    ranks = {token: rank for rank, token in enumerate(SINGLE_BYTES + overlapping_pairs)}
    encoder = bpe.TreeEncoder(bpe.Vocabulary(ranks))
    data = bytes(range(101))
    right = encode_bytes(encoder, data[1:])
    (joined,) = to_token_lists(encoder.join(encode_bytes(encoder, data[:1]), right))
    assert joined == reference_bpe_encode(data, ranks) and not set(joined) & set(
        right.flat()
    )


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.TreeEncoder(vocabulary)


@given(
    st.text(
        st.sampled_from(" \n'slt1") | st.characters(exclude_categories=["Cs", "Cn"])
    )
)
@settings(deadline=None, max_examples=300)
def test_encoding_matches_tiktoken(encoder, library_encoding, text):
    assert encoder.encode(pa.array([text])).to_pylist() == [
        library_encoding.encode_ordinary(text)
    ]


def test_documents_round_trip(spark, vocabulary, library_encoding):
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        random_text(1, 30_000),
        random_text(2, 2000).replace(" ", ""),
        " " * 5000,
    ]
    docs = add_conflicting_columns(
        make_documents(spark, texts, [None] * len(texts)), "token_ids", "Decoded"
    )
    rows = collect_records(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    assert (
        len(rows) == len(texts)
        and collect_records(bpe.round_trip(docs, vocabulary)) == rows
    )
    for row in rows:
        assert row["token_ids"] == library_encoding.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_invalid_utf8_is_replaced_and_unknown_ids_decode_to_null(spark):
    byte_vocabulary = bpe.Vocabulary(
        {token: rank for rank, token in enumerate(SINGLE_BYTES)}
    )
    # The second byte is deliberately invalid UTF-8.
    malformed_df = spark.range(1).select(
        unhex(lit("61FF")).cast("string").alias("text")
    )
    assert bpe.encode(malformed_df, byte_vocabulary).select("token_ids").first()[
        0
    ] == list("a\ufffd".encode())
    token_rows = [([104, 105],), ([],), (None,), ([1, None],), ([256],), ([-1],)]
    decoded_df = bpe.decode(
        spark.createDataFrame(token_rows, "token_ids array<int>").coalesce(1),
        byte_vocabulary,
    )
    assert [row["decoded"] for row in collect_records(decoded_df)] == [
        b"hi",
        b"",
        None,
        None,
        None,
        None,
    ]
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})
