"""Test suffix arrays and repeated substring removal against brute-force implementations."""

from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    random_text,
    collect_records,
    add_conflicting_columns,
)
from tickframe.llm.induced_sorting import permuted_lcp, suffix_array
from tickframe.llm.repeats import remove_repeats, strip_repeats_from_text


def fibonacci_word(length: int) -> bytes:
    previous, current = b"b", b"a"
    while len(current) < length:
        previous, current = current, current + previous
    return current


@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=120).map(bytes))
@example(b"\0" * 300)
@example(fibonacci_word(900))
@example(random_text(1, 400).encode() * 2)
@settings(deadline=None)
def test_suffix_array_and_lcp_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_order = suffix_array(data)
    assert suffix_order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [b"", *(text[start:] for start in suffix_order)]
    expected_lcp = [
        len(commonprefix(suffixes[rank : rank + 2])) for rank in range(len(text))
    ]
    assert permuted_lcp(data, suffix_order)[suffix_order].tolist() == expected_lcp


def brute_force_remove_repeats(texts, length):
    """Yield the remaining bytes and the number of removed spans for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_starts = [range(len(data) - length + 1) for data in encoded]
    counts = Counter(
        data[i : i + length]
        for data, starts in zip(encoded, window_starts)
        for i in starts
    )
    for data, starts in zip(encoded, window_starts):
        removed_mask = np.zeros(len(data), int)
        for i in starts:
            if counts[data[i : i + length]] > 1:
                removed_mask[i : i + length] = 1
        kept_bytes = np.frombuffer(data, np.uint8)[removed_mask == 0].tobytes()
        yield kept_bytes, int((np.diff(removed_mask, prepend=0) == 1).sum())


def assert_equals_brute_force(rows, length):
    for row, (kept_bytes, n_spans) in zip(
        rows, brute_force_remove_repeats([row["text"] for row in rows], length)
    ):
        assert (row["kept"], len(row["removed_spans"])) == (kept_bytes, n_spans), row[
            "doc_id"
        ]
        assert row["n_bytes"] - row["n_removed"] == len(kept_bytes)
        span_lengths = (span["stop"] - span["start"] for span in row["removed_spans"])
        assert row["n_removed"] == sum(span_lengths)


@pytest.mark.parametrize(
    ("length", "options"),
    [
        (200, {}),
        (200, {"pieces_per_salt": 1, "shard_bytes": 4000}),
        (12, {"pieces_per_salt": 3}),
    ],
    ids=["defaults", "all-salted", "short"],
)
def test_removes_exactly_the_repeated_bytes(spark, length, options):
    passage = random_text(1, 60)
    digits = "".join(map(str, range(1000, 1200)))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(seed, 30)} {passage} {random_text(seed + 50, 30)}"
            for seed in range(10, 22)
        ),
        *(replace_words(random_text(2, 200), seed, 3) for seed in range(3)),
        f"{random_text(3, 50)} between {random_text(3, 50)}",
        *(
            f"{delimiter}{digits[:199]}{delimiter}{digits[400:600]}{delimiter}"
            for delimiter in "<>"
        ),
        random_text(4, 100)[:350],
        random_text(4, 100)[350:],
        random_text(4, 100)[200:500],
        f"{random_text(5, 11_000)} {passage} {random_text(6, 9000)}",
    ]
    rows = collect_records(
        remove_repeats(make_documents(spark, texts).coalesce(2), length, **options)
    )
    assert len(rows) == len(texts)
    assert_equals_brute_force(rows, length)


@pytest.mark.parametrize("length", [9, 30, 200])
def test_removes_periodic_repeats_within_a_document(spark, length):
    rng = np.random.default_rng(length)

    def random_hex(size):
        return rng.bytes(size).hex()[:size]

    periods = rng.integers(1, 2 * length, 600)
    segments = (
        (random_hex(p) * 300)[: length + p + rng.integers(-1, 40)] for p in periods
    )
    texts = [
        f"{random_hex(rng.integers(50))}{segment}{random_hex(30)}"
        for segment in segments
    ]
    assert_equals_brute_force(
        collect_records(remove_repeats(make_documents(spark, texts), length)), length
    )


def test_handles_duplicate_rows_duplicate_and_null_ids_and_extra_columns(spark):
    texts = [
        random_text(1, 40),
        random_text(1, 40),
        random_text(2, 40),
        f"{random_text(3, 40)} x",
        f"{random_text(3, 40)} y",
    ]
    docs = add_conflicting_columns(
        make_documents(spark, texts, [7, 7, 7, None, None]), "key", "_cut", "KEPT"
    )
    rows = collect_records(remove_repeats(docs))
    assert sorted(row["kept"] for row in rows) == sorted(
        [b"", b"", texts[2].encode(), b"x", b"y"]
    )
    assert {row[name] for row in rows for name in ("a.b", "_KEY", "key", "_cut")} == {
        "clutter"
    }


def test_strip_repeats_returns_valid_utf8_and_drops_only_fully_removed_documents(spark):
    passage = random_text(1, 40)
    # The two accented letters share their first UTF-8 byte, so the repeat ends mid-character.
    texts = [f"a{passage}é1", f"b{passage}è2", passage, "", None, random_text(2, 40)]
    cleaned_df = strip_repeats_from_text(make_documents(spark, texts))
    assert dict(cleaned_df.collect()) == {0: "a1", 1: "b2", 3: "", 4: None, 5: texts[5]}
