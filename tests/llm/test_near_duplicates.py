"""Test Order MinHash and candidate verification against full all-pairs alignment."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    random_text,
    add_conflicting_columns,
    random_words,
)
from tickframe.llm.alignment import alignment_identity
from tickframe.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tickframe.llm.order_minhash import OrderMinHash


def reference_identity(first, second):
    lcs_row = np.zeros(len(second) + 1, int)
    for symbol in first:
        lcs_row[1:] = np.maximum.accumulate(
            np.maximum(lcs_row[1:], lcs_row[:-1] + (second == symbol))
        )
    return lcs_row[-1] / (len(first) + len(second) - lcs_row[-1])


def assert_exact_above_threshold(first, second, threshold):
    first = np.array(first, np.uint64)
    second = np.array(second, np.uint64)
    banded = alignment_identity(first, second, threshold)
    exact = reference_identity(first, second)
    assert banded == exact if exact >= threshold else banded < threshold


SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=25)


@given(SEQUENCES, SEQUENCES, st.sampled_from([0.1, 0.5, 0.8, 1.0]))
@settings(deadline=None, max_examples=300)
def test_banded_alignment_is_exact_at_or_above_threshold(first, second, threshold):
    assert_exact_above_threshold(first, second, threshold)


@pytest.mark.parametrize("alphabet", [4, 10_000])
@pytest.mark.parametrize("shift", [0, 150, 190, 260])
def test_banded_alignment_handles_shift_across_multiple_strips(alphabet, shift):
    rng = np.random.default_rng(shift)
    sequence = rng.integers(alphabet, size=2000 + shift)
    shifted = np.delete(sequence[shift:], rng.integers(2000, size=40))
    assert_exact_above_threshold(sequence[:2000], shifted, 0.8)
    assert_exact_above_threshold(shifted, sequence[:2000], 0.8)


def sketch_match_rate(first, second, **options):
    minhash = OrderMinHash(n_sketches=600, **options)
    sketches = minhash.sketches(*minhash.shingles(pa.array([first, second])))
    return (sketches[0] == sketches[1]).mean()


def test_sketches_are_sensitive_to_edits_order_and_repetition():
    words = [f"w{i}" for i in range(400)]
    forward = " ".join(words)
    backward = " ".join(reversed(words))
    assert sketch_match_rate(forward, " ".join(words[:321])) == pytest.approx(
        0.8**4, abs=0.06
    )
    assert sketch_match_rate(forward, backward, shingle_words=1, sample_size=1) == 1
    assert sketch_match_rate(forward, backward, shingle_words=1) == 0
    assert sketch_match_rate("a b " * 20, "a b " * 200) < 0.01


def brute_force_clusters(texts):
    def hash_shingles(text):
        words = (text or "").lower().encode().split()
        return np.array(
            [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]
        )

    sequences = [hash_shingles(text) for text in texts]
    labels = np.arange(len(texts))
    for a, b in combinations(range(len(texts)), 2):
        is_candidate = (
            labels[a] != labels[b] and np.isin(sequences[a], sequences[b]).mean() >= 0.8
        )
        if is_candidate and reference_identity(sequences[a], sequences[b]) >= 0.8:
            labels[np.isin(labels, labels[[a, b]])] = labels[[a, b]].min()
    return [(i, label, (labels == label).sum()) for i, label in enumerate(labels)]


@pytest.mark.parametrize("tile_nodes", [8, 512])
def test_clusters_match_brute_force_alignment(spark, tile_nodes):
    base = random_text(1, 150)
    sliding_words = random_words(2, 400)
    halves = (random_text(3, 80), random_text(4, 80))
    variants = [replace_words(base, seed, 4) for seed in range(100, 112)]
    texts = [
        *EDGE_CASE_TEXTS,
        *[base] * 3,
        base.upper().replace(" ", "\n "),
        *(replace_words(base, seed, 1 + seed % 3) for seed in range(20)),
        # Each variant is too dissimilar to join the base cluster but matches its own edited copy.
        *variants,
        *(
            replace_words(variant, seed, 3)
            for seed, variant in enumerate(variants, 200)
        ),
        *(" ".join(sliding_words[start : start + 150]) for start in range(0, 150, 12)),
        " ".join(halves),
        " ".join(reversed(halves)),
        *(f"{random_text(5, 100)} {random_text(seed, 30)}" for seed in range(300, 315)),
        *(replace_words(random_text(6, 6000), seed, 20) for seed in range(2)),
    ]
    clusters_df = near_duplicate_classes(
        make_documents(spark, texts), tile_nodes=tile_nodes
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(texts)


def test_finds_pairs_that_only_share_a_bucket_with_a_dissimilar_hub(spark):
    common_prefix = random_text(1, 300)
    texts = [
        f"{common_prefix} {random_text(seed, 60)} {suffix}"
        for seed in range(10, 16)
        for suffix in "ab"
    ]
    sketch = OrderMinHash(sample_size=1, n_sketches=1)
    clusters_df = near_duplicate_classes(
        make_documents(spark, texts), sketch=sketch, tile_nodes=3
    )
    assert sorted(clusters_df.collect()) == [(i, i - i % 2, 2) for i in range(12)]


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    first, second, third = (random_text(seed, 100) for seed in range(3))
    texts = [first, first, replace_words(first, 1, 1), second, third, third, None, ""]
    docs = add_conflicting_columns(
        make_documents(spark, texts, [4, 4, 9, 4, None, 1, 6, 5]), "key", "leader"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert set(rows := collect_tuples(deduplicated_df, "doc_id", "text")) == {
        (4, first),
        (4, second),
        (None, third),
        (5, ""),
    }
    assert len(rows) == 4


def test_selecting_cluster_representatives_shuffles_texts_once(
    spark, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    drop_near_duplicates(make_documents(spark, ["a", "b"])).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
