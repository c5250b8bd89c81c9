"""Test Pfair mixing: the lag bound on every prefix and the assignment of documents to slots."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import to_sorted_pandas, collect_tuples
from tests.llm.corpora import make_documents, add_conflicting_columns
from tickframe.llm import mixing
from tickframe.llm.mixing import MixTargets


def assert_within_one_block(sequence, quotas):
    slots = np.arange(1, len(sequence) + 1)
    cycle_length = sum(quotas.values())
    for stream, quota in quotas.items():
        served = np.cumsum([entry == stream for entry in sequence])
        assert np.abs(served * cycle_length - quota * slots).max() < cycle_length


@given(st.lists(st.integers(0, 60), min_size=1, max_size=12).filter(any))
@settings(deadline=None)
def test_every_prefix_is_within_one_block_of_target_weights(quotas):
    streams = [stream for stream, _ in mixing.earliest_deadline_first(quotas)]
    assert_within_one_block(streams * 2, dict(enumerate(quotas)))


@given(
    st.lists(st.integers(0, 3) | st.integers(0, 200), max_size=30), st.integers(1, 90)
)
@settings(deadline=None)
def test_chunked_schedule_matches_full_cycle(quotas, chunk_size):
    served, schedule = [0] * len(quotas), []
    for start in range(0, sum(quotas), chunk_size):
        end = min(start + chunk_size, sum(quotas))
        schedule += mixing.earliest_deadline_first(quotas, served, end)
        served = mixing.count_served_blocks(quotas, served, end)
    assert schedule == mixing.earliest_deadline_first(quotas)


def make_single_block_docs(spark, **counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return make_documents(spark, ["x" * 9] * len(sources), source=sources)


def test_mix_preserves_weights_until_a_source_is_exhausted(spark):
    docs = add_conflicting_columns(
        make_single_block_docs(spark, web=200, code=30, books=50, spam=5), "row", "slot"
    )
    quotas = {"web": 5, "code": 3, "books": 2}
    mixed_df = mixing.mix_sources(docs, MixTargets(quotas), block_chars=10)
    sources = [row.source for row in mixed_df.collect()]
    assert mixed_df.columns == docs.columns
    assert_within_one_block(sources, quotas)
    assert sources.count("code") == 30 and "spam" not in sources


def test_small_source_is_repeated_up_to_epoch_limit(spark):
    docs = make_single_block_docs(spark, big=100, small=4)
    mixed_df = mixing.mix_sources(
        docs, MixTargets({"small": 1}, others=1), block_chars=10, epochs=3
    )
    counts_df = mixed_df.groupBy("source", "doc_id").count()
    assert (
        collect_tuples(counts_df, "source", "count")
        == [("big", 1)] * 12 + [("small", 3)] * 4
    )


@pytest.mark.usefixtures("many_partitions")
def test_documents_are_packed_contiguously_and_blocks_meet_deadlines(spark, configure):
    rng = np.random.default_rng(0)
    texts = [None, "", "é" * 3000, "twice", "twice"]
    texts += ["x" * length for length in rng.integers(90, size=400)]
    sources = ["hot"] * 5 + list(rng.choice(["hot", "hot", None, "a", "b"], 400))
    docs = make_documents(
        spark, texts, [None, 1, 2, 3, 3, *range(5, 405)], source=sources
    )
    targets = MixTargets({"hot": 3, None: 2}, others=2)

    def collect_schedule(df):
        schedule_df = mixing.schedule_mix(
            add_conflicting_columns(df, "SLOT", "size"), targets, block_chars=100
        )
        return to_sorted_pandas(schedule_df, "slot", "stream_offset")

    schedule = collect_schedule(docs)
    assert len(schedule) == len(texts) and 0 < schedule.selected.sum() < len(texts)
    assert schedule.selected.is_monotonic_decreasing
    assert (
        (schedule.release <= schedule.slot) & (schedule.slot < schedule.deadline)
    ).all()
    streams = schedule.source.fillna("null").replace("b", "a")
    assert streams.groupby(schedule.slot).nunique().max() == 1
    for _, stream in schedule.groupby(streams):
        sizes = stream.text.fillna("").str.len() + 1
        assert list(stream.stream_offset) == list(sizes.cumsum() - sizes)
        assert list(stream.block_no) == list(stream.stream_offset // 100)
    configure("spark.sql.shuffle.partitions", "3")
    assert collect_schedule(docs.repartition(2)).equals(schedule)


def test_balanced_targets_cap_only_large_sources_and_give_tiny_sources_own_quota(spark):
    tiny_sources = {f"tiny{i}": 1 for i in range(4)}
    docs = make_single_block_docs(spark, hot=60, mid=20, low=16, **tiny_sources)
    targets = mixing.compute_balanced_targets(docs, budget=0.7, block_chars=10)
    assert dict(targets.collect()) == {"hot": 30, "low": 16, "mid": 20, **tiny_sources}


def mix_evenly(docs, block_chars):
    targets = mixing.compute_balanced_targets(docs, block_chars=block_chars)
    return [
        row.source for row in mixing.mix_sources(docs, targets, block_chars).collect()
    ]


@pytest.mark.usefixtures("many_partitions")
def test_long_tail_is_fully_retained_and_lag_is_bounded_per_source(spark):
    tail_sources = {f"small{i}": 1 + i % 3 for i in range(3000)}
    sources = mix_evenly(
        make_single_block_docs(spark, hot=3000, **tail_sources), block_chars=10
    )
    assert Counter(sources) == {"hot": 1200, **tail_sources}
    assert_within_one_block(sources, {"hot": 1200, **tail_sources})


def test_sources_shorter_than_a_block_are_weighted_by_character_count(spark):
    tail_sources = {f"small{i}": 1 for i in range(200)}
    sources = mix_evenly(
        make_single_block_docs(spark, hot=100, **tail_sources), block_chars=100
    )
    assert Counter(sources) == {"hot": 40, **tail_sources}


def test_balanced_mix_is_unchanged_without_broadcast_joins(
    spark, configure, monkeypatch
):
    sources = [None] * 3 + ["a"] * 3 + ["b"] * 3 + ["hot"] * 21
    docs = make_documents(spark, ["x" * 9] * 30, source=sources)
    mixed_sources = mix_evenly(docs, block_chars=10)
    assert Counter(mixed_sources) == {None: 3, "a": 3, "b": 3, "hot": 15}
    monkeypatch.setattr(mixing, "broadcast_if_small", lambda df: df)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "3")
    assert mix_evenly(docs.repartition(2), block_chars=10) == mixed_sources


def test_rare_sources_are_fully_retained_with_large_block_count(spark):
    texts = ["x" * 999] * 300 + [""] * 2
    docs = make_documents(spark, texts, source=["hot"] * 300 + ["rare", None])
    schedule = mixing.schedule_mix(
        docs, mixing.compute_balanced_targets(docs, block_chars=1), block_chars=1
    )
    schedule = schedule.where("selected").collect()
    assert Counter(row.source for row in schedule) == {"hot": 240, "rare": 1, None: 1}
    assert all(row.release <= row.slot < row.deadline for row in schedule)
    assert len({row.slot for row in schedule}) == len(schedule)


@pytest.mark.parametrize("sizes", [{"a": 45, "b": 50, "c": 55}, {"only": 45}])
def test_no_source_is_downsampled_below_smallest_source(spark, sizes):
    sources = mix_evenly(make_single_block_docs(spark, **sizes), block_chars=10)
    assert Counter(sources) == dict.fromkeys(sizes, 45)


def test_empty_corpus_returns_empty_mix(spark):
    assert (
        mix_evenly(make_single_block_docs(spark, web=1).limit(0), block_chars=10) == []
    )


def test_rejects_invalid_quotas():
    for quotas in ({}, {"a": -1, "b": 2}, {"a": mixing.MAX_CYCLE + 1}):
        with pytest.raises(ValueError, match="quotas"):
            MixTargets(quotas)
