"""Test the Pitman-Yor sampler against exact enumeration, and the model on counts and held-out text."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    collect_records,
    add_conflicting_columns,
)
from tickframe.llm import lm_scoring, parcels, pitman_yor, seating
from tickframe.llm.lm_scoring import score_documents
from tickframe.llm.pitman_yor import PitmanYor

SHORT_CHAIN_CONFIG = PitmanYor(strength=2.0, root_strength=2.0, burn_in=1, n_samples=2)
WORDS = [f"w{i}" for i in range(12)]


def seatings(customers):
    """Return the table sizes of every seating arrangement of `customers` distinguishable customers."""
    if not customers:
        return [()]
    return [
        (*sizes[:idx], sum(sizes[idx : idx + 1]) + 1, *sizes[idx + 1 :])
        for sizes in seatings(customers - 1)
        for idx in range(len(sizes) + 1)
    ]


def test_sampler_converges_to_exact_posterior():
    customers = (4, 3)
    parent_probs = np.array([0.3, 0.05])
    discount = 0.6
    strength = 1.5
    exact = np.zeros((5, 4))
    for tables in product(*map(seatings, customers)):
        counts = tuple(map(len, tables))
        new_table_weight = math.prod(
            strength + discount * i for i in range(sum(counts))
        )
        existing_table_weight = math.prod(
            i - discount for size in sum(tables, ()) for i in range(1, size)
        )
        exact[counts] += (
            new_table_weight * existing_table_weight * (parent_probs**counts).prod()
        )

    rng, n_chains = np.random.default_rng(0), 40_000
    tables = np.ones((n_chains, 2), int)
    for _ in range(12):
        aux_variables = seating.sample_auxiliary_variables(
            tables.sum(axis=1), discount, strength, rng
        )
        table_weights = np.outer(aux_variables, parent_probs).ravel()
        tables = seating.sample_table_counts(
            np.tile(customers, n_chains), table_weights, discount, rng
        )
        tables = tables.reshape(n_chains, 2)
    sampled = np.zeros_like(exact)
    np.add.at(sampled, tuple(tables.T), 1 / n_chains)
    np.testing.assert_allclose(sampled, exact / exact.sum(), atol=0.01)


@pytest.mark.parametrize("discount", [0.3, 0.85])
@pytest.mark.parametrize("pull", [0.01, 3.0, 200.0, 5000.0])
def test_large_count_approximation_is_close_to_exact_conditional(discount, pull):
    n_customers = seating.MAX_EXACT_CUSTOMERS + 1
    counts = np.arange(n_customers + 1)
    log_weights = seating.log_stirling_numbers(n_customers, discount)[
        n_customers
    ] + counts * np.log(pull)
    exact = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = exact @ counts
    std = np.sqrt(exact @ (counts - mean) ** 2)
    rng = np.random.default_rng(0)
    samples = seating.sample_table_counts(
        np.full(5000, n_customers), np.full(5000, pull), discount, rng
    )
    assert abs(samples.mean() - mean) < 0.3 * std
    assert samples.std() == pytest.approx(std, rel=0.15)


def test_sampler_handles_huge_counts_in_bounded_memory():
    rng = np.random.default_rng(0)
    assert (
        1
        < seating.sample_table_counts(np.array([10**12]), np.array([1e6]), 0.85, rng)[0]
        < 10**7
    )


def generate_markov_text(seed, length):
    """Generate text from a Markov chain in which each word has two possible successors."""
    steps = np.random.default_rng(seed).choice([1, 5], length)
    return " ".join(WORDS[i % len(WORDS)] for i in np.cumsum(steps))


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.fixture(scope="module")
def corpus(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        "W1 w1",
        "w0",
        *(generate_markov_text(seed, 80) for seed in range(40)),
    ]
    train_texts.append(generate_markov_text(99, 30_000))
    held_out_texts = [
        generate_markov_text(100, 500),
        "never seen",
        "",
        "école ÉCOLE IT'S",
    ]
    texts = train_texts + held_out_texts
    docs = add_conflicting_columns(
        make_documents(spark, texts), "held_out", "score", "shard"
    )
    scores = collect_by_id(
        score_documents(
            docs, col("doc_id") >= len(train_texts), SHORT_CHAIN_CONFIG, 4000
        )
    )
    held_out_scores = {
        text: scores[i] for i, text in enumerate(held_out_texts, len(train_texts))
    }
    return docs, train_texts, held_out_scores, scores


def test_token_counts_and_base_scores_match_reference(corpus):
    docs, train_texts, _, scores = corpus
    counts = Counter(token for text in train_texts for token in tokenize(text))
    for doc in collect_records(docs):
        row, token_counts = scores[doc["doc_id"]], [
            counts[token] for token in tokenize(doc["text"])
        ]
        base_score = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (row["train_tokens"], row["base_score"]) == (
            counts.total(),
            pytest.approx(base_score),
        )
        assert row["perplexity"] == pytest.approx(
            10 ** (-row["score"] / row["n_tokens"])
        )


def test_held_out_perplexity_is_close_to_source_perplexity(corpus):
    _, _, held_out_scores, _ = corpus
    assert 1.95 < held_out_scores[generate_markov_text(100, 500)]["perplexity"] < 2.1
    assert held_out_scores["never seen"]["perplexity"] > 100


def test_scores_do_not_depend_on_partitioning_or_wave_count(corpus):
    docs, train_texts, _, scores = corpus
    is_held_out = col("doc_id") >= len(train_texts)
    rescored_df = score_documents(
        docs.repartition(3), is_held_out, SHORT_CHAIN_CONFIG, 4000, n_waves=1
    )
    assert collect_by_id(rescored_df) == scores


def test_messages_are_shuffled_but_model_shards_are_not(spark, monkeypatch, capsys):
    shuffle_counts = {}

    def deliver_and_count_shuffles(shards, received, handle, schema):
        result = parcels.deliver(shards, received, handle, schema)
        result.explain()
        shuffle_counts[handle.func.__name__] = capsys.readouterr().out.count("Exchange")
        return result

    for module in (lm_scoring, pitman_yor):
        monkeypatch.setattr(module, "deliver", deliver_and_count_shuffles)
    docs = make_documents(spark, ["a b", "a b", None, ""], [1, 1, 2, None])
    model = PitmanYor(burn_in=1, n_samples=1)
    rows = collect_records(score_documents(docs, lit(False), model, n_waves=2))
    assert sorted(row["n_known"] for row in rows) == [1, 1, 3, 3]
    steps = ("_seat_contexts", "_seat_root", "_answer_pairs", "_answer_words")
    assert [shuffle_counts.get(step) for step in steps] == [1, 1, 1, 1]


def test_scores_match_closed_form_when_seating_is_unique(spark):
    model = PitmanYor(0.5, 1.0, 0.25, 3.0, burn_in=1, n_samples=1)
    docs = make_documents(spark, ["a b", "a b", "b c"], [None, 1, 1])
    rows = collect_records(score_documents(docs, col("doc_id") > 0, model, n_waves=1))
    p_unknown = (3 + 0.25 * 3) / 4 / (3 + 3)
    p_known = (1 - 0.25) / (3 + 3) + p_unknown
    p_seen_bigram = (1 - 0.5 + 1.5 * p_known) / 2
    p_unseen_bigram = 1.5 * p_known / 2
    assert (
        3 * p_known + p_unknown
        == p_seen_bigram + 2 * p_unseen_bigram + 1.5 * p_unknown / 2
        == 1
    )
    expected = [
        p_unseen_bigram * (1.5 * p_unknown / 2) * p_known,
        p_seen_bigram**3,
        p_seen_bigram**3,
    ]
    assert sorted(10 ** row["score"] for row in rows) == pytest.approx(expected)


def test_all_words_are_unknown_without_training_data(spark):
    model = PitmanYor(burn_in=1, n_samples=1)
    (row,) = collect_records(
        score_documents(make_documents(spark, ["a b"]), lit(True), model, n_waves=1)
    )
    assert (row["n_known"], row["base_score"], row["score"]) == (0, 0, 0)
