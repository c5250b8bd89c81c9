"""Test the compression classifier on held-out texts, using synthetic spam."""

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    collect_records,
    add_conflicting_columns,
    random_words,
)
from tickframe.llm.compression_classifier import fit_classifier


def example(number):
    word_count = 40 + number % 90
    if number % 4:
        return random_text(number, word_count), 1
    return ("$$$ " if number % 8 else " | ").join(random_words(number, word_count)), 0


def make_labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


@pytest.fixture(scope="module")
def corpus(spark):
    texts, labels = zip(*map(example, range(400)))
    return make_documents(spark, texts), labels


@pytest.fixture(scope="module")
def classifier(spark, corpus):
    docs, labels = corpus
    train_labels = [
        *enumerate(labels[:300]),
        (0, 0),
        (301, None),
        (302, 7),
        (None, 1),
        (999, 0),
    ]
    return fit_classifier(
        add_conflicting_columns(docs, "label", "key"), make_labels(spark, train_labels)
    )


def test_held_out_scores_are_accurate_and_calibrated(corpus, classifier):
    docs, labels = corpus
    scored_by_id = collect_by_id(classifier.classify(docs.filter("doc_id >= 300")))
    assert (
        np.mean([row["predicted"] == labels[i] for i, row in scored_by_id.items()])
        >= 0.98
    )
    assert (
        np.mean([(row["score"] - labels[i]) ** 2 for i, row in scored_by_id.items()])
        < 0.02
    )
    filtered_df = classifier.keep_good(docs.filter("doc_id >= 300"))
    assert set(collect_by_id(filtered_df)) == {
        i for i, row in scored_by_id.items() if row["predicted"]
    }


def test_edge_case_rows_are_scored_independently_on_full_text(spark, classifier):
    text_with_spam_suffix = (
        f"{random_text(1, 2000)} {'$$$ '.join(random_words(2, 100_000))}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 2000),
        random_text(1, 2000),
        text_with_spam_suffix,
    ]
    docs = add_conflicting_columns(
        make_documents(spark, texts, [None, *range(len(texts) - 1)]), "SCORE"
    )
    scores = [row["score"] for row in collect_records(classifier.classify(docs))]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[-3] == scores[-2] > 0.5 > scores[-1]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, corpus):
    docs, labels = corpus
    models = [
        fit_classifier(
            partitioned_df,
            make_labels(spark, enumerate(labels)),
            max_texts=4,
            max_bytes=2000,
        )
        for partitioned_df in (docs.coalesce(1), docs.repartition(5))
    ]
    assert models[0] == models[1]
    assert all(0 < len(dictionary) <= 2004 for dictionary in models[0].dictionaries)


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, corpus, known, score):
    docs = corpus[0].limit(5)
    scored_df = fit_classifier(docs, make_labels(spark, known)).classify(docs)
    assert [row["score"] for row in collect_records(scored_df)] == pytest.approx(
        [score] * 5
    )
