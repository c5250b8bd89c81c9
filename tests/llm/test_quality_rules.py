"""Test quality rule metrics against a Python reference, along with filter policies and ablations."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    collect_records,
    add_conflicting_columns,
    random_words,
)
from tickframe.llm import quality_rules as rules

# For each rule, a synthetic text that fails only that rule.
FAILING_TEXTS = {
    "too_few_words": random_text(1, 49),
    "repeated_phrases": f"{random_text(2, 30)} {random_text(2, 30)}",
    "symbol_noise": "## ".join(random_words(3, 60)),
    "repeated_lines": "\n".join(
        f"{random_text(seed, 8)}\nmenu" for seed in range(10, 20)
    ),
    "odd_word_length": " ".join(word * 3 for word in random_words(4, 60)),
    "few_real_words": " ".join(
        f"{word} {i}" for i, word in enumerate(random_words(5, 40))
    ),
    "shouting": random_text(6, 60).upper(),
    "one_word_dominates": " buy ".join(random_words(7, 40)),
    "bullet_list": "\n".join(f"• {random_text(seed, 8)}" for seed in range(20, 30)),
    "cut_off_lines": "\n".join(f"{random_text(seed, 8)}..." for seed in range(30, 40)),
    "broken_encoding": random_text(8, 60).replace("é", "\ufffd"),
}


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_metrics_match_reference(spark):
    rng = np.random.default_rng(0)
    fragments = ["a", "a ", "b ", "é#", "\n", "\r\n", " ", "\u00a0"]
    fuzz_texts = ["".join(rng.choice(fragments, rng.integers(30))) for _ in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *["a a"] * 3,
        *fuzz_texts,
        *FAILING_TEXTS.values(),
        random_text(9, 150_000),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, texts).coalesce(2), "n_words", "measured"
    )
    results = collect_by_id(rules.evaluate_rules(docs))
    for doc_id, text in enumerate(texts):
        assert reference_metrics(text).items() <= results[doc_id].items(), text


@pytest.fixture(scope="module")
def ledger(spark):
    two_minor_failures = FAILING_TEXTS["bullet_list"].replace("\n", "...\n")
    texts = [
        *FAILING_TEXTS.values(),
        random_text(0, 50),
        two_minor_failures,
        FAILING_TEXTS["repeated_phrases"].upper(),
        None,
    ]
    return spark.createDataFrame(
        rules.evaluate_rules(make_documents(spark, texts)).toArrow()
    )


def test_each_rule_sets_a_distinct_bit(ledger):
    results = collect_by_id(rules.apply_policy(ledger))
    assert list(FAILING_TEXTS) == list(rules.RULES)
    for bit, rule in enumerate(FAILING_TEXTS):
        assert (results[bit]["failed_rules"], results[bit]["failed_bits"]) == (
            [rule],
            1 << bit,
        )
        assert results[bit]["kept"] == (rule in rules.STANDARD_POLICY.minor)
    assert [results[doc_id]["kept"] for doc_id in (11, 12, 13)] == [True, False, False]
    assert results[14]["failed_rules"] == ["too_few_words"]


def test_ablation_matches_reapplying_policy_without_rule(ledger):
    def count_kept(excluded_rule):
        failures = [set(row["failed_rules"]) - {excluded_rule} for row in results]
        fatal = set(rules.STANDARD_POLICY.fatal)
        minor = set(rules.STANDARD_POLICY.minor)
        return sum(
            not failed & fatal and len(failed & minor) <= 1 for failed in failures
        )

    results = collect_records(rules.apply_policy(ledger))
    report = {row["rule"]: row for row in collect_records(rules.rule_ablation(ledger))}
    for rule in rules.RULES:
        assert report[rule]["n_rescued"] == count_kept(rule) - count_kept(None)
        assert report[rule]["n_failed"] == sum(
            rule in row["failed_rules"] for row in results
        )
    uppercase_rule_row = (
        rules.rule_ablation(ledger.filter("doc_id = 13"))
        .filter("rule = 'shouting'")
        .first()
    )
    assert uppercase_rule_row.always_with_bits == rules.rule_mask(["repeated_phrases"])


def test_compare_policies_counts_outcomes_and_returns_null_for_unevaluated_rules(
    ledger,
):
    comparison = rules.compare_policies(ledger.union(ledger)).drop("n_words").collect()
    assert sorted(comparison) == [
        (False, False, False, 8),
        (True, False, False, 10),
        (True, True, False, 10),
        (True, True, True, 2),
    ]
    partially_evaluated_df = ledger.filter("doc_id = 11").withColumn(
        "evaluated_bits", lit(0b11)
    )
    assert rules.compare_policies(partially_evaluated_df).first()[:3] == (
        True,
        None,
        None,
    )
