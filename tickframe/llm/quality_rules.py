"""Rule-based quality filtering that scans each text only once.

The *rule results* hold each document's metrics and one failure bit per rule. A *policy* is a
versioned set of rules. Applying a policy, comparing policies and running rule ablations are bitwise
operations on the rule results and never rescan the text.
"""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tickframe.llm import arrays
from tickframe.llm.frames import sanitized_text

# Failure condition for each rule. A rule's position sets its bit, so add new rules at the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_noise": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "few_real_words": "100 * n_letter_words < 80 * n_words",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "broken_encoding": "100 * n_broken_chars > word_chars",
}

# Regex patterns for the metrics that count matching characters, words and lines.
_CHAR_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_broken_chars": r"[\x00-\x08\x0E-\x1F\x{FFFD}]",
}
_WORD_PATTERNS = {
    "n_letter_words": r"\pL",
    "n_capital_words": r"^\PL*(\p{Lu}\PL*){2,}$",
}
_LINE_PATTERNS = {
    "n_bullet_lines": r"^\s*[-*•]\s",
    "n_ellipsis_lines": r"(\.\.\.|…)\s*$",
}

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_top_word",
    *_CHAR_PATTERNS,
    *_WORD_PATTERNS,
    "n_lines",
    "n_dup_lines",
    *_LINE_PATTERNS,
)


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class FilterPolicy:
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerance`` ``minor`` rules."""

    version: str
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 1

    def keeps(self, failed_bits: Column) -> Column:
        """Return whether a document with the given failure bitmask passes this policy."""
        n_minor = bit_count(failed_bits.bitwiseAND(rule_mask(self.minor)))
        return (failed_bits.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            n_minor <= self.tolerance
        )

    def decisive_bits(self, failed_bits: Column) -> Column:
        """Return the bitmask of rules whose individual removal would reverse a rejection."""
        bits = (rule_mask([rule]) for rule in self.fatal + self.minor)
        decisive = (
            self.keeps(failed_bits.bitwiseAND(~bit)).cast("bigint") * bit
            for bit in bits
        )
        return when(self.keeps(failed_bits), 0).otherwise(
            reduce(operator.add, decisive, lit(0))
        )

    def verdict(self) -> Column:
        """Return whether a result row passes, or null if it predates any of this policy's rules."""
        required_bits = rule_mask(self.fatal + self.minor)
        is_current = col("evaluated_bits").bitwiseAND(required_bits) == required_bits
        return when(is_current, self.keeps(col("failed_bits")))


BASE_POLICY = FilterPolicy("v1", fatal=("too_few_words", "repeated_phrases"))
STANDARD_POLICY = FilterPolicy(
    "v2",
    fatal=(
        *BASE_POLICY.fatal,
        "symbol_noise",
        "repeated_lines",
        "shouting",
        "broken_encoding",
    ),
    minor=(
        "odd_word_length",
        "few_real_words",
        "one_word_dominates",
        "bullet_list",
        "cut_off_lines",
    ),
)
STRICT_POLICY = FilterPolicy("v3", fatal=STANDARD_POLICY.fatal + STANDARD_POLICY.minor)


def _factorize_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode pairs of 32-bit values as zero-based ids in sorted order, and count each id."""
    pairs = first.astype(np.int64) << 32 | second
    return np.unique(pairs, return_inverse=True, return_counts=True)[1:]


def _sum_per_text(
    text_ids: np.ndarray, values: np.ndarray | pa.Array, n_texts: int
) -> np.ndarray:
    return np.bincount(text_ids, np.asarray(values), n_texts).astype(np.int64)


def _measure_words(texts: pa.Array) -> dict[str, np.ndarray]:
    vocab, vocab_ids, words_per_text = arrays.split_words(texts)
    text_ids = arrays.lengths_to_run_ids(words_per_text)
    word_ids, word_counts = _factorize_pairs(text_ids, vocab_ids)
    trigram_ids, trigram_counts = _factorize_pairs(
        _factorize_pairs(word_ids[:-2], word_ids[1:-1])[0], word_ids[2:]
    )
    # Word ids are unique to each text, so a trigram that crosses a text boundary never repeats.
    repeat_starts = np.flatnonzero(trigram_counts[trigram_ids] > 1)
    in_repeat = np.zeros(len(vocab_ids), bool)
    in_repeat[np.add.outer(repeat_starts, np.arange(3))] = True
    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(n_top_word, text_ids, word_counts[word_ids])

    word_metrics = {
        "word_chars": pc.utf8_length(vocab),
        **{
            name: pc.count_substring_regex(vocab, regex)
            for name, regex in _CHAR_PATTERNS.items()
        },
        **{
            name: pc.match_substring_regex(vocab, regex)
            for name, regex in _WORD_PATTERNS.items()
        },
    }
    return {
        "n_words": words_per_text,
        "n_repeat_words": _sum_per_text(text_ids, in_repeat, len(texts)),
        "n_top_word": n_top_word,
        **{
            name: _sum_per_text(text_ids, values.take(vocab_ids), len(texts))
            for name, values in word_metrics.items()
        },
    }


def _measure_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    has_word = np.asarray(
        pc.match_substring_regex(lines_by_text.flatten(), r"[^\x20\x09-\x0D]")
    )
    lines = lines_by_text.flatten().filter(has_word)
    text_ids = arrays.lengths_to_run_ids(
        pc.list_value_length(lines_by_text).to_numpy()
    )[has_word]
    line_ids, _ = _factorize_pairs(
        text_ids, lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(line_ids, return_index=True)[1]] = False
    line_metrics = {
        "n_lines": np.ones(len(lines)),
        "n_dup_lines": is_duplicate,
        **{
            name: pc.match_substring_regex(lines, regex)
            for name, regex in _LINE_PATTERNS.items()
        },
    }
    return {
        name: _sum_per_text(text_ids, values, len(texts))
        for name, values in line_metrics.items()
    }


def _measure_texts(texts: pa.Array) -> pa.Array:
    chunks = (texts[rows] for rows in arrays.chunk_texts(texts))
    chunk_metrics = [_measure_words(chunk) | _measure_lines(chunk) for chunk in chunks]
    columns = [
        np.concatenate([metrics[name] for metrics in chunk_metrics])
        for name in MEASUREMENTS
    ]
    return pa.StructArray.from_arrays(columns, MEASUREMENTS)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``MEASUREMENTS``, ``failed_bits`` and ``evaluated_bits`` per document.

    Words are split on ASCII whitespace (space, and tab through carriage return). Lines are split on
    line feeds, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an earlier
    line, and ``n_repeat_words`` counts words in a trigram that occurs more than once in the text.
    Null and empty texts have all metrics 0 and fail only ``too_few_words``. Duplicate rows are
    preserved, other columns are dropped, and no shuffle is needed.
    """
    metrics_udf = arrow_udf(
        _measure_texts, ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    )
    bits = (
        expr(condition).cast("bigint") * rule_mask([rule])
        for rule, condition in RULES.items()
    )
    return (
        docs.select("doc_id", metrics_udf(sanitized_text()).alias("measured"))
        .select("doc_id", "measured.*")
        .withColumn("failed_bits", reduce(operator.add, bits))
        .withColumn("evaluated_bits", lit(rule_mask(RULES)).cast("bigint"))
    )


def apply_policy(
    rule_results: DataFrame, policy: FilterPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version that produced it, and the ``failed_rules``."""
    mask_failed_bits = col("failed_bits").bitwiseAND
    failed_rule_names = [
        when(mask_failed_bits(rule_mask([rule])) != 0, rule) for rule in RULES
    ]
    return rule_results.withColumns(
        {
            "kept": policy.verdict(),
            "policy": lit(policy.version),
            "failed_rules": array_compact(array(*failed_rule_names)),
        }
    )


def _aggregate_by_bitmask(rule_results: DataFrame) -> DataFrame:
    """Count documents and words per bitmask combination, which is all the reports need."""
    return rule_results.groupBy("failed_bits", "evaluated_bits").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def _sum_if(column: str, condition: Column) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def rule_ablation(
    rule_results: DataFrame, policy: FilterPolicy = STANDARD_POLICY
) -> DataFrame:
    """Count the documents that fail each rule and those recovered by dropping it from ``policy``.

    ``always_with_bits`` marks the other rules that fail whenever this one does, making it
    redundant; it is null if the rule never fails. Rows that predate any policy rule are excluded.
    """
    failed_bits = col("failed_bits")
    bit = col("bit")
    rules = [
        struct(lit(r).alias("rule"), lit(rule_mask([r])).alias("bit")) for r in RULES
    ]
    fails_rule = failed_bits.bitwiseAND(bit) != 0
    other_failed_bits = failed_bits.bitwiseAND(bitwise_not(bit))
    is_recovered = policy.decisive_bits(failed_bits).bitwiseAND(bit) != 0
    return (
        _aggregate_by_bitmask(rule_results)
        .filter(policy.verdict().isNotNull())
        .select("*", inline(array(*rules)))
        .groupBy("rule")
        .agg(
            _sum_if("n_docs", fails_rule).alias("n_failed"),
            _sum_if("n_docs", is_recovered).alias("n_rescued"),
            _sum_if("n_words", is_recovered).alias("words_rescued"),
            bit_and(when(fails_rule, other_failed_bits)).alias("always_with_bits"),
        )
    )


def compare_policies(
    rule_results: DataFrame,
    policies: Sequence[FilterPolicy] = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY),
) -> DataFrame:
    """Count documents and words per combination of outcomes, with one column per policy version."""
    return (
        _aggregate_by_bitmask(rule_results)
        .groupBy(*(policy.verdict().alias(policy.version) for policy in policies))
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_words").alias("n_words"))
    )
