"""Predefined corpus pipelines. Each takes a SparkSession and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality)
and ``embeddings`` (vec_id, embedding). Vocabularies are looked up in ``$TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from tickframe.llm import bpe, mixing, quality_rules
from tickframe.llm.compression_classifier import CompressionClassifier, fit_classifier
from tickframe.llm.frames import in_fold
from tickframe.llm.hamming_search import nearest_codes, sign_code
from tickframe.llm.lm_scoring import score_documents
from tickframe.llm.near_duplicates import near_duplicate_classes
from tickframe.llm.repeats import remove_repeats
from tickframe.llm.token_attribution import attribute_tokens, with_paragraph_sections
from tickframe.runtime import materialize

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _label_is_held_out() -> Column:
    return in_fold(1, n_folds=3)


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> CompressionClassifier:
    """Fit the classifier on the quality labels, holding out a third for validation."""
    labels = read_table(spark, data_dir, "labels").filter(~_label_is_held_out())
    labels = labels.select("doc_id", col("quality").alias("label"))
    return fit_classifier(read_table(spark, data_dir), labels)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors of every 100th embedding by Hamming distance of sign bits."""
    codes = read_table(spark, data_dir, "embeddings").select(
        "vec_id", sign_code(col("embedding")).alias("code")
    )
    codes = materialize(codes)
    queries = codes.filter(col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return nearest_codes(codes, queries, k=10)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte repeats and return per-document counts and a digest of the remaining text."""
    return remove_repeats(read_table(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality and flag the held-out fold."""
    scored = fit_quality_classifier(spark, data_dir).classify(
        read_table(spark, data_dir)
    )
    return scored.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return near_duplicate_classes(read_table(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_table(spark, data_dir), bpe.read_vocabulary(VOCABULARY_FILE)
    )
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the rule results and apply the base and standard policies to each document."""
    rule_results = materialize(
        quality_rules.evaluate_rules(read_table(spark, data_dir))
    )
    return quality_rules.apply_policy(
        rule_results, quality_rules.STANDARD_POLICY
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.verdict()).alias("base_failed"),
        "kept",
        "policy",
        "failed_bits",
        quality_rules.STANDARD_POLICY.decisive_bits(col("failed_bits")).alias(
            "decisive_bits"
        ),
    )


def rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule's failures and what dropping it from the standard policy would recover."""
    return quality_rules.rule_ablation(
        quality_rules.evaluate_rules(read_table(spark, data_dir))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents in the most balanced source mix that uses at least 80% of the text."""
    docs = read_table(spark, data_dir).select("doc_id", "source", "text")
    return mixing.schedule_mix(docs, mixing.compute_balanced_targets(docs)).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on six of seven folds."""
    return score_documents(read_table(spark, data_dir), held_out=in_fold(2, n_folds=7))


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's paragraphs and in the breaks between them."""
    docs = with_paragraph_sections(read_table(spark, data_dir))
    return attribute_tokens(docs, bpe.read_vocabulary(VOCABULARY_FILE))


PLANS = (
    quality_scores,
    rule_verdicts,
    rule_ablation,
    language_model_scores,
    near_duplicates,
    repeated_passages,
    source_mix,
    token_round_trip,
    paragraph_token_counts,
    nearest_embeddings,
)
