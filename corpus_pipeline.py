"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tickframe.llm import bpe, mixing, near_duplicates, plans, repeats
from tickframe.llm.frames import sanitized_text
from tickframe.runtime import Workspace, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the compression classifier scores below 0.5."""
    return plans.fit_quality_classifier(spark, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all 200-byte repeats, drop documents left empty, and recompute ``n_chars``."""
    return repeats.strip_repeats_from_text(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and interleave sources as evenly as possible, keeping at least 80% of the text."""
    return mixing.mix_sources(docs, mixing.compute_balanced_targets(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trips`` decoding check."""
    vocabulary = bpe.read_vocabulary(plans.VOCABULARY_FILE)
    return (
        bpe.round_trip(docs, vocabulary)
        .withColumn("n_tokens", size("token_ids").cast("bigint"))
        .withColumn("round_trips", col("decoded") == sanitized_text().cast("binary"))
        .drop("text", "decoded")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = plans.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace() as workspace:
        for _, stage in upstream_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
