"""Test the predefined corpus plans and the corpus pipeline on sample and empty tables."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    replace_words,
    random_text,
    collect_records,
    add_conflicting_columns,
)
from tests.llm.test_quality_rules import reference_metrics
from tests.llm.test_repeats import brute_force_remove_repeats
from tickframe.llm import plans, plans_sql
from tickframe.llm.__main__ import main
from tickframe.runtime import materialize


@pytest.fixture(scope="module")
def sample(sample_root):
    return str(sample_root / "sf0.001")


def read_column_by_id(data_dir, table, column):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def test_nearest_embeddings_match_reference_sql(spark, sample):
    actual = plans.nearest_embeddings(spark, sample).toArrow()
    assert_same_rows(actual, run_sql(sample, plans_sql.NEAREST_EMBEDDINGS))


def test_kept_byte_digests_match_brute_force(spark, sample):
    texts = read_column_by_id(sample, "documents", "text")
    rows = collect_by_id(plans.repeated_passages(spark, sample))
    for doc_id, (kept_bytes, n_spans) in zip(
        texts, brute_force_remove_repeats(texts.values(), 200), strict=True
    ):
        assert (rows[doc_id]["kept_sha256"], rows[doc_id]["n_spans"]) == (
            sha256(kept_bytes),
            n_spans,
        )


def test_token_digests_match_reference_tokenizer(spark, sample, library_encoding):
    rows = collect_by_id(plans.token_round_trip(spark, sample))
    for doc_id, text in read_column_by_id(sample, "documents", "text").items():
        token_ids = library_encoding.encode_ordinary(text)
        digests = sha256(",".join(map(str, token_ids)).encode()), sha256(text.encode())
        assert tuple(rows[doc_id].values()) == (doc_id, len(token_ids), *digests)


def test_rules_keep_good_documents_and_reject_bad_ones(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    rows = collect_by_id(plans.rule_verdicts(spark, data_dir))
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        metrics = reference_metrics(text)
        base_failed = (
            metrics["n_words"] < 50
            or 2 * metrics["n_repeat_words"] > metrics["n_words"]
        )
        assert (metrics | {"base_failed": base_failed}).items() <= rows[doc_id].items()
        assert not (base_failed and rows[doc_id]["kept"])
    labels = read_column_by_id(data_dir, "labels", "quality").items()
    matches = [
        rows[i]["kept"] == label for i, label in labels if not rows[i]["base_failed"]
    ]
    assert np.mean(matches) > 0.95


def test_quality_scores_predict_held_out_labels(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    rows = collect_by_id(plans.quality_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % i) % 3 == 1) for i, row in rows.items()
    )
    labels = read_column_by_id(data_dir, "labels", "quality").items()
    matches = [
        rows[i]["predicted"] == label for i, label in labels if rows[i]["held_out"]
    ]
    assert np.mean(matches) > 0.95


def test_cli_writes_plan_output(spark, sample, tmp_path):
    main(["source_mix", sample, f"{tmp_path}/mix"])
    rows = collect_by_id(spark.read.parquet(f"{tmp_path}/mix"))
    assert rows.keys() == read_column_by_id(sample, "documents", "text").keys()


def write_tables(data_dir, texts=(), qualities=()):
    ids = pa.array(range(len(texts)), pa.int64())
    texts = pa.array(texts, pa.string())
    vectors = pa.array([], pa.list_(pa.float32()))
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": texts,
            "source": texts,
            "n_chars": ids,
        },
        "labels": {"doc_id": ids, "quality": pa.array(qualities, pa.int32())},
        "embeddings": {"vec_id": ids[:0], "embedding": vectors},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.usefixtures("tokenizer_dir")
def test_empty_tables_produce_no_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    jobs = (corpus_pipeline.run, *plans.PLANS)
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, data_dir).collect(), jobs))


def test_each_pipeline_stage_produces_expected_output(
    spark, tmp_path, library_encoding
):
    good_texts = [random_text(seed, 80) for seed in range(60)]
    spam_texts = [random_text(seed, 80).replace(" ", "$$$ ") for seed in range(60, 120)]
    data_dir = write_tables(tmp_path, good_texts + spam_texts, [1] * 60 + [0] * 60)

    original = random_text(200, 150)
    passage = random_text(201, 60)
    texts = [
        random_text(202, 80).replace(" ", "$$$ "),
        original,
        original,
        replace_words(original, 1, 1),
    ]
    texts += [f"{random_text(seed, 100)} {passage}" for seed in (203, 204)]
    texts += [*(random_text(seed, 300) for seed in range(300, 360)), *EDGE_CASE_TEXTS]
    sources = ["rare"] * 20 + ["hot"] * 46 + [None] * len(EDGE_CASE_TEXTS)
    docs = make_documents(spark, texts, lang=[None] * len(texts), source=sources)
    docs = add_conflicting_columns(
        docs.withColumn("n_chars", length("text").cast("long")), "score", "row"
    )
    docs = docs.union(docs.filter("doc_id = 10"))

    stage_outputs, dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == dtypes
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append(
            collect_records(docs.filter("doc_id < 66").orderBy("doc_id"))
        )
    classified, deduplicated, stripped, mixed, tokenized = (
        [row["doc_id"] for row in rows] for rows in stage_outputs
    )

    assert classified == sorted([*range(1, 66), 10])
    assert deduplicated == stripped == [1, *range(4, 66)]
    assert [
        row["doc_id"] for row in stage_outputs[2] if row["text"] != texts[row["doc_id"]]
    ] == [4, 5]
    assert all(
        passage not in row["text"] and len(row["text"]) == row["n_chars"]
        for row in stage_outputs[2]
    )
    assert mixed[:17] == stripped[:17] and 45 < len(mixed) < 60 and tokenized == mixed
    for before, after in zip(stage_outputs[3], stage_outputs[4], strict=True):
        assert after["token_ids"] == library_encoding.encode_ordinary(before["text"])
        assert after["round_trips"]
