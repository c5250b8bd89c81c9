"""Text quality classifier that compares compressed sizes under two Zstandard dictionaries."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length, xxhash64

from tickframe.llm.frames import row_key, text_bytes
from tickframe.operators.ordering import top_per_key

_COMPRESSION_LEVEL = 3
_N_FOLDS = 4
# Compress chunks independently; otherwise a long text would act as its own dictionary.
_CHUNK_BYTES = 1024


def _build_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw texts on failure (e.g. too few samples)."""
    try:
        return zstandard.train_dictionary(
            size, list(texts), k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join([b"", *texts])


def _split_chunks(text: bytes) -> Iterator[memoryview]:
    view = memoryview(text)
    size = len(text)
    n_chunks = len(text) // _CHUNK_BYTES + 1
    return (
        view[size * i // n_chunks : size * (i + 1) // n_chunks] for i in range(n_chunks)
    )


def _compressed_sizes(dictionary: bytes, texts: Iterable[bytes]) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
    sizes = (
        sum(map(len, map(compressor.compress, _split_chunks(text)))) for text in texts
    )
    return np.fromiter(sizes, float)


def _compression_margins(
    dictionaries: Sequence[bytes], texts: Sequence[bytes]
) -> np.ndarray:
    """Return the bytes the good dictionary saves over the bad one, divided by the sum of sizes."""
    bad_sizes, good_sizes = (
        _compressed_sizes(dictionary, texts) for dictionary in dictionaries
    )
    return (bad_sizes - good_sizes) / (bad_sizes + good_sizes)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on Platt's smoothed targets and return its slope and intercept."""
    n_good = np.count_nonzero(labels)
    n_bad = np.count_nonzero(labels == 0)
    targets = np.where(labels, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(coefs: np.ndarray) -> float:
        return weights @ (np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    coefs = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(design @ coefs)
        hessian = (design.T * (weights * probs * (1 - probs))) @ design
        step = np.linalg.pinv(hessian) @ (design.T @ (weights * (probs - targets)))
        coefs = min((coefs - step / 2**halvings for halvings in range(8)), key=loss)
    return coefs


@dataclass(frozen=True)
class CompressionClassifier:
    """Quality model with (bad, good) compression dictionaries and Platt scaling coefficients."""

    dictionaries: tuple[bytes, bytes]
    slope: float
    intercept: float

    def probability(self, text: Column) -> Column:
        """Return the probability that each text in a binary column is of good quality."""

        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            margins = _compression_margins(
                self.dictionaries, [text.as_buffer() for text in texts]
            )
            return pa.array(_sigmoid(self.slope * margins + self.intercept))

        return predict_proba(text)

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` in [0, 1] and a ``predicted`` label: 1 if ``score >= 0.5``, else 0.

        Scores the full text, uses no other columns, and does not trigger a shuffle. Null and empty
        texts have a margin of 0.
        """
        scored = docs.withColumn("score", self.probability(text_bytes()))
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return docs.filter(self.probability(text_bytes()) >= threshold)


def _sample_by_label(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> tuple[list[bytes], np.ndarray, dict[int, int]]:
    """Return a hash-based stratified sample of full texts, their labels, and total class counts."""
    doc_sizes = docs.select(
        "doc_id", row_key().alias("key"), length(text_bytes()).alias("size")
    )
    valid_labels = labels.filter(col("label").cast("double").isin(0, 1))
    valid_labels = valid_labels.select("doc_id", col("label").cast("int")).distinct()
    labelled = doc_sizes.join(valid_labels, "doc_id").distinct()
    sort_keys = [xxhash64("key"), "key"]
    cumulative_window = Window.partitionBy("label").orderBy("rank_no")
    sampled_keys = (
        top_per_key(
            labelled.filter(col("size") <= max_bytes), ["label"], sort_keys, max_texts
        )
        .withColumn("bytes_so_far", F.sum("size").over(cumulative_window))
        .filter(col("bytes_so_far") <= max_bytes)
        .join(labelled.groupBy("label").count(), "label")
        .select("key", "label", "count")
    )
    sample = (
        docs.select(row_key().alias("key"), text_bytes().alias("text"))
        .join(broadcast(sampled_keys), "key")
        .distinct()
        .toArrow()
        .sort_by([("text", "ascending"), ("label", "ascending")])
    )
    class_counts = dict(
        zip(sample["label"].to_pylist(), sample["count"].to_pylist(), strict=True)
    )
    return sample["text"].to_pylist(), sample["label"].to_numpy(), class_counts


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 1000,
    max_bytes: int = 16 << 20,
    dictionary_bytes: int = 1 << 16,
) -> CompressionClassifier:
    """Train on ``docs`` joined to ``labels`` on ``doc_id``, where ``label`` is 1 (good) or 0 (bad).

    Samples at most ``max_texts`` full texts and ``max_bytes`` bytes per class. Platt scaling is
    fitted on out-of-fold margins, reweighted to the original class proportions. Duplicate texts
    share a fold to prevent leakage. Null and other labels are ignored. If either class is missing,
    every text is scored with the smoothed prior of the good class, or 0.5 if both are missing.
    """
    texts, sample_labels, class_counts = _sample_by_label(
        docs, labels, max_texts, max_bytes
    )
    if len(class_counts) < 2:
        odds = (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
        return CompressionClassifier((b"", b""), 0.0, float(np.log(odds)))

    hashes = np.array([xxhash.xxh32_intdigest(text) for text in texts])
    hash_order = np.argsort(hashes, kind="stable")

    def select_texts(mask: np.ndarray) -> list[bytes]:
        return [texts[row] for row in hash_order if mask[row]]

    def train_dictionaries(mask: np.ndarray) -> tuple[bytes, bytes]:
        bad = select_texts(mask & (sample_labels == 0))
        good = select_texts(mask & (sample_labels == 1))
        return _build_dictionary(bad, dictionary_bytes), _build_dictionary(
            good, dictionary_bytes
        )

    margins = np.zeros(len(texts))
    for fold in range(_N_FOLDS):
        held_out = hashes % _N_FOLDS == fold
        rows = hash_order[held_out[hash_order]]
        margins[rows] = _compression_margins(
            train_dictionaries(~held_out), select_texts(held_out)
        )
    weights = (
        np.array([class_counts[0], class_counts[1]]) / np.bincount(sample_labels)
    )[sample_labels]
    slope, intercept = _fit_platt_scaling(margins, sample_labels, weights).tolist()
    return CompressionClassifier(
        train_dictionaries(np.ones(len(texts), bool)), slope, intercept
    )
