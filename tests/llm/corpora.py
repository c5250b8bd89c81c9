"""Helpers for building small test corpora. All texts, including corrupted ones, are synthetic."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ("ka", "lo", "mi", "ré", "tu", "sen", "ob", "ül", "an", "dra", "pe", "ist")


def random_words(seed: int, count: int) -> list[str]:
    samples = np.random.default_rng(seed).choice(SYLLABLES, (count, 3))
    return ["".join(syllables) for syllables in samples]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def replace_words(text: str, seed: int, count: int) -> str:
    """Return ``text`` with ``count`` randomly chosen words replaced."""
    words = text.split()
    for index in np.random.default_rng(seed).choice(len(words), count, replace=False):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "It's  ÉCOLE\u00a0time,\x1c we'll\u2028see\x85 \x00 1234567 <|endoftext|>  \n\n",
    "日本語のテキスト 👩\u200d👩\u200d👧 e\u0301",
    "a" * 3000,
    "ab " * 700,
)


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    **extra_columns: Sequence[str | None],
) -> DataFrame:
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        **{
            name: pa.array(values, pa.string())
            for name, values in {"text": texts, **extra_columns}.items()
        },
    }
    return spark.createDataFrame(pa.table(columns))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with edge-case names, plus ``names`` that collide with an operator's columns."""
    return df.withColumns(dict.fromkeys(("a.b", "_KEY", *names), lit("clutter")))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in collect_records(df)}
