"""Count tokens per field or section of a document, encoding the whole document once.

Encoding sections separately gives counts that do not sum to the document's, because tokens can
cross section boundaries. Instead, each token is mapped to a character span, the spans are joined
with the sections, and an attribution rule allocates tokens that overlap more than one section.
"""

from collections.abc import Iterator, Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    nullif,
    posexplode,
    size,
    struct,
)

from tickframe.llm import arrays
from tickframe.llm.bpe import CHUNK_BYTES, TreeEncoder, Vocabulary
from tickframe.llm.frames import sanitized_text

AttributionRule = Literal["first", "majority", "proportional"]

_COUNTS_SCHEMA = "doc_tokens bigint, n_tokens array<double>, n_crossing array<bigint>"
_SECTION_TYPE = "struct<name: string, start: int, stop: int>"
_SECTIONS_TYPE = f"array<{_SECTION_TYPE}>"


def token_spans(text: str, byte_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop character offsets of tokens with the given byte lengths.

    A token that contains only some bytes of a character covers that character.
    """
    byte_to_char = np.cumsum(
        np.frombuffer(text.encode(), np.uint8) >> 6 != 2, dtype=np.int32
    )
    offsets = arrays.lengths_to_offsets(byte_lengths)
    return byte_to_char[offsets[:-1]] - 1, byte_to_char[offsets[1:] - 1]


def _split_into_intervals(
    starts: np.ndarray, stops: np.ndarray, n_chars: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split a text by section, returning the interval boundaries and each interval's section id.

    Text outside all sections is assigned to an extra section, numbered last.
    """
    starts = np.clip(starts, 0, n_chars)
    stops = np.clip(stops, 0, n_chars)
    valid_ids = np.flatnonzero(starts < stops)
    order = valid_ids[np.argsort(starts[valid_ids], kind="stable")]
    section_bounds = (
        np.column_stack([starts[order], stops[order]]).ravel().astype(np.int64)
    )
    bounds = np.maximum.accumulate(np.concatenate([[0], section_bounds, [n_chars]]))
    section_ids = np.full(len(bounds) - 1, len(starts))
    section_ids[1::2] = order
    is_nonempty = np.diff(bounds) > 0
    return np.append(bounds[:-1][is_nonempty], n_chars), section_ids[is_nonempty]


def _allocate_tokens(
    starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray, rule: AttributionRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join tokens to intervals; return each overlap's interval id, weight and crossing flag."""
    first_interval = np.searchsorted(bounds, starts, "right") - 1
    n_overlaps = np.searchsorted(bounds, stops) - first_interval
    token_idx = arrays.lengths_to_run_ids(n_overlaps)
    interval_ids = arrays.concat_ranges(first_interval, n_overlaps)
    overlap = np.minimum(stops[token_idx], bounds[interval_ids + 1]) - np.maximum(
        starts[token_idx], bounds[interval_ids]
    )
    is_crossing = n_overlaps[token_idx] > 1
    if rule == "proportional":
        return interval_ids, overlap / (stops - starts)[token_idx], is_crossing
    crossing_idx = np.flatnonzero(is_crossing)
    if rule == "majority":
        crossing_idx = crossing_idx[
            np.lexsort((-overlap[crossing_idx], token_idx[crossing_idx]))
        ]
    is_assigned = ~is_crossing
    is_assigned[crossing_idx] = arrays.run_start_mask(token_idx[crossing_idx])
    return interval_ids, is_assigned, is_crossing


def _count_section_tokens(
    text: Column, sections: Column, vocabulary: Vocabulary, rule: AttributionRule
) -> Column:
    """Count the tokens in the document, in each section, and outside all sections."""
    byte_lengths = pc.binary_length(vocabulary.spellings()).fill_null(0).to_numpy()

    def count_doc_tokens(text: str, ids: np.ndarray, sections: pa.StructArray) -> tuple:
        section_bounds = (
            np.asarray(sections.field(name), float) for name in ("start", "stop")
        )
        bounds, section_ids = _split_into_intervals(*section_bounds, len(text))
        interval_ids, weights, is_crossing = _allocate_tokens(
            *token_spans(text, byte_lengths[ids]), bounds, rule
        )
        n_tokens = np.bincount(
            section_ids[interval_ids], weights, len(sections) + 1
        ).astype(float)
        return (
            len(ids),
            n_tokens,
            np.bincount(
                section_ids[interval_ids[is_crossing]], None, len(sections) + 1
            ),
        )

    @arrow_udf(_COUNTS_SCHEMA)
    def count_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = TreeEncoder(vocabulary)
        chunks = (
            (texts[chunk], section_lists[chunk])
            for texts, section_lists in batches
            for chunk in arrays.chunk_texts(texts, CHUNK_BYTES)
        )
        for texts, section_lists in chunks:
            rows = [
                count_doc_tokens(
                    text.as_py(), ids.values.to_numpy(), doc_sections.values
                )
                for text, ids, doc_sections in zip(
                    texts, encoder.encode(texts), section_lists, strict=True
                )
            ]
            columns = [pa.array(column) for column in zip(*rows, strict=True)]
            yield pa.StructArray.from_arrays(
                columns, ["doc_tokens", "n_tokens", "n_crossing"]
            )

    return count_tokens(text, sections)


def attribute_tokens(
    docs: DataFrame, vocabulary: Vocabulary, rule: AttributionRule = "majority"
) -> DataFrame:
    """Return token counts per document section, plus a final row for text outside all sections.

    ``sections`` is an array of ``name``, ``start`` and ``stop``, with zero-based character offsets.
    Depending on ``rule``, a token that crosses a boundary is assigned to the section with its
    ``first`` character, to the one with the ``majority`` of its characters (the earliest on a tie),
    or in ``proportional`` parts to each. A document's ``n_tokens`` always sum to ``doc_tokens``.

    Returns ``doc_id``, ``section_no``, ``name``, ``start``, ``stop`` (these four null in the last
    row), ``n_tokens``, ``n_crossing`` (tokens that cross a boundary) and ``doc_tokens``. Where
    sections overlap, the one that starts first takes precedence. Null, reversed or out-of-range
    sections get no tokens; null and empty texts have none. Duplicate rows are counted separately,
    and other columns are dropped. Tokens are joined to sections in the task that encoded them, so
    no shuffle is needed.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"the rule must be one of {get_args(AttributionRule)}")
    sections = coalesce(
        col("sections").cast(_SECTIONS_TYPE), array().cast(_SECTIONS_TYPE)
    )
    counts = _count_section_tokens(sanitized_text(), sections, vocabulary, rule)
    entries = arrays_zip("section", "n_tokens", "n_crossing")
    return (
        docs.select("doc_id", sections.alias("section"), counts.alias("counts"))
        .select("doc_id", "section", size("section").alias("n_sections"), "counts.*")
        .select(
            "doc_id",
            "doc_tokens",
            "n_sections",
            posexplode(entries).alias("place", "entry"),
        )
        .select(
            "doc_id",
            nullif("place", "n_sections").alias("section_no"),
            "entry.section.*",
            "entry.n_tokens",
            "entry.n_crossing",
            "doc_tokens",
        )
    )


def with_field_sections(
    df: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text``, with a section named after each. Nulls become empty."""
    values = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    sections, start = [], lit(0)
    for field, value in zip(fields, values, strict=True):
        sections.append(
            struct(lit(field), start, start + length(value)).cast(_SECTION_TYPE)
        )
        start = start + length(value) + len(separator)
    text = concat_ws(separator, *values)
    return df.withColumns({"text": text, "sections": array(*sections)})


def _find_paragraphs(texts: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    n_lines = pc.list_value_length(lines).to_numpy()
    lengths = pc.utf8_length(lines.flatten()).to_numpy()
    offsets = arrays.lengths_to_offsets(lengths + 1)
    text_idx = arrays.lengths_to_run_ids(n_lines)
    starts = offsets[:-1] - offsets[arrays.lengths_to_offsets(n_lines)[text_idx]]
    starts, text_idx, lengths = (
        column[lengths > 0] for column in (starts, text_idx, lengths)
    )
    names = pc.if_else(pa.array(arrays.run_start_mask(text_idx)), "lead", "body")
    bounds = [pa.array(bound, pa.int32()) for bound in (starts, starts + lengths)]
    sections = pa.StructArray.from_arrays([names, *bounds], ["name", "start", "stop"])
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)), sections
    )


def with_paragraph_sections(docs: DataFrame) -> DataFrame:
    """Add a section for each non-empty line: the first is ``lead``, the others ``body``."""
    return docs.withColumn(
        "sections", arrow_udf(_find_paragraphs, _SECTIONS_TYPE)(sanitized_text())
    )
