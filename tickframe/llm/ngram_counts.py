"""Exact word and word-pair (bigram) counts for a corpus, stored in tables of packed shards.

Texts are tokenised once, into *blocks*. A token is the 64-bit hash of an ASCII-lowercased word.
One boundary token ends each text and is also the context of its first word, so every word's count
as a context equals its occurrence count.

Each block pre-aggregates its word and pair counts before the shuffle. Words are then sharded by
their hash and pairs by the hash of both words, so frequent words and contexts do not cause skew.
Counts use as many hash partitions as there are shards, so each task writes a single bucket.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from tickframe.llm import arrays
from tickframe.llm.frames import sanitized_text
from tickframe.llm.parcels import (
    AddressedRecords,
    as_records,
    to_single_row_table,
    emit_messages,
    get_record_senders,
    unpack_records,
)

BOUNDARY = np.uint64(0)

WORD_COUNT = np.dtype([("word", "u8"), ("count", "i8")])
# A pair that was seen more than once; ``context`` and ``word`` index its shard's ``words``.
REPEATED_PAIR = np.dtype([("context", "i4"), ("word", "i4"), ("count", "i8")])
# A block that needs statistics for the pair at a token ``position``. ``pair`` is the index of a
# repeated pair, or -1 for a pair that was seen once, in another block.
PAIR_REFERENCE = np.dtype([("block", "i8"), ("position", "i4"), ("pair", "i4")])
_PAIR_COUNT = np.dtype(
    [("context", "u8"), ("word", "u8"), ("position", "i4"), ("count", "i4")]
)

_BLOCK_SCHEMA = (
    "doc_id array<bigint>, held_out array<boolean>, lengths array<bigint>,"
    " n_tokens bigint, words binary, tokens binary"
)


def _tokenise_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = arrays.split_words(pc.ascii_lower(docs["text"]))
    tokens = np.insert(words.ids + 1, np.cumsum(words.per_text), 0)
    lengths = words.per_text + 1
    hashes = np.append(BOUNDARY, words.distinct_hashes())
    is_training = np.repeat(~np.asarray(docs["held_out"]), lengths)
    counts = np.bincount(tokens[is_training], minlength=len(hashes))
    doc_columns = {
        "doc_id": docs["doc_id"],
        "held_out": docs["held_out"],
        "lengths": lengths,
    }
    return pa.record_batch(
        {
            **{
                name: pa.ListArray.from_arrays([0, len(docs)], v)
                for name, v in doc_columns.items()
            },
            "n_tokens": [len(tokens)],
            "words": [as_records(WORD_COUNT, hashes, counts).tobytes()],
            "tokens": [tokens.astype(np.int32).tobytes()],
        }
    )


def tokenised_blocks(docs: DataFrame, held_out: Column, block_bytes: int) -> DataFrame:
    """Return one row per block: its ``words`` with training counts, and ``tokens`` indexing them.

    The block IDs in ``shard`` are nondeterministic, so the result must be materialized.
    """

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.chunk_texts(batch["text"], block_bytes):
                yield _tokenise_block(batch[chunk])

    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce(held_out, lit(False)).alias("held_out"),
        sanitized_text().alias("text"),
    )
    return texts.mapInArrow(tokenise_batches, _BLOCK_SCHEMA).withColumn(
        "shard", monotonically_increasing_id()
    )


def assign_word_shards(words: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard ID for each word hash."""
    return (words % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))


def count_words(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Return sorted ``words`` and training counts per ``shard``; words unseen in training get 0."""

    def route_word_counts(block: pa.RecordBatch) -> AddressedRecords:
        counts = unpack_records(block["words"], WORD_COUNT)
        return counts, assign_word_shards(counts["word"], n_shards)

    def aggregate_word_counts(parcels: pa.Table) -> pa.Table:
        counts = unpack_records(parcels["records"], WORD_COUNT)
        words, word_idx = np.unique(counts["word"], return_inverse=True)
        totals = np.bincount(word_idx, counts["count"]).astype(np.int64)
        return to_single_row_table(
            shard=parcels["shard"][0].as_py(),
            words=as_records(WORD_COUNT, words, totals),
            n_tokens=totals.sum(),
            n_types=np.count_nonzero(totals),
        )

    messages = emit_messages(
        blocks.select("shard", "words"), route_word_counts
    ).repartition(n_shards, "shard")
    schema = "shard bigint, words binary, n_tokens bigint, n_types bigint"
    return messages.groupBy("shard").applyInArrow(aggregate_word_counts, schema)


def encode_pairs(tokens: np.ndarray) -> np.ndarray:
    """Encode each token in a block and its predecessor as a single 64-bit key."""
    return np.roll(tokens, 1).astype(np.int64) << 32 | tokens


def _route_pair_counts(
    block: pa.RecordBatch, n_shards: int, shards: range
) -> AddressedRecords:
    tokens = unpack_records(block["tokens"], np.int32)
    words = unpack_records(block["words"], WORD_COUNT)["word"].copy()[tokens]
    contexts = np.roll(words, 1)
    shard_ids = assign_word_shards(arrays.combine_hashes(contexts, words), n_shards)
    selected_idx = np.flatnonzero(
        (shard_ids >= shards.start) & (shard_ids < shards.stop)
    )
    pair_keys = encode_pairs(tokens)[selected_idx]
    order = np.argsort(pair_keys)
    run_starts = np.flatnonzero(arrays.run_start_mask(pair_keys[order]))
    is_training = np.repeat(
        ~np.asarray(block["held_out"].flatten()), block["lengths"].flatten()
    )
    counts = np.add.reduceat(
        is_training[selected_idx[order]], run_starts, dtype=np.int32
    )
    positions = selected_idx[order[run_starts]]
    return (
        as_records(
            _PAIR_COUNT, contexts[positions], words[positions], positions, counts
        ),
        shard_ids[positions],
    )


def _aggregate_pair_counts(parcels: pa.Table) -> pa.Table:
    partial_counts = unpack_records(parcels["records"], _PAIR_COUNT)
    contexts, context_idx = np.unique(partial_counts["context"], return_inverse=True)
    words, word_idx = np.unique(partial_counts["word"], return_inverse=True)
    pair_keys, pair_idx = np.unique(context_idx << 32 | word_idx, return_inverse=True)
    totals = np.bincount(pair_idx, partial_counts["count"]).astype(np.int64)

    repeated_keys = pair_keys[totals > 1]
    pair_words = np.stack(
        [contexts[repeated_keys >> 32], words[repeated_keys & 0xFFFFFFFF]]
    )
    vocab, vocab_idx = np.unique(pair_words, return_inverse=True)
    repeated_ids = np.where(totals > 1, np.cumsum(totals > 1) - 1, -1)
    # A block needs no message for a pair whose only training occurrence, if any, is in that block.
    ref_idx = np.flatnonzero(totals[pair_idx] > np.minimum(partial_counts["count"], 1))
    block_ids = get_record_senders(parcels, _PAIR_COUNT)[ref_idx]
    return to_single_row_table(
        shard=parcels["shard"][0].as_py(),
        words=vocab,
        pairs=as_records(
            REPEATED_PAIR, *vocab_idx.reshape(pair_words.shape), totals[totals > 1]
        ),
        interests=as_records(
            PAIR_REFERENCE,
            block_ids,
            partial_counts["position"][ref_idx],
            repeated_ids[pair_idx[ref_idx]],
        ),
    )


def count_pairs(blocks: DataFrame, n_shards: int, shards: range) -> DataFrame:
    """Return the repeated ``pairs``, their ``words`` and the ``interests`` for each of ``shards``.

    ``interests`` holds ``PAIR_REFERENCE`` records. Pairs that occur once need no entry in ``pairs``,
    since the word counts account for them.
    """
    projected_blocks = blocks.select("shard", "held_out", "lengths", "words", "tokens")
    return (
        emit_messages(
            projected_blocks,
            partial(_route_pair_counts, n_shards=n_shards, shards=shards),
        )
        .repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            _aggregate_pair_counts,
            "shard bigint, words binary, pairs binary, interests binary",
        )
    )
