"""Score documents with a language model trained on the whole corpus.

:mod:`tickframe.llm.ngram_counts` computes the counts, and :mod:`tickframe.llm.pitman_yor` samples
seating arrangements. The model stays sharded: each block of texts receives the statistics for its
words and pairs, and averages every token's predictive probability over the samples.

The shards are stored in bucketed tables, so only the messages sent to them have to be shuffled.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tickframe.llm import ngram_counts as ngrams
from tickframe.llm.arrays import lengths_to_offsets
from tickframe.llm.frames import column_sums
from tickframe.llm.parcels import (
    MESSAGE_SCHEMA,
    AddressedRecords,
    as_records,
    deliver,
    emit_messages,
    get_record_senders,
    unpack_records,
    pack_messages,
)
from tickframe.llm.pitman_yor import (
    SEATED_WORD,
    PitmanYor,
    PosteriorSample,
    SweepState,
    run_chain,
)
from tickframe.runtime import Workspace, materialize

_MIN_SHARDS = 12
# Sender IDs that let a block distinguish word responses from pair responses.
_FROM_WORDS, _FROM_PAIRS = 0, 1

_QUESTION = np.dtype([("word", "u8"), ("slot", "i4")])
_PAIR_ANSWER = np.dtype([("position", "i4"), ("weight", "f4")])

_SCORES = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


def _union_layers(*packed_dfs: DataFrame) -> DataFrame:
    """Union (shard, binary) DataFrames as ``shard`` and ``pack``, adding a ``layer`` index."""
    layers = (
        df.toDF("shard", "pack").withColumn("layer", lit(i))
        for i, df in enumerate(packed_dfs)
    )
    return reduce(DataFrame.union, layers)


def _word_lookup_dtype(n_samples: int) -> np.dtype:
    """Return the dtype for a word's count and per-sample back-off weight and root probability."""
    per_sample = [("backoff", "f4", (n_samples,)), ("in_root", "f4", (n_samples,))]
    return np.dtype([("slot", "i4"), ("count", "i8"), *per_sample])


def _answer_words(
    layers: pa.Table, parcels: pa.Table, totals: Sequence[SweepState]
) -> pa.Table:
    packed = layers.sort_by("layer")["pack"]
    model = totals[0].model
    words = unpack_records(packed[:1], ngrams.WORD_COUNT)
    requests = unpack_records(parcels["records"], _QUESTION)
    seatings = unpack_records(packed[1:], SEATED_WORD).reshape(len(totals), -1)
    backoff = (model.strength + model.discount * seatings["n_tables"]).T
    root_probs = np.transpose(
        list(map(SweepState.root_probabilities, totals, seatings["root_weight"]))
    )
    word_stats = as_records(
        _word_lookup_dtype(len(totals)),
        np.zeros(len(words)),
        words["count"],
        backoff,
        root_probs,
    )
    responses = word_stats.take(np.searchsorted(words["word"], requests["word"]))
    responses["slot"] = requests["slot"]
    return pa.table(
        pack_messages(responses, get_record_senders(parcels, _QUESTION), _FROM_WORDS)
    )


def _answer_pairs(shard: pa.Table, layers: pa.Table, model: PitmanYor) -> pa.Table:
    packed = layers.sort_by("layer")["pack"]
    pair_refs = unpack_records(shard["interests"], ngrams.PAIR_REFERENCE)
    weights = (
        unpack_records(packed, np.float32).reshape(model.n_samples, -1).mean(axis=0)
    )
    weights = np.append(weights, 1 - model.discount)[pair_refs["pair"]]
    responses = as_records(_PAIR_ANSWER, pair_refs["position"], weights)
    return pa.table(pack_messages(responses, pair_refs["block"], _FROM_PAIRS))


def _score_block(
    block: pa.Table, parcels: pa.Table, corpus: SweepState, n_train: int
) -> pa.Table:
    model = corpus.model
    tokens = unpack_records(block["tokens"], np.int32)
    doc_columns = {
        name: block[name][0].values for name in ("doc_id", "held_out", "lengths")
    }
    lengths = doc_columns.pop("lengths").to_numpy()

    def unpack_responses(sender: int, dtype: np.dtype) -> np.ndarray:
        return unpack_records(
            parcels["records"].filter(parcels["sender"].to_numpy() == sender), dtype
        )

    pair_keys, pair_idx = np.unique(ngrams.encode_pairs(tokens), return_inverse=True)
    weights = np.zeros(len(pair_keys))
    weights[pair_idx[np.repeat(~np.asarray(doc_columns["held_out"]), lengths)]] = (
        1 - model.discount
    )
    pair_stats = unpack_responses(_FROM_PAIRS, _PAIR_ANSWER)
    weights[pair_idx[pair_stats["position"]]] = pair_stats["weight"]

    word_stats = unpack_responses(_FROM_WORDS, _word_lookup_dtype(model.n_samples))
    word_stats = word_stats.take(np.argsort(word_stats["slot"]))
    contexts = np.roll(tokens, 1)
    counts = word_stats["count"].copy()[tokens]
    per_sample = zip(
        word_stats["backoff"].T.astype(float), word_stats["in_root"].T, strict=True
    )
    backoff_mass = sum(
        backoff[contexts] * root_probs[tokens] for backoff, root_probs in per_sample
    )
    normalizers = model.strength + np.roll(counts, 1)
    token_probs = (weights[pair_idx] + backoff_mass / model.n_samples) / normalizers

    doc_starts = lengths_to_offsets(lengths)[:-1]
    unigram_probs = (counts + 1) / (n_train + corpus.n_types + 1)
    return pa.table(
        {
            **doc_columns,
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(lengths), n_train),
            "base_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
            "score": np.add.reduceat(np.log10(token_probs), doc_starts),
        }
    )


def _word_stats_messages(
    blocks: DataFrame,
    layers: DataFrame,
    samples: Sequence[PosteriorSample],
    n_word_shards: int,
) -> DataFrame:
    """Build word statistics messages for ``blocks`` from ``layers`` of counts and seatings."""

    def build_requests(block: pa.RecordBatch) -> AddressedRecords:
        words = unpack_records(block["words"], ngrams.WORD_COUNT)["word"]
        requests = as_records(_QUESTION, words, np.arange(len(words)))
        return requests, ngrams.assign_word_shards(words, n_word_shards)

    respond = partial(_answer_words, totals=[sample.totals for sample in samples])
    return deliver(
        layers,
        emit_messages(blocks.select("shard", "words"), build_requests),
        respond,
        MESSAGE_SCHEMA,
    )


def _pair_stats_messages(
    pairs: DataFrame, shards: range, samples: Sequence[PosteriorSample]
) -> DataFrame:
    """Build the messages that send pair weights from ``shards`` to the blocks that need them."""
    model = samples[0].totals.model
    in_shard_range = col("shard").between(shards.start, shards.stop - 1)
    layers = _union_layers(
        *(sample.weights.filter(in_shard_range) for sample in samples)
    )
    respond = partial(_answer_pairs, model=model)
    return deliver(pairs.select("shard", "interests"), layers, respond, MESSAGE_SCHEMA)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    model: PitmanYor = PitmanYor(),
    shard_tokens: int = 1 << 20,
    n_waves: int = 3,
) -> DataFrame:
    """Train on the documents for which ``held_out`` is not true, then score every document.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words plus one end token), ``n_known`` (tokens
    seen in training), ``train_tokens``, the text's log10 probability under an add-one unigram model
    (``base_score``) and under the hierarchical model (``score``), and the latter's ``perplexity``.

    A null or empty text has only the end token. Duplicate rows are each trained on and scored. With
    no training text, every word is out of vocabulary and all scores are 0. Other columns are dropped.

    No model table is broadcast, collected or pruned. ``shard_tokens`` bounds memory per task. The
    largest shuffles run in ``n_waves`` batches to bound disk usage. Random draws depend on the seed
    and ``shard_tokens``, but not on partitioning or task retries.
    """
    with Workspace() as workspace:
        blocks = workspace.table(
            ngrams.tokenised_blocks(docs, held_out, 6 * shard_tokens)
        )
        n_shards = _MIN_SHARDS + column_sums(blocks, "n_tokens")[0] // shard_tokens
        n_word_shards = _MIN_SHARDS + n_shards // 4

        word_counts = workspace.bucketed_table(
            ngrams.count_words(blocks, n_word_shards), "shard", n_word_shards
        )
        n_train, n_types = column_sums(word_counts, "n_tokens", "n_types")
        words = word_counts.select("shard", "words")
        wave_bounds = np.linspace(0, n_shards, n_waves + 1).astype(int).tolist()
        pairs_by_range = {
            shards: workspace.bucketed_table(
                ngrams.count_pairs(blocks, n_shards, shards), "shard", n_shards
            )
            for shards in starmap(range, pairwise(wave_bounds))
        }
        # Pair shards are small without the ``interests`` column, so several share a bucket.
        repeated_pairs = reduce(DataFrame.union, pairs_by_range.values()).drop(
            "interests"
        )
        pairs = workspace.bucketed_table(repeated_pairs, "shard", n_word_shards)

        corpus = SweepState(
            model, 0, n_types, root_customers=n_train, root_tables=n_types
        )
        samples = run_chain(words, pairs, corpus, n_word_shards, workspace)
        workspace.release(pairs)

        pair_messages = []
        for shards, pair_counts in pairs_by_range.items():
            pair_messages.append(
                workspace.table(_pair_stats_messages(pair_counts, shards, samples))
            )
            workspace.release(pair_counts)

        seated_words = _union_layers(words, *(sample.seated for sample in samples))
        layers = workspace.bucketed_table(seated_words, "shard", n_word_shards)

        def score_wave(wave: int) -> DataFrame:
            in_wave = pmod(xxhash64("shard"), lit(n_waves)) == wave
            wave_blocks = blocks.filter(in_wave)
            wave_pair_messages = reduce(DataFrame.union, pair_messages).filter(in_wave)
            messages = _word_stats_messages(
                wave_blocks, layers, samples, n_word_shards
            ).union(wave_pair_messages)
            score = partial(_score_block, corpus=corpus, n_train=n_train)
            return materialize(
                deliver(wave_blocks.drop("words"), messages, score, _SCORES)
            )

        scores = reduce(DataFrame.union, map(score_wave, range(n_waves)))
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
