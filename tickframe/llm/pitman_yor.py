"""A hierarchical Pitman-Yor bigram model and its Gibbs sampler.

In the Chinese restaurant process representation, each context word has a restaurant whose customers
are the words that follow it. Each table adds one customer to the *root* restaurant, the parent of
all contexts. The root's base distribution is uniform over the training vocabulary plus one unknown
word. With ``c`` customers and ``t`` tables for a word, out of ``C`` and ``T`` in the restaurant,

    P(word) = (c - discount * t + (strength + discount * T) * P_parent(word)) / (strength + C).

A Gibbs sweep takes two shuffles. The pair shards resample their table counts, given each context's
auxiliary variable (``appetite``) and the root probabilities, and report them per word. The word
shards aggregate these, resample the root, and draw new auxiliary variables. Predictions are
averaged over the sweeps after burn-in.
"""

from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickframe.llm import ngram_counts as ngrams
from tickframe.llm.frames import column_sums
from tickframe.llm.parcels import (
    as_records,
    deliver,
    to_single_row_table,
    emit_column_messages,
    get_record_senders,
    unpack_records,
)
from tickframe.llm.seating import sample_auxiliary_variables, sample_table_counts
from tickframe.runtime import Workspace

# Customers minus tables per word, as the context and as the predicted word (``as_dish``).
_SHARING = np.dtype(
    [("word", "u8"), ("slot", "i4"), ("as_context", "i8"), ("as_dish", "i8")]
)
_GUIDANCE = np.dtype(
    [("shard", "i8"), ("slot", "i4"), ("appetite", "f4"), ("root_weight", "f4")]
)
SEATED_WORD = np.dtype([("n_tables", "i8"), ("root_weight", "f8")])


@dataclass(frozen=True)
class PitmanYor:
    """Hyperparameters of the context and root priors, and Gibbs sampler settings."""

    discount: float = 0.85
    strength: float = 100.0
    root_discount: float = 0.7
    root_strength: float = 100.0
    burn_in: int = 3
    n_samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.root_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if min(self.strength, self.root_strength, self.burn_in, self.n_samples) <= 0:
            raise ValueError("strengths and numbers of sweeps must be positive")


@dataclass(frozen=True)
class SweepState:
    """The sweep number, with the corpus and root totals after the previous sweep."""

    model: PitmanYor
    number: int
    n_types: int
    root_customers: int
    root_tables: int

    def random(self, level: int, shard: int) -> np.random.Generator:
        """Return a deterministically seeded generator, so task retries draw the same values."""
        return np.random.default_rng([self.model.seed, self.number, level, shard])

    def root_probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return the root's predictive probabilities for the given discounted customer counts."""
        backoff_mass = (
            self.model.root_strength + self.model.root_discount * self.root_tables
        )
        total = self.model.root_strength + self.root_customers
        return (weights.astype(float) + backoff_mass / (self.n_types + 1)) / total


def _seat_contexts(
    shard: pa.Table, parcels: pa.Table | None, sweep: SweepState
) -> pa.Table:
    """Resample table counts for a shard's repeated pairs, starting from the prior's power law."""
    shard_id = shard["shard"][0].as_py()
    discount = sweep.model.discount
    pairs = unpack_records(shard["pairs"], ngrams.REPEATED_PAIR)
    words = unpack_records(shard["words"], np.uint64)
    if parcels is None:
        table_counts = np.rint(pairs["count"] ** discount)
    else:
        root_updates = unpack_records(parcels["records"], _GUIDANCE)
        root_updates = root_updates.take(np.argsort(root_updates["slot"]))
        root_probs = sweep.root_probabilities(root_updates["root_weight"])
        new_table_weights = (
            root_updates["appetite"][pairs["context"]] * root_probs[pairs["word"]]
        )
        table_counts = sample_table_counts(
            pairs["count"], new_table_weights, discount, sweep.random(1, shard_id)
        )
    sharing_counts = pairs["count"] - table_counts
    sharing_by_role = (
        np.bincount(pairs[role], sharing_counts, len(words))
        for role in ("context", "word")
    )
    return to_single_row_table(
        shard=shard_id,
        weights=(pairs["count"] - discount * table_counts).astype(np.float32),
        sharing=as_records(_SHARING, words, np.arange(len(words)), *sharing_by_role),
    )


def _seat_root(shard: pa.Table, parcels: pa.Table, sweep: SweepState) -> pa.Table:
    """Resample root table counts for a shard's words and build updates for the pair shards."""
    shard_id = shard["shard"][0].as_py()
    model = sweep.model
    rng = sweep.random(0, shard_id)
    words = unpack_records(shard["words"], ngrams.WORD_COUNT)
    sharing = unpack_records(parcels["records"], _SHARING)
    word_indices = np.searchsorted(words["word"], sharing["word"])
    n_tables, n_customers = (
        words["count"]
        - np.bincount(word_indices, sharing[role], len(words)).astype(np.int64)
        for role in ("as_context", "as_dish")
    )
    # All shards share one root, so they use the same seed to draw its auxiliary variable.
    root_aux = sample_auxiliary_variables(
        sweep.root_tables, model.root_discount, model.root_strength, sweep.random(2, 0)
    )
    new_table_weights = np.full(len(words), root_aux / (sweep.n_types + 1))
    root_tables = sample_table_counts(
        n_customers, new_table_weights, model.root_discount, rng
    )
    weights = n_customers - model.root_discount * root_tables
    context_aux = sample_auxiliary_variables(
        n_tables, model.discount, model.strength, rng
    )
    replies = (
        get_record_senders(parcels, _SHARING),
        sharing["slot"],
        context_aux[word_indices],
        weights[word_indices],
    )
    return to_single_row_table(
        shard=shard_id,
        seated=as_records(SEATED_WORD, n_tables, weights),
        guidance=as_records(_GUIDANCE, *replies),
        root_customers=n_customers.sum(),
        root_tables=root_tables.sum(),
    )


@dataclass(frozen=True)
class PosteriorSample:
    """One Gibbs sample: pair-shard ``weights``, word-shard state (``seated``), and the totals."""

    weights: DataFrame
    seated: DataFrame
    totals: SweepState


def _resample_contexts(
    pairs: DataFrame, root: DataFrame | None, sweep: SweepState
) -> DataFrame:
    schema = "shard bigint, weights binary, sharing binary"
    if root is None:
        shards = pairs.groupBy("shard")
        return shards.applyInArrow(
            lambda shard: _seat_contexts(shard, None, sweep), schema
        )
    messages = emit_column_messages(root, "guidance", _GUIDANCE, itemgetter("shard"))
    return deliver(pairs, messages, partial(_seat_contexts, sweep=sweep), schema)


def _resample_root(
    words: DataFrame, contexts: DataFrame, sweep: SweepState, n_shards: int
) -> DataFrame:
    schema = "shard long, seated binary, guidance binary, root_customers long, root_tables long"
    messages = emit_column_messages(
        contexts,
        "sharing",
        _SHARING,
        lambda records: ngrams.assign_word_shards(records["word"], n_shards),
    )
    return deliver(words, messages, partial(_seat_root, sweep=sweep), schema)


def run_chain(
    words: DataFrame,
    pairs: DataFrame,
    sweep: SweepState,
    n_word_shards: int,
    workspace: Workspace,
) -> list[PosteriorSample]:
    """Run the Gibbs sampler and return the samples drawn after burn-in."""
    model, root, samples = sweep.model, None, []
    for sweep_number in range(1, model.burn_in + model.n_samples + 1):
        contexts = workspace.table(_resample_contexts(pairs, root, sweep))
        if root is not None:
            workspace.release(root)
        root = workspace.table(_resample_root(words, contexts, sweep, n_word_shards))
        totals = column_sums(root, "root_customers", "root_tables")
        sweep = SweepState(model, sweep_number, sweep.n_types, *totals)
        if sweep_number > model.burn_in:
            sample_dfs = contexts.select("shard", "weights"), root.select(
                "shard", "seated"
            )
            samples.append(PosteriorSample(*map(workspace.table, sample_dfs), sweep))
        workspace.release(contexts)
    workspace.release(root)
    return samples
