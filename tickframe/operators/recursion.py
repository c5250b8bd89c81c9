"""Propagate the exact state of a linear recurrence across the segments of a series.

A segment's final state is its zero-state response plus a linear combination of its initial state
values. These *responses* are computed for all segments in parallel, so only one row per segment
has to be processed sequentially.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame


def with_start_states(
    segments: DataFrame, responses_df: DataFrame, order: int = 1, depth: int = 1
) -> DataFrame:
    """Add the previous segment's final ``state`` to each segment (null for a series' first).

    A state holds the recurrence's last ``depth`` values, oldest first, for any number of
    parameters. ``responses_df`` has ``symbol``, ``segment`` and ``responses``: the final state for
    a zero initial state, then for a unit initial value at each lag from 1 to ``order``.
    """

    def propagate_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for batch in batches:
            states = []
            for segment, responses in zip(batch["segment"], batch["responses"]):
                zero_state_response, *unit_responses = responses.reshape(
                    1 + order, depth, -1
                )
                terms = zip(unit_responses, state[::-1]) if segment else ()
                state = zero_state_response + sum(
                    response * value for response, value in terms
                )
                states.append(state.ravel())
            yield pd.DataFrame(
                {
                    "symbol": batch["symbol"],
                    "segment": batch["segment"] + 1,
                    "state": states,
                }
            )

    sorted_df = responses_df.repartition("symbol").sortWithinPartitions(
        "symbol", "segment"
    )
    states = sorted_df.mapInPandas(
        propagate_states, "symbol string, segment long, state array<double>"
    )
    return segments.join(states, ["symbol", "segment"], "left")
