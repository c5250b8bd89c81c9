"""Distributed fitting of one model per series, without loading the series into a single task.

Each model has a linear recursion and a loss that is a sum over bars. Every segment can therefore
be given its exact initial state and score a parameter grid on its own bars. Spark then sums the
scores per symbol and grid point.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    explode,
    lit,
    sequence,
    sqrt,
)

from tickframe.forecasting.kernels import recursive_filter
from tickframe.functions.columns import log_return
from tickframe.functions.fragments import array_slice
from tickframe.operators.recursion import with_start_states
from tickframe.operators.series import split_into_segments
from tickframe.runtime import checkpoint, get_shuffle_partitions

FIT_SEGMENT_LENGTH = 16_384


@dataclass(frozen=True)
class RecursiveFilter:
    """A recursive filter of ``order`` terms that retains ``depth`` lookback values for scoring.

    ``inputs`` returns a segment's input values, excluding overlap, and the filter coefficients.
    """

    inputs: Callable[[Any], tuple[np.ndarray, Sequence[np.ndarray]]]
    order: int
    depth: int

    def _padded_inputs(self, segment: Any) -> tuple[np.ndarray, Sequence[np.ndarray]]:
        values, thetas = self.inputs(segment)
        values = values + np.zeros_like(thetas[0])
        return (
            np.concatenate([np.zeros((self.depth, *values.shape[1:])), values]),
            thetas,
        )

    def responses(self, segment: Any) -> np.ndarray:
        """Return the end states of the zero-state response and each unit initial-state response."""
        values, thetas = self._padded_inputs(segment)
        end_states = [
            recursive_filter(values, thetas, self.depth)[-self.depth :].copy()
        ]
        for lag in range(1, self.order + 1):
            values.fill(0)
            values[self.depth - lag] = 1
            end_states.append(
                recursive_filter(values, thetas, self.depth)[-self.depth :].copy()
            )
        return np.ravel(end_states)

    def run(self, segment: Any) -> np.ndarray:
        """Return the segment's filtered values, prefixed with the ``depth`` preceding ones."""
        values, thetas = self._padded_inputs(segment)
        if segment.state is not None:
            values[: self.depth].flat = segment.state
        return recursive_filter(values, thetas, self.depth)


def segment_log_returns(segment: Any) -> np.ndarray:
    """Return the log returns of a segment's bars, excluding the overlap."""
    return np.log(segment.prices[1:] / segment.prices[:-1])


def build_fit_segments(
    series: DataFrame, length: int = FIT_SEGMENT_LENGTH
) -> DataFrame:
    """Split each series into checkpointed segments that include one preceding price as overlap."""
    segments = split_into_segments(series, before=1, length=length).withColumn(
        "last_ts", array_max("times")
    )
    return checkpoint(segments.drop("times"))


def return_statistics(segments: DataFrame, min_returns: int) -> DataFrame:
    """Compute log-return statistics for each symbol with at least ``min_returns`` returns."""
    start = "greatest(own_start, 1)"
    current_prices = array_slice("prices", start, "size(prices)")
    previous_prices = array_slice("prices", f"{start} - 1", "size(prices) - 1")
    returns = col("change")
    return (
        segments.selectExpr(
            "*",
            f"inline(arrays_zip({current_prices}, {previous_prices})) AS (price, previous)",
        )
        .withColumn("change", log_return("price", "previous"))
        .groupBy("symbol")
        .agg(
            count("*").alias("n_returns"),
            avg(returns).alias("mean_return"),
            sqrt(avg(returns * returns)).alias("rms_return"),
            (F.min(returns) < F.max(returns)).alias("varies"),
            F.max("segment").alias("last_segment"),
        )
        .where(col("n_returns") >= min_returns)
    )


def _map_segments(
    segments: DataFrame, func: Callable[[Any], dict[str, Any]], schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for segment in batch.itertuples():
                yield pd.DataFrame({"symbol": segment.symbol, **func(segment)})

    repartitioned = segments.repartition(
        get_shuffle_partitions(segments), "symbol", "segment"
    )
    return repartitioned.mapInPandas(process_batches, f"symbol string, {schema}")


def score_segments(
    segments: DataFrame,
    symbols: DataFrame,
    segment_filter: RecursiveFilter,
    score_fn: Callable[[Any, np.ndarray], dict[str, Any]],
    schema: str,
) -> DataFrame:
    """Join each segment to ``symbols`` and call ``score_fn`` with the row and its filtered values.

    ``score_fn`` returns the columns in ``schema``, with one value per grid point. Each symbol's
    row is replicated per segment before the join to avoid skew from hot keys.
    """
    replicated = symbols.withColumn(
        "segment", explode(sequence(lit(0), "last_segment"))
    )
    joined = segments.join(replicated, ["symbol", "segment"])
    responses = _map_segments(
        joined.where("segment < last_segment"),
        lambda segment: {
            "segment": segment.segment,
            "responses": [segment_filter.responses(segment)],
        },
        "segment long, responses array<double>",
    )
    initialized = with_start_states(
        joined, responses, segment_filter.order, segment_filter.depth
    )
    return _map_segments(
        initialized,
        lambda segment: score_fn(segment, segment_filter.run(segment)),
        schema,
    )
