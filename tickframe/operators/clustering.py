"""K-means clustering of symbols by intraday trading activity."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    count,
    expr,
    floor,
    lit,
    max_by,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tickframe.functions.clock import MINUTE, SESSION_CLOSE, SESSION_OPEN, second_of_day
from tickframe.functions.columns import vector_sum
from tickframe.runtime import checkpoint

SLOT_SECONDS = 25 * MINUTE
N_SLOTS = (SESSION_CLOSE - SESSION_OPEN) // SLOT_SECONDS

# K-means converges to a local optimum, so run many random starts that share each pass over the data.
N_STARTS = 128
# Stop any start but the best early once an iteration lowers its cost by less than this fraction.
_MIN_IMPROVEMENT = 0.005

# Distances below this are treated as floating-point error.
_CONVERGENCE_TOLERANCE = 1e-10


def activity_profiles(trades: DataFrame, min_trades: int = 100) -> DataFrame:
    """Compute each symbol's ``profile``: the fraction of its session trades in each time slot."""
    counts = array(*[expr(f"count_if(slot = {slot})") for slot in range(N_SLOTS)])
    return (
        trades.withColumn(
            "slot", floor((second_of_day("ts") - SESSION_OPEN) / SLOT_SECONDS)
        )
        .where(col("slot").between(0, N_SLOTS - 1))
        .groupBy("symbol")
        .agg(count("*").alias("n_trades"), counts.alias("counts"))
        .where(col("n_trades") >= min_trades)
        .withColumn("profile", transform("counts", lambda n: n / col("n_trades")))
        .drop("counts")
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def _summarise_batches(
    profiles: DataFrame,
    centres_by_start: dict[int, np.ndarray],
    summarise: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``summarise`` to each batch for every start, in a single pass over the profiles."""

    def summarise_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points, keys = np.stack(batch["profile"].to_list()), batch["key"].to_numpy()
            yield pd.DataFrame(
                (start, *row)
                for start, centres in centres_by_start.items()
                for row in summarise(
                    start, keys, points, _squared_distances(points, centres)
                )
            )

    keyed_profiles = profiles.select(xxhash64("symbol").alias("key"), "profile")
    return keyed_profiles.mapInPandas(summarise_all, f"start int, {schema}")


def _sample_centre_candidate(
    start: int, keys: np.ndarray, points: np.ndarray, distances: np.ndarray, turn: int
) -> Iterator[tuple]:
    """Sample one profile from the batch, weighted by squared distance, along with its priority."""
    uniform = (pd.util.hash_array(keys + (turn * N_STARTS + start)) + 1.0) / (
        2.0**64 + 4096
    )
    priorities = (distances.min(axis=1) if turn else 1.0) / -np.log(uniform)
    yield priorities.max(), points[priorities.argmax()]


def _init_centres(profiles: DataFrame, n_clusters: int) -> dict[int, np.ndarray]:
    """Initialise the centres of each start with k-means++ over all profiles."""
    centres = dict.fromkeys(range(N_STARTS), np.zeros((0, N_SLOTS)))
    for centre_idx in range(n_clusters):
        candidates = _summarise_batches(
            profiles,
            centres,
            partial(_sample_centre_candidate, turn=centre_idx),
            "speed double, profile array<double>",
        )
        selected = (
            candidates.where("speed > 0")
            .groupBy("start")
            .agg(max_by("profile", "speed"))
        )
        centres = centres | {
            s: np.vstack([centres[s], profile]) for s, profile in selected.collect()
        }
    return centres


def _partial_cluster_stats(
    _start: int, _keys: np.ndarray, points: np.ndarray, distances: np.ndarray
) -> Iterator:
    labels = distances.argmin(axis=1)
    min_distances = distances.min(axis=1)
    for cluster_id in np.unique(labels):
        members = points[labels == cluster_id]
        costs = min_distances[labels == cluster_id]
        yield cluster_id, len(costs), members.sum(
            axis=0
        ), costs.sum(), costs.max(), members[costs.argmax()]


def _run_lloyd_iteration(
    profiles: DataFrame, centres_by_start: dict[int, np.ndarray], n_clusters: int
) -> Iterator[tuple[int, float, np.ndarray]]:
    """Reassign all profiles for every start, and yield its cost and updated cluster means.

    An empty cluster is reseeded with the profile farthest from its centre, unless all profiles
    coincide with their centres.
    """
    schema = "id int, size long, total array<double>, cost double, worst double, stray array<double>"
    clusters = (
        _summarise_batches(profiles, centres_by_start, _partial_cluster_stats, schema)
        .groupBy("start", "id")
        .agg(
            F.sum("size").alias("size"),
            vector_sum("total", N_SLOTS).alias("total"),
            F.sum("cost").alias("cost"),
            F.max(struct("worst", "stray")).alias("outlier"),
        )
    )
    for start, group in groupby(
        sorted(clusters.collect()), key=lambda cluster: cluster.start
    ):
        cluster_stats = list(group)
        means = [np.array(cluster.total) / cluster.size for cluster in cluster_stats]
        max_squared_distance, farthest_point = max(
            cluster.outlier for cluster in cluster_stats
        )
        if len(means) < n_clusters and max_squared_distance > _CONVERGENCE_TOLERANCE**2:
            means.append(farthest_point)
        yield start, sum(cluster.cost for cluster in cluster_stats), np.array(means)


def _has_converged(current: np.ndarray, previous: np.ndarray) -> bool:
    return (
        current.shape == previous.shape
        and np.abs(current - previous).max() <= _CONVERGENCE_TOLERANCE
    )


def _assign_clusters(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    def score_centre(centre: Column, cluster_id: Column) -> Column:
        squared_diffs = zip_with("profile", centre, lambda a, b: (a - b) * (a - b))
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(distance.alias("distance"), cluster_id.alias("cluster_id"))

    nearest = array_min(transform(array(*map(lit, centres)), score_centre))
    return profiles.withColumn("nearest", nearest).select(
        *profiles.columns, "nearest.*"
    )


def _fit_best_centres(profiles: DataFrame, n_clusters: int) -> np.ndarray:
    centres = _init_centres(profiles, n_clusters)
    costs = dict.fromkeys(centres, np.inf)
    unconverged = set(centres)
    active = set(centres)
    while active:
        for start, cost, means in _run_lloyd_iteration(
            profiles, {s: centres[s] for s in active}, n_clusters
        ):
            if _has_converged(means, centres[start]):
                unconverged.discard(start)
            if cost >= (1 - _MIN_IMPROVEMENT) * costs[start]:
                active.discard(start)
            centres[start], costs[start] = means, cost
        best_start = min(costs, key=costs.get)
        active = (active | {best_start}) & unconverged
    return centres[best_start]


def cluster_profiles(profiles: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Run k-means and return each profile's ``cluster_id`` and ``distance`` to its cluster centre.

    Initialisation and every iteration use all profiles; only centres are collected to the driver.
    The best start runs until convergence.
    """
    profiles = checkpoint(profiles)
    centres = (
        np.zeros((1, N_SLOTS))
        if profiles.isEmpty()
        else _fit_best_centres(profiles, n_clusters)
    )
    return _assign_clusters(profiles, centres).select(
        "symbol", "n_trades", "cluster_id", "distance"
    )
