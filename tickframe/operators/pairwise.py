"""Pairwise average: start from the first value, then repeatedly take ``(current + next) / 2``.

The result is order-dependent, so Spark cannot combine it map-side like a sum. It is linear,
however: a chunk of ``n`` values with first value ``v`` and standalone average ``f`` maps a prior
average ``x`` to ``f + (x - v) / 2**n``. Duplicates are therefore collapsed into *runs*, ordered
chunks of runs are folded in parallel, and the final merge needs only one row per chunk.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftright,
    when,
)

# Width of the ID range covered by each chunk of a group.
IDS_PER_CHUNK = 1 << 16
# A run's last duplicates are folded individually so that rounding matches a sequential fold.
_MAX_EXPANDED_COPIES = 64

MergeFunctions = Mapping[str, Callable[[str], Column]]


@dataclass(frozen=True)
class PairwiseFold:
    """Pairwise average of ``value`` per ``keys``, ordered by the integer ``id`` and then by value.

    ``count`` names the column holding the number of input rows in a run or group.
    """

    keys: Sequence[str]
    id: str
    value: str
    count: str

    def runs(self, rows: DataFrame, **sums: Column) -> DataFrame:
        """Aggregate to one row per key, ID and value, with ``count`` and the aggregates ``sums``.

        Runs are the only state needed to fold in late-arriving rows in the correct order.
        """
        totals = {self.count: F.count("*"), **sums}
        grouped = rows.groupBy(*self.keys, self.id, self.value)
        return grouped.agg(*(total.alias(name) for name, total in totals.items()))

    def merge_runs(self, runs: DataFrame, *sums: str) -> DataFrame:
        """Merge runs that differ only in ``count`` and ``sums`` by summing those columns."""
        sum_cols = (self.count, *sums)
        grouped = runs.groupBy(*(name for name in runs.columns if name not in sum_cols))
        return grouped.agg(*(F.sum(name).alias(name) for name in sum_cols))

    def average(
        self, runs: DataFrame, totals: MergeFunctions | None = None
    ) -> DataFrame:
        """Return the pairwise average ``value``, maximum ``id``, ``count`` and ``totals`` per key.

        ``totals`` maps columns of ``runs`` to ``F.sum``, ``F.min`` or ``F.max``.
        """
        aggs = {self.id: F.max, self.count: F.sum, **(totals or {})}
        n_steps = least(self.count, lit(_MAX_EXPANDED_COPIES))
        is_first = col("step") == 1
        steps = runs.withColumn("step", explode(sequence(lit(1), n_steps))).select(
            *self.keys,
            "step",
            expr(f"{self.id} DIV {IDS_PER_CHUNK} AS chunk"),
            col(self.id).alias("place"),
            when(is_first, col(self.count) - n_steps + 1).otherwise(1).alias("n"),
            *(col(self.value).alias(name) for name in ("opening", "folded")),
            *(when(is_first, col(name)).alias(name) for name in aggs),
        )
        chunks = _merge_partial_folds(
            steps, [*self.keys, "chunk"], ["place", "opening", "step"], aggs
        )
        groups = _merge_partial_folds(chunks, self.keys, ["chunk"], aggs)
        return groups.select(*self.keys, col("folded").alias(self.value), *aggs)


def _merge_partial_folds(
    partials: DataFrame, keys: Sequence[str], order_by: list[str], aggs: MergeFunctions
) -> DataFrame:
    """Merge consecutive partial folds (count ``n``, first value ``opening``, average ``folded``).

    Halving is exact, so summing the contributions in order rounds the same as a sequential fold.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_n = F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_n = F.sum("n").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_first = col("through") == col("n")
    correction = when(is_first, 0).otherwise(_halve(col("opening"), col("n")))
    contribution = _halve(col("folded") - correction, col("n_in_all") - col("through"))
    return (
        partials.withColumns({"through": running_n, "n_in_all": total_n})
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            F.max(when(is_first, col("opening"))).alias("opening"),
            F.sum(contribution).alias("folded"),
            *(agg_fn(name).alias(name) for name, agg_fn in aggs.items()),
        )
    )


def _halve(value: Column, exponent: Column) -> Column:
    """Compute ``value * 0.5**exponent`` in two steps, since the factor alone may underflow."""
    half = shiftright(exponent, 1)
    return value * F.pow(0.5, half) * F.pow(0.5, exponent - half)
