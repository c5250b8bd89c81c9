"""Interleave sources with Pfair scheduling so that every prefix of the mix has the target weights.

Each source's documents are shuffled and concatenated into a *stream*, which is split into blocks of
equal size. The mix is a sequence of *slots* that hold one block each. Block ``j`` of a stream with
weight ``w`` is released at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``.
Assigning each slot to the released block with the earliest deadline meets all deadlines, so after
any ``t`` slots a stream's block count differs from ``w * t`` by less than one (Baruah, Cohen,
Plaxton and Varvel, 1996).

Weights are rational, so the schedule is periodic. One cycle is computed from the weights alone, and
each document's slot is derived from it by arithmetic and a join. The cycle can be as long as the
mix, so tasks compute it in *segments*, each starting from the exact scheduler state at that point.

Streams with equal quotas can form a *quota group* (the ``team`` column), which is scheduled with
their combined weight and assigns its slots to them round-robin. Each such slot lies between the
release and the deadline of the member's own block, so the bound still holds for every stream, and
``n`` slots need at most ``sqrt(2 * n)`` groups.
"""

import heapq
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    nullifzero,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tickframe.llm.frames import unique_column_name, sanitized_text
from tickframe.runtime import broadcast_if_small, materialize, get_shuffle_partitions

MAX_CYCLE = 100_000
STRETCH_SLOTS = 100_000


@dataclass(frozen=True)
class MixTargets:
    """Target weights, in blocks per cycle for each source: ``{"web": 7, "code": 3}``.

    The key ``None`` matches the null source. All unlisted sources share one stream with the quota
    ``others``. A stream with a quota of 0 is excluded from the mix.
    """

    quotas: Mapping[str | None, int]
    others: int = 0

    def __post_init__(self) -> None:
        if min(self.by_stream) < 0 or not 0 < sum(self.by_stream) <= MAX_CYCLE:
            raise ValueError(
                f"quotas must not be negative, and must total 1 to {MAX_CYCLE}"
            )

    @property
    def by_stream(self) -> list[int]:
        """The quotas of the listed sources in order, followed by ``others``."""
        return [*self.quotas.values(), self.others]


def earliest_deadline_first(
    quotas: Sequence[int], served: Sequence[int] | None = None, end: int | None = None
) -> list[tuple[int, int]]:
    """Return the stream and block number for each slot of a cycle, breaking ties by stream order.

    To compute a single segment, pass the number of blocks already ``served`` per stream and the
    exclusive ``end`` slot.
    """
    cycle_length = sum(quotas)
    served = served or [0] * len(quotas)
    pending = sorted(
        (n * cycle_length // quotas[s], s, n) for s, n in enumerate(served) if quotas[s]
    )
    released, schedule = [], []
    for slot in range(sum(served), cycle_length if end is None else end):
        while pending and pending[0][0] <= slot:
            _, stream, block = heapq.heappop(pending)
            heapq.heappush(
                released,
                (-(-(block + 1) * cycle_length // quotas[stream]), stream, block),
            )
        _, stream, block = heapq.heappop(released)
        schedule.append((stream, block))
        heapq.heappush(
            pending, ((block + 1) * cycle_length // quotas[stream], stream, block + 1)
        )
    return schedule


def count_served_blocks(
    quotas: Sequence[int], served: Sequence[int], end: int
) -> list[int]:
    """Count each stream's blocks served by ``end`` without running ``earliest_deadline_first``.

    Blocks due by ``end`` take priority, so their release times alone determine which slots stay
    free. Each stream has at most one more block released; these fill free slots in deadline order.
    """
    cycle_length, start = sum(quotas), sum(served)
    served_at_end, next_blocks = list(served), []
    arrivals = np.zeros(end - start, np.int64)
    for stream, (quota, n_served) in enumerate(zip(quotas, served, strict=True)):
        if quota:
            served_at_end[stream] = n_due = max(n_served, end * quota // cycle_length)
            first_release, remainder = divmod(n_served * cycle_length, quota)
            releases = (
                first_release
                - start
                + (remainder + np.arange(n_due - n_served) * cycle_length) // quota
            )
            np.add.at(arrivals, np.maximum(releases, 0), 1)
            next_blocks.append(
                (
                    -(-(n_due + 1) * cycle_length // quota),
                    stream,
                    n_due * cycle_length // quota,
                )
            )
    n_free = np.maximum.accumulate(np.append(0, np.cumsum(1 - arrivals)))
    free_slots = (start + np.flatnonzero(np.diff(n_free))).tolist()
    for _, stream, release in sorted(next_blocks):
        if (idx := bisect_left(free_slots, release)) < len(free_slots):
            del free_slots[idx]
            served_at_end[stream] += 1
    return served_at_end


def _doc_size() -> Column:
    """Return a document's character count, plus one for the end-of-document marker."""
    return length(sanitized_text()).cast("bigint") + 1


def compute_balanced_targets(
    docs: DataFrame, budget: float = 0.8, block_chars: int = 4096
) -> DataFrame:
    """Compute the most balanced weights that use at least a ``budget`` fraction of the corpus.

    Every ``source`` gets a ``quota``: its number of blocks in the mix. No data is repeated. Small
    sources are used in full, and large ones share a common cap. The cap is never below the smallest
    source, where the mix is already uniform. Collects one row per distinct block count.
    """
    source = col("source").cast("string").alias("source")
    source_sizes = materialize(
        docs.groupBy(source)
        .agg(F.sum(_doc_size()).alias("size"))
        .withColumn("blocks", expr(f"(size + {block_chars - 1}) DIV {block_chars}"))
    )
    histogram = source_sizes.groupBy("blocks").agg(count("*"), F.sum("size")).collect()
    block_counts = [blocks for blocks, _, _ in histogram] or [1]
    total_size = sum(size for _, _, size in histogram)

    def compute_used_fraction(cap: int) -> float:
        return (
            sum(min(size, n * cap * block_chars) for _, n, size in histogram)
            / total_size
        )

    cap = bisect_left(
        range(max(block_counts)),
        budget,
        lo=min(block_counts),
        key=compute_used_fraction,
    )
    return source_sizes.select("source", least("blocks", lit(cap)).alias("quota"))


def _range_bucket(docs: DataFrame) -> Column:
    """Bucket rows by enough leading bits of ``draw`` to distribute one stream across all tasks."""
    return shiftright(
        "draw", 64 - (4 * get_shuffle_partitions(docs)).bit_length()
    ).alias("range")


def _assign_source_streams(
    docs: DataFrame, targets: MixTargets | DataFrame
) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Return each listed ``source``'s ``stream``, and each group's per-member quota and size.

    A stream's ID is ``member_index * n_groups + group_index``. The last quota group holds the
    stream shared by unlisted sources.
    """
    spark = docs.sparkSession
    if isinstance(targets, MixTargets):
        columns = {
            "source": pa.array(list(targets.quotas), pa.string()),
            "stream": pa.array(range(len(targets.quotas)), pa.int64()),
        }
        return spark.createDataFrame(pa.table(columns)), [
            (quota, 1) for quota in targets.by_stream
        ]

    nonzero_targets = targets.filter("quota != 0").select(
        col("source").cast("string"), "quota"
    )
    quota_groups = [
        *sorted(map(tuple, nonzero_targets.groupBy("quota").count().collect())),
        (0, 1),
    ]
    if quota_groups[0][0] < 0:
        raise ValueError("quotas must not be negative")
    # With a size of 1 per member, each offset is the member's index within its quota group.
    members = nonzero_targets.selectExpr(
        "*", "quota AS stream", "1 AS size", "xxhash64(source) AS draw"
    )
    indexed_members, _ = _with_offsets(
        members.select("*", _range_bucket(docs)), "source"
    )
    stream = (col("offset") * len(quota_groups) + col("team")).alias("stream")
    source_streams = indexed_members.join(
        _build_quota_groups_df(spark, quota_groups), "quota"
    ).select("source", stream)
    return materialize(source_streams), quota_groups


def _build_quota_groups_df(
    spark: SparkSession, teams: Sequence[tuple[int, int]]
) -> DataFrame:
    """Build a broadcast lookup of each ``team``'s ``members`` count and ``quota`` (null if 0)."""
    quotas, member_counts = zip(*teams, strict=True)
    table = pa.table(
        {"team": range(len(teams)), "quota": quotas, "members": member_counts}
    )
    return broadcast(
        spark.createDataFrame(table).withColumn("quota", nullifzero("quota"))
    )


def _assign_rows_to_streams(
    docs: DataFrame, source_streams: DataFrame, others: int, seed: int
) -> DataFrame:
    """Return each ``row`` as a struct with its ``stream``, ``size``, random ``draw`` and ``range``."""
    sort_key = xxhash64(lit(seed), "doc_id", sanitized_text())
    rows = docs.select(
        struct("*").alias("row"), _doc_size().alias("size"), sort_key.alias("draw")
    )
    join_condition = col("row.source").cast("string").eqNullSafe(col("source"))
    return rows.join(broadcast_if_small(source_streams), join_condition, "left").select(
        *rows.columns,
        coalesce("stream", lit(others)).alias("stream"),
        _range_bucket(docs),
    )


def _with_offsets(rows: DataFrame, tie_breaker: str) -> tuple[DataFrame, DataFrame]:
    """Add each row's ``offset`` in its stream and the ``stream_size``; also return the ranges.

    Rows are sorted within narrow ranges of ``draw``; the per-stream window reads only one total
    per range.
    """
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    stream_window = Window.partitionBy("stream")
    range_end = F.sum("size").over(
        stream_window.orderBy("range").rowsBetween(*cumulative_frame)
    )
    ranges = materialize(
        rows.groupBy("stream", "range")
        .agg(F.sum("size").alias("size"))
        .select(
            "stream",
            "range",
            (range_end - col("size")).alias("range_offset"),
            range_end.alias("range_end"),
            F.sum("size").over(stream_window).alias("stream_size"),
        )
    )
    range_window = Window.partitionBy("stream", "range").orderBy("draw", tie_breaker)
    row_end = col("range_offset") + F.sum("size").over(
        range_window.rowsBetween(*cumulative_frame)
    )
    offset = row_end - col("size")
    rows_with_offsets = rows.join(ranges, ["stream", "range"]).withColumn(
        "offset", offset
    )
    return rows_with_offsets, ranges


def _build_cycle_schedule(spark: SparkSession, quotas: Sequence[int]) -> DataFrame:
    """Return the ``team`` and block number (``phase``) assigned to each ``cycle_slot``."""
    cycle_length = sum(quotas)
    segment_ends = [
        min(start + STRETCH_SLOTS, cycle_length)
        for start in range(0, cycle_length or 1, STRETCH_SLOTS)
    ]
    start_states = np.zeros((len(segment_ends), len(quotas)), np.int64)
    for i, end in enumerate(segment_ends[:-1]):
        start_states[i + 1] = count_served_blocks(quotas, start_states[i].tolist(), end)

    def schedule_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            schedule = earliest_deadline_first(quotas, row["served"], row["end"])
            group_ids, phases = np.array(schedule, np.int64).reshape(-1, 2).T
            slots = np.arange(sum(row["served"]), row["end"])
            yield pa.record_batch(
                {"team": group_ids, "phase": phases, "cycle_slot": slots}
            )

    segments = spark.createDataFrame(
        pa.table({"served": list(start_states), "end": segment_ends})
    )
    segments = segments.repartition(
        min(len(segment_ends), get_shuffle_partitions(segments))
    )
    return materialize(
        segments.mapInArrow(
            schedule_segments, "team bigint, phase bigint, cycle_slot bigint"
        )
    )


def _with_slots(
    blocks: DataFrame, teams: Sequence[tuple[int, int]], cycle: DataFrame
) -> DataFrame:
    """Add the ``quota`` of each ``stream`` and the ``slot`` of its block ``block_no``."""
    cycle_length = sum(quota * n_members for quota, n_members in teams)
    return (
        blocks.withColumn("team", col("stream") % len(teams))
        .join(_build_quota_groups_df(blocks.sparkSession, teams), "team")
        .withColumn(
            "phase", expr(f"block_no % quota * members + stream DIV {len(teams)}")
        )
        # Blocks without a quota match no slot; give them distinct join keys to avoid skew.
        .withColumn("phase", coalesce("phase", "block_no"))
        .join(cycle, ["team", "phase"], "left")
        .withColumn("slot", expr(f"block_no DIV quota * {cycle_length} + cycle_slot"))
    )


def _build_schedule(
    docs: DataFrame,
    targets: MixTargets | DataFrame,
    block_chars: int,
    epochs: int,
    seed: int,
) -> DataFrame:
    """Return each ``row`` of ``docs`` once per epoch, with its position in the mix as ``place``."""
    if block_chars < 1 or epochs < 1:
        raise ValueError("blocks and epochs must be at least 1")
    spark = docs.sparkSession
    source_streams, quota_groups = _assign_source_streams(docs, targets)
    default_stream = len(quota_groups) - 1
    streams = source_streams.select("stream").union(
        spark.range(default_stream, default_stream + 1, numPartitions=1)
    )
    rows, ranges = _with_offsets(
        _assign_rows_to_streams(docs, source_streams, default_stream, seed),
        "row.doc_id",
    )
    group_totals = [quota * n_members for quota, n_members in quota_groups]
    cycle = _build_cycle_schedule(spark, group_totals)
    cycle_length = sum(group_totals)
    if isinstance(targets, MixTargets):
        cycle = broadcast(cycle)

    stream_sizes = ranges.select("stream", "stream_size").distinct()
    n_blocks_sql = (
        f"(coalesce(stream_size, 0) * {epochs} + {block_chars - 1}) DIV {block_chars}"
    )
    first_missing = streams.join(stream_sizes, "stream", "left").withColumn(
        "block_no", expr(n_blocks_sql)
    )
    n_slots = (
        _with_slots(first_missing, quota_groups, cycle).agg(F.min("slot")).first()[0]
        or 0
    )
    if not isinstance(targets, MixTargets):
        n_slots = min(n_slots, epochs * cycle_length)

    # Aggregate slots per range and join on the rows' partition keys, so texts are shuffled once.
    first_block = expr(f"(epoch * stream_size + range_offset) DIV {block_chars}")
    last_block = expr(f"(epoch * stream_size + range_end - 1) DIV {block_chars}")
    blocks = (
        ranges.withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn("first_block", first_block)
        .withColumn("block_no", explode(sequence("first_block", last_block)))
    )
    range_slots = (
        _with_slots(blocks, quota_groups, cycle)
        .groupBy("stream", "range", "epoch", "first_block", "quota")
        .agg(sort_array(collect_list("slot")).alias("slots"))
    )
    slot = get("slots", (col("block_no") - col("first_block")).cast("int"))
    scaled_block_sql = f"CAST(block_no AS decimal(19, 0)) * {cycle_length}"
    position = struct(
        "epoch",
        "stream_offset",
        "block_no",
        expr(f"{scaled_block_sql} DIV quota").alias("release"),
        expr(f"({scaled_block_sql} + {cycle_length} + quota - 1) DIV quota").alias(
            "deadline"
        ),
        slot.alias("slot"),
        coalesce(slot < n_slots, lit(False)).alias("selected"),
    )
    return (
        rows.join(range_slots, ["stream", "range"])
        .withColumn("stream_offset", col("epoch") * col("stream_size") + col("offset"))
        .withColumn("block_no", expr(f"stream_offset DIV {block_chars}"))
        .select("row", position.alias("place"))
    )


def schedule_mix(
    docs: DataFrame,
    targets: MixTargets | DataFrame,
    block_chars: int = 4096,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Assign every document a position in the mix, by its ``source``, for each of ``epochs`` passes.

    ``targets`` may be a DataFrame of any size and quota total, as ``compute_balanced_targets``
    returns: one row per ``source``, whose ``quota`` is its number of blocks per epoch. Sources
    missing from it are excluded.

    Adds ``epoch``, ``stream_offset``, the ``block_no`` in which the document starts, that block's
    ``release``, ``deadline`` and ``slot``, and ``selected``. A long document is not split and
    consumes every block it spans. The mix ends at the first slot whose stream is exhausted, as the
    weights cannot hold beyond it; later blocks are not ``selected``. Streams without a quota have
    null slots. Null and empty texts count as one character, and duplicate rows are consecutive.
    The result does not depend on how the input is partitioned.
    """
    scheduled = _build_schedule(docs, targets, block_chars, epochs, seed)
    position_col = unique_column_name(docs, "place")
    fields = {
        name: col(position_col)[name]
        for name in scheduled.schema["place"].dataType.names
    }
    return (
        scheduled.select("row.*", col("place").alias(position_col))
        .withColumns(fields)
        .drop(position_col)
    )


def mix_sources(
    docs: DataFrame,
    targets: MixTargets | DataFrame,
    block_chars: int = 4096,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that ``schedule_mix`` selects, unchanged and in mix order."""
    scheduled = _build_schedule(docs, targets, block_chars, epochs, seed).filter(
        "place.selected"
    )
    return scheduled.orderBy("place.slot", "place.stream_offset").select("row.*")
