"""Ranking, row numbering and running totals over groups of any size.

A window function sorts each group in a single task. These operators instead range-partition rows
into *chunks*, process the chunks in parallel, and exchange only one total per chunk.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tickframe.runtime import checkpoint

# Target chunk size. Each task sorts one chunk, so larger inputs get more chunks, not larger ones.
CHUNK_ROWS = 500_000


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per key, numbered from 1 in ``rank_no``.

    For counts up to 1000, Spark applies the limit within each partition before the shuffle.
    """
    rank_no = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).where(f"rank_no <= {count}")


def sort_for_partitioned_write(
    df: DataFrame, partition_cols: Sequence[str], *order_by: str
) -> DataFrame:
    """Sort within partitions so that ``write.partitionBy(*partition_cols)`` preserves row order.

    If Catalyst detects that a partition column is constant, it drops it from the sort, and the
    writer then re-sorts by the partition columns alone. ``explode`` prevents this optimisation.
    """
    for column in partition_cols:
        df = df.withColumn(column, explode(array(column)))
    return df.sortWithinPartitions(*partition_cols, *order_by)


def _repartition_by_range(
    df: DataFrame, order_by: Sequence[str], n_rows: int
) -> DataFrame:
    if n_rows <= CHUNK_ROWS:
        return df.repartitionByRange(*order_by)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(max(parallelism, -(-n_rows // CHUNK_ROWS)), *order_by)


def sort_into_chunks(
    df: DataFrame, order_by: Sequence[str], expected_rows: int | None = None
) -> DataFrame:
    """Sort ``df`` into balanced partitions, adding partition ID ``chunk`` and row ID ``place``.

    Rows are counted to keep chunks near ``CHUNK_ROWS``. If counting would repeat a shuffle, pass
    an upper estimate as ``expected_rows``; it only affects the number of chunks.
    Range boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    n_rows = df.count() if expected_rows is None else expected_rows
    sorted_df = _repartition_by_range(df, order_by, n_rows).sortWithinPartitions(
        *order_by
    )
    id_cols = {"chunk": spark_partition_id(), "place": monotonically_increasing_id()}
    return checkpoint(sorted_df.withColumns(id_cols))


def with_consecutive_numbers(
    chunks: DataFrame, output_col: str, keys: Sequence[str] = (), start: int = 0
) -> DataFrame:
    """Convert ``chunk`` and ``place`` to consecutive numbers per key without shuffling the rows.

    ``chunks`` must be checkpointed, and each chunk must belong to one key. Only one row per chunk
    is collected and broadcast, which is no larger than the task list the driver already holds.
    """
    sizes = chunks.groupBy(*keys, "chunk").agg(
        F.count("*").alias("n"), F.min("place").alias("low")
    )
    table = sizes.toArrow().sort_by(
        [(column, "ascending") for column in (*keys, "chunk")]
    )
    counts = table.to_pandas()
    running_count = (counts.groupby(list(keys)) if keys else counts)["n"].cumsum()
    offsets = pa.array(running_count - counts["n"] - counts["low"] + start, pa.int64())
    offsets_df = chunks.sparkSession.createDataFrame(
        table.append_column("shift", offsets)
    )
    return (
        chunks.join(broadcast(offsets_df.drop("n", "low")), [*keys, "chunk"])
        .withColumn(output_col, col("place") + col("shift"))
        .drop("chunk", "place", "shift")
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    expected_rows: int | None = None,
) -> DataFrame:
    """Assign global row numbers starting at 0. Output partitions follow the same order."""
    return with_consecutive_numbers(
        sort_into_chunks(df, order_by, expected_rows), output_col
    )


def with_exclusive_cumsum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over preceding rows with the same key (0 for the first row)."""
    # Break ties by input partition so that many identical rows can still span several chunks.
    tagged = df.withColumn("origin", spark_partition_id())
    chunks = sort_into_chunks(tagged, [*keys, *order_by, "origin"])
    frame = (Window.unboundedPreceding, -1)
    preceding_chunks = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(*frame)
    preceding_rows = (
        Window.partitionBy(*keys, "chunk").orderBy("place").rowsBetween(*frame)
    )
    # Only a chunk's first key can start in an earlier chunk, so this has at most one row per chunk.
    chunk_offsets = (
        chunks.groupBy(*keys, "chunk")
        .agg(F.sum(F.sum(value_col)).over(preceding_chunks).alias("carried"))
        .where(col("carried").isNotNull())
    )
    local_cumsum = coalesce(F.sum(value_col).over(preceding_rows), lit(0))
    # Repartition explicitly, or the window would merge chunks into the default shuffle partitions.
    return (
        chunks.repartitionById(max(1, chunks.rdd.getNumPartitions()), "chunk")
        .join(broadcast(chunk_offsets), [*keys, "chunk"], "left")
        .withColumn(output_col, coalesce("carried", lit(0)) + local_cumsum)
        .select(*df.columns, output_col)
    )
