"""Replay archived data through a streaming job for backfills or validation."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, pmod

from tickframe.runtime import create_scratch_dir
from tickframe.sources import filesystem
from tickframe.sources.readers import stream_lines
from tickframe.sources.tables import unpack_files
from tickframe.streaming.base import StoredStream, read_parquet_stream

DEFAULT_NUM_BATCHES = 3

# Small enough that each batch has enough files to be read by many tasks in parallel.
_ROWS_PER_FILE = 250_000


class Feed(NamedTuple):
    """A ``stream``, its input directory (``inbox``) and its staged batch directories (``waiting``)."""

    stream: DataFrame
    inbox: str
    waiting: list[str]


def assign_batch_number(
    df: DataFrame, arrival_order: Column, num_batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Return a zero-based batch number from approximate quantiles of numeric ``arrival_order``."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(percentile_approx(arrival_order, quantiles, 100)).first()[0] or []
    )
    return sum(
        ((arrival_order > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )


def build_table_feed(
    df: DataFrame, arrival_order: Column, num_batches: int = DEFAULT_NUM_BATCHES
) -> Feed:
    """Build a feed that streams ``df`` with its declared schema, batched by ``arrival_order``."""
    spark = df.sparkSession
    staging_dir = f"{create_scratch_dir(spark)}/waiting"
    input_dir = create_scratch_dir(spark)
    batched_df = df.withColumn(
        "batch", assign_batch_number(df, arrival_order, num_batches)
    )
    batched_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).partitionBy(
        "batch"
    ).parquet(staging_dir)
    batch_dirs = [f"{staging_dir}/batch={i}" for i in range(num_batches)]
    return Feed(read_parquet_stream(spark, input_dir, df.schema), input_dir, batch_dirs)


def build_file_feed(
    spark: SparkSession, lines: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> Feed:
    """Build a feed of archived text files, delivered as whole files in arbitrary order."""
    batch_number = pmod(F.hash("file_path"), num_batches)
    batches = {f"batch{i}": lines.filter(batch_number == i) for i in range(num_batches)}
    batch_dirs = unpack_files(spark, **batches)
    input_dir = create_scratch_dir(spark)
    return Feed(stream_lines(spark, input_dir), input_dir, list(batch_dirs.values()))


def replay(job: StoredStream, *feeds: Feed) -> DataFrame:
    """Replay the feeds one batch at a time, restarting ``job`` for each, and return its final result."""
    spark = job.store.spark
    for batch_number, batch_dirs in enumerate(
        zip(*(feed.waiting for feed in feeds), strict=True)
    ):
        for feed, batch_dir in zip(feeds, batch_dirs):
            if filesystem.exists(spark, batch_dir):
                filesystem.move(
                    spark, batch_dir, f"{feed.inbox}/delivery-{batch_number}"
                )
        job.run(*(feed.stream for feed in feeds))
    return job.result()
