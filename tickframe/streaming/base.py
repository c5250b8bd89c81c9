"""Base class and shared helpers for streaming jobs.

These jobs accept out-of-order files and arbitrarily late rows, so no watermark can bound Spark's
state store. State is kept in the stored tables instead, and each batch appends its changes.
"""

from abc import ABC, abstractmethod
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickframe.sources.store import Snapshot, Store, TableSpec


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet files under ``input_dir`` and its subdirectories as a stream."""
    return spark.readStream.schema(schema).parquet(input_dir, recursiveFileLookup=True)


class StoredStream(ABC):
    """A stream that keeps a store's ``tables`` up to date, applying each batch exactly once."""

    tables: ClassVar[dict[str, TableSpec]]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = Store(spark, root, **self.tables)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply streaming transformations to the inputs."""

    @abstractmethod
    def apply(self, batch: DataFrame, snapshot: Snapshot) -> None:
        """Write one prepared micro-batch to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches committed so far."""

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch atomically, skipping committed batches that Spark replays after a crash."""
        label = f"batch-{batch_id}"
        if not self.store.has_applied(label):
            with self.store.change(label) as snapshot:
                self.apply(batch, snapshot)

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query or resume from its checkpoint, with a trigger such as ``processingTime``."""
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.commit)
            .option("checkpointLocation", f"{self.store.root}/progress")
        )
        return writer.trigger(**trigger).start()

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Process available data and stop, or keep running at interval ``every`` (e.g. "1 minute")."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        query = self.start(*streams, **trigger)
        try:
            query.awaitTermination()
        finally:
            query.stop()
