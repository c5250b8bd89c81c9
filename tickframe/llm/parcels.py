"""Shuffle NumPy records in binary batches, for jobs where one row per record is too expensive.

A *message* is one row: the destination ``shard``, the ``sender``, and the serialized ``records``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickframe.llm.arrays import run_start_mask

MESSAGE_SCHEMA = "shard bigint, sender bigint, records binary"

AddressedRecords = tuple[np.ndarray, np.ndarray]


def as_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array. The first column sets its length; the others may be scalars."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def unpack_records(
    payloads: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """Deserialize all values of a binary column into a single array of records."""
    return np.frombuffer(b"".join(payload.as_buffer() for payload in payloads), dtype)


def get_record_senders(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Return the sender of each record in ``messages``."""
    record_counts = pc.binary_length(messages["records"]).to_numpy() // dtype.itemsize
    return np.repeat(messages["sender"].to_numpy(), record_counts)


def to_single_row_table(**values: np.ndarray | int) -> pa.Table:
    """Build a single-row table, serializing arrays to bytes."""
    return pa.table(
        {
            name: [value.tobytes() if isinstance(value, np.ndarray) else int(value)]
            for name, value in values.items()
        }
    )


def pack_messages(
    records: np.ndarray, destinations: np.ndarray, sender: int
) -> pa.RecordBatch:
    """Pack records into one message per destination shard, preserving their order."""
    order = np.argsort(destinations, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(destinations[order]))
    offsets = (np.append(run_starts, len(order)) * records.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.take(order).tobytes())]
    return pa.record_batch(
        {
            "shard": destinations[order[run_starts]].astype(np.int64),
            "sender": np.full(len(run_starts), sender, np.int64),
            "records": pa.Array.from_buffers(pa.binary(), len(run_starts), buffers),
        }
    )


def emit_messages(
    shards: DataFrame, emit_fn: Callable[[pa.RecordBatch], AddressedRecords]
) -> DataFrame:
    """Emit messages for each row of ``shards``; ``emit_fn`` returns records and destinations."""

    def generate_messages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            yield pack_messages(*emit_fn(row), row["shard"][0].as_py())

    return shards.mapInArrow(generate_messages, MESSAGE_SCHEMA)


def emit_column_messages(
    shards: DataFrame,
    column: str,
    dtype: np.dtype,
    partitioner: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Emit messages routing the records in ``column`` to the shards chosen by ``partitioner``."""

    def route_records(row: pa.RecordBatch) -> AddressedRecords:
        records = unpack_records(row[column], dtype)
        return records, partitioner(records)

    return emit_messages(shards.select("shard", column), route_records)


def deliver(
    shards: DataFrame,
    messages: DataFrame,
    handler: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each shard's rows with its incoming messages and apply ``handler``."""
    cogrouped = shards.groupBy("shard").cogroup(messages.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda shard, received: handler(shard, received), schema
    )
