"""Parquet tables with atomic commits for incremental jobs.

Overwriting a partition in place leaves it unreadable if the job fails midway. Instead, every write
goes to a new directory, and a small commit file then lists the active directories. This makes
changes atomic, even across tables. A store supports only one writer at a time.

Batches are append-only, so write volume is proportional to batch size. Where new rows update old
ones, the table defines a merge function. It is applied on read and materialized by compaction.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64, zeroifnull

from tickframe.functions.clock import MINUTE, to_day, period_number
from tickframe.sources import filesystem
from tickframe.sources.readers import create_empty_df
from tickframe.sources.writers import balanced

# Placeholder partition key for unpartitioned tables.
_UNPARTITIONED = "all"

TIME_SLOT_SCHEMA = "slot bigint, trade_date date"
_SLOT_SECONDS = 5 * MINUTE

_COMPACTION_REPORT_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        **dict.fromkeys(
            ("files_before", "bytes_before", "files_after", "bytes_after"), pa.int64()
        ),
        "superseded_folders": pa.list_(pa.string()),
    }
)


class TableSpec(NamedTuple):
    """A table's schema and optional day, week or month partition column.

    ``combine`` merges rows from multiple batches into the current rows, within each partition.
    ``sums`` lists the double columns that it sums.
    """

    schema: str
    partition: str | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None
    sums: Sequence[str] = ()


def add_time_slot_columns(df: DataFrame) -> DataFrame:
    """Derive the ``TIME_SLOT_SCHEMA`` columns from ``ts`` for ``Snapshot.read_near`` lookups."""
    slot = period_number("ts", _SLOT_SECONDS)
    return df.withColumns({"slot": slot, "trade_date": to_day("ts")})


def collect_time_slots(df: DataFrame) -> list[Row]:
    """Collect the distinct ``(trade_date, slot)`` pairs added by :func:`add_time_slot_columns`."""
    return df.select("trade_date", "slot").distinct().collect()


class Snapshot:
    """A view of a store's tables before commit ``number``, plus this snapshot's own writes."""

    def __init__(
        self, store: "Store", number: int, folders: dict[str, dict[str, list[str]]]
    ) -> None:
        self._store = store
        self.number = number
        self.folders = {name: folders.get(name, {}) for name in store.tables}

    def partitions(self, name: str) -> list[str]:
        """Return the sorted keys of a table's populated partitions."""
        return sorted(self.folders[name])

    def _stored(self, name: str, partitions: Iterable[str] | None) -> DataFrame:
        partition_dirs = self.folders[name]
        table_path = f"{self._store.root}/{name}"
        keys = partition_dirs if partitions is None else set(partitions)
        paths = [
            f"{table_path}/{directory}"
            for key in sorted(keys)
            for directory in partition_dirs.get(key, [])
        ]
        spark = self._store.spark
        schema = self._store.tables[name].schema
        if not paths:
            return create_empty_df(spark, schema)
        return (
            spark.read.schema(schema)
            .option("basePath", table_path)
            .parquet(*paths)
            .drop("write")
        )

    def _current(self, name: str, stored_df: DataFrame) -> DataFrame:
        combine = self._store.tables[name].combine
        return combine(stored_df).select(*stored_df.columns) if combine else stored_df

    def read(self, name: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table's current rows, optionally restricted to ``partitions``."""
        return self._current(name, self._stored(name, partitions))

    def read_near(
        self,
        name: str,
        df: DataFrame,
        on: Sequence[str] = (),
        places: list[Row] | None = None,
    ) -> DataFrame:
        """Read current rows in the time slots of ``df``, skipping others via Parquet statistics.

        ``on`` lists join keys for a semi join against ``df``, which drops unmatched rows before
        batches are merged. To avoid recomputing slots across lookups for the same ``df``, pass the
        result of :func:`collect_time_slots` as ``places``.
        """
        if places is None:
            places = collect_time_slots(df)
        stored_df = self._stored(name, (str(row.trade_date) for row in places))
        slots_sql = ", ".join(str(row.slot) for row in places) or "NULL"
        matched_df = stored_df.filter(f"slot IN ({slots_sql})")
        if on:
            matched_df = matched_df.join(
                df.select(*on).distinct(), list(on), "left_semi"
            )
        return self._current(name, matched_df)

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table."""
        for key, directory in self._write(name, df).items():
            self.folders[name].setdefault(key, []).append(directory)

    def replace(self, name: str, df: DataFrame, partitions: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in ``df`` and drop any others in ``partitions``."""
        written_dirs = self._write(name, df)
        for key in partitions:
            self.folders[name].pop(key, None)
        self.folders[name].update(
            {key: [directory] for key, directory in written_dirs.items()}
        )

    def _write(self, name: str, df: DataFrame) -> dict[str, str]:
        column = self._store.tables[name].partition
        partition_columns = [column] if column else []
        write_dir = f"write=w{uuid.uuid4().hex}"
        path = f"{self._store.root}/{name}/{write_dir}"
        output_df = df.select(*self._stored(name, []).columns)
        balanced(output_df, *partition_columns).write.partitionBy(
            *partition_columns
        ).parquet(path)
        self._store.own_writes.add(write_dir)
        if column is None:
            return {_UNPARTITIONED: write_dir}
        partition_dirs = filesystem.list_partition_dirs(self._store.spark, path, column)
        return {
            key: f"{write_dir}/{dir_name}" for key, dir_name in partition_dirs.items()
        }


def _checksums_match(
    left_df: DataFrame, right_df: DataFrame, sum_columns: Sequence[str]
) -> bool:
    """Compare two DataFrames by row count and checksum.

    ``sum_columns`` are compared by approximate total, since floating-point sums depend on order.
    """

    def compute_fingerprint(df: DataFrame) -> Row:
        checksum = F.sum(xxhash64(*df.drop(*sum_columns).columns).cast("decimal(38)"))
        totals = (zeroifnull(F.sum(name)) for name in sum_columns)
        return df.agg(count("*"), checksum, *totals).first()

    left = compute_fingerprint(left_df)
    right = compute_fingerprint(right_df)
    return left[:2] == right[:2] and all(map(math.isclose, left[2:], right[2:]))


class Store:
    """A directory of named tables that are committed together atomically.

    Commits are sequentially numbered files. Lookups never list them, so a stream that commits
    every minute does not slow down as the commit log grows.
    """

    def __init__(self, spark: SparkSession, root: str, **tables: TableSpec) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables
        self.own_writes: set[str] = set()

    def _commit_path(self, commit_number: int) -> str:
        return f"{self.root}/commits/{commit_number:010d}.json"

    def _label_folder(self, label: str) -> str:
        return f"{self.root}/labels/label={quote(label, safe='')}"

    def _is_free(self, commit_number: int) -> bool:
        return not filesystem.exists(self.spark, self._commit_path(commit_number))

    def _count_commits(self) -> int:
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=self._is_free)

    def _read_commit(self, commit_number: int) -> dict:
        if commit_number < 0 or self._is_free(commit_number):
            return {"label": None, "folders": {}}
        return json.loads(
            filesystem.read_text(self.spark, self._commit_path(commit_number))
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest commit."""
        commit_count = self._count_commits()
        folders = self._read_commit(commit_count - 1)["folders"]
        if folders and folders.keys() != self.tables.keys():
            raise ValueError(
                f"{self.root} is another kind of store, with the tables {[*folders]}"
            )
        return Snapshot(self, commit_count, folders)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(name)

    def has_applied(self, label: str) -> bool:
        """Return whether a change with ``label`` was committed. Used to make replays idempotent."""
        attempts = filesystem.list_child_names(self.spark, self._label_folder(label))
        return any(
            self._read_commit(int(number))["label"] == label for number in attempts
        )

    @contextmanager
    def change(self, label: str) -> Iterator[Snapshot]:
        """Open a transaction that commits its writes under ``label`` if the block succeeds."""
        snapshot = self.snapshot()
        yield snapshot
        if not self._is_free(snapshot.number):
            raise RuntimeError(f"another job changed {self.root} in the meantime")
        # The label marker is only a pointer; it is valid once that commit exists with this label.
        filesystem.make_dirs(
            self.spark, f"{self._label_folder(label)}/{snapshot.number}"
        )
        commit_json = json.dumps({"label": label, "folders": snapshot.folders})
        filesystem.publish_text(
            self.spark, self._commit_path(snapshot.number), commit_json
        )

    def compact(self) -> DataFrame:
        """Compact each partition written by multiple batches, and reclaim disk space.

        The new directories are committed only if their data matches the old ones. Superseded
        directories written by this instance are then deleted. Those from earlier runs are only
        reported, since the operator must confirm that no reader still uses them. Returns each
        table's data file and byte counts before and after, and these ``superseded_folders``.
        """
        usage_before = {name: self._disk_use(name) for name in self.tables}
        fragmented_partitions = {
            name: keys
            for name, partitions in self.snapshot().folders.items()
            if (keys := [key for key, dirs in partitions.items() if len(dirs) > 1])
        }
        if fragmented_partitions:
            with self.change("compaction") as snapshot:
                for name, keys in fragmented_partitions.items():
                    current_df = snapshot.read(name, keys)
                    snapshot.replace(name, current_df, keys)
                    if not _checksums_match(
                        current_df, snapshot.read(name, keys), self.tables[name].sums
                    ):
                        raise RuntimeError(
                            f"compacting {self.root}/{name} would change its rows"
                        )
        retained_paths = {name: self._free_space(name) for name in self.tables}
        rows = [
            (name, *usage_before[name], *self._disk_use(name), retained_paths[name])
            for name in self.tables
        ]
        return self.spark.createDataFrame(
            pa.table(list(zip(*rows)), schema=_COMPACTION_REPORT_SCHEMA)
        )

    def _disk_use(self, name: str) -> tuple[int, int]:
        if not filesystem.exists(self.spark, f"{self.root}/{name}"):
            return 0, 0
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(f"{self.root}/{name}")
        return tuple(files_df.agg(count("*"), zeroifnull(F.sum("length"))).first())

    def _free_space(self, name: str) -> list[str]:
        """Delete a table's superseded directories written by this instance, and return the rest."""
        table_path = f"{self.root}/{name}"
        retained_paths = []
        active_dirs = set().union(*self.snapshot().folders[name].values())
        active_write_dirs = {directory.partition("/")[0] for directory in active_dirs}
        for write_dir in filesystem.list_child_names(self.spark, table_path):
            dirs = [write_dir]
            if write_dir in active_write_dirs and self.tables[name].partition:
                children = filesystem.list_child_names(
                    self.spark, f"{table_path}/{write_dir}"
                )
                dirs = [f"{write_dir}/{child}" for child in children]
            for path in (
                f"{table_path}/{directory}"
                for directory in dirs
                if directory not in active_dirs
            ):
                if write_dir in self.own_writes:
                    filesystem.remove_dir(self.spark, path)
                else:
                    retained_paths.append(path)
        return retained_paths
