"""Shared scratch storage, checkpointing and caching that tolerate executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tickframe.sources import filesystem

BROADCAST_ROW_LIMIT = 1_000_000

_SHUFFLE_FILE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Use small row groups and check sizes from the first row to bound memory for megabyte-sized rows.
_SCRATCH_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tickframe-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_dir())
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted on application exit."""
    return filesystem.create_temp_dir(spark, get_shared_dir(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, preserving its partitions and their order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for actions run inside the ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _write_scratch_table(rows: DataFrame, scratch_dir: str) -> DataFrame:
    spark = rows.sparkSession
    with setting(spark, _SHUFFLE_FILE_CLEANUP_KEY, "true"):
        rows.write.options(**_SCRATCH_TABLE_OPTIONS).parquet(f"{scratch_dir}/rows")
    return spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


def _write_bucketed_table(
    rows: DataFrame, scratch_dir: str, key: str, n_buckets: int
) -> DataFrame:
    spark = rows.sparkSession
    table_name = f"tickframe_{uuid.uuid4().hex}"
    writer = rows.write.options(**_SCRATCH_TABLE_OPTIONS).bucketBy(n_buckets, key)
    # Concurrent writers let each task keep its few bucket files open, which avoids a sort.
    with setting(spark, _SHUFFLE_FILE_CLEANUP_KEY, "true"), setting(
        spark, _MAX_CONCURRENT_WRITERS_KEY, "16"
    ):
        writer.saveAsTable(table_name, format="parquet", path=f"{scratch_dir}/rows")
    try:
        return spark.table(table_name)
    finally:
        # Drop only the catalog entry. The files remain and the DataFrame retains its bucket spec.
        spark.sql(f"DROP TABLE {table_name}")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table in shared storage that is deleted on application exit.

    Unlike a checkpoint, the table is compressed, supports column pruning and has a known size.
    Upstream shuffle files are deleted immediately. Partitioning and row order are not preserved.
    """
    return _write_scratch_table(rows, create_scratch_dir(rows.sparkSession))


class Workspace:
    """Context manager for a job's intermediate tables, which are deleted on release or exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a temporary table that the job's result must not depend on."""
        scratch_dir = create_scratch_dir(rows.sparkSession)
        table = _write_scratch_table(rows, scratch_dir)
        self._folders[table] = scratch_dir
        return table

    def narrow_table(self, rows: DataFrame) -> DataFrame:
        """Coalesce and materialize narrow ``rows`` to avoid a small file per shuffle partition."""
        return self.table(
            rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
        )

    def bucketed_table(self, rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
        """Materialize a temporary table bucketed by ``key`` for repeated shuffle-free grouping.

        Do not group a union of these tables: Spark 4.1 skips a required shuffle in that case.
        """
        scratch_dir = create_scratch_dir(rows.sparkSession)
        table = _write_bucketed_table(rows, scratch_dir, key, n_buckets)
        self._folders[table] = scratch_dir
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given workspace tables. They must not be read afterwards."""
        for table in tables:
            filesystem.remove_dir(table.sparkSession, self._folders.pop(table))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(
    rows: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Count narrow ``rows`` and add a broadcast hint; above ``max_rows``, let the join shuffle."""
    return broadcast(rows) if rows.count() <= max_rows else rows


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions.

    Adaptive query execution sizes tasks by bytes. Stages dominated by computation or file opens
    request this partition count explicitly to avoid being coalesced into a few slow tasks.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
