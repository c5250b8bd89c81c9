"""Access to a directory of Parquet tables: market data, archived text files and named lists."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickframe import schemas
from tickframe.runtime import create_scratch_dir
from tickframe.sources import filesystem
from tickframe.sources.pieces import write_file_parts


@dataclass(frozen=True)
class Tables:
    """Reader for the tables at ``<folder>/<name>.parquet``, using their declared schemas."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def trades(self) -> DataFrame:
        """Read the raw trade archive."""
        return self._read("trades", schemas.TRADES)

    def index_ticks(self) -> DataFrame:
        """Read the raw market index ticks."""
        return self._read("index_ticks", schemas.INDEX_TICKS)

    def bar_history(self) -> DataFrame:
        """Read the raw minute bar history."""
        return self._read("bar_history", schemas.BAR_HISTORY)

    def lines(self, name: str) -> DataFrame:
        """Read the text files archived in table ``name``, one row per line."""
        return self._read(name, schemas.ARCHIVED_LINES)

    def symbol_lists(self) -> DataFrame:
        """Read all symbol lists, one row per ``entry`` with its ``list_name``."""
        return self._read("symbol_lists", schemas.NAMED_LISTS)

    def symbols(self, list_name: str) -> DataFrame:
        """Read one symbol list as a ``symbol`` column, without normalization."""
        entries_df = self.symbol_lists().filter(col("list_name") == list_name)
        return entries_df.select(col("entry").alias("symbol"))

    def manifest(self, list_name: str) -> DataFrame:
        """Read one manifest as an ``entry`` column."""
        entries_df = self._read("file_manifest", schemas.NAMED_LISTS)
        return entries_df.filter(col("list_name") == list_name).select("entry")


def _to_archive_lines(name: str, content_df: DataFrame) -> DataFrame:
    if "file_path" in content_df.columns:
        columns = ["file_path", "line_id", "line_text"]
    else:
        columns = [lit(f"/{name}"), lit(0).cast("long"), content_df.columns[0]]
    lines_df = content_df.select(lit(name), *columns)
    return lines_df.toDF("content", "file_path", "line_id", "line_text")


def unpack_files(spark: SparkSession, **contents: DataFrame) -> dict[str, str]:
    """Restore archived lines or single-column lists as text files in the shared scratch directory.

    Returns a mapping from each name to a path from which readers can load the original lines.
    """
    root = f"{create_scratch_dir(spark)}/files"
    lines_df = reduce(
        DataFrame.unionByName, (_to_archive_lines(*item) for item in contents.items())
    )
    write_file_parts(lines_df, root, "content")
    output_dirs = {name: f"{root}/content={name}" for name in contents}
    for output_dir in output_dirs.values():
        filesystem.make_dirs(spark, output_dir)
    return output_dirs
