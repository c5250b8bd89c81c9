"""Multipart text files: written by Spark as part files and read back as one logical file.

Tasks cannot name their output, and Spark hides or decompresses files based on their names. The
file ``/Feb/_a.gz`` is therefore written as the directory ``file_path=%2FFeb%2F_a.gz~``, whose
numbered part files hold its lines in order. This needs no renaming and works for any file size.
A leading byte order mark would be dropped on read, so such lines get an escape prefix.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    replace,
    shiftleft,
    substr,
    substring_index,
    url_decode,
    when,
)

from tickframe.operators.ordering import sort_for_partitioned_write
from tickframe.sources import filesystem

_FOLDER_START, _FOLDER_END = "/file_path=", "~"
_ESCAPE, _BYTE_ORDER_MARK = "\x1b", "\ufeff"


def write_file_parts(lines_df: DataFrame, root: str, *outer_columns: str) -> None:
    """Write ``line_text`` in ``line_id`` order, partitioned by ``outer_columns`` and ``file_path``.

    Range partitioning spreads lines evenly across tasks, even when file sizes are skewed.
    """
    text = col("line_text")
    needs_escape = text.startswith(_ESCAPE) | text.startswith(_BYTE_ORDER_MARK)
    encoded_columns = {
        "file_path": concat("file_path", lit(_FOLDER_END)),
        "line_text": when(needs_escape, concat(lit(_ESCAPE), text)).otherwise(text),
    }
    partition_columns = [*outer_columns, "file_path"]
    repartitioned_df = lines_df.withColumns(encoded_columns).repartitionByRange(
        *partition_columns, "line_id"
    )
    writer = (
        sort_for_partitioned_write(repartitioned_df, partition_columns, "line_id")
        .drop("line_id")
        .write
    )
    writer.option("maxRecordsPerFile", 0).partitionBy(*partition_columns).text(root)


def list_multipart_files(spark: SparkSession, root: str) -> dict[str, str]:
    """Map the logical path of each multipart file directly under ``root`` to its directory name."""
    partition_dirs = filesystem.list_partition_dirs(spark, root, "file_path").items()
    return {
        path.removesuffix(_FOLDER_END): dir_name for path, dir_name in partition_dirs
    }


def resolve_scan_paths(
    spark: SparkSession, root: str, paths: Sequence[str]
) -> list[str]:
    """Resolve the file and directory ``paths`` under ``root`` to the physical paths to scan."""
    multipart_files = list_multipart_files(spark, root)
    requested_paths = set(paths)
    if not multipart_files:
        return [filesystem.safe_join(root, path) for path in paths]
    return [
        f"{root.rstrip('/')}/{dir_name}"
        for path, dir_name in multipart_files.items()
        if requested_paths.intersection(accumulate(path.split("/"), "{}/{}".format))
    ]


def percent_decode(path: Column) -> Column:
    """Decode a percent-encoded path, preserving plus signs."""
    decoded = url_decode(replace(path, lit("+"), lit("%2B")))
    return when(path.contains("%"), decoded).otherwise(path)


class ScannedFile:
    """Column expressions describing the regular or multipart file being scanned under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        root_uri = filesystem.get_qualified_uri(spark, root).rstrip("/")
        self._uri = replace("_metadata.file_path", lit(root_uri))
        self._is_piece = self._uri.contains(_FOLDER_START)

    def path(self) -> Column:
        """Return the logical file path relative to the root, with a leading slash."""
        partition_dir = substring_index(self._uri, f"{_FOLDER_END}/part-", 1)
        encoded_path = replace(partition_dir, lit(_FOLDER_START))
        # The directory name is percent-encoded twice: by the writer and again in the URI.
        partly_decoded = replace(encoded_path, lit("%252F"), lit("/"))
        fully_decoded = when(
            partly_decoded.contains("%"), percent_decode(percent_decode(partly_decoded))
        )
        regular_path = percent_decode(self._uri)
        return when(self._is_piece, fully_decoded.otherwise(partly_decoded)).otherwise(
            regular_path
        )

    def line(self) -> Column:
        """Return the original line text, removing any escape prefix added on write."""
        text = col("value")
        is_escaped = text.startswith(_ESCAPE) & self._is_piece
        return when(is_escaped, substr(text, lit(2))).otherwise(text)

    def split_number(self) -> Column:
        """Return a sort key that orders input splits by part number, then by byte offset."""
        part_number = expr("bigint(split_part(_metadata.file_name, '-', 2))")
        offset = col("_metadata.file_block_start")
        return shiftleft(when(self._is_piece, part_number).otherwise(0), 40) + offset
