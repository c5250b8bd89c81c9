"""Typed readers for directories of text files.

Each reader takes a ``root`` directory and reads everything under it, or only the files and
directories in ``paths``, in a single Spark scan. Large files are read in splits. ``on_error``
controls how a malformed line is handled: ``fail`` aborts the job, ``drop`` skips the line, and
``keep`` returns it with its ``reason`` and ``line_text`` so that it can be quarantined.

A multipart file (see :mod:`tickframe.sources.pieces`) is read as one logical file.
"""

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    expr,
    format_string,
    monotonically_increasing_id,
    split,
    translate,
    when,
)

from tickframe.functions.fields import parent_folder
from tickframe.operators.ordering import with_consecutive_numbers
from tickframe.runtime import checkpoint
from tickframe.sources import filesystem, layouts, pieces

OnError = Literal["fail", "drop", "keep"]
Paths = Sequence[str] | None

LINE_ORDER = ("file_path", "chunk", "place")

# Lookup table, stored alongside per-symbol output, that maps hashed directory names to symbols.
RENAMED_SYMBOLS = "_symbols"


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``file_path`` of every non-empty file under ``root`` without reading its content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    path = pieces.ScannedFile(spark, root).path().alias("file_path")
    return reader.load(_escape_glob(root)).select(path)


def read_lines(
    spark: SparkSession, root: str, paths: Paths = None, with_order: bool = False
) -> DataFrame:
    """Read text files as one row per line, with ``file_path`` and ``line_text``.

    ``with_order`` adds ``chunk``, which identifies the line's input split, and ``place``, which
    increments by one within a split. Together they give the line order within a file.
    """
    scan_paths = (
        [root] if paths is None else pieces.resolve_scan_paths(spark, root, paths)
    )
    text_df = spark.read.text(
        [_escape_glob(path) for path in scan_paths], recursiveFileLookup=True
    )
    scanned_file = pieces.ScannedFile(spark, root)
    columns = [
        scanned_file.path().alias("file_path"),
        scanned_file.line().alias("line_text"),
    ]
    if with_order:
        columns.append(scanned_file.split_number().alias("chunk"))
        columns.append(monotonically_increasing_id().alias("place"))
    return text_df.select(*columns)


def stream_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stream lines from files arriving under ``root``; see :func:`read_lines`."""
    text_df = spark.readStream.text(root, recursiveFileLookup=True)
    scanned_file = pieces.ScannedFile(spark, root)
    return text_df.select(
        scanned_file.path().alias("file_path"), scanned_file.line().alias("line_text")
    )


def read_tagged_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read one directory per tagged file as ``file_path``, ``trade_date`` and raw ``line_text``."""
    source_path = pieces.percent_decode(expr(parent_folder("file_path")))
    return layouts.tag_trade_date(
        read_lines(spark, root).withColumn("file_path", source_path)
    )


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, without ``reason`` and ``line_text``."""
    return parsed_df.filter(col("reason").isNull()).drop("reason", "line_text")


def malformed(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``reason`` and ``line_text`` for lines that failed to parse."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "file_path", "reason", "line_text"
    )


def _apply_error_policy(parsed_df: DataFrame, on_error: OnError) -> DataFrame:
    is_malformed = col("reason").isNotNull()
    if on_error == "keep":
        return parsed_df.withColumn("line_text", when(is_malformed, col("line_text")))
    if on_error == "drop":
        return select_valid_rows(parsed_df)
    if on_error == "fail":
        message = format_string(
            "malformed line (%s) in %s: %s", "reason", "file_path", "line_text"
        )
        return parsed_df.filter(assert_true(~is_malformed, message).isNull()).drop(
            "reason", "line_text"
        )
    raise ValueError(f"on_error must be 'fail', 'drop' or 'keep', not {on_error!r}")


def read_trades(
    spark: SparkSession, root: str, paths: Paths = None, on_error: OnError = "fail"
) -> DataFrame:
    """Read daily trade files of ``id|symbol|series|HH:mm:ss|price|volume``, dated by file name."""
    return _apply_error_policy(
        layouts.parse_trade_lines(read_lines(spark, root, paths)), on_error
    )


def read_tagged_trades(
    spark: SparkSession, root: str, paths: Paths = None, on_error: OnError = "fail"
) -> DataFrame:
    """Read trades formatted as ``yyyyMMdd|id|symbol|series|HH:mm:ss|price|volume``."""
    return _apply_error_policy(
        layouts.parse_tagged_lines(read_lines(spark, root, paths)), on_error
    )


def read_minute_bars(
    spark: SparkSession, root: str, paths: Paths = None, on_error: OnError = "fail"
) -> DataFrame:
    """Read minute bars formatted as ``id|symbol|yyyyMMdd|spare|series|HH:mm|price|volume``."""
    return _apply_error_policy(
        layouts.parse_bar_lines(read_lines(spark, root, paths)), on_error
    )


def read_enriched_bars(
    spark: SparkSession, root: str, paths: Paths = None, on_error: OnError = "fail"
) -> DataFrame:
    """Read bars formatted as ``id|symbol|series|yyyyMMdd|HH:mm:ss|price|volume|index_value``."""
    return _apply_error_policy(
        layouts.parse_enriched_lines(read_lines(spark, root, paths)), on_error
    )


def read_grouped_dump(
    spark: SparkSession, root: str, paths: Paths = None, on_error: OnError = "fail"
) -> DataFrame:
    """Read directories of ``(symbol,Wrapper(record, record, ...))``, with line order columns.

    Each entry in ``paths`` is one dump. Its subdirectories are separate dumps and are excluded.
    """
    parsed_df = layouts.parse_dump_lines(
        read_lines(spark, root, paths, with_order=True)
    )
    if paths is not None:
        parsed_df = parsed_df.filter(col("source_path").isin(list(paths)))
    return _apply_error_policy(parsed_df, on_error)


def read_index_ticks(
    spark: SparkSession, root: str, paths: Paths = None, on_error: OnError = "fail"
) -> DataFrame:
    """Read daily files of ``name|HH:mm:ss|value``. ``seq`` is the 1-based line number per file.

    The scan is checkpointed so that counting and numbering use the same input splits.
    """
    lines_df = checkpoint(read_lines(spark, root, paths, with_order=True))
    numbered_df = with_consecutive_numbers(lines_df, "seq", ["file_path"], start=1)
    return _apply_error_policy(layouts.parse_index_lines(numbered_df), on_error)


def read_symbols(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``symbol`` per line, without normalization."""
    return read_lines(spark, path).select(col("line_text").alias("symbol"))


def _read_symbol_partitions(spark: SparkSession, root: str, *outer: str) -> DataFrame:
    """Read each line as ``value``, with its ``outer`` partition columns and original ``symbol``."""
    schema = ", ".join(f"{name} string" for name in ("value", *outer, "symbol"))
    if filesystem.exists(spark, root) and not filesystem.list_child_names(spark, root):
        return create_empty_df(spark, schema)
    text_df = spark.read.schema(schema).text(_escape_glob(root))
    lines_df = text_df.withColumnRenamed("symbol", "folder")
    symbol_lookup_df = spark.read.schema("folder string, symbol string").parquet(
        f"{_escape_glob(root)}/{RENAMED_SYMBOLS}"
    )
    symbol = coalesce("symbol", "folder")
    return lines_df.join(symbol_lookup_df, "folder", "left").withColumn(
        "symbol", symbol
    )


def read_company_records(spark: SparkSession, root: str) -> DataFrame:
    """Read text partitioned by source and company as ``source_path``, ``symbol`` and ``record``."""
    records_df = _read_symbol_partitions(spark, root, "source_path")
    return records_df.select("source_path", "symbol", col("value").alias("record"))


def read_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Read ``(idx,(actual,(forecast,adjusted,implied_error)))`` lines partitioned by symbol."""
    text_df = _read_symbol_partitions(spark, root)
    values = split(translate("value", "()", ""), ",")
    value_columns = ("actual", "forecast", "adjusted", "implied_error")
    return text_df.select(
        "symbol",
        values[0].cast("long").alias("idx"),
        *[
            values[i].try_cast("double").alias(name)
            for i, name in enumerate(value_columns, start=1)
        ],
    )
