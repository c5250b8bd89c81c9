"""Writers for Parquet and the exchange's text formats. Existing paths are never overwritten."""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    lpad,
    md5,
    when,
)

from tickframe.functions.clock import (
    format_time,
    format_compact_date,
    to_day,
    format_month,
)
from tickframe.functions.columns import int_div
from tickframe.operators.ordering import sort_for_partitioned_write
from tickframe.runtime import get_shuffle_partitions
from tickframe.sources import filesystem
from tickframe.sources.readers import LINE_ORDER, RENAMED_SYMBOLS

Format = Literal["parquet", "text"]

# Bars aggregate all market segments; text output uses the main segment's series code.
BAR_SERIES = "EQ"

# Each symbol is written in blocks of this size to spread skewed symbols across tasks.
ROWS_PER_BLOCK = 250_000

# Characters that would hide a directory from Spark, allow path traversal, or be rejected by a
# file system.
_UNSAFE_IN_PATH = re.compile(r"[%:]|(?<=/)[_.]|_(?=/|\Z)")
_PARALLEL_MOVES = 16


def _cast_to_string(value: Column | str, null_value: str = "") -> Column:
    column = col(value) if isinstance(value, str) else value
    return coalesce(column.cast("string"), lit(null_value))


def _join_fields(*values: Column | str) -> Column:
    return concat_ws("|", *[_cast_to_string(value) for value in values])


def _write_partitioned(
    rows: DataFrame, path: str, folders: Sequence[str], fmt: Format, line: Column
) -> None:
    if fmt not in ("parquet", "text"):
        raise ValueError(f"fmt must be 'parquet' or 'text', not {fmt!r}")
    if fmt == "text":
        rows = rows.select(*folders, line.alias("value"))
    rows.write.partitionBy(*folders).format(fmt).save(path)


def balanced(rows: DataFrame, *folders: str) -> DataFrame:
    """Rebalance by the ``folders`` columns to avoid small files and split skewed partitions."""
    return rows.hint("rebalance", *folders)


def _safe_symbol_dir_name() -> Column:
    """Return the symbol, or its hash if too long, reserved or ambiguous as a directory name."""
    is_safe = col("symbol").rlike(r"\A[A-Z0-9&-]{1,64}\z")
    return when(is_safe, col("symbol")).otherwise(concat(lit("~"), md5("symbol")))


def _get_symbol_partition_column(fmt: Format) -> str:
    """Return ``symbol`` for text, or ``company`` for Parquet, whose rows retain ``symbol``."""
    return "symbol" if fmt == "text" else "company"


def _write_renamed_symbols(symbols: DataFrame, path: str) -> None:
    symbol_lookup_df = symbols.select(_safe_symbol_dir_name().alias("folder"), "symbol")
    symbol_lookup_df.filter("folder != symbol").distinct().write.parquet(
        f"{path}/{RENAMED_SYMBOLS}"
    )


def write_table(rows: DataFrame, path: str, *folders: str) -> DataFrame:
    """Write a Parquet table partitioned by the ``folders`` columns, and read it back."""
    balanced(rows, *folders).write.partitionBy(*folders).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_tagged_trades(lines: DataFrame, path: str, fmt: Format = "parquet") -> None:
    """Write date-tagged lines in input order, one directory per input file, without a shuffle.

    Text output prefixes each raw line with ``yyyyMMdd|`` and mirrors the input file's path.
    Characters that would hide the directory, such as a leading underscore, are percent-encoded.
    """
    sorted_df = lines.sortWithinPartitions(*LINE_ORDER).drop("chunk", "place")
    _write_partitioned(
        sorted_df,
        path,
        ["file_path"],
        fmt,
        _join_fields(format_compact_date("trade_date"), "line_text"),
    )
    if fmt == "text":
        _move_partitions_to_target_paths(lines.sparkSession, path)


def _move_partitions_to_target_paths(spark: SparkSession, root: str) -> None:
    def move_partition(file_path: str, dir_name: str) -> None:
        escaped_path = _UNSAFE_IN_PATH.sub(
            lambda match: f"%{ord(match[0]):02X}", file_path
        )
        filesystem.move(
            spark, f"{root}/{dir_name}", filesystem.safe_join(root, escaped_path)
        )

    partition_dirs = filesystem.list_partition_dirs(spark, root, "file_path")
    with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
        list(pool.map(move_partition, partition_dirs, partition_dirs.values()))


def write_minute_bars(bars: DataFrame, path: str, fmt: Format = "parquet") -> None:
    """Write minute bars partitioned by month.

    The text format is ``id|symbol|yyyyMMdd||EQ|HH:mm|price|volume``.
    """
    line = _join_fields(
        "trade_id",
        "symbol",
        format_compact_date("ts"),
        lit(""),
        lit(BAR_SERIES),
        format_time("ts"),
        "price",
        "volume",
    )
    rebalanced_df = balanced(
        bars.withColumn("bar_month", format_month("ts")), "bar_month"
    )
    _write_partitioned(rebalanced_df, path, ["bar_month"], fmt, line)


def write_enriched_bars(bars: DataFrame, path: str, fmt: Format = "parquet") -> None:
    """Write enriched bars partitioned by trade date.

    The text format is ``id|symbol|EQ|yyyyMMdd|HH:mm:ss|price|volume|index``.
    """
    line = _join_fields(
        "trade_id",
        "symbol",
        lit(BAR_SERIES),
        format_compact_date("ts"),
        format_time("ts", with_seconds=True),
        "price",
        "volume",
        "index_value",
    )
    rebalanced_df = balanced(bars.withColumn("trade_date", to_day("ts")), "trade_date")
    _write_partitioned(rebalanced_df, path, ["trade_date"], fmt, line)


def write_by_company(
    records: DataFrame,
    path: str,
    fmt: Format = "parquet",
    symbols: DataFrame | None = None,
) -> None:
    """Write unpacked records in one pass, partitioned by source and company and sorted per file.

    For ``symbols`` see :func:`write_forecasts`.
    """
    partition_columns = ["source_path", _get_symbol_partition_column(fmt)]
    sort_columns = [*LINE_ORDER, "item_no"]
    blocks_df = records.withColumns(
        {
            partition_columns[1]: _safe_symbol_dir_name(),
            "block": int_div("item_no", ROWS_PER_BLOCK),
        }
    )
    sorted_df = sort_for_partitioned_write(
        balanced(blocks_df, *partition_columns, "block"),
        partition_columns,
        *sort_columns,
    )
    _write_partitioned(
        sorted_df.drop(*sort_columns, "block"),
        path,
        partition_columns,
        fmt,
        col("record"),
    )
    if fmt == "text":
        _write_renamed_symbols(symbols or records, path)


def write_forecasts(
    forecasts: DataFrame,
    path: str,
    fmt: Format = "parquet",
    symbols: DataFrame | None = None,
) -> None:
    """Write forecasts partitioned by symbol and block number, sorted by ``idx``.

    The text format is ``(idx,(actual,(forecast,adjusted,implied_error)))``, with ``null`` for
    undefined values. Symbols that are unsafe as directory names are hashed and recorded in the
    ``_symbols`` lookup table. Pass ``symbols`` to build that table from a cheaper DataFrame that
    contains every symbol.
    """
    columns = ("idx", "actual", "forecast", "adjusted", "implied_error")
    line = format_string(
        "(%s,(%s,(%s,%s,%s)))", *[_cast_to_string(name, "null") for name in columns]
    )
    block = lpad(int_div("idx", ROWS_PER_BLOCK).cast("string"), 8, "0")
    partition_exprs = {
        _get_symbol_partition_column(fmt): _safe_symbol_dir_name(),
        "block": block,
    }
    blocks_df = forecasts.withColumns(partition_exprs).repartition(
        get_shuffle_partitions(forecasts), *partition_exprs
    )
    _write_partitioned(
        sort_for_partitioned_write(blocks_df, list(partition_exprs), "idx"),
        path,
        list(partition_exprs),
        fmt,
        line,
    )
    if fmt == "text":
        _write_renamed_symbols(symbols or forecasts, path)


def write_company_trades(trades: DataFrame, path: str) -> DataFrame:
    """Write trades as time-sorted Parquet files partitioned by symbol, and read them back."""
    rebalanced_df = balanced(
        trades.withColumn("company", _safe_symbol_dir_name()), "company"
    )
    sorted_df = sort_for_partitioned_write(rebalanced_df, ["company"], "ts", "trade_id")
    sorted_df.write.partitionBy("company").parquet(path)
    return (
        trades.sparkSession.read.schema(sorted_df.schema).parquet(path).drop("company")
    )


def write_symbol_lists(ranked_df: DataFrame, path: str, list_column: str) -> None:
    """Write one text file per ``list_column`` value, one symbol per line in ``rank_no`` order."""
    sorted_df = sort_for_partitioned_write(
        ranked_df.repartition(list_column), [list_column], "rank_no"
    )
    _write_partitioned(sorted_df, path, [list_column], "text", col("symbol"))
