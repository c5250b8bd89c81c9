"""Record layouts for the exchange's files, and parsers that convert lines to typed columns.

Every ``parse_*`` function takes rows with ``file_path`` and ``line_text``, keeps all of them and
adds the typed fields and a ``reason`` column: null for a valid line, otherwise an error code.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    length,
    regexp_extract,
    split,
    substring_index,
    when,
)

from tickframe.functions import fields
from tickframe.functions.clock import at_time
from tickframe.functions.fragments import evaluate_once


class Field(NamedTuple):
    """A pipe-delimited field: its name in error reports, its output column and its decoder."""

    name: str
    column: str
    decode: Callable[[str], str]

    def is_invalid(self) -> str:
        """Return a SQL predicate that is true when the decoded value is invalid."""
        if self.decode is fields.decode_number:
            return f"{self.column} IS NULL OR abs({self.column}) = double('Infinity')"
        return f"{self.column} IS NULL"


_ID = Field("id", "trade_id", fields.decode_id)
_SYMBOL = Field("symbol", "symbol", fields.decode_symbol)
_SERIES = Field("series", "series", fields.decode_text)
_DATE = Field("date", "trade_date", fields.decode_date)
_TIME = Field("time", "time_of_day", fields.decode_time)
_MINUTE = Field("time", "time_of_day", fields.decode_minute)
_PRICE = Field("price", "price", fields.decode_number)
_VOLUME = Field("volume", "volume", fields.decode_number)
_SPARE = Field("spare", "spare", fields.decode_text)
_INDEX_NAME = Field("name", "index_name", fields.decode_text)
_INDEX_VALUE = Field("value", "index_value", fields.decode_number)

TRADE_LAYOUT = (_ID, _SYMBOL, _SERIES, _TIME, _PRICE, _VOLUME)
TAGGED_LAYOUT = (_DATE, *TRADE_LAYOUT)
INDEX_LAYOUT = (_INDEX_NAME, _TIME, _INDEX_VALUE)
BAR_LAYOUT = (_ID, _SYMBOL, _DATE, _SPARE, _SERIES, _MINUTE, _PRICE, _VOLUME)
ENRICHED_LAYOUT = (_ID, _SYMBOL, _SERIES, _DATE, _TIME, _PRICE, _VOLUME, _INDEX_VALUE)

# Matches a grouped dump line, (symbol,Wrapper(record, record, ...)), up to its first record.
DUMP_PREFIX_PATTERN = r"\A\([^,]+,[^(]*\("


def parse_lines(lines_df: DataFrame, layout: Sequence[Field]) -> DataFrame:
    """Parse ``line_text`` according to ``layout``, ignoring extra trailing fields.

    ``reason`` is ``short`` if fields are missing, otherwise the name of the first invalid field.
    """
    field_exprs = {
        field.column: field.decode(f"get(parts, {i})") for i, field in enumerate(layout)
    }
    error_cases = " ".join(
        f"WHEN {field.is_invalid()} THEN '{field.name}'" for field in layout
    )
    reason = f"CASE WHEN size(parts) < {len(layout)} THEN 'short' {error_cases} END"
    return (
        lines_df.withColumn("parts", split("line_text", r"\|", len(layout) + 1))
        .selectExpr("*", evaluate_once(**field_exprs))
        .selectExpr("* EXCEPT (parts)", f"{reason} AS reason")
    )


def _with_timestamp(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn("ts", at_time("trade_date", "time_of_day")).drop(
        "time_of_day"
    )


def tag_trade_date(df: DataFrame, path_column: str = "file_path") -> DataFrame:
    """Add ``trade_date`` from the file name (null if it has no date) without parsing lines."""
    with_stem_df = df.selectExpr("*", f"{fields.name_stem(path_column)} AS stem")
    return with_stem_df.selectExpr(
        "* EXCEPT (stem)", evaluate_once(trade_date=fields.decode_date("stem"))
    )


def _parse_daily_lines(
    lines_df: DataFrame, layout: Sequence[Field], path_column: str
) -> DataFrame:
    parsed_df = parse_lines(tag_trade_date(lines_df, path_column), layout)
    reason = when(col("trade_date").isNull(), "undated").otherwise(col("reason"))
    return _with_timestamp(parsed_df.withColumn("reason", reason))


def parse_trade_lines(lines_df: DataFrame, path_column: str = "file_path") -> DataFrame:
    """Parse raw trades, taking the date from the file name. ``id_text`` holds the unparsed id."""
    parsed_df = _parse_daily_lines(lines_df, TRADE_LAYOUT, path_column)
    return parsed_df.withColumn("id_text", substring_index("line_text", "|", 1))


def parse_index_lines(lines_df: DataFrame) -> DataFrame:
    """Parse index ticks, taking the date from the file name."""
    return _parse_daily_lines(lines_df, INDEX_LAYOUT, "file_path")


def parse_tagged_lines(lines_df: DataFrame) -> DataFrame:
    """Parse trades whose first field is the trade date."""
    return _with_timestamp(parse_lines(lines_df, TAGGED_LAYOUT))


def parse_bar_lines(lines_df: DataFrame) -> DataFrame:
    """Parse minute bars."""
    return _with_timestamp(parse_lines(lines_df, BAR_LAYOUT)).drop("spare", "series")


def parse_enriched_lines(lines_df: DataFrame) -> DataFrame:
    """Parse one-second bars enriched with an index level."""
    return _with_timestamp(parse_lines(lines_df, ENRICHED_LAYOUT)).drop("series")


def parse_dump_lines(lines_df: DataFrame) -> DataFrame:
    """Parse grouped dumps into ``source_path`` (parent directory), ``symbol`` and ``records``."""
    prefix, text = col("head"), col("line_text")
    return (
        lines_df.withColumn("head", regexp_extract(text, DUMP_PREFIX_PATTERN, 0))
        .withColumns(
            {
                "source_path": expr(fields.parent_folder("file_path")),
                "symbol": expr("substr(substring_index(head, ',', 1), 2)"),
                "records": text.substr(
                    length(prefix) + 1, length(text) - length(prefix) - 2
                ),
                "reason": when((prefix == "") | ~text.endswith("))"), "shape"),
            }
        )
        .drop("head")
    )
