"""Parse and validate manifests, the text files that list a run's input files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit, substring_index, when

from tickframe.functions.clock import format_compact_date
from tickframe.sources.layouts import tag_trade_date
from tickframe.sources.readers import read_lines

# An entry's file path is the text after the last occurrence of this directory name.
DEFAULT_MARKER = "RAW"


def _index_file_path(date_column: str) -> Column:
    return concat(lit("/"), format_compact_date(date_column), lit(".nft"))


def parse_manifest(entries_df: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Extract ``file_path`` and ``trade_date`` from each ``entry``, using null where absent."""
    path = when(col("entry").contains(marker), substring_index("entry", marker, -1))
    return tag_trade_date(entries_df.select("entry", path.alias("file_path")))


def read_manifest(
    spark: SparkSession, path: str, marker: str = DEFAULT_MARKER
) -> DataFrame:
    """Read a manifest with one full path per line; see :func:`parse_manifest`."""
    return parse_manifest(
        read_lines(spark, path).selectExpr("line_text AS entry"), marker
    )


def validate_manifest(
    manifest_df: DataFrame, delivered_df: DataFrame, dated: bool = True
) -> DataFrame:
    """Add a ``problem`` column: ``no_marker``, ``missing``, ``undated`` or null if valid.

    ``delivered_df`` holds the ``file_path`` values that exist. If ``dated`` is true, file names
    must contain a date.
    """
    existing_df = delivered_df.select(
        "file_path", lit(True).alias("delivered")
    ).distinct()
    problem = (
        when(col("file_path").isNull(), "no_marker")
        .when(col("delivered").isNull(), "missing")
        .when(lit(dated) & col("trade_date").isNull(), "undated")
    )
    joined_df = manifest_df.join(existing_df, "file_path", "left")
    return joined_df.select(
        "entry", "file_path", "trade_date", problem.alias("problem")
    )


def build_index_manifest(entries_df: DataFrame) -> DataFrame:
    """Build a manifest with one index file for each trade date in ``entries_df``."""
    path = _index_file_path("trade_date")
    dates_df = entries_df.select("trade_date").distinct()
    return dates_df.select(path.alias("entry"), path.alias("file_path"), "trade_date")


def audit_deliveries(
    manifest_df: DataFrame, trade_lines_df: DataFrame, index_files_df: DataFrame
) -> DataFrame:
    """Return one row per listed or delivered trade file, with its first failed check or ``ok``."""
    entries_by_file = manifest_df.filter(col("file_path").isNotNull()).groupBy(
        "file_path"
    )
    lines_by_file = trade_lines_df.groupBy("file_path")
    files_df = tag_trade_date(
        entries_by_file.agg(count("*").alias("times_listed"))
        .join(lines_by_file.agg(count("*").alias("n_lines")), "file_path", "full")
        .fillna(0)
    )
    status = (
        when(col("n_lines") == 0, "missing")
        .when(col("times_listed") == 0, "unlisted")
        .when(col("trade_date").isNull(), "undated")
        .when(col("index_path").isNull(), "no_index")
        .otherwise("ok")
    )
    index_paths_df = index_files_df.select(
        col("file_path").alias("index_path")
    ).distinct()
    return files_df.join(
        index_paths_df, _index_file_path("trade_date") == col("index_path"), "left"
    ).select(
        "file_path", "trade_date", "times_listed", "n_lines", status.alias("status")
    )
