"""Plans that run the file jobs on archived source files and read back their output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    substring_index,
    url_decode,
    url_encode,
)

from tickframe import schemas
from tickframe.forecasting.windows import WindowConfig
from tickframe.functions.clock import format_month
from tickframe.functions.columns import int_div
from tickframe.jobs import auditing, forecasts, loading, preparation
from tickframe.operators import bars
from tickframe.operators.universe import count_spellings
from tickframe.plans.inputs import new_output_path
from tickframe.sources import layouts, readers
from tickframe.sources.manifest import parse_manifest
from tickframe.sources.tables import Tables, unpack_files

# The symbols that ``select_symbols`` filters on.
WATCH_LIST = (
    "ZIPENIQ",
    "PAKOTAQ",
    "VERU&VUJ",
    "7MUMIFIJ",
    "BEKI-TIQ",
    "gozirej",
    "ZIPENIQ",
)


def tag_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every line of the manifest's daily trade files with the date from its file name."""
    tables = Tables(spark, data_dir)
    output_path = new_output_path(spark)
    paths = unpack_files(
        spark, manifest=tables.manifest("trades"), trades=tables.lines("trade_lines")
    )
    preparation.tag_daily_files(spark, paths["manifest"], paths["trades"], output_path)
    lines = readers.read_tagged_lines(spark, output_path)
    return lines.selectExpr("file_path", "trade_date", "line_text AS tagged_line")


def universe_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly files of minute bars for the index constituents from tagged trade files."""
    tables = Tables(spark, data_dir)
    output_path = new_output_path(spark)
    paths = unpack_files(
        spark, tagged=tables.lines("tagged_lines"), symbols=tables.symbols("core")
    )
    preparation.universe_minute_bars(
        spark, paths["tagged"], paths["symbols"], output_path
    )
    return readers.read_minute_bars(spark, output_path).select(
        "symbol",
        "ts",
        format_month("trade_date").alias("bar_month"),
        "trade_id",
        "price",
        "volume",
    )


def enriched_second_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build second bars with the index level from the manifest's trade files, for the wide list."""
    tables = Tables(spark, data_dir)
    output_path = new_output_path(spark)
    paths = unpack_files(
        spark,
        manifest=tables.manifest("trades"),
        trades=tables.lines("trade_lines"),
        index=tables.lines("index_lines"),
        symbols=tables.symbols("wide"),
    )
    preparation.enriched_second_bars(
        spark,
        paths["manifest"],
        paths["trades"],
        paths["index"],
        paths["symbols"],
        output_path,
    )
    return readers.read_enriched_bars(spark, output_path).select(
        *bars.BAR_COLUMNS, "index_value"
    )


def split_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the manifest's grouped dumps into one directory per dump and listed company."""
    tables = Tables(spark, data_dir)
    output_path = new_output_path(spark)
    paths = unpack_files(
        spark,
        manifest=tables.manifest("dumps"),
        dumps=tables.lines("dump_lines"),
        companies=tables.symbols("company"),
    )
    preparation.split_by_company(
        spark, paths["manifest"], paths["dumps"], paths["companies"], output_path
    )
    return readers.read_company_records(spark, output_path)


def _forecast_archive(
    spark: SparkSession, data_dir: str, archive: str, job: Callable
) -> DataFrame:
    paths = unpack_files(spark, lines=Tables(spark, data_dir).lines(archive))
    window_config = WindowConfig()
    output_path = new_output_path(spark)
    job(spark, paths["lines"], output_path, window_config.size, window_config.slide)
    window_id = int_div(f"idx - {window_config.size}", window_config.slide).alias(
        "window_id"
    )
    return readers.read_forecasts(spark, output_path).select(
        "symbol", "idx", window_id, "actual", "forecast", "adjusted", "implied_error"
    )


def walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rolling forecast per symbol on minute bar files: fit 50 bars, forecast the next 25."""
    return _forecast_archive(
        spark, data_dir, "bar_lines", forecasts.walk_forward_forecast
    )


def tagged_files_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rolling forecast on each symbol's minute closes from tagged trade files."""
    return _forecast_archive(
        spark, data_dir, "tagged_lines", forecasts.tagged_files_to_forecast
    )


def select_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read minute prices for the watch list, scanning only February's bar files."""
    paths = unpack_files(spark, bars=Tables(spark, data_dir).lines("bar_lines"))
    return forecasts.symbol_prices(spark, paths["bars"], ["Feb"], WATCH_LIST)


def raw_files_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast index constituents from the manifest's raw files, with a restart after tagging."""
    tables = Tables(spark, data_dir)
    paths = unpack_files(
        spark,
        manifest=tables.manifest("trades"),
        trades=tables.lines("trade_lines"),
        symbols=tables.symbols("core"),
    )
    job_args = (
        paths["manifest"],
        paths["trades"],
        paths["symbols"],
        new_output_path(spark),
    )
    forecasts.raw_files_to_forecast(spark, *job_args, stop_after="tagged")
    output_path = forecasts.raw_files_to_forecast(spark, *job_args)
    return (
        spark.read.schema(schemas.FORECASTS)
        .parquet(output_path)
        .drop("company", "block")
    )


def resume_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manifest's daily files exactly once across interrupted, resumed and no-op runs."""
    tables = Tables(spark, data_dir)
    paths = unpack_files(
        spark, manifest=tables.manifest("trades"), trades=tables.lines("trade_lines")
    )
    loader = loading.TradeLoad(spark, new_output_path(spark))
    for stop_after_files in (1, None, None):
        loader.load(
            paths["manifest"], paths["trades"], stop_after_files=stop_after_files
        )
    return loader.result()


def audit_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifest with the delivered trade and index files."""
    tables = Tables(spark, data_dir)
    return auditing.write_audit(
        parse_manifest(tables.manifest("trades")),
        tables.lines("trade_lines"),
        tables.lines("index_lines"),
        new_output_path(spark),
    )


def load_trade_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw daily trade files into a typed table, taking dates from the file names."""
    paths = unpack_files(spark, trades=Tables(spark, data_dir).lines("trade_lines"))
    trades = loading.load_trade_files(spark, paths["trades"], new_output_path(spark))
    return trades.select(
        "trade_id", "symbol", "series", "trade_date", "ts", "price", "volume"
    )


def load_index_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily index files into a typed table that keeps each tick's line number."""
    paths = unpack_files(spark, index=Tables(spark, data_dir).lines("index_lines"))
    ticks = loading.load_index_files(spark, paths["index"], new_output_path(spark))
    return ticks.select("file_path", "line_no", "ts", "index_value")


def convert_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert minute bar text files to a typed table, deduplicated by symbol and minute."""
    paths = unpack_files(spark, bars=Tables(spark, data_dir).lines("bar_lines"))
    minute_bars = loading.convert_bar_files(
        spark, paths["bars"], new_output_path(spark)
    )
    return minute_bars.select(
        "symbol", "ts", "bar_month", "trade_id", "price", "volume", "n_lines"
    )


def recover_trades_from_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover typed trades from the grouped dumps, and account for every record."""
    paths = unpack_files(spark, dumps=Tables(spark, data_dir).lines("dump_lines"))
    return loading.recover_trades_from_dumps(
        spark, paths["dumps"], new_output_path(spark)
    )


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines from the four delimited file formats, with a reason for each."""
    tables = Tables(spark, data_dir)
    layout_by_table = {
        "trade_lines": layouts.TRADE_LAYOUT,
        "tagged_lines": layouts.TAGGED_LAYOUT,
        "index_lines": layouts.INDEX_LAYOUT,
        "bar_lines": layouts.BAR_LAYOUT,
    }
    archives = {
        name: (tables.lines(name), layout) for name, layout in layout_by_table.items()
    }
    return auditing.quarantine_lines(archives, new_output_path(spark))


def clean_symbol_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the symbol list files, and count the entries and raw spellings of each symbol."""
    prefix = "/list-"
    entries = (
        Tables(spark, data_dir)
        .symbol_lists()
        .select(
            concat(lit(prefix), url_encode("list_name")).alias("file_path"),
            lit(0).alias("line_id"),
            col("entry").alias("line_text"),
        )
    )
    lines = readers.read_lines(spark, unpack_files(spark, lists=entries)["lists"])
    list_name = url_decode(substring_index("file_path", prefix, -1))
    symbols = lines.select(
        list_name.alias("list_name"), col("line_text").alias("symbol")
    )
    return count_spellings(symbols, ["list_name"])


def minute_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's last traded price per minute directly from tagged trade lines."""
    lines = Tables(spark, data_dir).lines("tagged_lines")
    return bars.minute_close(
        readers.select_valid_rows(layouts.parse_tagged_lines(lines))
    )
