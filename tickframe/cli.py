"""Command-line interface. Each command is a function whose parameters define its CLI arguments.

A DataFrame parameter takes the path of a Parquet table: trades for ``trades``, and minute bars for
``bars`` and ``series``.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from tickframe import schemas
from tickframe.forecasting import pooled
from tickframe.jobs import auditing, exports, forecasts, loading, models, preparation
from tickframe.jobs.bar_stores import LoadedBars, TradeBars
from tickframe.jobs.forecast_stores import GrowingForecasts, MonthlyForecasts
from tickframe.operators.cleaning import filter_valid_bars, filter_valid_trades
from tickframe.operators.series import price_series
from tickframe.plans.catalog import all_plans
from tickframe.session import build_session
from tickframe.sources.manifest import DEFAULT_MARKER
from tickframe.sources.readers import read_symbols, stream_lines
from tickframe.streaming import trades as trade_streams
from tickframe.streaming.bars import EnrichedBarStream, MinuteBarStream
from tickframe.streaming.base import StoredStream, read_parquet_stream
from tickframe.streaming.forecasts import ForecastStream

_TRADE_STREAMS = {
    "unique-trades": trade_streams.UniqueTradeStream,
    "latest-prices": trade_streams.PriceBoardStream,
    "sliding-vwap": trade_streams.SlidingVwapStream,
    "trading-spells": trade_streams.TradingSpellStream,
}

# Maps each store type to the class that manages it. `stream-minute-bars` uses a trade-bars store.
_STORES = {
    "loaded-trades": loading.TradeLoad,
    "trade-bars": TradeBars,
    "loaded-bars": LoadedBars,
    "growing-forecasts": GrowingForecasts,
    "monthly-forecasts": MonthlyForecasts,
    "trade-files": trade_streams.TradeFileStream,
    "enriched-bars": EnrichedBarStream,
    "streamed-forecasts": ForecastStream,
    **_TRADE_STREAMS,
}


def run(spark: SparkSession, plan: str, data_dir: str) -> DataFrame:
    """Run a predefined plan on a directory of tables; use the `plans` command to list plans."""
    plans = all_plans()
    if plan not in plans:
        raise SystemExit(f"there is no plan {plan!r}; the command `plans` lists them")
    return plans[plan](spark, data_dir)


def load_listed_files(
    spark: SparkSession,
    manifest: str,
    input_root: str,
    store: str,
    marker: str = DEFAULT_MARKER,
) -> DataFrame:
    """Incrementally load the daily trade files in a manifest, skipping those already loaded."""
    loader = loading.TradeLoad(spark, store)
    loader.load(manifest, input_root, marker)
    return loader.result()


def merge_trades(
    spark: SparkSession, trades: DataFrame, store: str, delivery: str
) -> DataFrame:
    """Idempotently merge a named batch of Parquet trades into the stored minute bars."""
    bar_store = TradeBars(spark, store)
    bar_store.merge(trades, delivery)
    return bar_store.result()


def upsert_bars(
    spark: SparkSession, bars: DataFrame, store: str, load: str
) -> DataFrame:
    """Idempotently upsert a named batch of Parquet minute bars into the stored current bars."""
    bar_store = LoadedBars(spark, store)
    bar_store.upsert(bars, load)
    return bar_store.result()


def compact_store(
    spark: SparkSession, kind: Literal[*_STORES], store: str
) -> DataFrame:
    """Compact a store's small files and revisions, and list the superseded directories."""
    return _STORES[kind](spark, store).store.compact()


def extend_forecasts(
    spark: SparkSession, bars: DataFrame, store: str, run_no: int
) -> DataFrame:
    """Incrementally extend the stored forecasts using newer Parquet minute bars."""
    forecast_store = GrowingForecasts(spark, store)
    forecast_store.extend(bars, run_no)
    return forecast_store.result()


def forecast_months(
    spark: SparkSession,
    bars: DataFrame,
    store: str,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Forecast each month of Parquet minute bars independently and overwrite its partition."""
    forecast_store = MonthlyForecasts(spark, store)
    forecast_store.run(bars, months)
    return forecast_store.result()


def train_price_model(
    target: Literal["return", "direction"], series: DataFrame, output_root: str
) -> DataFrame:
    """Train and save a next-bar model pooled across symbols, and predict the held-out last day."""
    task = pooled.NEXT_RETURN if target == "return" else pooled.NEXT_DIRECTION
    return models.train_and_test(task, series, output_root)


def train_volume_model(trades: DataFrame, output_root: str) -> DataFrame:
    """Train and save a pooled next-minute volume model, and predict the held-out last day."""
    return models.train_and_test(
        pooled.NEXT_VOLUME, filter_valid_trades(trades), output_root
    )


def _run_stream(job: StoredStream, every: str | None, *streams: DataFrame) -> DataFrame:
    job.run(*streams, every=every)
    return job.result()


def stream_trade_files(
    spark: SparkSession, inbox: str, store: str, every: str | None = None
) -> DataFrame:
    """Append daily trade files to a stored table as they arrive in a directory."""
    return _run_stream(
        trade_streams.TradeFileStream(spark, store), every, stream_lines(spark, inbox)
    )


def stream_trades(
    spark: SparkSession,
    into: Literal["unique-trades", "latest-prices", "sliding-vwap", "trading-spells"],
    inbox: str,
    store: str,
    every: str | None = None,
) -> DataFrame:
    """Stream Parquet trades from a directory into one of four stored tables."""
    trades = read_parquet_stream(spark, inbox, schemas.TRADES)
    return _run_stream(_TRADE_STREAMS[into](spark, store), every, trades)


def stream_minute_bars(
    spark: SparkSession,
    inbox: str,
    symbol_list: str,
    store: str,
    every: str | None = None,
) -> DataFrame:
    """Update minute bars for the listed symbols from a stream of Parquet trades."""
    job = MinuteBarStream(spark, store, read_symbols(spark, symbol_list))
    return _run_stream(job, every, read_parquet_stream(spark, inbox, schemas.TRADES))


def stream_enriched_bars(
    spark: SparkSession,
    trade_inbox: str,
    index_inbox: str,
    store: str,
    every: str | None = None,
) -> DataFrame:
    """Update one-second bars enriched with the index level from trade and tick streams."""
    trades = read_parquet_stream(spark, trade_inbox, schemas.TRADES)
    ticks = read_parquet_stream(spark, index_inbox, schemas.INDEX_TICKS)
    return _run_stream(EnrichedBarStream(spark, store), every, trades, ticks)


def stream_forecast(
    spark: SparkSession, inbox: str, store: str, every: str | None = None
) -> DataFrame:
    """Update forecasts from a stream of Parquet minute bars."""
    return _run_stream(
        ForecastStream(spark, store),
        every,
        read_parquet_stream(spark, inbox, schemas.BAR_HISTORY),
    )


COMMANDS: tuple[Callable[..., Any], ...] = (
    preparation.tag_daily_files,
    preparation.universe_minute_bars,
    preparation.enriched_second_bars,
    preparation.split_by_company,
    forecasts.walk_forward_forecast,
    forecasts.tagged_files_to_forecast,
    forecasts.raw_files_to_forecast,
    forecasts.symbol_prices,
    auditing.audit_manifest,
    loading.load_trade_files,
    loading.load_index_files,
    loading.convert_bar_files,
    loading.recover_trades_from_dumps,
    load_listed_files,
    merge_trades,
    upsert_bars,
    compact_store,
    extend_forecasts,
    forecast_months,
    exports.export_company_trades,
    exports.export_sorted_bars,
    exports.export_liquid_lists,
    exports.export_second_sketches,
    models.store_window_models,
    models.store_best_models,
    train_price_model,
    train_volume_model,
    stream_trade_files,
    stream_trades,
    stream_minute_bars,
    stream_enriched_bars,
    stream_forecast,
    run,
)


def _get_argument_options(kind: Any) -> dict[str, Any]:
    if isinstance(kind, UnionType):
        return _get_argument_options(get_args(kind)[0])
    if get_origin(kind) is Literal:
        return {"choices": get_args(kind)}
    if get_origin(kind) is Sequence:
        return {"nargs": "+"}
    if kind is bool:
        return {"action": "store_true"}
    return {"type": str if kind is DataFrame else kind}


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options = _get_argument_options(parameter.annotation)
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **options
        )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
) -> Any:
    if parameter.annotation is SparkSession:
        return spark
    value = getattr(args, parameter.name)
    if parameter.annotation is not DataFrame:
        return value
    if parameter.name == "trades":
        return spark.read.schema(schemas.TRADES).parquet(value)
    bars = spark.read.schema(schemas.BAR_HISTORY).parquet(value)
    return price_series(filter_valid_bars(bars)) if parameter.name == "series" else bars


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per entry in ``COMMANDS``, plus ``plans``."""
    parser = argparse.ArgumentParser(
        prog="tickframe", description="Trade files to forecasts, on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default left to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("plans", help="List the ready-made plans.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        doc = inspect.getdoc(command).replace("``", "")
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(command=command)
        signature = inspect.signature(command)
        for parameter in signature.parameters.values():
            if parameter.annotation is not SparkSession:
                _add_parameter(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--result", help="write the result to this new Parquet folder"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, writing any DataFrame result to ``--result`` or showing its first rows."""
    args = build_parser().parse_args(argv)
    if args.command is None:
        for name, plan in all_plans().items():
            print(f"{name:30}{inspect.getdoc(plan).splitlines()[0]}")
        return
    spark = build_session(args.master)
    parameters = inspect.signature(args.command).parameters.values()
    result = args.command(
        *[_resolve_argument(spark, parameter, args) for parameter in parameters]
    )
    if getattr(args, "result", None):
        result.write.parquet(args.result)
    elif isinstance(result, DataFrame):
        result.show()
    elif result is not None:
        print(result)
