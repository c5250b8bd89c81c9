"""Pipelines that build bars, reports and exports from the trade archive and the index feed."""

from pyspark.sql import DataFrame, SparkSession

from tickframe.jobs import exports
from tickframe.jobs.bar_stores import TradeBars
from tickframe.operators import (
    bars,
    cleaning,
    market_index,
    relations,
    sketches,
    trading,
    universe,
)
from tickframe.operators.returns import daily_volatility
from tickframe.plans.inputs import new_output_path, load_ticks, load_trades
from tickframe.sources.tables import Tables


def trade_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, invalid, duplicate and late-arriving trade rows per arrival date."""
    return cleaning.quality_report(Tables(spark, data_dir).trades())


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traded symbols missing from the symbol lists, and listed symbols with no trades."""
    tables = Tables(spark, data_dir)
    return universe.list_coverage(
        load_trades(spark, data_dir),
        core=tables.symbols("core"),
        wide=universe.clean_symbols(tables.symbols("wide")),
        company=tables.symbols("company"),
    )


def company_trade_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export deduplicated trades, partitioned by company and sorted by time."""
    return exports.export_company_trades(
        Tables(spark, data_dir).trades(), new_output_path(spark)
    )


def monthly_liquid_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each month's 50 most traded symbols and flag new entrants."""
    return exports.export_liquid_lists(
        Tables(spark, data_dir).trades(), new_output_path(spark)
    )


def second_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into one bar per symbol and second."""
    return bars.second_bars(load_trades(spark, data_dir))


def minute_price_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute bar's price as a pairwise average, arithmetic mean and VWAP."""
    return bars.compare_minute_prices(load_trades(spark, data_dir))


def multi_interval_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLCV bars at intervals of 1, 5, 15 and 60 minutes."""
    return bars.interval_bars(load_trades(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars for each symbol, including the close-to-close return."""
    return bars.daily_bars(load_trades(spark, data_dir))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each symbol's daily trades into volume bars of about 10,000 shares."""
    return bars.volume_bars(load_trades(spark, data_dir))


def merge_late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store minute bars from on-time trades, then merge the late-arriving batch and replay it."""
    trades = Tables(spark, data_dir).trades()
    is_late = cleaning.arrived_after_trade_date()
    bar_store = TradeBars(spark, new_output_path(spark))
    bar_store.merge(trades.filter(~is_late), "punctual")
    bar_store.merge(trades.filter(is_late), "late")
    bar_store.merge(trades.filter(is_late), "late")
    return bar_store.result()


def index_per_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate index ticks to one level per second, by pairwise average and arithmetic mean."""
    return market_index.compare_index_levels(load_ticks(spark, data_dir))


def second_bars_asof_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the latest known index level to each one-second bar with a left as-of join."""
    per_second_bars = second_bars(spark, data_dir).select(
        "symbol", "ts", "price", "volume"
    )
    levels = market_index.index_per_second(load_ticks(spark, data_dir))
    return market_index.attach_latest_index(per_second_bars, levels)


def index_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the index feed and the trades each gap leaves without an index level."""
    return market_index.feed_outages(
        load_ticks(spark, data_dir), load_trades(spark, data_dir)
    )


def index_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's beta to the market index."""
    return market_index.beta_to_index(
        load_trades(spark, data_dir), load_ticks(spark, data_dir)
    )


def index_lead_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for Granger causality from index returns to each symbol's returns."""
    trades = load_trades(spark, data_dir)
    ticks = load_ticks(spark, data_dir)
    return relations.index_lead_test(market_index.returns_beside_index(trades, ticks))


def cointegrated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test pairs of index constituents for price cointegration."""
    constituents = Tables(spark, data_dir).symbols("core")
    trades = universe.restrict_to_universe(load_trades(spark, data_dir), constituents)
    return relations.cointegrated_pairs(bars.minute_close(trades))


def core_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the index constituents above and below their opening price in each minute."""
    constituents = Tables(spark, data_dir).symbols("core")
    trades = universe.restrict_to_universe(load_trades(spark, data_dir), constituents)
    return market_index.market_breadth(trades, load_ticks(spark, data_dir))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's volume distribution by minute of day."""
    return trading.volume_profile(load_trades(spark, data_dir))


def series_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each symbol's daily volume by market segment, which bar aggregation ignores."""
    return trading.market_segment_shares(load_trades(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag trades that deviate by more than 3% from the median price of the previous 21 trades."""
    return trading.price_spikes(load_trades(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility and maximum drawdown from minute closes."""
    return daily_volatility(bars.minute_close(load_trades(spark, data_dir)))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's median, 90th and 99th percentile trade size."""
    return sketches.trade_size_quantiles(load_trades(spark, data_dir))


def approx_active_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct seconds with a trade per month and symbol from stored daily sketches."""
    daily_sketches = exports.export_second_sketches(
        Tables(spark, data_dir).trades(), new_output_path(spark)
    )
    return sketches.monthly_active_seconds(daily_sketches)


def frequent_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price levels that account for at least 1% of a symbol's trades."""
    return sketches.frequent_prices(load_trades(spark, data_dir))
