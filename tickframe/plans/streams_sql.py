"""DuckDB reference queries for the expected final results of :mod:`tickframe.plans.streams`."""

from tickframe.plans.files_sql import DAILY_LINES
from tickframe.plans.forecasts_sql import WITH_FORECASTS
from tickframe.plans.inputs_sql import (
    CORE_SYMBOLS,
    PAIRWISE_PRICE,
    VALID_TICKS,
    VALID_TRADES,
)
from tickframe.plans.market_sql import SECOND_BARS

STREAM_TRADE_FILES = f"""
WITH {DAILY_LINES}
SELECT trade_date, symbol, count(*) AS n_trades, sum(volume) AS volume, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM daily WHERE reason IS NULL GROUP BY trade_date, symbol
"""

STREAM_MINUTE_BARS = f"""
WITH {VALID_TRADES}
SELECT symbol, minute_ts AS ts, max(trade_id) AS trade_id, {PAIRWISE_PRICE} AS price,
       sum(volume) AS volume, count(*) AS n_trades
FROM usable_trades WHERE symbol IN {CORE_SYMBOLS} GROUP BY symbol, minute_ts
"""

STREAM_ENRICHED_BARS = f"""
WITH {VALID_TICKS}
SELECT symbol, ts, trade_id, price, volume, index_value FROM ({SECOND_BARS}) JOIN levels USING (ts)
"""

STREAM_UNIQUE_TRADES = f"""
WITH {VALID_TRADES}
SELECT DISTINCT symbol, ts, trade_id, price, volume FROM usable_trades
"""

STREAM_LATEST_PRICES = f"""
WITH {VALID_TRADES}
SELECT symbol, ts AS last_ts, trade_id, price, max(price) OVER w AS day_high,
       min(price) OVER w AS day_low, sum(volume) OVER w AS day_volume
FROM usable_trades WINDOW w AS (PARTITION BY symbol, trade_date)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, trade_id DESC, price DESC) = 1
"""

STREAM_SLIDING_VWAP = f"""
WITH {VALID_TRADES}
SELECT symbol, window_start, count(*) AS n_trades, sum(volume) AS volume,
       sum(price * volume) / sum(volume) AS vwap
FROM (
    SELECT *, minute_ts - to_minutes(unnest(range(5))) AS window_start
    FROM usable_trades WHERE received_at <= ts + INTERVAL 10 MINUTE
) GROUP BY symbol, window_start
"""

STREAM_TRADING_SPELLS = f"""
WITH {VALID_TRADES},
marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY symbol ORDER BY ts) + INTERVAL 5 MINUTE AS resumes
    FROM usable_trades
)
SELECT symbol, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_trades, sum(volume) AS volume
FROM (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY symbol ORDER BY ts) AS spell FROM marked
) GROUP BY symbol, spell
"""

STREAM_FORECAST = f"""{WITH_FORECASTS}
SELECT symbol, idx, ts, actual, forecast FROM forecasts
"""
