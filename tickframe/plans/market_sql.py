"""DuckDB reference queries for the expected results of :mod:`tickframe.plans.market`."""

from tickframe.plans.inputs_sql import (
    CLEAN_LISTS,
    CORE_SYMBOLS,
    LAST_PRICE,
    PAIRWISE_PRICE,
    VALID_TICKS,
    VALID_TRADES,
)

_CANDLE = """
first(price ORDER BY t.ts, trade_id, price) AS open_price, max(price) AS high_price,
min(price) AS low_price, last(price ORDER BY t.ts, trade_id, price) AS close_price,
sum(volume) AS volume, count(*) AS n_trades"""

_MINUTE_CLOSES = f"""
closes AS (
    SELECT symbol, trade_date, minute_ts, {LAST_PRICE} AS price FROM usable_trades GROUP BY ALL
)"""

TRADE_QUALITY_REPORT = """
SELECT received_at::DATE AS received_date, count(*) AS n_rows,
       count(*) FILTER (NOT keyed OR price IS NULL OR volume IS NULL) AS n_missing,
       count(*) FILTER (
           price <= 0 OR NOT isfinite(price) OR volume <= 0 OR NOT isfinite(volume)
       ) AS n_bad_number,
       count(*) FILTER (regexp_matches(symbol, '[^A-Z0-9&-]')) AS n_odd_symbol,
       count(*) FILTER (received_at > ts + INTERVAL 60 SECOND) AS n_late,
       count(*) FILTER (keyed AND delivery > 1) AS n_repeats
FROM (
    SELECT *, trade_id IS NOT NULL AND symbol IS NOT NULL AND ts IS NOT NULL AS keyed,
           row_number() OVER (PARTITION BY symbol, trade_id, ts::DATE ORDER BY received_at)
               AS delivery
    FROM trades
) GROUP BY 1
"""

UNIVERSE_COVERAGE = f"""
WITH {VALID_TRADES}, {CLEAN_LISTS}
SELECT symbol, bool_or(list_name = 'core') AS in_core, bool_or(list_name = 'wide') AS in_wide,
       bool_or(list_name = 'company') AS in_company, count(ts) AS n_trades,
       coalesce(sum(volume), 0) AS volume, max(ts) AS last_ts
FROM (
    SELECT symbol, '' AS list_name, ts, volume FROM usable_trades
    UNION ALL BY NAME SELECT symbol, list_name FROM clean_lists WHERE list_name = 'wide'
    UNION ALL BY NAME SELECT entry AS symbol, list_name FROM symbol_lists
    WHERE list_name IN ('core', 'company') AND entry <> ''
) GROUP BY symbol
"""

COMPANY_TRADE_STORE = f"""
WITH {VALID_TRADES}
SELECT symbol, trade_date, trade_id, ts, price, volume, count(*) OVER trade AS n_deliveries,
       count(DISTINCT (ts, price, volume)) OVER trade > 1 AS conflicting
FROM usable_trades WINDOW trade AS (PARTITION BY symbol, trade_date, trade_id)
QUALIFY row_number() OVER (trade ORDER BY received_at DESC, ts DESC, price DESC, volume DESC) = 1
"""

MONTHLY_LIQUID_UNIVERSE = f"""
WITH {VALID_TRADES},
ranked AS (
    SELECT *, turnover / sum(turnover) OVER (PARTITION BY first_day) AS turnover_share,
           row_number() OVER (PARTITION BY first_day ORDER BY turnover DESC, symbol) AS place
    FROM (
        SELECT date_trunc('month', ts) AS first_day, symbol, sum(price * volume) AS turnover,
               count(DISTINCT trade_date) AS n_days
        FROM usable_trades GROUP BY ALL
    )
)
SELECT strftime(first_day, '%Y-%m') AS trade_month, place::INT AS rank_no, symbol, turnover,
       turnover_share, n_days,
       (SELECT NOT bool_or(p.symbol = r.symbol AND p.place <= 50) FROM ranked p
        WHERE p.first_day = r.first_day - INTERVAL 1 MONTH) AS is_new
FROM ranked r WHERE place <= 50
"""

SECOND_BARS = f"""
WITH {VALID_TRADES}
SELECT symbol, second_ts AS ts, max(trade_id) AS trade_id, {LAST_PRICE} AS price,
       sum(volume) AS volume, count(*) AS n_trades
FROM usable_trades GROUP BY symbol, second_ts
"""

MINUTE_PRICE_METHODS = f"""
WITH {VALID_TRADES}
SELECT symbol, minute_ts AS ts, count(*) AS n_trades, {PAIRWISE_PRICE} AS pairwise_price,
       avg(price) AS mean_price, sum(price * volume) / sum(volume) AS vwap
FROM usable_trades GROUP BY symbol, minute_ts
"""

MULTI_INTERVAL_BARS = f"""
WITH {VALID_TRADES}
SELECT bar_minutes, symbol, time_bucket(to_minutes(bar_minutes), t.ts) AS ts, {_CANDLE}
FROM (SELECT *, unnest([1, 5, 15, 60]) AS bar_minutes FROM usable_trades) t GROUP BY 1, 2, 3
"""

DAILY_SUMMARY = f"""
WITH {VALID_TRADES}
SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close,
       close_price / prev_close - 1 AS day_return
FROM (
    SELECT symbol, trade_date, {_CANDLE}, sum(price * volume) / sum(volume) AS vwap
    FROM usable_trades t GROUP BY symbol, trade_date
)
"""

VOLUME_BARS = f"""
WITH {VALID_TRADES}
SELECT symbol, trade_date, floor(coalesce(earlier, 0) / 10000)::BIGINT AS bar_no,
       min(ts) AS start_ts, max(ts) AS end_ts,
       last(price ORDER BY ts, trade_id, price) AS close_price,
       sum(volume) AS volume, count(*) AS n_trades
FROM (
    SELECT *, sum(volume) OVER (
        PARTITION BY symbol, trade_date ORDER BY ts, trade_id, price, volume
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM usable_trades
) GROUP BY 1, 2, 3
"""

MERGE_LATE_TRADES = f"""
WITH {VALID_TRADES}
SELECT symbol, minute_ts AS ts, max(trade_id) AS trade_id, {PAIRWISE_PRICE} AS price,
       sum(volume) AS volume, count(*) AS n_trades,
       CASE WHEN bool_and(received_at::DATE > trade_date) THEN 'inserted'
            WHEN bool_or(received_at::DATE > trade_date) THEN 'updated' ELSE 'kept' END AS outcome
FROM usable_trades GROUP BY symbol, minute_ts
"""

INDEX_PER_SECOND = f"""
WITH {VALID_TICKS}
SELECT ts, n_ticks, index_value AS pairwise_value, mean_value FROM levels
"""

SECOND_BARS_ASOF_INDEX = f"""
WITH {VALID_TICKS}
SELECT symbol, b.ts, price, volume, l.ts AS index_ts, index_value
FROM ({SECOND_BARS}) b ASOF LEFT JOIN levels l ON b.ts::DATE = l.ts::DATE AND b.ts >= l.ts
"""

INDEX_OUTAGES = f"""
WITH {VALID_TRADES}, {VALID_TICKS},
gaps AS (
    SELECT ts AS gap_start, lead(ts) OVER (PARTITION BY ts::DATE ORDER BY ts) AS gap_end,
           date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM levels QUALIFY gap_seconds > 60
)
SELECT gap_start, gap_end, gap_seconds, count(symbol) AS n_trades,
       count(DISTINCT symbol) AS n_symbols, coalesce(sum(volume), 0) AS volume
FROM gaps LEFT JOIN usable_trades ON second_ts > gap_start AND second_ts < gap_end
GROUP BY gap_start, gap_end, gap_seconds
"""

INDEX_BETA = f"""
WITH {VALID_TRADES}, {VALID_TICKS}, {_MINUTE_CLOSES},
pairs AS (
    SELECT symbol, ln(price / lag(price) OVER w) AS own, ln(level / lag(level) OVER w) AS market
    FROM closes JOIN (
        SELECT minute_ts, last(index_value ORDER BY ts, seq) AS level FROM usable_ticks GROUP BY 1
    ) USING (minute_ts)
    WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY minute_ts)
)
SELECT symbol, count(own) AS n_pairs,
       CASE WHEN count(DISTINCT market) > 1 THEN regr_slope(own, market) END AS beta,
       CASE WHEN count(DISTINCT market) > 1 AND count(DISTINCT own) > 1
            THEN corr(own, market) END AS correlation
FROM pairs GROUP BY symbol HAVING n_pairs >= 10
"""

COINTEGRATED_PAIRS = f"""
WITH {VALID_TRADES}, {_MINUTE_CLOSES},
members AS (
    SELECT symbol, minute_ts, ln(price) AS level FROM closes WHERE symbol IN {CORE_SYMBOLS}
),
spreads AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, minute_ts,
           regr_slope(a.level, b.level) OVER w AS hedge_ratio,
           a.level - regr_intercept(a.level, b.level) OVER w - hedge_ratio * b.level AS spread
    FROM members a JOIN members b USING (minute_ts) WHERE a.symbol < b.symbol
    WINDOW w AS (PARTITION BY a.symbol, b.symbol)
    QUALIFY count(*) OVER w >= 30
        AND min(a.level) OVER w < max(a.level) OVER w AND min(b.level) OVER w < max(b.level) OVER w
),
changes AS (
    SELECT *, lag(spread) OVER (PARTITION BY symbol_a, symbol_b ORDER BY minute_ts) AS x,
           spread - x AS y
    FROM spreads
),
fits AS (
    SELECT symbol_a, symbol_b, count(*) AS n_minutes, any_value(hedge_ratio) AS hedge_ratio,
           avg(spread * spread) AS mean_square, sum(x * x) AS xx, sum(x * y) / xx AS slope,
           sum(y * y) - slope * sum(x * y) AS errors
    FROM changes GROUP BY symbol_a, symbol_b
)
SELECT symbol_a, symbol_b, n_minutes, hedge_ratio,
       CASE WHEN mean_square >= 1e-12 AND errors / (n_minutes - 1) >= 1e-12
            THEN slope / sqrt(errors / (n_minutes - 2) / xx) END AS t_stat,
       t_stat < -3.34 AS cointegrated
FROM fits
"""

CORE_MARKET_BREADTH = f"""
WITH {VALID_TRADES}, {VALID_TICKS},
members AS (
    SELECT symbol, trade_date, minute_ts, last(price ORDER BY ts, trade_id, price) AS closing,
           first(price ORDER BY ts, trade_id, price) AS opening
    FROM usable_trades WHERE symbol IN {CORE_SYMBOLS} GROUP BY ALL
),
moves AS (
    SELECT m.minute_ts,
           arg_max(closing, t.minute_ts) - arg_min(opening, t.minute_ts) AS move
    FROM (SELECT DISTINCT trade_date, minute_ts FROM members) m
    JOIN members t ON t.trade_date = m.trade_date AND t.minute_ts <= m.minute_ts
    GROUP BY m.minute_ts, symbol
)
SELECT b.*, index_value
FROM (
    SELECT minute_ts AS ts, count(*) FILTER (move > 0) AS n_up,
           count(*) FILTER (move < 0) AS n_down, count(*) FILTER (move = 0) AS n_flat
    FROM moves GROUP BY minute_ts
) b ASOF LEFT JOIN (
    SELECT minute_ts, last(index_value ORDER BY ts, seq) AS index_value FROM usable_ticks GROUP BY 1
) i ON b.ts::DATE = i.minute_ts::DATE AND b.ts >= i.minute_ts
"""

INTRADAY_VOLUME_PROFILE = f"""
WITH {VALID_TRADES},
shares AS (
    SELECT *, volume / sum(volume) OVER (PARTITION BY symbol) AS volume_share
    FROM (
        SELECT symbol, strftime(ts, '%H:%M') AS minute_of_day, sum(volume) AS volume,
               count(DISTINCT trade_date) AS n_days
        FROM usable_trades GROUP BY 1, 2
    )
)
SELECT *, sum(volume_share) OVER (PARTITION BY symbol ORDER BY minute_of_day) AS cumulative_share
FROM shares
"""

SERIES_MIX = f"""
WITH {VALID_TRADES}
SELECT *, volume / sum(volume) OVER (PARTITION BY symbol, trade_date) AS volume_share
FROM (
    SELECT symbol, trade_date, coalesce(nullif(series, ''), 'unknown') AS series,
           count(*) AS n_trades, sum(volume) AS volume, sum(price * volume) / sum(volume) AS vwap
    FROM usable_trades GROUP BY 1, 2, 3
)
"""

PRICE_SPIKES = f"""
WITH {VALID_TRADES}
SELECT *, median(price) OVER w AS median_price, price / median_price - 1 AS deviation
FROM (SELECT DISTINCT symbol, ts, trade_id, price FROM usable_trades)
WINDOW w AS (
    PARTITION BY symbol, ts::DATE ORDER BY ts, trade_id, price
    ROWS BETWEEN 21 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER w = 21 AND abs(price - median_price) > 0.03 * median_price
"""

REALIZED_VOLATILITY = f"""
WITH {VALID_TRADES}, {_MINUTE_CLOSES}
SELECT symbol, trade_date, count(r) AS n_returns, sqrt(sum(r * r)) AS volatility,
       max(fall) AS max_drawdown
FROM (
    SELECT *, ln(price / lag(price) OVER w) AS r, 1 - price / max(price) OVER w AS fall
    FROM closes WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY minute_ts)
) GROUP BY symbol, trade_date HAVING n_returns > 0
"""

FREQUENT_PRICE_LEVELS = f"""
WITH {VALID_TRADES}
SELECT symbol, price, (sum(count(*)) OVER (PARTITION BY symbol))::BIGINT AS n_trades,
       count(*) AS est_trades
FROM usable_trades GROUP BY symbol, price QUALIFY est_trades * 100 >= n_trades
"""

# Exact baselines for the two plans that use approximate aggregations.
TRADE_SIZES = f"""
WITH {VALID_TRADES}
SELECT symbol, list(volume) AS volumes FROM usable_trades GROUP BY symbol
"""

ACTIVE_SECONDS = f"""
WITH {VALID_TRADES}
SELECT CASE WHEN grouping(symbol) = 1 THEN 'market' ELSE 'symbol' END AS scope,
       coalesce(symbol, '') AS symbol, trade_month, count(*) AS n_trades,
       count(DISTINCT second_ts) AS active_seconds
FROM (SELECT *, strftime(ts, '%Y-%m') AS trade_month FROM usable_trades)
GROUP BY GROUPING SETS ((trade_month, symbol), (trade_month))
"""
