"""DuckDB reference queries for the expected results of :mod:`tickframe.plans.steps`."""

from tickframe.plans.files_sql import (
    DUMPS,
    FILED_BARS,
    TAGGED_TRADES,
    date_from_path_sql,
)
from tickframe.plans.forecasts_sql import WITH_FORECASTS
from tickframe.plans.inputs_sql import (
    BARS,
    PAIRWISE_PRICE,
    SERIES,
    VALID_BARS,
    VALID_TICKS,
    VALID_TRADES,
)
from tickframe.plans.market_sql import SECOND_BARS

READ_TAGGED_TRADES = f"""
WITH {TAGGED_TRADES}
SELECT symbol, ts, trade_id, price, volume, series FROM tagged
"""

READ_MINUTE_BARS = (
    f"WITH {FILED_BARS} SELECT symbol, ts, trade_id, price, volume FROM filed_bars"
)

READ_GROUPED_DUMP = (
    f"WITH {DUMPS} SELECT source_path, symbol, payload AS records FROM dumps"
)

UNGROUP_RECORDS = f"""
WITH {DUMPS}
SELECT source_path, symbol, unnest(string_split(rtrim(payload, ','), ',')) AS record
FROM dumps WHERE rtrim(payload, ',') <> ''
"""

WRITE_BY_COMPANY = UNGROUP_RECORDS

TAG_TRADE_DATE = f"""
SELECT line_id, file_path, line_text, {date_from_path_sql("file_path")} AS trade_date FROM trade_lines
"""

WRITE_TAGGED_TRADES = f"SELECT file_path, trade_date, line_text FROM ({TAG_TRADE_DATE})"

CLEAN_SYMBOLS = rf"""
WITH {VALID_TRADES}
SELECT cleaned AS symbol, count(*) AS n_entries, count(DISTINCT spelling) AS n_spellings
FROM (
    SELECT symbol AS spelling,
           regexp_replace(symbol, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS cleaned
    FROM usable_trades
) WHERE cleaned <> '' AND NOT regexp_matches(cleaned, '[ 0-9]') GROUP BY cleaned
"""

DISTINCT_SYMBOLS = f"""
WITH {VALID_BARS}
SELECT symbol, count(*) AS n_entries FROM usable_bars GROUP BY symbol
"""

RESTRICT_TO_UNIVERSE = f"""
WITH {VALID_TRADES}
SELECT symbol, ts, trade_id, price, volume FROM usable_trades
WHERE symbol IN (SELECT entry FROM symbol_lists WHERE list_name = 'company')
"""

MINUTE_BARS = f"""
WITH {VALID_TRADES}
SELECT symbol, minute_ts AS ts, max(trade_id) AS trade_id, avg(price) AS price,
       sum(volume) AS volume, count(*) AS n_trades
FROM usable_trades GROUP BY symbol, minute_ts
"""

WRITE_MINUTE_BARS = f"""
WITH {VALID_TRADES}
SELECT symbol, minute_ts AS ts, max(trade_id) AS trade_id, {PAIRWISE_PRICE} AS price,
       sum(volume) AS volume, count(*) AS n_trades
FROM usable_trades GROUP BY symbol, minute_ts
"""

ATTACH_INDEX = f"""
WITH {VALID_TICKS}
SELECT b.*, mean_value AS index_value FROM ({SECOND_BARS}) b JOIN levels USING (ts)
"""

WRITE_ENRICHED_BARS = ATTACH_INDEX

LATEST_PER_KEY = f"WITH {BARS} SELECT ts, symbol, trade_id, price FROM bars"

INDEX_SERIES = f"WITH {SERIES} SELECT symbol, idx, ts, price FROM positions"

TRAINING_WINDOWS = f"""{WITH_FORECASTS}
SELECT symbol, (k - 50) // 25 AS window_id, idx, y, a AS x1, b AS x2 FROM training
"""

HORIZON_WINDOWS = f"""
WITH {SERIES}
SELECT symbol, (idx - 50) // 25 AS window_id, idx, price AS actual FROM positions WHERE idx >= 50
"""

WINDOW_SEEDS = f"""
WITH {SERIES}
SELECT symbol, (idx - 50) // 25 AS window_id, min(idx) AS start_idx, count(*)::INT AS steps,
       arg_min(b, idx) AS q0, arg_min(a, idx) AS q1
FROM positions WHERE idx >= 50 GROUP BY 1, 2
"""

FIT_AR2 = (
    f"{WITH_FORECASTS} SELECT symbol, window_id, ols1 AS phi1, ols2 AS phi2 FROM models"
)

RESIDUAL_MOMENTS = f"""{WITH_FORECASTS}
SELECT symbol, window_id, count(*) AS n_train, avg(y) AS mean_y, avg(e) AS mean_e,
       regr_sxy(y, e) AS sye, regr_sxx(y, e) AS see
FROM residuals GROUP BY symbol, window_id
"""

ADJUST_FORECAST = f"""{WITH_FORECASTS}
SELECT symbol, window_id, idx, actual, forecast, 2 * forecast - alpha AS adjusted,
       CASE WHEN abs(beta) >= 1e-6 THEN (forecast - alpha) / beta END AS implied_error
FROM forecasts
"""

WRITE_FORECASTS = f"""{WITH_FORECASTS}
SELECT symbol, idx, ts, actual, causal AS forecast FROM forecasts
"""

CONCAT_FORECASTS = f"""{WITH_FORECASTS}
SELECT symbol, idx, 'lookahead' AS seed, forecast FROM forecasts
UNION ALL SELECT symbol, idx, 'causal', causal FROM forecasts
"""
