"""Shared CTEs and expressions for the DuckDB reference queries in the ``*_sql`` modules.

Each query defines the expected output of the corresponding pipeline and favours simplicity over
scalability. The tests compare each pipeline's output with the result of its reference query.
"""

VALID_TRADES = """
usable_trades AS (
    SELECT *, ts::DATE AS trade_date, date_trunc('minute', ts) AS minute_ts,
           date_trunc('second', ts) AS second_ts
    FROM trades
    WHERE trade_id IS NOT NULL AND symbol IS NOT NULL AND ts IS NOT NULL
      AND isfinite(price) AND price > 0 AND isfinite(volume) AND volume > 0
)"""

VALID_TICKS = """
usable_ticks AS (
    SELECT *, date_trunc('minute', ts) AS minute_ts, date_trunc('second', ts) AS second_ts
    FROM index_ticks
    WHERE ts IS NOT NULL AND isfinite(index_value) AND index_value > 0
),
levels AS (
    SELECT second_ts AS ts, count(*) AS n_ticks, avg(index_value) AS mean_value,
           list_reduce(list(index_value ORDER BY seq), lambda a, b: (a + b) / 2) AS index_value
    FROM usable_ticks GROUP BY second_ts
)"""

VALID_BARS = """
usable_bars AS (
    SELECT * REPLACE (date_trunc('minute', ts) AS ts)
    FROM bar_history
    WHERE trade_id IS NOT NULL AND symbol IS NOT NULL AND ts IS NOT NULL
      AND isfinite(price) AND price > 0
)"""

PAIRWISE_PRICE = (
    "list_reduce(list(price ORDER BY trade_id, price), lambda a, b: (a + b) / 2)"
)

LAST_PRICE = "last(price ORDER BY trade_id, price)"

BARS = f"""{VALID_BARS},
bars AS (
    SELECT symbol, ts, max(trade_id) AS trade_id, {LAST_PRICE} AS price, count(*) AS n_rows
    FROM usable_bars GROUP BY symbol, ts
)"""

# Index the rows of bars (symbol, ts, price) and add the price y, its lag-1 a and its lag-2 b.
POSITIONS = """
positions AS (
    SELECT symbol, ts, price, row_number() OVER w - 1 AS idx,
           price AS y, lag(price, 1) OVER w AS a, lag(price, 2) OVER w AS b
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)"""

SERIES = f"{BARS}, {POSITIONS}"

# The rows of the 50-bar training window that ends before position k.
TRAINING = """
training AS (
    SELECT p.*, 50 AS size, e.idx + 1 AS k
    FROM positions e JOIN positions p
      ON p.symbol = e.symbol AND p.idx BETWEEN greatest(2, e.idx - 49) AND e.idx
    WHERE e.idx >= 49 AND e.idx % 25 = 24
)"""

# Solve OLS from the first differences u = y - a and v = a - b to preserve numerical precision.
MODELS = """
sums AS (
    SELECT symbol, size, k, (k - size) // 25 AS window_id, count(*) AS n_train,
           sum(y * a) AS sya, sum(y * b) AS syb, sum(a * b) AS sab,
           sum(a * a) AS saa, sum(b * b) AS sbb,
           sum((y - a) * a) AS sua, sum((y - a) * (a - b)) AS suv,
           sum(a * (a - b)) AS sav, sum((a - b) * (a - b)) AS svv
    FROM training GROUP BY symbol, size, k
),
coefficients AS (
    SELECT *, (syb * saa - sya * sab) / nullif(sab * sab + sbb, 0) AS phi2,
           (sya + phi2 * sab) / nullif(saa, 0) AS phi1,
           CASE WHEN saa * sbb - sab * sab > 1e-9 * saa * sbb
                THEN (sua * sav - suv * saa) / (saa * svv - sav * sav) END AS ols2,
           (sya - ols2 * sab) / saa AS ols1
    FROM sums
),
residuals AS (
    SELECT symbol, size, k, window_id, idx, y, phi1 * a + phi2 * b AS fitted, y - fitted AS e
    FROM training JOIN coefficients USING (symbol, size, k)
),
models AS (
    SELECT * FROM coefficients JOIN (
        SELECT symbol, size, k,
               CASE WHEN stddev_pop(e) > 1e-9 * abs(avg(y)) THEN regr_intercept(y, e) END AS alpha,
               CASE WHEN stddev_pop(e) > 1e-9 * abs(avg(y)) THEN regr_slope(y, e) END AS beta
        FROM residuals GROUP BY symbol, size, k
    ) USING (symbol, size, k)
)"""

# Three recursive forecasts starting at position k - 1: look-ahead, causal, and causal OLS.
PATHS = """
paths AS (
    SELECT m.symbol, size, k, window_id, phi1, phi2, ols1, ols2, alpha, beta, 0 AS step_no,
           n.y AS held, p.y AS forecast0, n.y AS forecast, p.a AS causal0, p.y AS causal,
           p.a AS ols0, p.y AS ols
    FROM models m
    JOIN positions p ON p.symbol = m.symbol AND p.idx = k - 1
    LEFT JOIN positions n ON n.symbol = m.symbol AND n.idx = k
    UNION ALL
    SELECT symbol, size, k, window_id, phi1, phi2, ols1, ols2, alpha, beta, step_no + 1, held,
           forecast, phi1 * forecast + phi2 * forecast0, causal, phi1 * causal + phi2 * causal0,
           ols, ols1 * ols + ols2 * ols0
    FROM paths WHERE step_no < 25
),
forecasts AS (
    SELECT f.*, p.idx, p.ts, p.y AS actual
    FROM paths f JOIN positions p ON p.symbol = f.symbol AND p.idx = k + step_no - 1
    WHERE step_no > 0
)"""

# The full CTE chain that computes forecasts from bars (symbol, ts, price).
FORECASTS = f"{POSITIONS}, {TRAINING}, {MODELS}, {PATHS}"

CORE_SYMBOLS = "(SELECT entry FROM symbol_lists WHERE list_name = 'core')"

CLEAN_LISTS = r"""
clean_lists AS (
    SELECT * FROM (
        SELECT *, regexp_replace(entry, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS symbol
        FROM symbol_lists
    ) WHERE symbol <> '' AND NOT regexp_matches(symbol, '[ 0-9]')
)"""
