"""DuckDB reference queries for the pipelines in :mod:`tickframe.plans.forecasts`."""

from tickframe.plans.inputs_sql import (
    BARS,
    FORECASTS,
    LAST_PRICE,
    MODELS,
    PATHS,
    SERIES,
    VALID_BARS,
    VALID_TICKS,
    VALID_TRADES,
)

WITH_FORECASTS = f"WITH RECURSIVE {BARS}, {FORECASTS}"

FORECAST_WINDOWS = f"""{WITH_FORECASTS}
SELECT symbol, window_id, n_train, n_steps, train_start, horizon_start, horizon_end, n_days, q0, q1
FROM (
    SELECT symbol, k, count(*) AS n_train, min(ts) AS train_start,
           count(DISTINCT ts::DATE) AS n_days, arg_max(y, idx) AS q0
    FROM training GROUP BY ALL
) JOIN (
    SELECT symbol, k, window_id, count(*) AS n_steps, min(ts) AS horizon_start,
           max(ts) AS horizon_end, arg_min(actual, idx) AS q1
    FROM forecasts GROUP BY ALL
) USING (symbol, k)
"""

WINDOW_MODELS = f"""{WITH_FORECASTS}
SELECT symbol, window_id, n_train, sya, syb, sab, saa, sbb, phi1, phi2, alpha,
       CASE WHEN abs(beta) < 1e-6 THEN 0 ELSE beta END AS beta
FROM models
"""

WINDOW_RESIDUALS = f"""{WITH_FORECASTS}
SELECT symbol, window_id, idx, y AS actual, fitted, e AS residual FROM residuals
"""

CAUSAL_OLS_FORECAST = f"""{WITH_FORECASTS}
SELECT symbol, idx, window_id, ts, actual, ols AS forecast FROM forecasts
"""

MINUTE_CLOSE_FORECAST = f"""
WITH RECURSIVE {VALID_TRADES},
bars AS (
    SELECT symbol, minute_ts AS ts, {LAST_PRICE} AS price
    FROM usable_trades GROUP BY symbol, minute_ts
),
{FORECASTS}
SELECT symbol, idx, window_id, ts, actual, forecast FROM forecasts
"""

INDEX_FORECAST = f"""
WITH RECURSIVE {VALID_TICKS},
bars AS (SELECT 'index' AS symbol, ts, index_value AS price FROM levels),
{FORECASTS}
SELECT idx, window_id, ts, actual, forecast FROM forecasts
"""

NEXT_BARS_FORECAST = f"""
WITH RECURSIVE {SERIES},
training AS (
    SELECT *, 50 AS size, count(*) OVER (PARTITION BY symbol) AS k
    FROM positions QUALIFY k >= 50 AND idx >= greatest(2, k - 50)
),
{MODELS}, {PATHS}
SELECT symbol, step_no, last_ts, forecast, 2 * forecast - alpha AS adjusted
FROM (SELECT symbol, step_no, alpha, causal AS forecast FROM paths WHERE step_no > 0)
JOIN (SELECT symbol, max(ts) AS last_ts FROM bars GROUP BY symbol) USING (symbol)
"""

MONTHLY_FORECAST_BATCHES = f"""
WITH RECURSIVE {VALID_BARS},
bars AS (
    SELECT [symbol, strftime(ts, '%Y-%m')] AS symbol, ts, {LAST_PRICE} AS price
    FROM usable_bars GROUP BY 1, 2
),
{FORECASTS}
SELECT f.symbol[1] AS symbol, f.symbol[2] AS bar_month, idx,
       row_number() OVER (PARTITION BY f.symbol[1] ORDER BY ts) - 1 AS row_no, actual, forecast
FROM forecasts f
"""

EXTEND_STORED_FORECASTS = f"""{WITH_FORECASTS}
SELECT symbol, idx, ts, actual, forecast,
       CASE WHEN ts::DATE = (SELECT max(ts)::DATE FROM bars) THEN 2 ELSE 1 END AS run_no
FROM forecasts
"""

FORECAST_ACCURACY = f"""{WITH_FORECASTS}
SELECT symbol, count(*) AS n_forecasts, avg(abs(forecast - actual)) AS mae,
       sqrt(avg((forecast - actual) ** 2)) AS rmse,
       avg(abs(2 * forecast - alpha - actual)) AS adjusted_mae,
       sqrt(avg((2 * forecast - alpha - actual) ** 2)) AS adjusted_rmse
FROM forecasts WHERE alpha IS NOT NULL GROUP BY symbol
"""

FORECAST_ERROR_BY_STEP = f"""{WITH_FORECASTS}
SELECT step_no, count(*) AS n_forecasts, avg(abs(forecast - actual) / actual) AS mape,
       max(abs(forecast - actual) / actual) AS worst_ape,
       avg(abs(held - actual) / actual) AS naive_mape
FROM forecasts GROUP BY step_no
"""

FORECAST_BANDS = f"""{WITH_FORECASTS}
SELECT symbol, idx, forecast, forecast - 1.96 * s AS band_low, forecast + 1.96 * s AS band_high
FROM (
    SELECT *, CASE WHEN count(*) OVER w >= 5
                   THEN sqrt(avg((forecast - actual) ** 2) OVER w) END AS s
    FROM forecasts WINDOW w AS (
        PARTITION BY symbol, step_no ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
"""

BAND_COVERAGE = f"""{WITH_FORECASTS}
SELECT step_no, count(*) AS n_bands,
       count(*) FILTER (forecast - 1.96 * s - actual > 1e-9 * actual) AS n_below,
       count(*) FILTER (actual - forecast - 1.96 * s > 1e-9 * actual) AS n_above,
       1 - (n_below + n_above) / n_bands AS coverage
FROM (
    SELECT *, sqrt(avg((forecast - actual) ** 2) OVER w) AS s
    FROM forecasts WINDOW w AS (
        PARTITION BY symbol, step_no ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) QUALIFY count(*) OVER w >= 5
) GROUP BY step_no
"""

FORECAST_TRADING_BACKTEST = f"""{WITH_FORECASTS},
gains AS (
    SELECT p.symbol, idx, ln(y / a) AS change,
           if(abs(forecast / held - 1) > 1e-9, sign(forecast - held), 0) AS holding
    FROM paths f JOIN positions p ON p.symbol = f.symbol AND p.idx BETWEEN k + 1 AND k + 25
    WHERE step_no = 25
),
running AS (
    SELECT *, sum(holding * change) OVER w AS total,
           holding <> lag(holding, 1, 0) OVER w AS switched
    FROM gains WINDOW w AS (PARTITION BY symbol ORDER BY idx)
)
SELECT symbol, count(*) AS n_positions, count(*) FILTER (switched) AS n_switches,
       sum(holding * change) AS strategy_return, sum(change) AS hold_return,
       max(greatest(peak, 0) - total) AS max_drawdown
FROM (SELECT *, max(total) OVER (PARTITION BY symbol ORDER BY idx) AS peak FROM running)
GROUP BY symbol
"""

VALUE_AT_RISK_BACKTEST = f"""
WITH {SERIES},
tested AS (
    SELECT symbol, ts, 1 - y / a AS loss, list_reverse_sort(list(1 - y / a) OVER (
        PARTITION BY symbol ORDER BY idx ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING
    ))[1:3] AS worst
    FROM positions QUALIFY idx >= 251
)
SELECT symbol, ts::DATE AS trade_date, count(*) AS n_tested,
       count(*) FILTER (loss - worst[3] > 1e-12) AS n_breaches,
       avg(worst[3]) AS mean_value_at_risk, avg(list_avg(worst)) AS mean_shortfall
FROM tested GROUP BY symbol, trade_date
"""

LOOKAHEAD_BIAS = f"""{WITH_FORECASTS}
SELECT symbol, count(*) AS n_forecasts, avg(abs(forecast - actual)) AS lookahead_mae,
       avg(abs(causal - actual)) AS causal_mae
FROM forecasts GROUP BY symbol
"""

ESTIMATOR_COMPARISON = f"""{WITH_FORECASTS}
SELECT symbol, count(*) AS n_forecasts, avg(abs(causal - actual)) AS formula_mae,
       avg(abs(ols - actual)) AS ols_mae
FROM forecasts WHERE ols IS NOT NULL GROUP BY symbol
"""

WINDOW_SIZE_SEARCH = f"""
WITH RECURSIVE {SERIES},
training AS (
    SELECT p.*, size, e.idx AS k
    FROM (
        SELECT *, unnest([25, 50, 100, 200]) AS size FROM positions
        WHERE idx >= 200 AND idx % 25 = 0
    ) e
    JOIN positions p
      ON p.symbol = e.symbol AND p.idx BETWEEN greatest(2, e.idx - size) AND e.idx - 1
),
{MODELS}, {PATHS},
scores AS (
    SELECT symbol, size AS window_size, count(*) AS n_forecasts, avg(abs(causal - actual)) AS mae
    FROM forecasts GROUP BY symbol, size
)
SELECT * EXCLUDE (lowest),
       window_size = min(window_size) FILTER (mae <= lowest + 1e-9) OVER (PARTITION BY symbol)
           AS is_best
FROM (SELECT *, min(mae) OVER (PARTITION BY symbol) AS lowest FROM scores)
"""

# Exact errors per horizon step, the reference data for approx_error_quantiles.
ERRORS_BY_STEP = f"""{WITH_FORECASTS}
SELECT step_no, list(abs(forecast - actual) / actual) AS errors FROM forecasts GROUP BY step_no
"""
