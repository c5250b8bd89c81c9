"""DuckDB reference queries for the pipelines in :mod:`tickframe.plans.history`."""

from tickframe.plans.inputs_sql import BARS, CORE_SYMBOLS, SERIES, VALID_BARS

_CORRELATIONS = f"""{BARS},
changes AS (
    SELECT b.symbol, b.ts, ln(b.price / p.price) AS r
    FROM bars b JOIN bars p ON p.symbol = b.symbol AND p.ts = b.ts - INTERVAL 1 MINUTE
),
correlations AS (
    SELECT x.symbol, y.symbol AS peer, count(*) AS n_minutes, corr(x.r, y.r) AS correlation
    FROM changes x JOIN changes y ON x.ts = y.ts AND x.symbol <> y.symbol
    GROUP BY 1, 2 HAVING n_minutes >= 100 AND min(x.r) < max(x.r) AND min(y.r) < max(y.r)
)"""

UPSERT_BAR_LOADS = f"""
WITH {VALID_BARS}
SELECT symbol, ts, trade_id, price,
       max(volume) FILTER (isfinite(volume) AND volume > 0) AS volume, load_date
FROM usable_bars GROUP BY symbol, ts, trade_id, price, load_date
QUALIFY row_number() OVER (
    PARTITION BY symbol, ts ORDER BY trade_id DESC, price DESC, load_date
) = 1
"""

COMPACT_BAR_STORE = f"""
WITH {BARS}
SELECT symbol, ts::DATE AS trade_date, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts,
       max(trade_id) AS max_trade_id, sum(price) AS price_sum
FROM bars GROUP BY symbol, trade_date
"""

SORTED_BAR_EXPORT = f"""
WITH {BARS}
SELECT row_number() OVER (ORDER BY ts::DATE, symbol, ts) - 1 AS row_no, ts::DATE AS trade_date,
       symbol, ts, trade_id, price
FROM bars
"""

GAP_FILLED_MINUTES = f"""
WITH {BARS},
grid AS (
    SELECT symbol, trade_date + TIME '09:15' + to_minutes(unnest(range(375))) AS ts
    FROM (SELECT DISTINCT symbol, ts::DATE AS trade_date FROM bars)
)
SELECT g.symbol, g.ts, price, b.ts AS source_ts, coalesce(b.ts = g.ts, false) AS observed
FROM grid g ASOF LEFT JOIN bars b ON g.symbol = b.symbol AND g.ts >= b.ts
"""

LAGGED_PRICE_SERIES = f"""
WITH {SERIES}
SELECT symbol, idx, ts, y, a AS x1, b AS x2 FROM positions WHERE idx >= 2
"""

SERIES_LENGTHS = f"""
WITH {BARS}
SELECT symbol, count(*) AS n_bars, sum(n_rows - 1)::BIGINT AS n_superseded,
       count(DISTINCT ts::DATE) AS n_days, min(ts) AS first_ts, max(ts) AS last_ts,
       greatest(0, n_bars - 50) AS n_forecasts, (n_forecasts + 24) // 25 AS n_windows
FROM bars GROUP BY symbol
"""

SERIES_SLICE = f"""
WITH {SERIES}
SELECT symbol, idx, ts, price FROM positions
WHERE symbol IN {CORE_SYMBOLS} AND idx >= 50 AND idx < 575
"""

ROLLING_PRICE_STATS = f"""
WITH {SERIES}
SELECT symbol, idx, ts, avg(price) OVER recent AS moving_mean, min(price) OVER recent AS moving_low,
       max(price) OVER recent AS moving_high,
       list_reduce(list(price) OVER along, lambda s, p: s + (p - s) * 2 / 51) AS smoothed
FROM positions
WINDOW along AS (PARTITION BY symbol ORDER BY idx),
       recent AS (PARTITION BY symbol ORDER BY idx ROWS 49 PRECEDING)
"""

FLAT_PRICE_RUNS = f"""
WITH {SERIES}
SELECT symbol, min(idx) AS start_idx, count(*) AS n_bars, min(ts) AS start_ts, max(ts) AS end_ts,
       price
FROM (
    SELECT *, idx - row_number() OVER (PARTITION BY symbol, price ORDER BY idx) AS run
    FROM positions
) GROUP BY symbol, price, run HAVING n_bars >= 10
"""

RETURN_AUTOCORRELATION = f"""
WITH RECURSIVE {SERIES},
centred AS (
    SELECT symbol, idx, ln(y / a) - avg(ln(y / a)) OVER w AS d, count(*) OVER w AS n_returns
    FROM positions WHERE idx >= 1 WINDOW w AS (PARTITION BY symbol)
    QUALIFY n_returns >= 50 AND min(y / a) OVER w < max(y / a) OVER w
),
products AS (
    SELECT x.symbol, x.n_returns, h, sum(x.d * y.d) AS total
    FROM (SELECT *, unnest(range(11)) AS h FROM centred) x
    JOIN centred y ON y.symbol = x.symbol AND y.idx = x.idx - h GROUP BY ALL
),
orders AS (
    SELECT symbol, n_returns, [t / totals[1] FOR t IN totals[2:]] AS r, 1 AS h,
           [totals[2] / totals[1]] AS phi
    FROM (SELECT symbol, n_returns, list(total ORDER BY h) AS totals FROM products GROUP BY ALL)
    UNION ALL
    SELECT symbol, n_returns, r, h + 1,
           list_append([phi[j] - newest * phi[h + 1 - j] FOR j IN range(1, h + 1)], newest)
    FROM (
        SELECT *, (r[h + 1] - list_dot_product(list_reverse(phi), r[:h]))
                  / (1 - list_dot_product(phi, r[:h])) AS newest
        FROM orders WHERE h < 10
    )
)
SELECT symbol, h AS lag_no, n_returns, r[h] AS acf, phi[h] AS pacf FROM orders
"""

UNIT_ROOT_TEST = f"""
WITH {SERIES},
fits AS (
    SELECT symbol, a, y - a AS d, regr_slope(y - a, a) OVER w AS gradient,
           d - regr_intercept(y - a, a) OVER w - gradient * a AS e
    FROM positions WHERE idx >= 1 WINDOW w AS (PARTITION BY symbol)
)
SELECT symbol, count(*) AS n_pairs, CASE WHEN min(a) < max(a) THEN min(gradient) END AS slope,
       CASE WHEN sum(e * e) > 1e-12 * sum(d * d)
            THEN slope / sqrt(sum(e * e) / (n_pairs - 2) / regr_sxx(d, a)) END AS t_stat,
       t_stat < -2.86 AS stationary
FROM fits GROUP BY symbol HAVING n_pairs >= 50
"""

CORRELATED_PEERS = f"""
WITH {_CORRELATIONS}
SELECT symbol,
       (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer))::INT
           AS rank_no,
       peer, n_minutes, correlation
FROM correlations QUALIFY rank_no <= 5
"""

CORRELATION_GROUPS = f"""
WITH RECURSIVE {_CORRELATIONS},
links AS (SELECT symbol, peer FROM correlations WHERE correlation >= 0.5),
reach AS (
    SELECT DISTINCT symbol, symbol AS member FROM bars
    UNION
    SELECT r.symbol, l.peer FROM reach r JOIN links l ON l.symbol = r.member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.symbol = r.symbol) AS n_links
FROM reach r GROUP BY symbol
"""
