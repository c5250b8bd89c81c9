"""DuckDB reference queries for the pipelines in :mod:`tickframe.plans.files`."""

from tickframe.plans.files import WATCH_LIST
from tickframe.plans.inputs_sql import (
    CLEAN_LISTS,
    CORE_SYMBOLS,
    FORECASTS,
    LAST_PRICE,
    PAIRWISE_PRICE,
)


def _parse_date_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{8}}') AND {text} >= '0001'
        THEN try_strptime({text}, '%Y%m%d')::DATE END"""


def date_from_path_sql(path: str) -> str:
    """Return a SQL expression that parses the date from a file or directory name."""
    return _parse_date_sql(f"split_part(split_part({path}, '/', -1), '.', 1)")


def _parse_number_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
        AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END"""


def _decode_field_sql(kind: str, text: str) -> str:
    def cast_if_matches(pattern: str, sql_type: str) -> str:
        matches = f"regexp_full_match({text}, '{pattern}')"
        return f"CASE WHEN {matches} THEN TRY_CAST({text} AS {sql_type}) END"

    return {
        "date": _parse_date_sql(text),
        "id": cast_if_matches("[0-9]{1,18}", "BIGINT"),
        "symbol": f"nullif({text}, '')",
        "time": cast_if_matches("([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", "TIME"),
        "minute": cast_if_matches("([01][0-9]|2[0-3]):[0-5][0-9]", "TIME"),
        **dict.fromkeys(("price", "volume", "value"), _parse_number_sql(text)),
    }.get(kind, text)


def _parse_lines_sql(table: str, layout: str) -> str:
    """Return a subquery that parses lines into ``f_<field>`` columns and a rejection ``reason``."""
    kinds = layout.split()
    field_exprs = ", ".join(
        f"{_decode_field_sql(kind, f'f[{i}]')} AS f_{kind}"
        for i, kind in enumerate(kinds, 1)
    )
    rejection_cases = " ".join(
        f"WHEN f_{kind} IS NULL THEN '{kind.replace('minute', 'time')}'"
        for kind in kinds
    )
    return f"""(
        SELECT *, CASE WHEN len(f) < {len(kinds)} THEN 'short' {rejection_cases} END AS reason
        FROM (SELECT *, {field_exprs} FROM (SELECT *, string_split(line_text, '|') AS f FROM {table}))
    )"""


_TRADE_FIELDS = "id symbol series time price volume"
_TRADE_LINES = _parse_lines_sql("trade_lines", _TRADE_FIELDS)
_TAGGED_LINES = _parse_lines_sql("tagged_lines", f"date {_TRADE_FIELDS}")
_INDEX_LINES = _parse_lines_sql("index_lines", "name time value")
_BAR_LINES = _parse_lines_sql(
    "bar_lines", "id symbol date spare series minute price volume"
)

_TRADE_COLUMNS = (
    "f_id AS trade_id, f_symbol AS symbol, f_price AS price, f_volume AS volume"
)

NAMED_PATHS = """
named AS (
    SELECT list_name, split_part(entry, 'RAW', -1) AS file_path
    FROM file_manifest WHERE contains(entry, 'RAW')
)"""

DAILY_LINES = f"""{NAMED_PATHS},
daily AS (
    SELECT * FROM (
        SELECT file_path, line_text, reason, f[1] AS id_text, {_TRADE_COLUMNS}, f_series AS series,
               {date_from_path_sql("file_path")} AS trade_date, trade_date + f_time AS ts
        FROM {_TRADE_LINES}
    ) WHERE trade_date IS NOT NULL
),
listed AS (
    SELECT * FROM daily WHERE file_path IN (SELECT file_path FROM named WHERE list_name = 'trades')
)"""

TAGGED_TRADES = f"""
tagged AS (
    SELECT {_TRADE_COLUMNS}, f_series AS series, f_date + f_time AS ts,
           date_trunc('minute', ts) AS minute_ts
    FROM {_TAGGED_LINES} WHERE reason IS NULL
)"""

FILED_TICKS = f"""
ticks AS (
    SELECT file_path, line_no, ts, index_value FROM (
        SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_id) AS line_no,
               {date_from_path_sql("file_path")} + f_time AS ts, f_value AS index_value
        FROM {_INDEX_LINES}
    ) WHERE reason IS NULL AND ts IS NOT NULL
)"""

FILED_BARS = f"""
filed_bars AS (
    SELECT file_path, {_TRADE_COLUMNS}, f_date + f_minute AS ts
    FROM {_BAR_LINES} WHERE reason IS NULL
)"""

DUMPS = r"""
dumps AS (
    SELECT regexp_replace(file_path, '/[^/]*$', '') AS source_path,
           split_part(line_text[2:], ',', 1) AS symbol,
           regexp_replace(line_text, '^[^,]*,[^(]*\(', '')[:-3] AS payload
    FROM dump_lines WHERE regexp_full_match(line_text, '(?s)\([^,]+,[^(]*\(.*\)\)')
)"""

TAG_DAILY_FILES = f"""
WITH {DAILY_LINES}
SELECT file_path, trade_date, strftime(trade_date, '%Y%m%d') || '|' || line_text AS tagged_line
FROM listed
"""

UNIVERSE_MINUTE_BARS = f"""
WITH {TAGGED_TRADES}
SELECT symbol, minute_ts AS ts, strftime(minute_ts, '%Y-%m') AS bar_month,
       max(trade_id) AS trade_id, {PAIRWISE_PRICE} AS price, sum(volume) AS volume
FROM tagged WHERE symbol IN {CORE_SYMBOLS} GROUP BY symbol, minute_ts
"""

ENRICHED_SECOND_BARS = f"""
WITH {DAILY_LINES}, {FILED_TICKS}, {CLEAN_LISTS}
SELECT * FROM (
    SELECT symbol, ts, max(id_text)::BIGINT AS trade_id,
           last(price ORDER BY id_text, price) AS price, sum(volume) AS volume
    FROM listed
    WHERE reason IS NULL AND symbol IN (SELECT symbol FROM clean_lists WHERE list_name = 'wide')
    GROUP BY symbol, ts
) JOIN (
    SELECT ts,
           list_reduce(list(index_value ORDER BY line_no), lambda a, b: (a + b) / 2) AS index_value
    FROM ticks WHERE file_path = strftime(ts, '/%Y%m%d.nft') GROUP BY ts
) USING (ts)
"""

SPLIT_BY_COMPANY = f"""
WITH {NAMED_PATHS}, {DUMPS}
SELECT source_path, symbol, unnest(string_split(rtrim(payload, ','), ',')) AS record
FROM dumps
WHERE source_path IN (SELECT file_path FROM named WHERE list_name = 'dumps')
  AND symbol IN (SELECT entry FROM symbol_lists WHERE list_name = 'company')
  AND rtrim(payload, ',') <> ''
"""

_WRITTEN_FORECASTS = f"""{FORECASTS}
SELECT symbol, idx, window_id, actual, forecast, 2 * forecast - alpha AS adjusted,
       CASE WHEN abs(beta) >= 1e-6 THEN (forecast - alpha) / beta END AS implied_error
FROM forecasts"""

WALK_FORWARD_FORECAST = f"""
WITH RECURSIVE {FILED_BARS},
bars AS (SELECT symbol, ts, {LAST_PRICE} AS price FROM filed_bars GROUP BY symbol, ts),
{_WRITTEN_FORECASTS}
"""

TAGGED_FILES_TO_FORECAST = f"""
WITH RECURSIVE {TAGGED_TRADES},
bars AS (SELECT symbol, minute_ts AS ts, {LAST_PRICE} AS price FROM tagged GROUP BY 1, 2),
{_WRITTEN_FORECASTS}
"""

SELECT_SYMBOLS = f"""
WITH {FILED_BARS}
SELECT symbol, ts, max(trade_id) AS trade_id, {LAST_PRICE} AS price
FROM filed_bars WHERE starts_with(file_path, '/Feb/') AND symbol IN {WATCH_LIST} GROUP BY symbol, ts
"""

RAW_FILES_TO_FORECAST = f"""
WITH RECURSIVE {DAILY_LINES},
bars AS (
    SELECT symbol, date_trunc('minute', ts) AS ts, {PAIRWISE_PRICE} AS price
    FROM listed WHERE reason IS NULL AND symbol IN {CORE_SYMBOLS} GROUP BY 1, 2
),
{FORECASTS}
SELECT symbol, idx, ts, actual, forecast FROM forecasts
"""

RESUME_DAILY_LOAD = f"""
WITH {DAILY_LINES}
SELECT file_path, trade_date, count(*) - count(reason) AS n_trades, count(reason) AS n_rejected,
       coalesce(sum(volume) FILTER (reason IS NULL), 0) AS volume,
       max(ts) FILTER (reason IS NULL) AS last_ts
FROM listed GROUP BY file_path, trade_date
"""

AUDIT_MANIFEST = f"""
WITH {NAMED_PATHS},
files AS (
    SELECT file_path, {date_from_path_sql("file_path")} AS trade_date,
           count(*) FILTER (is_entry) AS times_listed, count(*) FILTER (NOT is_entry) AS n_lines
    FROM (
        SELECT file_path, true AS is_entry FROM named WHERE list_name = 'trades'
        UNION ALL SELECT file_path, false FROM trade_lines
    ) GROUP BY file_path
)
SELECT *, CASE
    WHEN n_lines = 0 THEN 'missing'
    WHEN times_listed = 0 THEN 'unlisted'
    WHEN trade_date IS NULL THEN 'undated'
    WHEN strftime(trade_date, '/%Y%m%d.nft') IN (SELECT file_path FROM index_lines) THEN 'ok'
    ELSE 'no_index' END AS status
FROM files
"""

LOAD_TRADE_FILES = f"""
WITH {DAILY_LINES}
SELECT trade_id, symbol, series, trade_date, ts, price, volume FROM daily WHERE reason IS NULL
"""

LOAD_INDEX_FILES = f"WITH {FILED_TICKS} SELECT * FROM ticks"

CONVERT_BAR_FILES = f"""
WITH {FILED_BARS}
SELECT symbol, ts, strftime(ts, '%Y-%m') AS bar_month, trade_id, price, volume,
       count(*) OVER bar AS n_lines
FROM filed_bars WINDOW bar AS (PARTITION BY symbol, ts)
QUALIFY row_number() OVER (bar ORDER BY trade_id DESC, price DESC, volume DESC) = 1
"""

RECOVER_TRADES_FROM_DUMPS = f"""
WITH {DUMPS},
items AS (SELECT source_path, symbol, unnest(string_split(payload, ',')) AS item FROM dumps),
records AS (
    SELECT *, {date_from_path_sql("source_path")} AS trade_date, ltrim(item, ' ') AS line_text FROM items
)
SELECT source_path, symbol, trade_date, count(*) - count(reason) AS n_trades,
       count(reason) AS n_rejected, coalesce(sum(f_volume) FILTER (reason IS NULL), 0) AS volume,
       last(f_price ORDER BY f_time, f_id, f_price) FILTER (reason IS NULL) AS close_price
FROM {_parse_lines_sql("records", _TRADE_FIELDS)}
WHERE line_text <> '' AND trade_date IS NOT NULL GROUP BY source_path, symbol, trade_date
"""

QUARANTINE_BAD_LINES = f"""
SELECT table_name, line_id, file_path, reason, line_text FROM (
    SELECT 'trade_lines' AS table_name, * FROM {_TRADE_LINES}
    UNION ALL BY NAME SELECT 'tagged_lines' AS table_name, * FROM {_TAGGED_LINES}
    UNION ALL BY NAME SELECT 'index_lines' AS table_name, * FROM {_INDEX_LINES}
    UNION ALL BY NAME SELECT 'bar_lines' AS table_name, * FROM {_BAR_LINES}
) WHERE reason IS NOT NULL
"""

CLEAN_SYMBOL_LISTS = f"""
WITH {CLEAN_LISTS}
SELECT list_name, symbol, count(*) AS n_entries, count(DISTINCT entry) AS n_spellings
FROM clean_lists GROUP BY list_name, symbol
"""

MINUTE_CLOSE = f"""
WITH {TAGGED_TRADES}
SELECT symbol, minute_ts AS ts, max(trade_id) AS trade_id, {LAST_PRICE} AS price
FROM tagged GROUP BY symbol, minute_ts
"""
