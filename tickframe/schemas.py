"""Schemas of the typed tables. Timestamps are in exchange local time, without a time zone."""

TRADES = (
    "trade_id bigint, symbol string, series string, ts timestamp_ntz, "
    "price double, volume double, received_at timestamp_ntz"
)

INDEX_TICKS = "seq bigint, ts timestamp_ntz, index_value double"

BAR_HISTORY = "trade_id bigint, symbol string, ts timestamp_ntz, price double, volume double, load_date date"

BARS = "symbol string, ts timestamp_ntz, trade_id bigint, price double, volume double"

# Trades loaded from daily files, which have no arrival timestamp.
LOADED_TRADES = (
    "file_path string, trade_id bigint, symbol string, series string, trade_date date, "
    "ts timestamp_ntz, price double, volume double"
)

FORECASTS = (
    "symbol string, idx bigint, ts timestamp_ntz, actual double, forecast double"
)

REJECTED_LINES = "file_path string, reason string, line_text string"

# Text files archived as one row per line.
ARCHIVED_LINES = "line_id bigint, file_path string, line_text string"

NAMED_LISTS = "list_name string, entry string"
