"""Date and time arithmetic in the exchange's local time.

``date_trunc`` and ``date_format`` convert a ``timestamp_ntz`` through the session time zone, which
shifts times that fall in a daylight-saving gap. These helpers are independent of that time zone.
String arguments are column names or Spark SQL expressions.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, col, expr, lit

SECOND = 1
MINUTE = 60
DAY = 86_400

# Trading session in seconds since midnight: 09:15 (inclusive) to 15:30 (exclusive).
SESSION_OPEN = (9 * 60 + 15) * MINUTE
SESSION_CLOSE = (15 * 60 + 30) * MINUTE

# The epoch is a midnight before all valid timestamps, so period numbers are never negative.
_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _duration_sql(seconds: str | int) -> str:
    return f"CAST({seconds} AS INTERVAL SECOND)"


def _period_number_sql(ts: str, period: str | int) -> str:
    return f"CAST(({ts}) - {_EPOCH} AS BIGINT) div ({period})"


def duration(seconds: int) -> Column:
    """Convert a whole number of seconds to an interval."""
    return expr(_duration_sql(seconds))


def period_number(ts: str, period: int = SECOND) -> Column:
    """Return the index of the ``period``-second time bucket that contains ``ts``."""
    return expr(_period_number_sql(ts, period))


def period_start(index: str, period: str | int = SECOND) -> Column:
    """Return the start timestamp of a period; the inverse of :func:`period_number`."""
    return expr(f"{_EPOCH} + {_duration_sql(f'({index}) * ({period})')}")


def floor_time(ts: str, period: str | int) -> Column:
    """Truncate ``ts`` to the start of its period."""
    return period_start(_period_number_sql(ts, period), period)


def second_of_day(ts: str) -> Column:
    """Return the number of whole seconds since midnight."""
    return expr(f"({_period_number_sql(ts, SECOND)}) % {DAY}")


def to_day(ts: str) -> Column:
    """Return the date of ``ts``."""
    return expr(f"date({ts})")


def week_start(ts: str) -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return expr(f"trunc(date({ts}), 'week')")


def at_time(day: str, seconds: str) -> Column:
    """Build a timestamp from ``day`` and an offset in ``seconds`` since midnight."""
    return expr(f"CAST({day} AS TIMESTAMP_NTZ) + {_duration_sql(seconds)}")


def format_month(ts: str) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return expr(f"left(string(date({ts})), 7)")


def in_months(ts: str, months: Iterable[str]) -> Column:
    """Check whether ``ts`` is in one of ``months`` (yyyy-MM), without per-row formatting."""
    condition = lit(False)
    for month in months:
        start = lit(date.fromisoformat(f"{month}-01"))
        condition |= (col(ts) >= start) & (col(ts) < add_months(start, 1))
    return condition


def format_compact_date(ts: str) -> Column:
    """Format a timestamp or date as ``yyyyMMdd``."""
    return expr(f"replace(string(date({ts})), '-')")


def format_time(ts: str, with_seconds: bool = False) -> Column:
    """Format a timestamp as ``HH:mm`` or ``HH:mm:ss``."""
    return expr(f"substr(string({ts}), 12, {8 if with_seconds else 5})")
