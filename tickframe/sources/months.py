"""Directory pruning and row filtering for reading only selected months."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickframe.functions.clock import in_months
from tickframe.sources import filesystem, pieces

# Month directory names used in source deliveries.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_CALENDAR_MONTH_PATTERN = r"\d{4}-(0[1-9]|1[0-2])"


def _may_contain_month(entry: str, month: str) -> bool:
    if not (month_match := re.fullmatch(_CALENDAR_MONTH_PATTERN, month)):
        return entry == month
    if entry in MONTH_NAMES:
        return entry == MONTH_NAMES[int(month_match[1]) - 1]
    return entry.endswith(f"={month}") or not re.fullmatch(
        rf"\w+={_CALENDAR_MONTH_PATTERN}", entry
    )


def resolve_month_paths(
    spark: SparkSession, root: str, months: Sequence[str] | None
) -> list[str] | None:
    """Return the ``paths`` a reader should scan for ``months``; ``None`` means all.

    A month is either a directory name under ``root``, such as ``Feb``, or a calendar month such as
    ``2024-02``. The latter prunes other months' directories, e.g. ``Mar`` or ``bar_month=2024-03``.
    """
    if months is None:
        return None
    multipart_entries = {
        path.removeprefix("/").partition("/")[0]
        for path in pieces.list_multipart_files(spark, root)
    }
    entries = sorted(multipart_entries) or filesystem.list_child_names(spark, root)
    return [
        f"/{entry}"
        for entry in entries
        if any(_may_contain_month(entry, month) for month in months)
    ]


def filter_by_months(df: DataFrame, months: Sequence[str]) -> DataFrame:
    """Keep rows whose top-level directory or ``trade_date`` month is in ``months``."""
    condition = in_months(
        "trade_date", (m for m in months if re.fullmatch(_CALENDAR_MONTH_PATTERN, m))
    )
    for month in months:
        condition |= col("file_path").startswith(f"/{month}/")
    return df.filter(condition)
