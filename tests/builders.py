"""Helpers for building small test DataFrames and files from synthetic data."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_tables import TABLE_COLUMNS
from tickframe import schemas

FIRST_SESSION_OPEN = datetime(2024, 1, 2, 9, 15)


def time_after_open(**offset: float) -> datetime:
    """Return the timestamp at the given offset from the first session's open."""
    return FIRST_SESSION_OPEN + timedelta(**offset)


def bar_time(position: int, per_day: int = 120) -> datetime:
    return time_after_open(days=position // per_day, minutes=position % per_day)


def table(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    records = [dict(zip(TABLE_COLUMNS[name], row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, pa.schema(TABLE_COLUMNS[name]))
    return spark.createDataFrame(arrow_table, getattr(schemas, name.upper()))


def trade(
    trade_id: int,
    ts: datetime = FIRST_SESSION_OPEN,
    price: float = 100.0,
    volume: float = 1.0,
    symbol: str = "AAA",
    received_at: datetime | None = None,
) -> tuple:
    return (trade_id, symbol, "EQ", ts, price, volume, received_at or ts)


def make_bar_rows(
    prices: Mapping[str, Sequence[float]], per_day: int = 120
) -> list[tuple]:
    """Build ``bar_history`` rows with ``load_date`` set to each bar's date."""
    return [
        (
            i,
            symbol,
            bar_time(i, per_day),
            float(price),
            1.0,
            bar_time(i, per_day).date(),
        )
        for symbol, values in prices.items()
        for i, price in enumerate(values)
    ]


def make_series(
    spark: SparkSession, prices: Mapping[str, Sequence[float]], per_day: int = 120
) -> DataFrame:
    return table(spark, "bar_history", make_bar_rows(prices, per_day)).select(
        "symbol", "ts", "price"
    )


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def prices_from_returns(returns: np.ndarray) -> np.ndarray:
    return 100 * np.exp(np.cumsum(np.append(0, returns)))


def random_walk(seed: int, length: int) -> np.ndarray:
    return prices_from_returns(np.random.default_rng(seed).normal(0, 0.002, length - 1))


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_output_lines(folder: Path) -> list[str]:
    """Read the lines of all part files under a directory, in path order."""
    part_files = sorted(folder.rglob("part-*"))
    return [
        line
        for path in part_files
        for line in path.read_text(encoding="utf-8").splitlines()
    ]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map each file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
