"""Generate small synthetic tables that cover edge cases.

The data includes sub-second timestamps, trading across midnight, month end and a daylight-saving
gap, future-dated trades, a burst of trades, heavy duplication, symbols that are unsafe as directory
names, a series that spans several segments, and deliberately malformed lines.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_ID = pa.int64()
_NUMBER = pa.float64()
_TRADE_VALUE_COLUMNS = {"ts": _TIME, "price": _NUMBER, "volume": _NUMBER}
_LINE_COLUMNS = {"line_id": _ID, "file_path": _TEXT, "line_text": _TEXT}
_LIST_COLUMNS = {"list_name": _TEXT, "entry": _TEXT}

TABLE_COLUMNS = {
    "trades": {
        "trade_id": _ID,
        "symbol": _TEXT,
        "series": _TEXT,
        **_TRADE_VALUE_COLUMNS,
        "received_at": _TIME,
    },
    "index_ticks": {"seq": _ID, "ts": _TIME, "index_value": _NUMBER},
    "bar_history": {
        "trade_id": _ID,
        "symbol": _TEXT,
        **_TRADE_VALUE_COLUMNS,
        "load_date": pa.date32(),
    },
    **{
        f"{kind}_lines": _LINE_COLUMNS
        for kind in ("trade", "index", "tagged", "bar", "dump")
    },
    "symbol_lists": _LIST_COLUMNS,
    "file_manifest": _LIST_COLUMNS,
}

SYMBOLS = ["AAA", "aaa", "AAA ", "B&B", "007", "a/b=c%20", "É.`X`", "null"]

# Month end, the night of New York's daylight-saving gap, and two regular session boundaries.
START_TIMES = [
    datetime(2024, 2, 29, 23, 20),
    datetime(2024, 3, 10, 1, 50),
    datetime(2024, 3, 11, 9, 0),
    datetime(2024, 5, 2, 15, 0),
]

INVALID_NUMBERS = [None, 0.0, -1.0, float("nan"), float("inf")]
MALFORMED_FIELDS = [
    "",
    " 1",
    "+1",
    "1.",
    "1e999",
    "NaN",
    "１",
    "24:00:00",
    "9:15",
    "00000101",
    "1\u2028",
]


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all tables as Parquet and return the directory. Tables without given rows are empty."""
    for name, columns in TABLE_COLUMNS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _random_walk_prices(rng: Random, length: int) -> list[float]:
    prices = [float(rng.randrange(200, 900))]
    while len(prices) < length:
        prices.append(round(prices[-1] + 0.05 * rng.randint(-6, 6), 2))
    return prices


def _add_invalid_rows(
    rng: Random,
    rows: list[tuple],
    numeric_indices: tuple[int, ...],
    other_indices: range,
) -> list[tuple]:
    """Return ``rows`` plus sampled copies with one field set to null or an invalid number."""
    invalid_rows = []
    for row in rng.sample(rows, 80):
        index = rng.choice([*numeric_indices, *other_indices])
        value = rng.choice(INVALID_NUMBERS) if index in numeric_indices else None
        invalid_rows.append((*row[:index], value, *row[index + 1 :]))
    return rows + invalid_rows


def _generate_trades(rng: Random) -> list[tuple]:
    rows = []
    for symbol in [*SYMBOLS, ""]:
        for start in START_TIMES:
            ts = start
            for price in _random_walk_prices(rng, 70):
                ts += timedelta(
                    seconds=rng.choice([0, 0, 0.25, 1, 7, 40, 90, 300, 300.5])
                )
                delay = timedelta(
                    seconds=rng.choice([0] * 12 + [60, 60.5, 600, 601, 2e5, -9e4])
                )
                price = (
                    50.0 if symbol == "007" else price * rng.choice([1] * 30 + [1.1])
                )
                series = rng.choice(["EQ", "EQ", "BE", "", None])
                volume = rng.randrange(1, 3000)
                rows.append(
                    (
                        rng.randrange(-5, 400),
                        symbol,
                        series,
                        ts,
                        price,
                        volume,
                        ts + delay,
                    )
                )
    burst_ts = START_TIMES[2] + timedelta(minutes=15)
    rows += [
        (2**40 + i, "AAA", "EQ", burst_ts, p, 30.0, burst_ts)
        for i, p in enumerate(_random_walk_prices(rng, 1500))
    ]
    rows += [rows[5]] * 1200
    return _add_invalid_rows(rng, rows, (4, 5), range(4))


def _generate_index_ticks(rng: Random) -> list[tuple]:
    rows = []
    for start in START_TIMES[:3]:
        ts = start + timedelta(minutes=5)
        for value in _random_walk_prices(rng, 700):
            ts += timedelta(
                seconds=rng.choice([0, 0.5, 0.5] + [1] * 20 + [60, 61, 130])
            )
            rows.append((ts, value))
    rows = _add_invalid_rows(rng, rows, (1,), range(1))
    rng.shuffle(rows)
    return [(3 * seq, *row) for seq, row in enumerate(rows)]


def _generate_bar_history(rng: Random) -> list[tuple]:
    market_prices, rows = _random_walk_prices(rng, 5200), []
    lengths = dict(
        zip([*SYMBOLS, ""], [5200, 700, 420, 300, 260, 51, 50, 2, 330], strict=True)
    )
    for symbol, length in lengths.items():
        prices = [
            round(base + 2 * market, 2)
            for base, market in zip(_random_walk_prices(rng, length), market_prices)
        ]
        for start, stop in (
            [(0, length)] if symbol == "007" else [(100, 190), (4050, 4700)]
        ):
            prices[start:stop] = prices[start : start + 1] * len(prices[start:stop])
        for i, price in enumerate(prices):
            if i > 60 and rng.random() < 0.1:
                continue
            ts = START_TIMES[min(i // 150, 3)] + timedelta(
                minutes=i, seconds=rng.choice([0, 0, 30.5])
            )
            for _ in range(rng.choice([1] * 9 + [3])):
                load_date = ts.date() + timedelta(days=rng.choice([0] * 20 + [1, 70]))
                rows.append(
                    (i, symbol, ts, price, rng.choice([5.0, 9.0, None]), load_date)
                )
    rows += [
        (row[0] - k % 2, *row[1:3], row[3] + 1, *row[4:])
        for k, row in enumerate(rows[300:340])
    ]
    return _add_invalid_rows(rng, rows, (3, 4), range(3))


def _add_malformed_lines(rng: Random, lines: list[str]) -> list[str]:
    extra_lines = []
    for line in rng.choices(lines, k=25):
        fields = line.split("|")
        fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
        extra_lines += [
            "|".join(fields),
            rng.choice(["", line, line + "|more|", line[:9]]),
        ]
    all_lines = lines + extra_lines
    rng.shuffle(all_lines)
    return all_lines


def _generate_trade_lines(rng: Random) -> list[str]:
    lines = [
        f"{rng.choice(['9', '10', '007', i])}|{symbol}|EQ|02:{i // 3:02d}:0{rng.randrange(2)}"
        f"|{price}|{rng.choice(['5', '0', '-2', '1.5E3'])}"
        for symbol in SYMBOLS
        for i, price in enumerate(_random_walk_prices(rng, 120))
    ]
    return _add_malformed_lines(rng, lines)


def _generate_index_lines(rng: Random) -> list[str]:
    values = enumerate(_random_walk_prices(rng, 90))
    return _add_malformed_lines(
        rng, [f"|02:{i // 3:02d}:0{rng.randrange(2)}|{v}" for i, v in values]
    )


def _generate_bar_lines(rng: Random, day: str) -> list[str]:
    lines = []
    for symbol, scale in zip(SYMBOLS, [1, 1, 1, -1, 0, 1, 1, 1], strict=True):
        for i, price in enumerate(_random_walk_prices(rng, 90)):
            price = 7 if symbol == "aaa" else price * scale
            minute = f"0{2 + i // 60}:{i % 60:02d}"
            lines.append(
                f"{rng.randrange(8, 12)}|{symbol}|{day}||EQ|{minute}|{price}|1.0E7"
            )
    return _add_malformed_lines(rng, lines)


def _generate_dump_lines(rng: Random) -> list[str]:
    records = _generate_trade_lines(rng)
    lines = [
        f"({symbol},Buffer({', '.join(rng.sample(records, 40))}))"
        for symbol in SYMBOLS * 2
    ]
    edge_case_lines = [
        "",
        "(,B(x))",
        "(AAA,B(x)",
        "(AAA,())",
        "(B&B,B(,,))",
        "(aaa,B,C(,x (y),, ,z,,))",
    ]
    return lines + edge_case_lines


def _to_archive_rows(lines_by_path: dict[str, list[str]]) -> list[tuple]:
    lines = [
        (path, line)
        for path, file_lines in lines_by_path.items()
        for line in file_lines
    ]
    return [(7 * i, *line) for i, line in enumerate(lines)][::-1]


def write_edge_case_tables(folder: Path) -> str:
    rng = Random(7)
    trade_paths = [
        "/Mar/20240310.trd",
        "/Mar [v1.2] 5%+/20240310.a.trd",
        "/Mar/20240311",
        "/Feb/20240230.trd",
    ]
    # Paths that Spark would treat as hidden or compressed files.
    trade_paths += ["/_late/20240310.trd", "/.old/20240311.trd.gz"]
    dump_paths = ["/Mar/20240310.trd", "/Mar {a}/20240311.trd", "/Mar/notes"]
    unmatched_paths = [
        "",
        "/raw/Mar/20240312.trd",
        "/RAW",
        "/RAW/Mar",
        "/RAW/../x",
        "/RAW/Mar/20240313.trd",
    ]
    return write_tables(
        folder,
        trades=_generate_trades(rng),
        index_ticks=_generate_index_ticks(rng),
        bar_history=_generate_bar_history(rng),
        trade_lines=_to_archive_rows(
            {
                path: [f"{prefix}1|A|EQ|02:00:00|1|1" for prefix in "﻿\x1b"]
                + _generate_trade_lines(rng)
                for path in [*trade_paths, "/Mar/20240312.trd"]
            }
        ),
        index_lines=_to_archive_rows(
            {
                path: _generate_index_lines(rng)
                for path in ("/20240310.nft", "/old/20240310.nft", "/x.nft")
            }
        ),
        tagged_lines=_to_archive_rows(
            {
                f"/M/{day}.trd/{name}": _add_malformed_lines(
                    rng, [f"{day}|{x}" for x in _generate_trade_lines(rng)]
                )
                for day, name in (("20231231", "part-0"), ("20240310", "_part-1"))
            }
        ),
        bar_lines=_to_archive_rows(
            {
                f"/M/part-{i}": _generate_bar_lines(rng, day)
                for i, day in enumerate(["20240229", *["20240310"] * 2])
            }
            | {
                f"/{month_dir}/part-0": [
                    x.replace("AAA", "ZIPENIQ") for x in _generate_bar_lines(rng, day)
                ]
                for month_dir, day in (("Feb", "20240301"), ("February", "20240228"))
            }
        ),
        dump_lines=_to_archive_rows(
            {
                f"{path}/part-0": _generate_dump_lines(rng)
                for path in [*dump_paths, f"{dump_paths[0]}/20240312"]
            }
        ),
        symbol_lists=[
            (name, entry)
            for name in ("core", "wide", "company", "_odd/list")
            for entry in [
                *SYMBOLS[:2],
                *SYMBOLS[3:],
                "AAA",
                "\tB&B ",
                "",
                "TWO WORDS",
                "IDLE\u00a0",
            ]
        ],
        file_manifest=[
            *[("trades", f"/data/RAW/RAW{path}") for path in trade_paths * 2],
            *[("dumps", f"/data/RAW{path}") for path in dump_paths],
            *[
                (name, entry)
                for name in ("trades", "dumps")
                for entry in unmatched_paths
            ],
        ],
    )
