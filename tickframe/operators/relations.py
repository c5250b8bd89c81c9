"""Granger causality and cointegration tests between time series."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    greatest,
    isnotnull,
    lag,
    lit,
    log,
    max_by,
    min_by,
    regr_sxy,
    when,
    zeroifnull,
)

from tickframe.functions.clock import to_day
from tickframe.functions.columns import alias_columns
from tickframe.runtime import broadcast_if_small, checkpoint, get_shuffle_partitions

# Asymptotic 5% critical value of the Engle-Granger test for two series.
ENGLE_GRANGER_CRITICAL = -3.34

# A regressor is collinear if the others leave at most this share of its sum of squares unexplained.
_COLLINEARITY_TOLERANCE = 1e-12
# A sum or mean of squared residuals below this threshold is floating-point noise.
_PERFECT_FIT_TOLERANCE = 1e-12

_PAIR_SUMS = ("n", "a", "b", "aa", "ab", "bb", "daa", "dab", "dbb")
_PAIR_ENDPOINTS = ("first_a", "first_b", "last_a", "last_b")


def _partial_out(
    sums: DataFrame, regressor: str, remaining_vars: Sequence[str]
) -> DataFrame:
    """Replace cross products of ``remaining_vars`` with those of residuals on ``regressor``."""
    sum_sq = F.col(f"{regressor}_{regressor}")
    weight = when(
        sum_sq > _COLLINEARITY_TOLERANCE * F.col(f"raw_{regressor}"), 1 / sum_sq
    ).otherwise(0)

    def residualize(p: str, q: str) -> Column:
        return F.col(f"{p}_{q}") - weight * F.col(f"{regressor}_{p}") * F.col(
            f"{regressor}_{q}"
        )

    pairs = combinations_with_replacement(remaining_vars, 2)
    return sums.withColumns({f"{p}_{q}": residualize(p, q) for p, q in pairs})


def index_lead_test(returns: DataFrame, min_observations: int = 50) -> DataFrame:
    """Test whether index returns Granger-cause each symbol's returns, using two lags of each.

    ``returns`` has ``own`` and ``market`` per ``symbol``, ``day`` and ``ts``. Lags do not cross
    day boundaries. The restricted and unrestricted regressions are computed from a single
    aggregation of cross products, and both ignore collinear lags.
    """
    window = Window.partitionBy("symbol", "day").orderBy("ts")
    lags = {
        f"{col}{n}": lag(col, n).over(window)
        for col in ("own", "market")
        for n in (1, 2)
    }
    variables = [*lags, "own"]
    cross_products = {
        f"{p}_{q}": regr_sxy(p, q)
        for p, q in combinations_with_replacement(variables, 2)
    } | {f"raw_{name}": F.sum(F.col(name) * F.col(name)) for name in lags}
    sums = (
        returns.withColumns(lags)
        .where(isnotnull("own2"))
        .groupBy("symbol")
        .agg(count("*").alias("n_obs"), *alias_columns(cross_products))
        .where(F.col("n_obs") >= min_observations)
    )
    for position, regressor in enumerate(lags, start=1):
        sums = _partial_out(sums, regressor, variables[position:])
        sums = sums.withColumn(f"rss_after_{regressor}", greatest("own_own", lit(0.0)))
    rss_ratio = f"IF(joint_rss > {_PERFECT_FIT_TOLERANCE}, try_divide(own_rss, joint_rss), NULL)"
    return sums.selectExpr(
        "symbol",
        "n_obs",
        "rss_after_own2 AS own_rss",
        "rss_after_market2 AS joint_rss",
        f"({rss_ratio} - 1) * (n_obs - 5) / 2 AS f_stat",
        f"pow({rss_ratio}, -(n_obs - 5) / 2) AS p_value",
    )


def _daily_pair_sums(closes: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Yield one day's sums for each symbol paired with every later one, over shared minutes."""
    symbols, row_idx = np.unique(closes["symbol"].to_numpy(), return_inverse=True)
    minutes, col_idx = np.unique(closes["ts"].to_numpy(), return_inverse=True)
    levels = np.full((len(symbols), len(minutes)), np.nan)
    levels[row_idx, col_idx] = closes["level"]
    for a_idx, a_levels in enumerate(levels):
        b_offsets, minute_idx = np.nonzero(~np.isnan(levels[a_idx + 1 :] + a_levels))
        unique_offsets, starts, counts = np.unique(
            b_offsets, return_index=True, return_counts=True
        )
        a, b = a_levels[minute_idx], levels[a_idx + 1 + b_offsets, minute_idx]
        da, db = (np.diff(values, prepend=0.0) for values in (a, b))
        da[starts] = db[starts] = 0
        terms = (a, b, a * a, a * b, b * b, da * da, da * db, db * db)
        sums = (counts, *(np.add.reduceat(term, starts) for term in terms))
        endpoints = (
            values[idx] for idx in (starts, starts + counts - 1) for values in (a, b)
        )
        pair = {
            "symbol_a": symbols[a_idx],
            "symbol_b": symbols[a_idx + 1 + unique_offsets],
        }
        yield pd.DataFrame(
            pair
            | dict(zip(_PAIR_SUMS + _PAIR_ENDPOINTS, (*sums, *endpoints), strict=True))
        )


def _pair_sums(closes: DataFrame) -> DataFrame:
    """Sum the cross products of each pair's log prices (a, b) and first differences (da, db)."""

    def aggregate_day(day_pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(_daily_pair_sums(day_pdf)).assign(day=day_pdf["day"].iloc[0])

    log_prices = checkpoint(closes.select("symbol", "ts", log("price").alias("level")))
    # Centre on each symbol's first log price to avoid losing precision in the sums.
    first_levels = log_prices.groupBy("symbol").agg(
        min_by("level", "ts").alias("centre")
    )
    centres = broadcast_if_small(first_levels)
    stats_schema = ", ".join(f"{name} double" for name in _PAIR_SUMS + _PAIR_ENDPOINTS)
    window = Window.partitionBy("symbol_a", "symbol_b").orderBy("day")
    overnight_diffs = {
        side: zeroifnull(F.col(f"first_{side}") - lag(f"last_{side}").over(window))
        for side in "ab"
    }
    pair_aggs = {name: F.sum(name) for name in _PAIR_SUMS} | {
        name: (min_by if name.startswith("first") else max_by)(name, "day")
        for name in _PAIR_ENDPOINTS
    }
    return (
        log_prices.join(centres, "symbol")
        .withColumns({"level": F.col("level") - F.col("centre"), "day": to_day("ts")})
        .repartition(get_shuffle_partitions(closes), "day")
        .groupBy("day")
        .applyInPandas(
            aggregate_day, f"symbol_a string, symbol_b string, day date, {stats_schema}"
        )
        .withColumns(
            {
                f"d{p}{q}": F.col(f"d{p}{q}") + overnight_diffs[p] * overnight_diffs[q]
                for p, q in combinations_with_replacement("ab", 2)
            }
        )
        .groupBy("symbol_a", "symbol_b")
        .agg(*alias_columns(pair_aggs))
    )


def cointegrated_pairs(closes: DataFrame, min_minutes: int = 30) -> DataFrame:
    """Run the Engle-Granger cointegration test on the minute closes of every symbol pair.

    The spread is the residual from regressing one log price on the other. Its first differences
    over shared minutes are regressed on its lagged level; ``t_stat`` is null if either regression
    fits perfectly. Both regressions are computed from sums pre-aggregated per pair and day.
    """

    def spread_at(endpoint: str) -> str:
        return f"({endpoint}_a - a / n - hedge_ratio * ({endpoint}_b - b / n))"

    formulas = {
        "hedge_ratio": "try_divide(ab - a * b / n, bb - b * b / n)",
        "squares": "aa - a * a / n - hedge_ratio * (ab - a * b / n)",
        "change_squares": "daa - 2 * hedge_ratio * dab + hedge_ratio * hedge_ratio * dbb",
        "lagged_squares": f"squares - pow({spread_at('last')}, 2)",
        # For spread s and next change ds, s * ds = ((s + ds)^2 - s^2 - ds^2) / 2.
        "products": f"(pow({spread_at('last')}, 2) - pow({spread_at('first')}, 2) - change_squares) / 2",
        "errors": "change_squares - try_divide(products * products, lagged_squares)",
        "t_stat": f"""IF(least(squares / n, errors / (n - 1)) < {_PERFECT_FIT_TOLERANCE}, NULL,
            try_divide(products, sqrt(lagged_squares * errors / (n - 2))))""",
    }
    pairs = _pair_sums(closes).where(f"n >= {min_minutes} AND daa > 0 AND dbb > 0")
    for name, formula in formulas.items():
        pairs = pairs.withColumn(name, expr(formula))
    return pairs.selectExpr(
        "symbol_a",
        "symbol_b",
        "bigint(n) AS n_minutes",
        "hedge_ratio",
        "t_stat",
        f"t_stat < {ENGLE_GRANGER_CRITICAL} AS cointegrated",
    )
