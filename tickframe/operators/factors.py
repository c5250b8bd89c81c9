"""Extract common factors from symbols' minute returns using PCA."""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickframe.operators.returns import minute_returns
from tickframe.runtime import cached

# PCA holds the covariance matrix in memory, which takes 128 MB for this many variables.
MAX_VARIABLES = 4096

_FACTOR_SCHEMA = pa.schema(
    {
        "factor_no": pa.int32(),
        "symbol": pa.string(),
        "variance_share": pa.float64(),
        "loading": pa.float64(),
    }
)


def _select_eligible_symbols(returns: DataFrame, min_returns: int) -> list[str]:
    eligible = returns.groupBy("symbol").count().filter(col("count") >= min_returns)
    symbols = [
        row.symbol
        for row in eligible.orderBy("symbol").limit(MAX_VARIABLES + 1).collect()
    ]
    if len(symbols) > MAX_VARIABLES:
        raise ValueError(f"factors can be extracted for up to {MAX_VARIABLES} symbols")
    return symbols


def _build_return_vectors(returns: DataFrame, symbols: list[str]) -> DataFrame:
    """Pivot ``returns`` into one feature vector per minute, filling missing values with 0."""
    features = [f"s{i}" for i in range(len(symbols))]
    wide = (
        returns.filter(col("symbol").isin(symbols))
        .groupBy("minute")
        .pivot("symbol", symbols)
        .sum("log_return")
        .toDF("minute", *features)
        .fillna(0.0)
    )
    return (
        VectorAssembler(inputCols=features, outputCol="returns")
        .transform(wide)
        .select("returns")
    )


def principal_factors(
    series: DataFrame, count: int = 3, min_returns: int = 100
) -> DataFrame:
    """Compute the top principal components of symbols with at least ``min_returns`` minute returns.

    Each component has an explained variance ratio and a ``loading`` per symbol. Signs are
    normalised so that the loading with the largest magnitude is positive.
    """
    rows = []
    with cached(minute_returns(series)) as returns:
        symbols = _select_eligible_symbols(returns, min_returns)
        if symbols:
            pca = PCA(k=min(count, len(symbols)), inputCol="returns")
            model = pca.fit(_build_return_vectors(returns, symbols))
            components = zip(model.explainedVariance.toArray(), model.pc.toArray().T)
            for factor_no, (share, vector) in enumerate(components, start=1):
                loadings = vector * np.sign(vector[np.abs(vector).argmax()])
                share = None if np.isnan(share) else share
                rows += [
                    (factor_no, name, share, value)
                    for name, value in zip(symbols, loadings)
                ]
    records = [dict(zip(_FACTOR_SCHEMA.names, row)) for row in rows]
    return series.sparkSession.createDataFrame(
        pa.Table.from_pylist(records, _FACTOR_SCHEMA)
    )
