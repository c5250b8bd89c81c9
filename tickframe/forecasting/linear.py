"""Linear models that are trained across all symbols, saved as JSON and scored as an expression."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit

from tickframe.sources import filesystem

# Relative cutoff below which singular values of the scaled normal equations are treated as zero.
_SINGULAR_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """An intercept and feature weights. ``unique`` is true if the fit has a unique solution."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)
    n_train: int = 0
    target_mean: float | None = None
    unique: bool = False

    def score(self) -> Column:
        """Return the linear predictor as an expression over the model's feature columns."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        filesystem.publish_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Read a saved model."""
        return cls(**json.loads(filesystem.read_text(spark, path)))


def fit_least_squares(
    examples: DataFrame, target: str, features: Sequence[str]
) -> LinearModel:
    """Fit ordinary least squares with an intercept, aggregating the Gram matrix in one pass."""
    terms = ["1D", *[f"`{name}`" for name in (*features, target)]]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    totals = examples.selectExpr(
        *[f"sum({terms[i]} * {terms[j]})" for i, j in pairs]
    ).first()
    if totals[0] is None:
        return LinearModel()
    gram = np.empty((len(terms), len(terms)))
    for (i, j), total in zip(pairs, totals):
        gram[i, j] = gram[j, i] = total
    norms = np.sqrt(np.diag(gram)[:-1])
    norms[norms == 0] = 1
    scaled_coefficients, _, rank, _ = np.linalg.lstsq(
        gram[:-1, :-1] / np.outer(norms, norms),
        gram[:-1, -1] / norms,
        rcond=_SINGULAR_TOLERANCE,
    )
    intercept, *weights = (scaled_coefficients / norms).tolist()
    n_train = int(gram[0, 0])
    target_mean = float(gram[0, -1] / gram[0, 0])
    return LinearModel(
        intercept,
        dict(zip(features, weights)),
        n_train,
        target_mean,
        bool(rank == len(norms)),
    )


def fit_logistic(
    examples: DataFrame, target: str, features: Sequence[str]
) -> LinearModel:
    """Fit a lightly regularised logistic model to a boolean ``target``; scores are log-odds."""
    n_train, n_positive = examples.agg(count("*"), count_if(target)).first()
    positive_rate = n_positive / n_train if n_train else None
    if n_positive in (0, n_train):
        return LinearModel(
            math.log((n_positive + 1) / (n_train - n_positive + 1)),
            {},
            n_train,
            positive_rate,
        )
    train_df = examples.select(
        col(target).cast("double").alias("label"),
        array_to_vector(array(*features)).alias("features"),
    )
    lr_model = LogisticRegression(regParam=0.003, tol=1e-5).fit(train_df)
    weights = dict(zip(features, lr_model.coefficients.toArray().tolist()))
    return LinearModel(lr_model.intercept, weights, n_train, positive_rate, unique=True)
