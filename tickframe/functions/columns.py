"""Numeric column helpers. String arguments are column names or Spark SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [column.alias(name) for name, column in columns.items()]


def is_positive(value: str) -> Column:
    """Check that ``value`` is finite and positive. NaN fails, as Spark orders it above infinity."""
    return expr(f"{value} > 0 AND {value} < double('Infinity')")


def int_div(dividend: str, divisor: int) -> Column:
    """Perform exact integer division, rounding towards zero."""
    return expr(f"({dividend}) div {divisor}")


def log_return(price: str, previous: str) -> Column:
    """Return the natural logarithm of ``price / previous``."""
    return expr(f"ln(({price}) / ({previous}))")


def clamp(value: str, low: str, high: str) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    return expr(f"IF({value} IS NULL, NULL, least(greatest({value}, {low}), {high}))")


def clamped_weighted_mean(values: str, weights: str = "1") -> Column:
    """Aggregate to a weighted mean, clamped to the input range to guard against rounding error."""
    mean = f"try_divide(sum({values} * {weights}), sum({weights}))"
    return clamp(mean, f"min({values})", f"max({values})")


def vector_sum(vectors: str, length: int) -> Column:
    """Aggregate short, fixed-length arrays to their element-wise sum."""
    return expr(f"array({', '.join(f'sum({vectors}[{i}])' for i in range(length))})")
