"""Aggregates that return null, rather than NaN or an ANSI error, when a statistic is undefined.

Constant columns are detected by min and max, since merging partial aggregates can leave the variance slightly above 0.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)


def _is_non_constant_sql(x: str, other: str) -> str:
    paired = f"IF({other} IS NULL, NULL, {x})"
    return f"min({paired}) < max({paired})"


def mean(x: str) -> Column:
    """Compute the mean, without floating-point error when all values are equal."""
    return expr(f"IF(min({x}) = max({x}), double(min({x})), avg({x}))")


def correlation_from_moments(
    covariance: Column, variance_x: Column, variance_y: Column
) -> Column:
    """Compute Pearson's r from a covariance and two variances, or their unnormalised sums, clamped to [-1, 1]."""
    ratio = try_divide(covariance, sqrt(variance_x) * sqrt(variance_y))
    return when(ratio > 1, 1.0).when(ratio < -1, -1.0).otherwise(ratio)


def correlation(x: str, y: str) -> Column:
    """Compute Pearson's r over rows where both values are non-null; null if either is constant over those rows."""
    moments = (regr_sxy(y, x), regr_sxx(y, x), regr_syy(y, x))
    return when(
        expr(f"{_is_non_constant_sql(x, y)} AND {_is_non_constant_sql(y, x)}"),
        correlation_from_moments(*moments),
    )


def least_squares(x: str, y: str) -> list[Column]:
    """Regress ``y`` on ``x``, returning ``n``, ``slope`` and ``intercept``. The fit is null if ``x`` is constant."""
    return [
        expr(f"regr_count({y}, {x}) AS n"),
        expr(f"IF({_is_non_constant_sql(x, y)}, regr_slope({y}, {x}), NULL) AS slope"),
        expr(
            f"IF({_is_non_constant_sql(x, y)}, regr_intercept({y}, {x}), NULL) AS intercept"
        ),
    ]
