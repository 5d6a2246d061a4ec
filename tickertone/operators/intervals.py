"""Prediction intervals from the ranks of each ticker's past residuals (split conformal prediction).

The ``miss`` column holds the residual: close minus forecast. A ticker has at most one per calendar day.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array

DEFAULT_COVERAGE_PERCENT = 90


def conformal_margins(
    residuals: DataFrame, coverage_percent: int = DEFAULT_COVERAGE_PERCENT
) -> DataFrame:
    """Return ``n_val`` and the ``low_margin`` and ``high_margin`` to add to a forecast, per ticker.

    A new residual that is exchangeable with the given ones falls within the margins with a probability of at least
    ``coverage_percent``, regardless of distribution. The margins are signed, so they also correct forecast bias.
    They are null if there are too few residuals for the requested coverage: fewer than 19 for 90 percent.
    """
    if not 0 < coverage_percent < 100:
        raise ValueError("An interval covers more than 0 and less than 100 percent.")
    sorted_residuals = residuals.groupBy("ticker").agg(
        sort_array(collect_list("miss")).alias("misses")
    )
    rank = f"int((size(misses) + 1) * {100 - coverage_percent} div 200)"
    return sorted_residuals.selectExpr(
        "ticker",
        "bigint(size(misses)) AS n_val",
        f"get(misses, {rank} - 1) AS low_margin",
        f"get(misses, size(misses) - {rank}) AS high_margin",
    )


def interval_coverage(residuals: DataFrame, margins: DataFrame) -> DataFrame:
    """Return ``n_test`` and the fractions of ``residuals`` within, below and above the margins, per ticker."""
    return (
        residuals.join(margins, "ticker", "left")
        .groupBy("ticker")
        .agg(
            expr("count(miss) AS n_test"),
            expr("avg(int(miss BETWEEN low_margin AND high_margin)) AS coverage"),
            expr("avg(int(miss < low_margin)) AS share_below"),
            expr("avg(int(miss > high_margin)) AS share_above"),
        )
    )
