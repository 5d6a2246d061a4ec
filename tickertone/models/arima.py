"""ARIMA baseline for the neural network: a per-ticker linear regression of price changes on their own lags."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tickertone.operators.series import BY_TICKER, as_matrix

ORDER = 5
MIN_SAMPLES = 30
# Cutoff relative to the largest singular value, so inputs collinear up to price rounding count as rank-deficient.
RANK_TOLERANCE = 1e-10


def coefficient_names(order: int = ORDER) -> list[str]:
    return ["drift", *(f"ar_{lag}" for lag in range(1, order + 1))]


def with_lagged_differences(df: DataFrame, order: int = ORDER) -> DataFrame:
    """Add ``change_0``, the first difference of the close, and ``change_<k>``, that difference lagged ``k`` rows."""
    close_lag = f"lag(close, {{}}) {BY_TICKER.over}".format
    return df.selectExpr(
        "*",
        *(
            f"{close_lag(lag)} - {close_lag(lag + 1)} AS change_{lag}"
            for lag in range(order + 1)
        ),
    )


def fit_arima(
    samples: DataFrame, order: int = ORDER, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Fit ARIMA(order, 1, 0) with drift per ticker by least squares, and return ``n_train`` and the coefficients.

    ``samples`` must have all :func:`with_lagged_differences` columns populated. With fewer than ``min_samples`` rows,
    or without a unique solution, all coefficients are 0, which predicts no change. A ticker has at most one sample per
    calendar day, so each group fits in a single task.
    """
    coef_cols = coefficient_names(order)
    change_cols = [f"change_{lag}" for lag in range(order + 1)]

    def fit_ticker(rows: pa.Table) -> pa.Table:
        inputs = as_matrix(rows.sort_by("date"), change_cols)
        targets, inputs[:, 0] = inputs[:, 0].copy(), 1
        scales = np.array([1, *[np.abs(inputs[:, 1:]).max(initial=0) or 1] * order])
        solution, _, rank, _ = np.linalg.lstsq(inputs / scales, targets, RANK_TOLERANCE)
        coefficients = (
            solution / scales
            if len(rows) >= min_samples and rank > order
            else np.zeros(order + 1)
        )
        return pa.table(
            [rows["ticker"][:1], [len(rows)], *coefficients[:, None]],
            ["ticker", "n_train", *coef_cols],
        )

    schema = "ticker string, n_train bigint, " + ", ".join(
        f"{name} double" for name in coef_cols
    )
    return (
        samples.select("ticker", "date", *change_cols)
        .groupBy("ticker")
        .applyInArrow(fit_ticker, schema)
    )


def predicted_change(order: int = ORDER) -> Column:
    """Return an expression that predicts ``change_0`` from a row's lagged differences and coefficient columns."""
    return expr(
        " + ".join(
            ["drift", *(f"ar_{lag} * change_{lag}" for lag in range(1, order + 1))]
        )
    )
