"""Co-movement of prices and sentiment: daily aggregates, rolling correlations and trend lines.

Measures whose column is missing from the panel are skipped.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, regr_count, struct

from tickertone.functions.statistics import correlation, least_squares, mean
from tickertone.operators.bars import with_returns
from tickertone.operators.metrics import ALL_TICKERS, also_pooled
from tickertone.operators.series import BY_TICKER, SeriesSpec, scan_series

CORRELATION_WINDOW_ROWS = 30
TREND_MEASURES = ("positive_ratio", "activity_count", "count_total")

# Panel columns mapped to the aliases used in output column names.
MEAN_COLUMN_ALIASES = {
    "close": "close",
    "count_negative": "negative",
    "count_positive": "positive",
    "count_total": "total",
    "positive_ratio": "ratio",
    "activity_count": "activity",
}
CORRELATION_COLUMN_ALIASES = {"positive_ratio": "pos", "activity_count": "activity"}


def _available_measures(
    panel: DataFrame, measures: Mapping[str, str]
) -> dict[str, str]:
    return {name: alias for name, alias in measures.items() if name in panel.columns}


def daily_means(panel: DataFrame) -> DataFrame:
    """Aggregate by date: counts of ``tickers`` and ``closes``, and the cross-ticker mean of close and each measure."""
    count_exprs = [expr("count(close) AS closes")] if "close" in panel.columns else []
    mean_exprs = [
        mean(name).alias(f"mean_{alias}")
        for name, alias in _available_measures(panel, MEAN_COLUMN_ALIASES).items()
    ]
    return panel.groupBy("date").agg(
        expr("count(*) AS tickers"), *count_exprs, *mean_exprs
    )


def overlay_series(means_df: DataFrame, measure: str) -> DataFrame:
    """Select one sentiment measure and the close from :func:`daily_means`, for a dual-axis chart."""
    return means_df.select("date", f"mean_{MEAN_COLUMN_ALIASES[measure]}", "mean_close")


def rolling_correlations(
    panel: DataFrame,
    window_size: int = CORRELATION_WINDOW_ROWS,
    series: SeriesSpec = BY_TICKER,
    keep: Sequence[str] = ("ticker", "date"),
) -> DataFrame:
    """Correlate each ticker's close with the positive ratio and with activity over a rolling ``window_size`` rows.

    The result is null unless the window is full, has no nulls, and neither variable is constant. Spark's built-in
    covariance and variance over a sliding frame give the same result, but take twenty times as long as this Arrow pass.
    """
    measures = _available_measures(panel, CORRELATION_COLUMN_ALIASES)

    def correlation_step(
        values: np.ndarray, history: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        if history is None:
            history = np.full((values.shape[1], window_size - 1), np.nan)
        buffer = np.hstack([history, values.T])
        # Subtract each window's latest value so a constant variable is exactly 0 and its correlation is 0 / 0 (NaN).
        windows = (
            sliding_window_view(buffer, window_size, axis=1) - values.T[:, :, None]
        )
        windows -= windows.mean(axis=2, keepdims=True)
        norms = np.sqrt(np.vecdot(windows, windows))
        with np.errstate(invalid="ignore", divide="ignore"):
            correlations = np.vecdot(windows[1:], windows[0]) / (norms[1:] * norms[0])
        return correlations.T.clip(-1, 1), buffer[:, len(values) :]

    output_cols = [f"roll_corr_{alias}" for alias in measures.values()]
    return scan_series(
        panel, ["close", *measures], correlation_step, output_cols, series, keep
    )


def mean_rolling_correlations(
    panel: DataFrame, window_size: int = CORRELATION_WINDOW_ROWS
) -> DataFrame:
    """Aggregate each rolling correlation by date: the number of tickers with a non-null value, and their mean."""
    agg_exprs = (
        expr(f"{agg_fn}(roll_corr_{alias}) AS {prefix}_{alias}")
        for alias in _available_measures(panel, CORRELATION_COLUMN_ALIASES).values()
        for agg_fn, prefix in (("count", "tickers"), ("avg", "mean_corr"))
    )
    return rolling_correlations(panel, window_size).groupBy("date").agg(*agg_exprs)


def trend_lines(panel: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Fit a least-squares regression of close on each sentiment ``measure``, over all rows or per group."""
    fit_exprs = (
        struct(lit(name).alias("measure"), *least_squares(name, "close"))
        for name in TREND_MEASURES
        if name in panel.columns
    )
    return (
        panel.groupBy(*group_cols)
        .agg(array(*fit_exprs).alias("lines"))
        .select(*group_cols, inline("lines"))
    )


def trend_lines_from_moments(moments: DataFrame) -> DataFrame:
    """Compute ungrouped :func:`trend_lines` from the panel's ``pair_moments``, without rescanning the panel."""
    pairs = moments.filter(
        col("column_x").isin(*TREND_MEASURES) & (col("column_y") == "close")
    )
    slopes_df = pairs.withColumn("slope", expr("try_divide(joint, spread_x)"))
    return slopes_df.selectExpr(
        "column_x AS measure", "n", "slope", "mean_y - slope * mean_x AS intercept"
    )


def trend_lines_by_ticker(panel: DataFrame) -> DataFrame:
    """Compute :func:`trend_lines` per ticker and pooled across all tickers."""
    # A placeholder row with null values doesn't affect any fit, but ensures the pooled group exists in an empty panel.
    placeholder_df = panel.sparkSession.range(1, numPartitions=1).select(
        lit(ALL_TICKERS).alias("ticker")
    )
    return trend_lines(
        also_pooled(panel).unionByName(placeholder_df, allowMissingColumns=True),
        ["ticker"],
    )


def return_correlations(sessions: DataFrame) -> DataFrame:
    """Correlate each ticker's daily returns with the sentiment known before each trading day."""
    return (
        with_returns(sessions)
        .groupBy("ticker")
        .agg(
            regr_count("day_return", "positive_ratio").alias("n"),
            correlation("day_return", "positive_ratio").alias("corr_ratio"),
            correlation("day_return", "activity_count").alias("corr_activity"),
        )
    )
