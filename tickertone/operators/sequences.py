"""Prepare forecaster inputs from the panel: complete rows in sliding windows that never span two tickers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count_if, desc, expr

from tickertone.operators.ranking import top_n_per_group
from tickertone.operators.series import BY_TICKER, with_row_number
from tickertone.schemas import FEATURES

WINDOW_ROWS = 30
TARGET = "close"


def is_complete(features: Sequence[str] = FEATURES) -> Column:
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in features))


def complete_rows(panel: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Select the key and feature columns of rows with no null features.

    This drops the indicator warm-up period and the days before any sentiment is available.
    """
    return panel.filter(is_complete(features)).selectExpr("ticker", "date", *features)


def with_sample_flag(
    complete_df: DataFrame, window_size: int = WINDOW_ROWS
) -> DataFrame:
    """Add ``row_no`` and ``is_sample``, which is true if a full window precedes the row so its close can be a target."""
    return with_row_number(complete_df).selectExpr(
        "*", f"row_no > {window_size} AS is_sample"
    )


def sliding_sequences(
    scaled_df: DataFrame,
    features: Sequence[str] = FEATURES,
    window_size: int = WINDOW_ROWS,
) -> DataFrame:
    """Return one row per sample: ``x`` is the preceding window, flattened oldest first, and ``y`` is the row's close.

    This multiplies the data volume by the window size, so it is intended for export. Training and scoring build their
    windows inside their tasks.
    """
    feature_exprs = ", ".join(f"float({name})" for name in features)
    windowed_df = scaled_df.selectExpr(
        "*",
        f"collect_list(array({feature_exprs})) {BY_TICKER.before(window_size)} AS earlier",
    )
    samples = windowed_df.filter(f"size(earlier) = {window_size}")
    return samples.selectExpr(
        "ticker", "date", "flatten(earlier) AS x", f"float({TARGET}) AS y"
    )


def latest_rows(
    panel: DataFrame, features: Sequence[str] = FEATURES, window_size: int = WINDOW_ROWS
) -> DataFrame:
    """Return each ticker's latest ``window_size`` rows, preferring complete ones, with ``step`` ending at that size.

    ``enough`` is true if the complete rows fill a window. Tickers with too few are retained so they can be reported.
    """
    flagged_df = panel.select(
        "ticker", "date", *features, is_complete(features).alias("complete")
    )
    latest_df = top_n_per_group(
        flagged_df, ["ticker"], [desc("complete"), desc("date")], window_size
    )
    has_full_window = (
        count_if("complete").over(Window.partitionBy("ticker")) == window_size
    )
    return latest_df.select(
        "ticker",
        expr(f"{window_size + 1} - rank AS step"),
        "date",
        *features,
        has_full_window.alias("enough"),
    )


def filter_full_windows(latest_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`latest_rows` to tickers with enough history to forecast."""
    return latest_df.filter("enough").drop("enough")


def find_short_histories(latest_df: DataFrame) -> DataFrame:
    """Return the tickers in the output of :func:`latest_rows` with too little history to forecast."""
    return latest_df.filter("NOT enough").select("ticker").distinct()
