"""Joins between price bars and sentiment."""

import datetime as dt
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickertone.functions.dates import last_day_before_session
from tickertone.operators.asof import asof_join
from tickertone.operators.indicators import (
    with_exponential_indicators,
    with_window_indicators,
)
from tickertone.operators.series import forward_fill_presorted, forward_fill
from tickertone.schemas import BAR_KEY, PANEL


def join_sentiment(
    bars: DataFrame,
    sentiment: DataFrame,
    by: Sequence[str] = (),
    dates_of: DataFrame | None = None,
) -> DataFrame:
    """As-of join each bar to the latest sentiment on or before its date, adding ``sentiment_date`` and ``age_days``.

    ``sentiment`` has either one row per date, shared by all tickers, or one row per ``by`` key and date.
    """
    renamed_sentiment = sentiment.withColumnRenamed("date", "sentiment_date")
    joined = asof_join(
        bars, renamed_sentiment, col("date"), "sentiment_date", by, dates_of
    )
    return joined.selectExpr("*", "datediff(date, sentiment_date) AS age_days")


def find_affected_dates(
    changes: DataFrame, sentiment: DataFrame
) -> tuple[list[dt.date], dt.date | None]:
    """Return the dates affected by ``changes``: from each changed date up to, but excluding, the next with sentiment.

    If the latest sentiment date changed, it is returned separately as the start of an open-ended range.
    """
    days = sentiment.selectExpr("date", "false AS changed").union(
        changes.selectExpr("date", "true")
    )
    # Safe to collect: at most one row per calendar day.
    sorted_days = sorted(
        days.groupBy("date").agg(F.max("changed").alias("changed")).collect()
    )
    spans = (
        (day.date, (next_day.date - day.date).days)
        for day, next_day in pairwise(sorted_days)
        if day.changed
    )
    affected_dates = [
        start + dt.timedelta(days=offset)
        for start, length in spans
        for offset in range(length)
    ]
    return affected_dates, (
        sorted_days[-1].date if sorted_days and sorted_days[-1].changed else None
    )


def join_sentiment_before_session(
    sessions: DataFrame, sentiment: DataFrame
) -> DataFrame:
    """As-of join each session bar to the latest sentiment from a UTC day that had ended when its trading day began."""
    cutoff_date = last_day_before_session(col("trade_date"), col("utc_offset"))
    return asof_join(
        sessions,
        sentiment.withColumnRenamed("date", "sentiment_date"),
        cutoff_date,
        "sentiment_date",
    )


def merge_panel(
    bars: DataFrame,
    sentiment: DataFrame,
    dates_of: DataFrame | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Join bars, including any indicator columns, to the shared sentiment and forward-fill every column.

    Bars already partitioned by ticker keep their partitioning if ``dates_of`` provides a cheaper source of their dates.
    In that case, set ``in_order`` if they are read from storage sorted by ticker and date, which avoids any shuffle.
    """
    if dates_of is None:
        bars, dates_of, in_order = bars.repartition("ticker"), bars, False
    joined = join_sentiment(bars, sentiment, dates_of=dates_of).drop(
        "sentiment_date", "age_days"
    )
    return forward_fill_presorted(joined) if in_order else forward_fill(joined)


def build_panel_from_bars(bars: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Build the full panel from daily bars and null-free sentiment rows, with a single shuffle by ticker.

    Equivalent to :func:`merge_panel` on the indicator table. Any window after the Arrow pass would shuffle again, so
    the forward fill runs first; the exponential indicators, which read the unfilled close, have no nulls to fill.
    """
    windowed = with_window_indicators(bars)
    value_cols = [name for name in windowed.columns if name not in BAR_KEY]
    filled = forward_fill(
        windowed.selectExpr("*", "close AS unfilled_close"), value_cols
    )
    indicators = with_exponential_indicators(filled, "unfilled_close")
    return join_sentiment(indicators, sentiment, dates_of=bars).selectExpr(*PANEL)
