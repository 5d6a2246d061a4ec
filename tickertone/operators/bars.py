"""Normalization and deduplication of raw price deliveries into one bar per ticker and day."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tickertone.functions.dates import (
    MINUTES_PER_DAY,
    to_exchange_time,
    format_exchange_timestamp,
    utc_day,
)
from tickertone.functions.numbers import finite_or_null
from tickertone.operators.lookup import broadcast_if_small
from tickertone.operators.rows import keep_first, keep_last
from tickertone.operators.series import BY_SESSION, forward_fill
from tickertone.schemas import BAR_KEY, BAR_VALUE_FIELDS, COLLECTED_BARS


def _nullify_non_finite(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumns(
        {
            name: finite_or_null(col(name))
            for name, dtype in BAR_VALUE_FIELDS.items()
            if dtype == "double"
        }
    )


def normalize_deliveries(raw_df: DataFrame) -> DataFrame:
    """Derive each delivery's UTC date and replace non-finite values with null."""
    return _nullify_non_finite(raw_df).select(
        "ticker", utc_day(col("bar_time")).alias("date"), "bar_id", *BAR_VALUE_FIELDS
    )


def first_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Keep the earliest record per ticker and date, adding that key's record count as ``deliveries``."""
    return keep_first(
        deliveries_df, list(BAR_KEY), ["bar_id"], expr("count(*) AS deliveries")
    )


def latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Keep the latest record per ticker and date."""
    return keep_last(deliveries_df, list(BAR_KEY), ["bar_id"])


def daily_bars(raw_df: DataFrame) -> DataFrame:
    """Deduplicate to one bar per ticker and UTC date, keeping the first delivery."""
    return first_deliveries(normalize_deliveries(raw_df)).select(
        *BAR_KEY, *BAR_VALUE_FIELDS
    )


def session_bars(raw_df: DataFrame) -> DataFrame:
    """Deduplicate to one bar per ticker and exchange-local ``trade_date``, retaining its ``utc_offset``."""
    trade_date = (
        to_exchange_time(col("bar_time"), col("utc_offset"))
        .cast("date")
        .alias("trade_date")
    )
    deliveries_df = _nullify_non_finite(raw_df).select(
        "ticker", trade_date, "bar_id", "utc_offset", *BAR_VALUE_FIELDS
    )
    return keep_first(deliveries_df, ["ticker", "trade_date"], ["bar_id"]).drop(
        "bar_id"
    )


def with_returns(sessions_df: DataFrame) -> DataFrame:
    """Add ``day_return`` as ``close / previous close - 1``; null if either is null or the previous close is 0."""
    return sessions_df.selectExpr(
        "*", f"try_divide(close, lag(close) {BY_SESSION.over}) - 1 AS day_return"
    )


def price_history(
    raw_df: DataFrame, tickers_df: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Return all deliveries for the given tickers with an exchange-local date in ``[start, end)``."""
    bar_time = col("bar_time")
    utc_offset = col("utc_offset")
    trade_date = to_exchange_time(bar_time, utc_offset).cast("date")
    # Redundant with the exact date filter, but written on the stored columns to enable predicate pushdown.
    lower_bound = start - dt.timedelta(days=1)
    upper_bound = end + dt.timedelta(days=1)
    time_filter = f"bar_time >= TIMESTAMP_NTZ '{lower_bound}' AND bar_time < TIMESTAMP_NTZ '{upper_bound}'"
    pushdown_filter = f"{time_filter} OR utc_offset < -{MINUTES_PER_DAY} OR utc_offset > {MINUTES_PER_DAY}"
    in_range_df = raw_df.filter(pushdown_filter).filter(
        (trade_date >= start) & (trade_date < end)
    )
    selected_df = in_range_df.join(
        broadcast_if_small(tickers_df), "ticker", "left_semi"
    )
    return (
        _nullify_non_finite(selected_df)
        .withColumn("bar_stamp", format_exchange_timestamp(bar_time, utc_offset))
        .select(*COLLECTED_BARS)
    )


def fill_bars(bars_df: DataFrame) -> DataFrame:
    """Forward-fill the value columns and record the number of values filled per row in ``filled``."""
    null_count_sql = " + ".join(f"int({name} IS NULL)" for name in BAR_VALUE_FIELDS)
    filled_df = forward_fill(
        bars_df.withColumn("filled", expr(null_count_sql)), list(BAR_VALUE_FIELDS)
    )
    return filled_df.withColumn("filled", expr(f"filled - ({null_count_sql})"))
