"""Queries for technical indicators on each ticker's daily bars, combined and individually."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from tickertone.operators import indicators, long_series
from tickertone.operators.indicators import with_trailing_indicators
from tickertone.operators.smoothing import with_ema_columns
from tickertone.plans.incremental import IndicatorTable
from tickertone.plans.prices import (
    add_adjusted_indicators,
    add_indicators,
    import_ticker_files,
)
from tickertone.queries.prices import bars, split_by_arrival_date
from tickertone.schemas import BAR_KEY, INDICATOR_FIELDS, PRICE_BARS
from tickertone.sources.tables import conform_to_schema, read_input
from tickertone.workspace import create_scratch_dir


def _read_close_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars(spark, data_dir).select(*BAR_KEY, "close")


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the price bars with all ten indicators."""
    return add_indicators(
        spark,
        read_input(spark, data_dir, "price_bars"),
        create_scratch_dir(spark, "indicators"),
    )


def split_adjusted_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the raw bars for splits and dividends, then save and return them with their indicators."""
    unadjusted_df = read_input(spark, data_dir, "unadjusted_bars")
    return add_adjusted_indicators(
        spark, unadjusted_df, create_scratch_dir(spark, "adjusted-indicators")
    )


def simple_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period simple moving average (SMA) of the close."""
    return with_trailing_indicators(
        _read_close_prices(spark, data_dir), indicators.moving_average()
    )


def exponential_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the span-14 exponential moving average (EMA) of the close over each ticker's full history."""
    return with_ema_columns(_read_close_prices(spark, data_dir)).selectExpr(
        *BAR_KEY, "close", "ema AS ema_14"
    )


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line (fast EMA minus slow EMA), its signal line and their difference."""
    return with_ema_columns(_read_close_prices(spark, data_dir)).select(
        *BAR_KEY, "macd", "macd_signal", "macd_diff"
    )


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily gain and loss and the 14-period relative strength index (RSI)."""
    rsi_df = with_trailing_indicators(
        _read_close_prices(spark, data_dir),
        indicators.gain_and_loss(),
        indicators.relative_strength_index(),
    )
    return rsi_df.drop("close")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands at two standard deviations around the 20-period SMA of the close."""
    return with_trailing_indicators(
        _read_close_prices(spark, data_dir), indicators.bollinger_bands()
    )


def price_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum as the change in the close over ten bars."""
    return with_trailing_indicators(
        _read_close_prices(spark, data_dir), indicators.momentum()
    )


def on_balance_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute on-balance volume (OBV), the running total of volume signed by the direction of the close."""
    gain_loss_df = with_trailing_indicators(
        bars(spark, data_dir).select(*BAR_KEY, "close", "volume"),
        indicators.gain_and_loss(),
    )
    return indicators.with_on_balance_volume(gain_loss_df)


def single_series_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicators without partitioning by ticker, to reconcile with tools that read a file as one series."""
    order_cols = ["ticker", "bar_time", "bar_id"]
    raw_bars_df = conform_to_schema(
        read_input(spark, data_dir, "price_bars"), PRICE_BARS
    ).select(*order_cols, "close", "volume")
    indicators_df = long_series.single_series_indicators(raw_bars_df, order_cols)
    return indicators_df.select("bar_id", "row_no", "ticker", *INDICATOR_FIELDS)


def imported_ticker_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all price files and return the saved history with indicators. The file name prefix gives the ticker."""
    ticker = regexp_extract("file_name", r"(?s)\A(.*)_", 1)
    files_df = read_input(spark, data_dir, "quote_files").withColumn("ticker", ticker)
    return import_ticker_files(
        files_df, create_scratch_dir(spark, "imported-history")
    ).history


def incremental_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator table after an initial load and one incremental update with bars loaded since the cutoff."""
    indicator_table = IndicatorTable(
        spark, create_scratch_dir(spark, "indicator-table")
    )
    history_df, updates_df = split_by_arrival_date(
        read_input(spark, data_dir, "price_bars"), "loaded_at"
    )
    indicator_table.load(history_df)
    indicator_table.update(updates_df)
    return indicator_table.table.read().select(
        *BAR_KEY, "close", *INDICATOR_FIELDS, "affected"
    )
