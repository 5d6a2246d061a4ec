"""Technical indicators. Windows are measured in rows, not days, and yield null if incomplete or containing a null.

All ten indicators share one shuffle and one sort. The four exponential ones run in one Arrow pass; the rest are SQL.

Trailing windows are expressed as arithmetic on lagged prices. Spark recomputes a sliding-frame aggregate for every
row, outside whole-stage codegen, which is about five times slower.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickertone.operators.series import BY_TICKER, SeriesSpec
from tickertone.operators.smoothing import EmaState, with_ema_columns
from tickertone.schemas import quoted

SMA_PERIOD = 14
RSI_PERIOD = 14
BOLLINGER_PERIOD = 20
BOLLINGER_NUM_STD = 2.0
MOMENTUM_PERIOD = 10

# Extending a series incrementally requires this many prior closes and these state columns from the last prior row.
LOOKBACK_ROWS = BOLLINGER_PERIOD - 1
RUNNING_STATE_SCHEMA = {**dict.fromkeys(EmaState._fields, "double"), "obv": "bigint"}


class TrailingIndicator(NamedTuple):
    """Output columns as SQL over ``rows_so_far`` and the price lags ``back_0`` (current row) to ``back_<depth>``."""

    depth: int
    columns: dict[str, str]


def _sum_sql(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def _centered_price_terms(period: int) -> list[str]:
    """Center lagged prices on the current price, which keeps flat windows exact and avoids catastrophic cancellation."""
    return [f"(back_{lag} - back_0)" for lag in range(period)]


def moving_average(period: int = SMA_PERIOD) -> TrailingIndicator:
    return TrailingIndicator(
        period - 1,
        {
            f"sma_{period}": f"back_0 + {_sum_sql(_centered_price_terms(period))} / {period}"
        },
    )


def bollinger_bands(
    period: int = BOLLINGER_PERIOD, num_std: float = BOLLINGER_NUM_STD
) -> TrailingIndicator:
    """Define Bollinger Bands as the moving average plus and minus ``num_std`` sample standard deviations."""
    total = _sum_sql(_centered_price_terms(period))
    sum_squares = _sum_sql(f"{term} * {term}" for term in _centered_price_terms(period))
    middle = f"back_0 + {total} / {period}"
    half_width = f"{num_std}D * sqrt(({sum_squares} - pow({total}, 2) / {period}) / {period - 1})"
    return TrailingIndicator(
        period - 1,
        {
            "bb_upper": f"{middle} + {half_width}",
            "bb_lower": f"{middle} - {half_width}",
        },
    )


def momentum(period: int = MOMENTUM_PERIOD) -> TrailingIndicator:
    return TrailingIndicator(period, {f"momentum_{period}": f"back_0 - back_{period}"})


def _gain_sql(to_lag: int, from_lag: int, tolerance: float) -> str:
    change = f"back_{to_lag} - back_{from_lag}"
    magnitude = f"greatest(abs(back_{to_lag}), abs(back_{from_lag}))"
    return (
        f"IF({change} > {tolerance}D * {magnitude}, {change}, 0D)"
        if tolerance
        else f"greatest({change}, 0D)"
    )


def gain_and_loss(tolerance: float = 0.0) -> TrailingIndicator:
    """Define the gain and loss since the previous row. Both are 0 if the change is null or within ``tolerance``."""
    return TrailingIndicator(
        1, {"gain": _gain_sql(0, 1, tolerance), "loss": _gain_sql(1, 0, tolerance)}
    )


def relative_strength_index(
    period: int = RSI_PERIOD, tolerance: float = 0.0
) -> TrailingIndicator:
    """Define RSI as ``100 * gains / (gains + losses)``; null if flat. A null price doesn't invalidate the window."""
    gains = _sum_sql(_gain_sql(lag, lag + 1, tolerance) for lag in range(period))
    losses = _sum_sql(_gain_sql(lag + 1, lag, tolerance) for lag in range(period))
    gain_ratio = f"try_divide({gains}, {gains} + {losses})"
    return TrailingIndicator(
        period,
        {f"rsi_{period}": f"{gain_ratio} * IF(rows_so_far >= {period}, 100D, NULL)"},
    )


def with_trailing_indicators(
    bars_df: DataFrame,
    *indicators: TrailingIndicator,
    price: str = "close",
    series: SeriesSpec = BY_TICKER,
) -> DataFrame:
    """Add the columns of the given trailing indicators in a single window pass."""
    max_lag = max(indicator.depth for indicator in indicators)
    lagged_df = bars_df.selectExpr(
        "*",
        f"{quoted(price)} AS back_0",
        *(
            f"lag({quoted(price)}, {lag}) {series.over} AS back_{lag}"
            for lag in range(1, max_lag + 1)
        ),
        f"row_number() {series.over} AS rows_so_far",
    )
    indicator_exprs = (
        f"{formula} AS {name}"
        for indicator in indicators
        for name, formula in indicator.columns.items()
    )
    return lagged_df.selectExpr(*map(quoted, bars_df.columns), *indicator_exprs)


def with_on_balance_volume(
    changes_df: DataFrame, series: SeriesSpec = BY_TICKER
) -> DataFrame:
    """Replace the :func:`gain_and_loss` columns with ``obv``, which adds volume on gains and subtracts it on losses.

    A null volume on a row with a price change makes ``obv`` null from that row onward.
    """
    signed_volume = (
        "CASE WHEN gain > 0 THEN volume WHEN loss > 0 THEN -volume ELSE 0 END"
    )
    obv_sql = f"IF(every({signed_volume} IS NOT NULL) {series.so_far}, sum({signed_volume}) {series.so_far}, NULL)"
    return changes_df.selectExpr("*", f"{obv_sql} AS obv").drop("gain", "loss")


def with_window_indicators(
    bars_df: DataFrame, series: SeriesSpec = BY_TICKER, tolerance: float = 0.0
) -> DataFrame:
    """Add ``sma_14``, ``rsi_14``, ``bb_upper``, ``bb_lower``, ``momentum_10`` and ``obv``."""
    rsi = relative_strength_index(tolerance=tolerance)
    gain_loss = gain_and_loss(tolerance)
    indicators = (moving_average(), rsi, bollinger_bands(), momentum(), gain_loss)
    return with_on_balance_volume(
        with_trailing_indicators(bars_df, *indicators, series=series), series
    )


def with_exponential_indicators(
    bars_df: DataFrame,
    price: str = "close",
    series: SeriesSpec = BY_TICKER,
    in_order: bool = False,
) -> DataFrame:
    """Add ``ema_14``, ``macd``, ``macd_signal`` and ``macd_diff``, along with the underlying EMA state columns."""
    return with_ema_columns(
        bars_df, price, series=series, in_order=in_order
    ).selectExpr("*", "ema AS ema_14")


def with_indicators(
    bars_df: DataFrame,
    series: SeriesSpec = BY_TICKER,
    tolerance: float = 0.0,
    in_order: bool = False,
) -> DataFrame:
    """Add all ten indicators and the ``RUNNING_STATE_SCHEMA`` columns to bars with a ``close`` and a ``volume``.

    Consecutive closes within the relative ``tolerance`` are treated as unchanged. Set ``in_order`` to preserve the
    existing partitioning when each series is already co-located and sorted.
    """
    return with_exponential_indicators(
        with_window_indicators(bars_df, series, tolerance),
        series=series,
        in_order=in_order,
    )


def continue_indicators(
    bars_df: DataFrame,
    lookback_df: DataFrame,
    state_df: DataFrame,
    series: SeriesSpec = BY_TICKER,
) -> DataFrame:
    """Compute :func:`with_indicators` incrementally for new bars, without reprocessing each series' history.

    ``lookback_df`` holds the last ``LOOKBACK_ROWS`` prior closes, and ``state_df`` holds the ``RUNNING_STATE_SCHEMA``
    columns as of the last of them, one row per series. A series missing from both starts from scratch.
    """
    history_df = lookback_df.selectExpr(
        *series.keys, series.order, "close", "true AS is_lead_in"
    )
    history_df = history_df.join(
        state_df.select(*series.keys, *RUNNING_STATE_SCHEMA), list(series.keys), "left"
    )
    return resume_indicators(
        bars_df.unionByName(history_df, allowMissingColumns=True), series
    )


def resume_indicators(df: DataFrame, series: SeriesSpec = BY_TICKER) -> DataFrame:
    """Compute :func:`continue_indicators` from one DataFrame of lookback and new rows, with a single shuffle.

    ``is_lead_in`` is true for lookback rows and null for new rows. The last lookback row of each series holds the
    ``RUNNING_STATE_SCHEMA`` columns.
    """
    last_state_sql = f"last(IF(is_lead_in, struct({', '.join(RUNNING_STATE_SCHEMA)}), NULL)) IGNORE NULLS {series.so_far}"
    with_state_df = df.withColumns(
        {"carried": expr(last_state_sql), "volume": expr("IF(is_lead_in, 0, volume)")}
    )
    windowed_df = with_window_indicators(
        with_state_df.drop(*RUNNING_STATE_SCHEMA), series
    ).filter("is_lead_in IS NULL")
    resumed_df = windowed_df.selectExpr(
        "* EXCEPT (is_lead_in, carried, obv)",
        "obv + IF(carried.gap IS NULL, 0, carried.obv) AS obv",
        *(f"carried.{name} AS carried_{name}" for name in EmaState._fields),
    )
    return with_exponential_indicators(resumed_df, series=series)
