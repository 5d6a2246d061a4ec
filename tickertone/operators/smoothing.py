"""Exponential moving averages (EMAs), which depend on a series' full history and have no built-in window aggregate.

An EMA with span ``s`` weights each new value by ``a = 2 / (s + 1)``. It is null until the first non-null value, which
initializes it. A null input repeats the previous result, and after ``g`` consecutive nulls the previous result is
weighted by ``(1 - a) ** (g + 1)``.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickertone.operators.series import BY_TICKER, SeriesSpec, scan_series


class EmaSpans(NamedTuple):
    average: int = 14
    fast: int = 12
    slow: int = 26
    signal: int = 9


class EmaState(NamedTuple):
    """The state needed to resume the EMAs after a row. ``gap`` counts consecutive null prices ending at that row."""

    ema: float = np.nan
    ema_fast: float = np.nan
    ema_slow: float = np.nan
    macd_signal: float = np.nan
    gap: float = 0.0


DEFAULT_SPANS = EmaSpans()
CARRIED_STATE_COLUMNS = tuple(f"carried_{name}" for name in EmaState._fields)


def compute_ema_states(
    prices: np.ndarray, initial_state: EmaState, spans: EmaSpans = DEFAULT_SPANS
) -> np.ndarray:
    """Return the :class:`EmaState` after each price, as a matrix with one row per price."""
    average = _resume_ema(prices, spans.average, initial_state.ema, initial_state.gap)
    fast = _resume_ema(prices, spans.fast, initial_state.ema_fast, initial_state.gap)
    slow = _resume_ema(prices, spans.slow, initial_state.ema_slow, initial_state.gap)
    signal = _resume_ema(fast - slow, spans.signal, initial_state.macd_signal, 0)
    indices = np.arange(len(prices))
    gaps = indices - np.maximum.accumulate(
        np.where(np.isnan(prices), -1 - initial_state.gap, indices)
    )
    return np.column_stack([average, fast, slow, signal, gaps])


def _resume_ema(
    values: np.ndarray, span: int, previous_ema: float, gap: float
) -> np.ndarray:
    # Cap the gap: after 400 * (span + 1) nulls the previous EMA's weight underflows, so further nulls have no effect.
    prefix = np.full(1 + min(int(gap), 400 * (span + 1)), np.nan)
    prefix[0] = previous_ema
    return (
        pd.Series(np.concatenate([prefix, values]))
        .ewm(span=span, adjust=False)
        .mean()
        .to_numpy()[len(prefix) :]
    )


def with_ema_columns(
    df: DataFrame,
    price_col: str = "close",
    spans: EmaSpans = DEFAULT_SPANS,
    series: SeriesSpec = BY_TICKER,
    in_order: bool = False,
) -> DataFrame:
    """Add the :class:`EmaState` columns, ``macd`` (fast minus slow EMA) and ``macd_diff`` (MACD minus its signal line).

    If ``df`` has the ``CARRIED_STATE_COLUMNS``, a series resumes from the state in its first row, where populated. Set
    ``in_order`` to skip the shuffle and sort if each series is already contiguous and sorted within a partition.
    """
    state_cols = [name for name in CARRIED_STATE_COLUMNS if name in df.columns]

    def ema_step(
        values: np.ndarray, state: EmaState | None
    ) -> tuple[np.ndarray, EmaState]:
        if state is None:
            state = (
                EmaState()
                if np.isnan(values[0, 1:]).all()
                else EmaState(*values[0, 1:])
            )
        states = compute_ema_states(values[:, 0], state, spans)
        return states, EmaState(*states[-1])

    passthrough_cols = [name for name in df.columns if name not in state_cols]
    ema_df = scan_series(
        df,
        [price_col, *state_cols],
        ema_step,
        EmaState._fields,
        series,
        passthrough_cols,
        in_order,
    )
    return ema_df.selectExpr(
        "*",
        "ema_fast - ema_slow AS macd",
        "ema_fast - ema_slow - macd_signal AS macd_diff",
    )
