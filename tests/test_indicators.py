import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows, day, make_df, collect_sorted_rows
from tickertone.operators import indicators
from tickertone.operators.bars import fill_bars
from tickertone.operators.long_series import single_series_indicators
from tickertone.operators.series import SeriesSpec, filter_min_history
from tickertone.operators.smoothing import (
    EmaState,
    EmaSpans,
    compute_ema_states,
    with_ema_columns,
)
from tickertone.schemas import BARS, INDICATOR_FIELDS

SCHEMA = "ticker string, date date, close double, volume bigint"


def random_walk(num_rows, seed=0, gaps=()):
    rng = np.random.default_rng(seed)
    closes = (1000 + rng.normal(0, 5, num_rows).cumsum()).round(2)
    closes[num_rows // 2 : num_rows // 2 + 40] = 987.65
    for gap in gaps:
        closes[gap] = np.nan
    return closes, rng.integers(0, 2**40, num_rows)


def as_rows(ticker, closes, volumes):
    return [
        (ticker, day(n), None if np.isnan(c) else c, v)
        for n, (c, v) in enumerate(zip(closes, volumes))
    ]


def reference_ema(values, span):
    alpha = 2 / (span + 1)
    ema = np.nan
    old_weight = 1.0
    results = []
    for value in values:
        old_weight *= 1 - alpha
        if not np.isnan(value):
            ema = (
                value
                if np.isnan(ema)
                else (old_weight * ema + alpha * value) / (old_weight + alpha)
            )
            old_weight = 1.0
        results.append(ema)
    return np.array(results)


def reference_indicators(closes, volumes):
    """Compute every indicator row by row, directly from its definition."""
    macd = reference_ema(closes, 12) - reference_ema(closes, 26)
    changes = np.nan_to_num(np.diff(closes, prepend=np.nan))
    rows = []
    for end in range(1, len(closes) + 1):
        bb_window = closes[end - 20 : end] if end >= 20 else np.full(20, np.nan)
        rsi_window = changes[end - 14 : end] if end >= 14 else np.zeros(1)
        rows.append(
            {
                "sma_14": closes[end - 14 : end].mean() if end >= 14 else np.nan,
                "rsi_14": (
                    100 * rsi_window[rsi_window > 0].sum() / abs(rsi_window).sum()
                    if rsi_window.any()
                    else np.nan
                ),
                "bb_upper": bb_window.mean() + 2 * bb_window.std(ddof=1),
                "bb_lower": bb_window.mean() - 2 * bb_window.std(ddof=1),
                "momentum_10": (
                    closes[end - 1] - closes[end - 11] if end > 10 else np.nan
                ),
                "obv": np.sign(changes[:end]).astype(int) @ volumes[:end],
            }
        )
    signal = reference_ema(macd, 9)
    ema_columns = {
        "ema_14": reference_ema(closes, 14),
        "macd": macd,
        "macd_signal": signal,
        "macd_diff": macd - signal,
    }
    return pd.DataFrame(rows).assign(**ema_columns)[list(INDICATOR_FIELDS)]


def collect_ordered_indicators(df, order_by):
    return df.orderBy(order_by).select(*INDICATOR_FIELDS).toArrow().to_pandas()


def test_indicators_match_known_values_and_are_computed_per_ticker(spark):
    closes = np.array([10.0, 11, 11, 9, 12, 12, 12, 12])
    volumes = range(100, 900, 100)
    bars_df = make_df(
        spark,
        SCHEMA,
        [*as_rows("B", closes * 100, volumes), *as_rows("A", closes, volumes)][::-1],
    )
    short_indicators = (
        indicators.moving_average(3),
        indicators.relative_strength_index(3),
        indicators.bollinger_bands(3, 1.0),
    )
    df = indicators.with_trailing_indicators(
        bars_df, *short_indicators, indicators.momentum(2), indicators.gain_and_loss()
    )
    df = with_ema_columns(
        indicators.with_on_balance_volume(df), spans=EmaSpans(average=3)
    )
    actual = (
        df.where("ticker = 'A'")
        .orderBy("date")
        .selectExpr("*", "bb_upper - sma_3 AS deviation")
        .toArrow()
    )
    expected = {
        "sma_3": [None, None, 10.6667, 10.3333, 10.6667, 11, 12, 12],
        "ema": [10, 10.5, 10.75, 9.875, 10.9375, 11.46875, 11.734375, 11.8671875],
        "rsi_3": [None, None, 100, 33.3333, 60, 60, 100, None],
        "deviation": [None, None, 0.5774, 1.1547, 1.5275, 1.7321, 0, 0],
        "momentum_2": [None, None, 1, -2, 1, 3, 0, 0],
        "obv": [0, 200, 200, -200, 300, 300, 300, 300],
    }
    for name, values in expected.items():
        assert actual[name].to_pylist() == pytest.approx(values, abs=1e-4), name


def test_indicators_match_reference_across_gaps(spark):
    closes, volumes = random_walk(900, gaps=[slice(0, 3), 100, slice(250, 270), 899])
    bars_df = make_df(
        spark,
        SCHEMA,
        [*as_rows("A", closes, volumes), *as_rows("B", *random_walk(300, seed=1))],
    )
    actual = collect_ordered_indicators(
        indicators.with_indicators(bars_df.repartition(5)).where("ticker = 'A'"), "date"
    )
    pd.testing.assert_frame_equal(
        actual, reference_indicators(closes, volumes), rtol=0, atol=1e-9
    )


def test_constant_prices_produce_no_rounding_error(spark):
    bars_df = make_df(spark, SCHEMA, as_rows("A", np.full(25, 0.1), [1] * 25))
    full_window_df = indicators.with_indicators(bars_df).where("bb_upper IS NOT NULL")
    actual = collect_sorted_rows(
        full_window_df, "sma_14", "ema_14", "bb_upper", "bb_lower", "macd", "rsi_14"
    )
    assert set(actual) == {(0.1, 0.1, 0.1, 0.1, 0, None)}


def test_null_volume_affects_obv_only_when_price_changes(spark):
    bars_df = make_df(
        spark,
        SCHEMA,
        as_rows("A", np.array([1.0, 1, 2, 3, 4]), [None, None, 2**60 + 1, None, 5]),
    )
    obv_values = [
        obv
        for _, obv in collect_sorted_rows(
            indicators.with_indicators(bars_df), "date", "obv"
        )
    ]
    assert obv_values == [0, 0, 2**60 + 1, None, None]


def test_moving_average_with_long_window(spark):
    closes, volumes = random_walk(260)
    bars_df = make_df(spark, SCHEMA, as_rows("A", closes, volumes))
    actual = (
        indicators.with_trailing_indicators(bars_df, indicators.moving_average(200))
        .orderBy("date")
        .toArrow()["sma_200"]
    )
    expected = [
        closes[end - 200 : end].mean() if end >= 200 else np.nan
        for end in range(1, 261)
    ]
    np.testing.assert_allclose(actual.to_numpy(), expected)


@pytest.mark.parametrize("cut", [1, 2, 5, 150, 12_100])
def test_ema_resumes_from_state_at_any_row(cut):
    closes, _ = random_walk(30_000, gaps=[slice(0, 2), slice(4, 7), slice(200, 12_200)])
    all_states = compute_ema_states(closes, EmaState())
    np.testing.assert_array_equal(
        compute_ema_states(closes[cut:], EmaState(*all_states[cut - 1])),
        all_states[cut:],
    )


@pytest.mark.parametrize("block_rows", [19, 64])
def test_long_series_matches_reference_across_block_boundaries(spark, block_rows):
    # The gaps cover whole blocks, block ends and block starts.
    closes, volumes = random_walk(
        700, gaps=[slice(0, 70), 127, 128, slice(180, 330), 455, 699]
    )
    rows = [
        ("AB"[i > 400], *row[1:]) for i, row in enumerate(as_rows("", closes, volumes))
    ]
    df = single_series_indicators(
        make_df(spark, SCHEMA, rows[::-1]), ["ticker", "date"], block_rows
    )
    pd.testing.assert_frame_equal(
        collect_ordered_indicators(df, "row_no"),
        reference_indicators(closes, volumes),
        rtol=0,
        atol=1e-9,
    )


def test_null_volume_propagates_to_obv_in_all_later_blocks(spark):
    bars_df = make_df(
        spark,
        SCHEMA,
        as_rows("A", np.arange(100.0), [None if i == 30 else 1 for i in range(100)]),
    )
    obv_values = [
        obv
        for _, obv in collect_sorted_rows(
            single_series_indicators(bars_df, ["date"], 20), "row_no", "obv"
        )
    ]
    assert obv_values == [*range(30), *[None] * 70]


def test_series_supports_composite_and_null_keys(spark):
    prices = {(None, "A"): 1.0, ("X", "A"): 2.0, ("X", None): 3.0}
    rows = [(*key, step, price) for key, price in prices.items() for step in range(300)]
    df = make_df(spark, "venue string, name string, step int, price double", rows)
    ema_df = with_ema_columns(df, "price", series=SeriesSpec(("venue", "name"), "step"))
    assert set(collect_sorted_rows(ema_df, "price", "ema")) == {(1, 1), (2, 2), (3, 3)}


def test_forward_fill_keeps_leading_nulls_and_is_idempotent(spark):
    rows = [
        {"ticker": "A", "date": day(0), "volume": 0},
        {"ticker": "A", "date": day(1), "close": 2.0},
        {"ticker": "A", "date": day(9)},
        {"ticker": "B", "date": day(10)},
    ]
    filled_df = fill_bars(make_df(spark, BARS, rows))
    actual = [
        row[1:]
        for row in collect_sorted_rows(filled_df, "date", "close", "volume", "filled")
    ]
    assert actual == [(None, 0, 0), (2.0, 0, 1), (2.0, 0, 2), (None, None, 0)]
    assert_same_rows(fill_bars(filled_df).drop("filled"), filled_df.drop("filled"))


def test_filter_min_history_drops_short_series(spark):
    bars_df = make_df(
        spark,
        SCHEMA,
        [*as_rows("A", np.ones(3), [1] * 3), *as_rows("B", np.ones(2), [1] * 2)],
    )
    assert collect_sorted_rows(filter_min_history(bars_df, 3), "ticker") == [("A",)] * 3
