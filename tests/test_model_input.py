"""Tests for feature scaling, sliding windows and dataset splits."""

import pytest
from pyspark.sql.functions import col

from tests.support import day, make_df, collect_sorted_rows
from tickertone.models.scaler import Scaler
from tickertone.operators import sequences


def test_scaling_is_unclipped_and_invertible(spark, tmp_path):
    schema = "close double, volume bigint"
    Scaler.fit(
        make_df(spark, schema, [(2, 7), (4, 7), (6, 7)]), ["volume", "close"]
    ).save(spark, str(tmp_path))
    scaler = Scaler.load(spark, str(tmp_path))
    assert scaler.features == ["volume", "close"]
    scaled_df = scaler.transform(make_df(spark, schema, [(2, 7), (4, 7), (8, 9)]))
    restored_df = scaled_df.withColumn("price", scaler.unscaled(col("close"), "close"))
    assert collect_sorted_rows(restored_df) == [(0, 0, 2), (0.5, 0, 4), (1.5, 2, 8)]


@pytest.fixture
def histories(spark):
    rows = [
        (f"T{length}", day(i), float(i))
        for length in (29, 30, 32)
        for i in range(length)
    ]
    rows += [("T29", day(40), None), ("T32", day(40), None), ("T0", day(0), None)]
    return make_df(spark, "ticker string, date date, close double", rows)


def test_input_window_excludes_target_row(histories):
    samples_df = sequences.sliding_sequences(
        sequences.complete_rows(histories, ["close"]), ["close"]
    )
    assert collect_sorted_rows(samples_df) == [
        ("T32", day(end), list(range(end - 30, end)), end) for end in (30, 31)
    ]


def test_latest_windows_skip_tickers_with_short_history(histories):
    latest_df = sequences.latest_rows(histories, ["close"])
    expected = [
        (ticker, step, step + offset)
        for ticker, offset in (("T30", -1), ("T32", 1))
        for step in range(1, 31)
    ]
    assert (
        collect_sorted_rows(
            sequences.filter_full_windows(latest_df), "ticker", "step", "close"
        )
        == expected
    )
    assert collect_sorted_rows(sequences.find_short_histories(latest_df)) == [
        ("T0",),
        ("T29",),
    ]


def make_samples(spark, num_rows):
    ticker_expr = "IF(id % 3 = 0, 'hot', string(id % 5)) AS ticker"
    return spark.range(num_rows).selectExpr(
        ticker_expr, "DATE '2000-01-01' + int(id) AS date"
    )
