"""Tests for conformal prediction intervals, using synthetic residuals."""

import numpy as np
import pytest

from tests.support import make_df, collect_sorted_rows
from tickertone.operators.intervals import conformal_margins, interval_coverage

RESIDUAL_SCHEMA = "ticker string, miss double"


def test_margins_are_residual_quantiles_and_require_enough_samples(spark):
    sample_sizes = {"FEW": 18, "JUST": 19, "MANY": 99}
    residuals_df = make_df(
        spark,
        RESIDUAL_SCHEMA,
        [
            (ticker, residual)
            for ticker, n in sample_sizes.items()
            for residual in (*range(n, 0, -1), None)
        ],
    )
    assert collect_sorted_rows(conformal_margins(residuals_df)) == [
        ("FEW", 18, None, None),
        ("JUST", 19, 1, 19),
        ("MANY", 99, 5, 95),
    ]
    assert collect_sorted_rows(conformal_margins(residuals_df, 50))[-1] == (
        "MANY",
        99,
        25,
        75,
    )
    assert conformal_margins(residuals_df.limit(0)).isEmpty()
    with pytest.raises(ValueError):
        conformal_margins(residuals_df, 100)


def test_intervals_reach_nominal_coverage_on_skewed_and_biased_residuals(spark):
    rng = np.random.default_rng(0)
    calibration_df, test_df = (
        make_df(
            spark,
            RESIDUAL_SCHEMA,
            [
                (f"T{n}", residual)
                for n in range(1, 301)
                for residual in n * rng.lognormal(size=39)
            ],
        )
        for _ in range(2)
    )
    coverage_df = interval_coverage(test_df, conformal_margins(calibration_df))
    mean_rates = coverage_df.selectExpr(
        "avg(coverage)", "avg(share_below)", "avg(share_above)"
    ).first()
    assert mean_rates == pytest.approx((0.9, 0.05, 0.05), abs=0.015)


def test_coverage_shows_drift_uses_inclusive_bounds_and_keeps_tickers_without_margins(
    spark,
):
    margins_df = conformal_margins(
        make_df(spark, RESIDUAL_SCHEMA, [("A", residual) for residual in range(19)])
    )
    test_df = make_df(
        spark, RESIDUAL_SCHEMA, [("A", 0), ("A", 18), ("A", 19), ("A", 20), ("NEW", 1)]
    )
    assert collect_sorted_rows(interval_coverage(test_df, margins_df)) == [
        ("A", 4, 0.5, 0, 0.5),
        ("NEW", 1, None, None, None),
    ]
