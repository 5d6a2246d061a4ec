"""Check nested regressions and the Granger test against NumPy and numerical integration on synthetic series."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.support import day, make_df, get_physical_plan, collect_sorted_rows
from tickertone.operators.regression import f_test, residual_sums_of_squares
from tickertone.operators.studies import granger_test

POINT_SCHEMA = "key string, a double, b double, y double"
MODELS = {"mean": ["1"], "line": ["a"], "plane": ["b"]}


def residual_sum_of_squares(inputs, target):
    inputs = np.column_stack([np.ones(len(target)), *inputs])
    return np.sum((inputs @ np.linalg.lstsq(inputs, target)[0] - target) ** 2)


def test_residual_sums_match_least_squares_on_complete_rows(spark):
    a, b, noise = np.random.default_rng(0).normal(size=(3, 200))
    y = 3 + 2 * a - b + noise
    rows = [
        *(("k", *row) for row in zip(a, b, y)),
        ("k", 1.0, None, 99.0),
        ("k", 1.0, 1.0, None),
    ]
    (actual,) = collect_sorted_rows(
        residual_sums_of_squares(
            make_df(spark, POINT_SCHEMA, rows).repartition(3), ["key"], "y", MODELS
        )
    )
    assert actual[1:] == pytest.approx(
        [
            200,
            *(
                residual_sum_of_squares([a, b][:num_features], y)
                for num_features in range(3)
            ),
        ]
    )


def test_degenerate_groups_have_defined_results(spark):
    rows = [("collinear", n, 0.1 * n, n % 2) for n in range(4)] + [
        ("exact", n, n * n, 0.3 * n) for n in range(5)
    ]
    points_df = make_df(
        spark, POINT_SCHEMA, [*rows, ("single", 1, 1, 1), (None, None, None, None)]
    )
    assert collect_sorted_rows(
        residual_sums_of_squares(points_df, ["key"], "y", MODELS)
    ) == [
        (None, 0, None, None, None),
        ("collinear", 4, 1, pytest.approx(0.8), None),
        ("exact", 5, pytest.approx(0.9), 0, 0),
        ("single", 1, 0, None, None),
    ]
    assert residual_sums_of_squares(points_df.limit(0), ["key"], "y", MODELS).isEmpty()


@pytest.mark.parametrize(
    ("added", "freedom", "left"), [(2, 9, 0.5), (4, 30, 0.8), (10, 501, 0.97)]
)
def test_p_value_matches_f_distribution_tail(spark, added, freedom, left):
    actual = (
        spark.range(1)
        .select(*f_test(lit(2.0), lit(2 * left), added, lit(freedom)))
        .first()
    )
    a = freedom / 2
    b = added / 2
    x = np.linspace(0, left, 200_001)
    density = (
        x ** (a - 1)
        * (1 - x) ** (b - 1)
        * math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b))
    )
    assert actual == pytest.approx(
        ((1 / left - 1) * freedom / added, np.trapezoid(density, x)), rel=1e-6
    )


def test_granger_test_distinguishes_leading_from_trend_following_sentiment(spark):
    rng, num_days = np.random.default_rng(1), 600
    positive, negative = rng.poisson(5, (2, num_days))
    trending_returns = np.zeros(num_days)
    for n in range(1, num_days):
        trending_returns[n] = 0.7 * trending_returns[n - 1] + rng.normal(0, 0.01)
    driven_returns = 0.003 * (np.roll(positive, 2) - 5) + rng.normal(0, 0.01, num_days)
    trend_following_counts = rng.poisson(np.maximum(10 + 300 * trending_returns, 0))
    assert np.corrcoef(trend_following_counts[:-1], trending_returns[1:])[0, 1] > 0.4
    series = {
        "LED": (driven_returns, positive),
        "ECHO": (trending_returns, trend_following_counts),
        "SILENT": (trending_returns, []),
    }
    close_rows = [
        (ticker, day(n), close)
        for ticker, (r, _) in series.items()
        for n, close in enumerate(np.cumprod(1 + r))
    ]
    sentiment_rows = [
        (ticker, day(n), k, k + negative[n])
        for ticker, (_, counts) in series.items()
        for n, k in enumerate(counts)
    ]
    result_df = granger_test(
        make_df(spark, "ticker string, trade_date date, close double", close_rows),
        make_df(
            spark,
            "ticker string, date date, count_positive bigint, count_total bigint",
            sentiment_rows,
        ),
    )
    by_ticker = {row.ticker: row for row in result_df.collect()}
    assert by_ticker["LED"].p_value < 1e-12 and by_ticker["ECHO"].p_value > 0.05
    assert by_ticker["SILENT"].p_value is None and by_ticker[
        "SILENT"
    ].r2_own == pytest.approx(by_ticker["ECHO"].r2_own)

    lagged = [
        values[3 - lag : -lag]
        for values in (driven_returns, positive, negative)
        for lag in (1, 2)
    ]
    restricted_rss = residual_sum_of_squares(lagged[:2], driven_returns[3:])
    full_rss = residual_sum_of_squares(lagged, driven_returns[3:])
    assert (by_ticker["LED"].n, by_ticker["LED"].f_statistic) == (
        597,
        pytest.approx((restricted_rss / full_rss - 1) * 590 / 4),
    )
    assert "Python" not in get_physical_plan(result_df)
