"""Check that approximate and model-based queries, which have no exact result, stay within bounds on the sample data."""

import numpy as np
import pytest

from tests.support import DuckDBReference, assert_same_rows
from tickertone.queries import (
    forecasting,
    forecasting_sql,
    panel_sql,
    prices,
    prices_sql,
    reports,
    reports_sql,
    sentiment,
)


@pytest.fixture(scope="module")
def database(sample_dir):
    return DuckDBReference(sample_dir)


@pytest.fixture(scope="module")
def samples(database):
    return database.run(
        f"""SELECT ticker, date, split, raw.close, scaled.close AS target
            FROM ({forecasting_sql.TIME_SPLIT_SQL})
            JOIN ({forecasting_sql.COMPLETE_ROWS_SQL}) raw USING (ticker, date)
            JOIN ({forecasting_sql.SCALED_FEATURES_SQL}) scaled USING (ticker, date)"""
    ).to_pandas()


def run_query_to_pandas(query, spark, database):
    return query(spark, database.data_dir).toArrow().to_pandas()


def test_random_split_covers_all_samples_and_is_balanced(spark, database, samples):
    splits = run_query_to_pandas(forecasting.split_samples, spark, database)
    assert sorted(zip(splits.ticker, splits.date)) == sorted(
        zip(samples.ticker, samples.date)
    )
    assert splits.split.value_counts()[["train", "validation"]].tolist() == [
        len(samples) * 8 // 10,
        len(samples) // 10,
    ]
    for group_keys in (splits.ticker, splits.date.map(lambda date: date.year)):
        train_fractions = (
            (splits.split == "train").groupby(group_keys).agg(["mean", "size"])
        )
        assert (
            train_fractions[train_fractions["size"] >= 1000]["mean"]
            .between(0.73, 0.87)
            .all()
        )


def test_forecaster_explains_nearly_all_variance(spark, database, samples):
    history = run_query_to_pandas(forecasting.train_forecaster, spark, database)
    assert history.epoch.tolist() == list(range(1, 51))
    assert (
        history.val_loss[history.is_best].item()
        == history.val_loss.min()
        < samples.target.var() / 20
    )


def test_forecaster_generalizes_to_later_dates(spark, database, samples):
    metrics = run_query_to_pandas(forecasting.train_by_time, spark, database).set_index(
        "split"
    )
    for split_name, rows in samples.groupby("split"):
        assert metrics.loc[split_name, "n":"last_date"].tolist() == [
            len(rows),
            min(rows.date),
            max(rows.date),
        ]
        assert metrics.rmse[split_name] < rows.close.std() / 2


def test_backtest_folds_and_tuning_candidates_reach_low_error(spark, database, samples):
    folds = run_query_to_pandas(
        forecasting.walk_forward_backtest, spark, database
    ).set_index("fold")
    date_deciles = np.ceil(10 * samples.date.rank(method="max") / len(samples))
    for fold in range(1, 5):
        train_rows = samples[date_deciles <= fold + 4]
        test_rows = samples[date_deciles == fold + 6]
        expected = [
            len(train_rows),
            sum(date_deciles == fold + 5),
            len(test_rows),
            min(test_rows.date),
            max(test_rows.date),
        ]
        assert folds.loc[fold, "n_train":"last_date"].tolist() == expected
        assert folds.train_rmse[fold] < train_rows.close.std() / 2
    candidates = run_query_to_pandas(
        forecasting.tune_forecaster, spark, database
    ).sort_values("candidate")
    assert (
        candidates.window_rows.tolist() == [30, 10, 60, 30]
        and candidates.val_loss.max() < samples.target.var() / 20
    )
    assert candidates.val_loss[candidates.chosen].item() == candidates.val_loss.min()


def test_full_refresh_forecasts_correlate_with_last_close(spark, database):
    forecasts = run_query_to_pandas(forecasting.full_refresh, spark, database)
    assert forecasts.next_day_close.corr(forecasts.last_close) > 0.9


def test_tone_classifier_beats_majority_class_baseline(spark, database):
    test_rows = run_query_to_pandas(
        sentiment.train_tone_classifier, spark, database
    ).query("split == 'test'")
    assert (
        test_rows.predicted == test_rows.label
    ).mean() > test_rows.label.value_counts(normalize=True).max() + 0.15


def test_monthly_estimates_are_within_five_percent(spark, database):
    exact = database.run(
        """SELECT date_trunc('month', coalesce(bar_time, make_timestamp(created_utc * 1000000)))::DATE AS month,
                  count(*), count(DISTINCT ticker), count(DISTINCT post_id) FILTER (comment_id IS NULL),
                  count(DISTINCT comment_id), count(DISTINCT post_id) FILTER (comment_id IS NOT NULL)
           FROM (FROM price_bars UNION ALL BY NAME FROM forum_posts UNION ALL BY NAME FROM forum_comments)
           GROUP BY month ORDER BY month"""
    ).to_pandas()
    estimated = run_query_to_pandas(
        prices.monthly_coverage_approx, spark, database
    ).sort_values("month")
    assert (
        estimated.iloc[:, :2].to_numpy().tolist()
        == exact.iloc[:, :2].to_numpy().tolist()
    )
    np.testing.assert_allclose(estimated.iloc[:, 2:], exact.iloc[:, 2:], rtol=0.05)


def test_approximate_quartiles_include_exact_count_min_and_max(spark, database):
    exact_columns = ["column_name", "n", "min_value", "max_value"]
    estimated = reports.panel_quartiles_approx(spark, database.data_dir).toArrow()
    numeric_stats = database.run(
        f"FROM ({reports_sql.DESCRIPTION_SQL}) WHERE column_name != 'date'"
    )
    assert_same_rows(
        estimated.select(exact_columns), numeric_stats.select(exact_columns)
    )
    assert (np.diff(estimated.to_pandas().loc[:, "min_value":"max_value"]) >= 0).all()


def test_report_bands_match_and_contain_series_means(spark, database):
    bands = reports.report_bands(spark, database.data_dir).toArrow()
    expected_means = database.run(
        f"""SELECT series, date, count(*) AS n, avg(value) AS mean_value
            FROM (UNPIVOT (FROM ({panel_sql.PANEL_SQL})
                           JOIN ({reports_sql.ROLLING_CORRELATION_SQL}) USING (ticker, date))
                  ON COLUMNS('^(close|count_.*|positive_ratio|activity_count|roll_corr_.*)$')
                  INTO NAME series VALUE value)
            GROUP BY ALL"""
    )
    assert_same_rows(
        bands.select(expected_means.column_names), expected_means, tolerance=1e-6
    )
    bands = bands.to_pandas()
    assert (
        bands.series.nunique() == 8
        and bands.eval("(band_low <= mean_value <= band_high) == (n > 1)").all()
    )
    assert (
        bands.query("series == 'count_total' and n > 1")
        .eval("band_low == band_high")
        .all()
    )
    assert bands.query("series == 'close' and n > 1").eval("band_low < band_high").all()


def test_confidence_bands_contain_point_estimates(spark, database):
    daily_bands = reports.daily_mean_band(spark, database.data_dir).toArrow()
    means_sql = f"SELECT date, count(close) AS n, avg(close) AS mean_close FROM ({prices_sql.FILLED_BARS_SQL})"
    assert_same_rows(
        daily_bands.select(["date", "n", "mean_close"]),
        database.run(f"{means_sql} GROUP BY date HAVING n > 0"),
    )
    assert (
        daily_bands.to_pandas()
        .eval("(band_low <= mean_close <= band_high) == (n > 1)")
        .all()
    )
    trend_bands = run_query_to_pandas(reports.linear_trend_band, spark, database)
    assert (
        len(trend_bands) == 300
        and trend_bands.eval("band_low < fitted < band_high").all()
    )
