"""Check that every query expressible in SQL matches its reference SQL on both sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_data import write_edge_case_tables
from tests.support import DuckDBReference, assert_same_rows
from tickertone.queries import (
    forecasting,
    forecasting_sql,
    forum,
    forum_sql,
    indicators,
    indicators_sql,
    panel,
    panel_sql,
    prices,
    prices_sql,
    reports,
    reports_sql,
    sentiment,
    sentiment_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    studies,
    studies_sql,
)

SQL_BY_QUERY = {
    prices.collect_price_history: prices_sql.PRICE_HISTORY_SQL,
    prices.prepare_bars: prices_sql.PREPARED_BARS_SQL,
    prices.forward_fill_bars: prices_sql.FILLED_BARS_SQL,
    prices.ingest_quote_files: prices_sql.ACCEPTED_QUOTES_SQL,
    prices.quote_file_audit: prices_sql.QUOTE_FILE_AUDIT_SQL,
    prices.upsert_bar_revisions: prices_sql.REVISED_BARS_SQL,
    prices.merge_downloads_into_bars: prices_sql.DOWNLOADED_BARS_SQL,
    prices.bar_quality_report: prices_sql.BAR_QUALITY_SQL,
    prices.ticker_coverage: prices_sql.TICKER_COVERAGE_SQL,
    indicators.technical_indicators: indicators_sql.TECHNICAL_INDICATORS_SQL,
    indicators.simple_average: indicators_sql.SIMPLE_AVERAGE_SQL,
    indicators.exponential_average: indicators_sql.EXPONENTIAL_AVERAGE_SQL,
    indicators.macd_lines: indicators_sql.MACD_LINES_SQL,
    indicators.relative_strength: indicators_sql.RELATIVE_STRENGTH_SQL,
    indicators.bollinger_bands: indicators_sql.BOLLINGER_BANDS_SQL,
    indicators.price_momentum: indicators_sql.PRICE_MOMENTUM_SQL,
    indicators.on_balance_volume: indicators_sql.ON_BALANCE_VOLUME_SQL,
    indicators.single_series_indicators: indicators_sql.SINGLE_SERIES_INDICATORS_SQL,
    indicators.incremental_indicators: indicators_sql.UPDATED_INDICATORS_SQL,
    indicators.imported_ticker_files: indicators_sql.IMPORTED_HISTORY_SQL,
    forum.collect_forum_posts: forum_sql.COLLECTED_POSTS_SQL,
    forum.posts_csv_roundtrip: forum_sql.EXPORTED_POSTS_SQL,
    forum.keyword_mentions: forum_sql.KEYWORD_MENTIONS_SQL,
    forum.newest_posts_per_channel: forum_sql.NEWEST_POSTS_SQL,
    forum.post_threads: forum_sql.POST_THREADS_SQL,
    forum.clean_posts: forum_sql.CLEANED_POSTS_SQL,
    sentiment.post_sentiment: sentiment_sql.POST_SENTIMENT_SQL,
    sentiment.comment_sentiment: sentiment_sql.COMMENT_SENTIMENT_SQL,
    sentiment.daily_sentiment: sentiment_sql.DAILY_SENTIMENT_SQL,
    sentiment.first_channel_sentiment: sentiment_sql.FIRST_CHANNEL_SENTIMENT_SQL,
    sentiment.pooled_daily_sentiment: sentiment_sql.POOLED_SENTIMENT_SQL,
    sentiment.ticker_daily_sentiment: sentiment_sql.TICKER_SENTIMENT_SQL,
    sentiment.label_rule_audit: sentiment_sql.LABEL_RULE_AUDIT_SQL,
    sentiment.tone_model_confusion: sentiment_sql.TONE_CONFUSION_SQL,
    sentiment.incremental_daily_sentiment: sentiment_sql.UPDATED_SENTIMENT_SQL,
    panel.market_sentiment_panel: panel_sql.PANEL_SQL,
    panel.panel: panel_sql.PANEL_SQL,
    panel.pooled_sentiment_panel: panel_sql.POOLED_PANEL_SQL,
    panel.asof_sentiment_join: panel_sql.BARS_WITH_SENTIMENT_SQL,
    panel.asof_join_before_session: panel_sql.SESSIONS_WITH_SENTIMENT_SQL,
    panel.asof_join_by_ticker: panel_sql.BARS_WITH_OWN_SENTIMENT_SQL,
    panel.merge_row_check: panel_sql.JOIN_COUNTS_SQL,
    panel.export_processed_csv: panel_sql.EXPORT_TOTALS_SQL,
    reports.eda_report: reports_sql.REPORT_FIGURES_SQL,
    reports.sentiment_price_series: reports_sql.DAILY_MEANS_SQL,
    reports.panel_missing_report: reports_sql.MISSING_REPORT_SQL,
    reports.panel_describe: reports_sql.DESCRIPTION_SQL,
    reports.correlation_matrix: reports_sql.CORRELATION_MATRIX_SQL,
    reports.rolling_correlation: reports_sql.ROLLING_CORRELATION_SQL,
    reports.rolling_correlation_series: reports_sql.MEAN_ROLLING_CORRELATION_SQL,
    reports.single_series_correlation: reports_sql.SINGLE_SERIES_CORRELATION_SQL,
    reports.linear_trend: reports_sql.TREND_LINES_SQL,
    reports.sentiment_return_correlation: reports_sql.RETURN_CORRELATION_SQL,
    forecasting.complete_rows: forecasting_sql.COMPLETE_ROWS_SQL,
    forecasting.fit_feature_scaler: forecasting_sql.FITTED_SCALER_SQL,
    forecasting.scale_features: forecasting_sql.SCALED_FEATURES_SQL,
    forecasting.sliding_sequences: forecasting_sql.SLIDING_SEQUENCES_SQL,
    forecasting.split_samples_by_time: forecasting_sql.TIME_SPLIT_SQL,
    forecasting.latest_windows: forecasting_sql.LATEST_WINDOWS_SQL,
    forecasting.forecast_next_day: forecasting_sql.NEXT_DAY_FORECAST_SQL,
    forecasting.multi_step_forecast: forecasting_sql.FIVE_DAY_FORECAST_SQL,
    forecasting.score_history: forecasting_sql.SCORED_HISTORY_SQL,
    forecasting.backtest_metrics: forecasting_sql.BACKTEST_METRICS_SQL,
    forecasting.last_value_baseline: forecasting_sql.LAST_VALUE_METRICS_SQL,
    forecasting.signal_backtest: forecasting_sql.SIGNAL_BACKTEST_SQL,
    forecasting.forecast_ledger: forecasting_sql.SETTLED_FORECASTS_SQL,
    forecasting.scaler_drift: forecasting_sql.SCALER_DRIFT_SQL,
    streams.stream_first_bars: streams_sql.FIRST_BARS_SQL,
    streams.stream_quote_files: streams_sql.DOWNLOAD_SUMMARY_SQL,
    streams.stream_indicators: streams_sql.ARRIVAL_INDICATORS_SQL,
    streams.stream_forecasts: streams_sql.ARRIVAL_FORECASTS_SQL,
    streams.stream_daily_sentiment: sentiment_sql.DAILY_SENTIMENT_SQL,
    streams.stream_thread_sentiment: streams_sql.THREAD_SENTIMENT_SQL,
    streams.stream_ticker_mentions: streams_sql.TICKER_MENTIONS_SQL,
    streams.stream_sentiment_join: panel_sql.BARS_WITH_SENTIMENT_SQL,
    steps.posts_about_watchlist: steps_sql.POSTS_ABOUT_WATCHLIST_SQL,
    steps.first_comments: steps_sql.FIRST_COMMENTS_SQL,
    steps.posts_with_comments: steps_sql.POSTS_WITH_COMMENTS_SQL,
    steps.text_cleaning_steps: steps_sql.TEXT_CLEANING_STEPS_SQL,
    steps.tone_probabilities: steps_sql.TONE_PROBABILITIES_SQL,
    steps.bar_calendar: steps_sql.BAR_CALENDAR_SQL,
    steps.all_price_rows: steps_sql.ALL_PRICE_ROWS_SQL,
    steps.forecastable_history: steps_sql.FORECASTABLE_HISTORY_SQL,
    panel.export_original_layout: forecasting_sql.ORIGINAL_LAYOUT_TOTALS_SQL,
    indicators.split_adjusted_indicators: indicators_sql.ADJUSTED_INDICATORS_SQL,
    studies.sentiment_lead_lag: studies_sql.LEAD_LAG_SQL,
    studies.mention_spike_study: studies_sql.MENTION_SPIKES_SQL,
    studies.arima_baseline: studies_sql.ARIMA_ERRORS_SQL,
    studies.feature_importance: studies_sql.FEATURE_IMPORTANCE_SQL,
    studies.sentiment_granger_test: studies_sql.GRANGER_TEST_SQL,
    forecasting.forecast_intervals: forecasting_sql.FORECAST_INTERVALS_SQL,
}

# Sequence samples are float32 and need a looser tolerance; everything else is compared as doubles.
TOLERANCES = {forecasting.sliding_sequences: 1e-7}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def database(request, spark, tmp_path_factory):
    if request.param == "sample":
        return DuckDBReference(request.getfixturevalue("sample_dir"))
    return DuckDBReference(write_edge_case_tables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(scope="module")
def results(request, spark, database):
    """Run the selected queries concurrently, since a single query on data this small leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(query):
        return query(spark, database.data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(run_query, query)
            for query in dict.fromkeys(case["query"] for case in cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(database, results, query):
    expected = database.run(SQL_BY_QUERY[query])
    assert expected.num_rows
    assert_same_rows(results[query].result(), expected, TOLERANCES.get(query, 1e-9))
