"""Profiling, correlation and trend queries on the panel."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators import bootstrap, correlation, long_series, profile, trends
from tickertone.operators.series import forward_fill
from tickertone.plans.reports import (
    collect_report_metrics,
    write_bands,
    write_chart_series,
    write_report,
)
from tickertone.queries.panel import asof_join_before_session, build_close_panel, panel
from tickertone.queries.prices import bars
from tickertone.workspace import materialize, create_scratch_dir


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exploratory data analysis report and return its metrics in long format."""
    panel_df = materialize(panel(spark, data_dir), "panel")
    return collect_report_metrics(
        write_report(spark, panel_df, create_scratch_dir(spark, "report"))
    )


def sentiment_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily means used by the sentiment charts and their price overlays."""
    return write_chart_series(
        spark, build_close_panel(spark, data_dir), create_scratch_dir(spark, "charts")
    )


def panel_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and missing value count of each panel column."""
    return profile.missing_value_report(panel(spark, data_dir))


def panel_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for the panel's numeric and date columns."""
    return profile.describe(materialize(panel(spark, data_dir), "panel"))


def panel_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the panel's numeric columns in a single pass."""
    return profile.approximate_quartiles(panel(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the panel's numeric columns."""
    return correlation.correlation_matrix(panel(spark, data_dir))


def rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's 30-row rolling correlations of close with the positive ratio and forum activity."""
    return trends.rolling_correlations(build_close_panel(spark, data_dir))


def rolling_correlation_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the per-ticker rolling correlations into one market-wide series."""
    return trends.mean_rolling_correlations(build_close_panel(spark, data_dir))


def single_series_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling correlations across all tickers in date order, to reconcile with single-series tools."""
    panel_df = build_close_panel(spark, data_dir).select(
        "date", "ticker", "close", *trends.CORRELATION_COLUMN_ALIASES
    )
    return long_series.single_series_correlations(panel_df, ["date", "ticker"])


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of close on each of three sentiment measures, per ticker and for the whole panel."""
    return trends.trend_lines_by_ticker(build_close_panel(spark, data_dir))


def linear_trend_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel-wide trend lines with 95% bootstrap confidence bands."""
    return bootstrap.trend_band(
        build_close_panel(spark, data_dir), trends.TREND_MEASURES
    )


def daily_mean_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean close across tickers with a 95% bootstrap confidence band."""
    return bootstrap.daily_mean_band(forward_fill(bars(spark, data_dir), ["close"]))


def report_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily means of close, sentiment and their rolling correlations, with 95% bootstrap bands."""
    panel_df = materialize(build_close_panel(spark, data_dir), "panel")
    output_dir = create_scratch_dir(spark, "bands")
    return write_bands(spark, panel_df, f"{output_dir}/report", f"{output_dir}/charts")


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each ticker's daily return with the sentiment available before that trading day."""
    return trends.return_correlations(asof_join_before_session(spark, data_dir))
