"""Queries for as-of joins between price bars and sentiment."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.models.forecaster import Forecaster
from tickertone.operators.bars import session_bars
from tickertone.operators.panel import (
    join_sentiment,
    join_sentiment_before_session,
    merge_panel,
    build_panel_from_bars,
)
from tickertone.operators.quality import reconcile_join
from tickertone.plans import export
from tickertone.plans.forecast import stored_model_paths
from tickertone.plans.panel import build_panel
from tickertone.plans.prices import add_indicators
from tickertone.plans.sentiment import load_scorer, summarize_posts
from tickertone.queries.indicators import technical_indicators
from tickertone.queries.prices import bars
from tickertone.queries.sentiment import (
    daily_sentiment,
    first_channel_sentiment,
    pooled_daily_sentiment,
    ticker_daily_sentiment,
)
from tickertone.schemas import BAR_KEY, BARS_WITH_SENTIMENT, PANEL, SENTIMENT_MEASURES
from tickertone.sources.tables import Source, read_input, read_table
from tickertone.workspace import materialize, run_concurrently, create_scratch_dir


def market_sentiment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the 25-column panel of bars, indicators and latest sentiment, with nulls forward-filled."""
    indicators, sentiment = run_concurrently(
        spark,
        lambda: technical_indicators(spark, data_dir),
        lambda: materialize(first_channel_sentiment(spark, data_dir), "sentiment"),
    )
    return build_panel(spark, indicators, sentiment, create_scratch_dir(spark, "panel"))


def pooled_sentiment_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`market_sentiment_panel`, but pool sentiment across all channels instead of keeping one per day."""
    indicators, sentiment = run_concurrently(
        spark,
        lambda: technical_indicators(spark, data_dir),
        lambda: daily_sentiment(spark, data_dir),
    )
    return build_panel(
        spark, indicators, sentiment, create_scratch_dir(spark, "panel"), pooled=True
    )


def _build_processed_tables(spark: SparkSession, data_dir: str) -> tuple[Source, ...]:
    """Write the indicators, cleaned posts, daily sentiment and panel tables, and return their sources in that order."""
    output_dir = create_scratch_dir(spark, "processed")
    scorer = load_scorer(spark, data_dir)
    posts, comments = (
        read_input(spark, data_dir, name) for name in ("forum_posts", "forum_comments")
    )
    indicators_path = f"{output_dir}/indicators"
    _, sentiment = run_concurrently(
        spark,
        lambda: add_indicators(
            spark,
            read_input(spark, data_dir, "price_bars"),
            indicators_path,
            ordered=True,
        ),
        lambda: summarize_posts(
            spark,
            posts,
            f"{output_dir}/sentiment",
            f"{output_dir}/posts",
            scorer,
            comments,
        ),
    )
    build_panel(spark, indicators_path, sentiment, f"{output_dir}/panel")
    return indicators_path, f"{output_dir}/posts", sentiment, f"{output_dir}/panel"


def export_processed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the indicators, cleaned posts, daily sentiment and panel to CSV and return the files' control totals."""
    return export.export_processed(
        spark,
        *_build_processed_tables(spark, data_dir),
        create_scratch_dir(spark, "export"),
    )


def export_original_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the processed tables and forecasts for legacy consumers and return their headers and control totals."""
    *upstream_sources, panel_path = _build_processed_tables(spark, data_dir)
    forecaster = Forecaster.load(spark, *stored_model_paths(data_dir))
    latest_df = forecaster.latest_rows(read_table(spark, panel_path, PANEL))
    forecasts = materialize(forecaster.next_day(latest_df), "forecasts")
    return export.export_original_layout(
        spark,
        *upstream_sources,
        panel_path,
        forecasts,
        create_scratch_dir(spark, "export"),
    )


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of :func:`market_sentiment_panel` as a single lazy plan for downstream queries."""
    return build_panel_from_bars(
        bars(spark, data_dir), first_channel_sentiment(spark, data_dir)
    )


def build_close_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build :func:`panel` with only the close and sentiment, for queries that don't need indicators."""
    return merge_panel(
        bars(spark, data_dir).select(*BAR_KEY, "close"),
        first_channel_sentiment(spark, data_dir),
    )


def asof_sentiment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the latest sentiment on or before its date, including that sentiment's age in days."""
    return join_sentiment(
        bars(spark, data_dir), first_channel_sentiment(spark, data_dir)
    ).select(*BARS_WITH_SENTIMENT)


def asof_join_before_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trading day to the latest pooled sentiment complete by the start of that day, to avoid lookahead bias."""
    sessions = session_bars(read_input(spark, data_dir, "price_bars"))
    joined_df = join_sentiment_before_session(
        sessions, pooled_daily_sentiment(spark, data_dir)
    )
    return joined_df.select(
        "ticker", "trade_date", "close", "sentiment_date", *SENTIMENT_MEASURES
    )


def asof_join_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the latest sentiment for the same ticker on or before its date."""
    joined_df = join_sentiment(
        bars(spark, data_dir), ticker_daily_sentiment(spark, data_dir), by=["ticker"]
    )
    return joined_df.select(
        *BAR_KEY, "close", "sentiment_date", "age_days", *SENTIMENT_MEASURES
    )


def merge_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts before and after the sentiment join, and count posts kept by the one-channel-per-day rule."""
    return reconcile_join(
        read_input(spark, data_dir, "price_bars"),
        read_input(spark, data_dir, "forum_posts"),
    )
