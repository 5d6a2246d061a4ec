"""Queries that backfill each streaming job with a data directory's full history and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.schemas import BAR_KEY, INDICATOR_FIELDS
from tickertone.sources.tables import read_input
from tickertone.streaming import forum, prices
from tickertone.streaming.job import StreamJob, backfill, assign_batches
from tickertone.workspace import create_scratch_dir

_ARRIVAL_ORDER = {
    "price_bars": "bar_id",
    "quote_files": "file_id",
    "forum_posts": "fetched_at",
    "forum_comments": "fetched_at",
}


def _run_backfill(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_cls.for_data_folder(
        spark, create_scratch_dir(spark, job_cls.__name__), data_dir
    )
    batched_feeds = (
        assign_batches(read_input(spark, data_dir, name), _ARRIVAL_ORDER[name])
        for name in job.feeds
    )
    # The streaming state is discarded when the application exits, so it needs no extra partitions to scale out later.
    num_cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return backfill(
        job,
        *batched_feeds,
        partitions=num_cores if shuffle_partitions > 2 * num_cores else None
    )


def stream_first_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed bars by ticker and date, keeping the first delivery."""
    return _run_backfill(prices.FirstBarStream, spark, data_dir)


def stream_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running summary of downloaded quotes per ticker."""
    return _run_backfill(prices.QuoteFileStream, spark, data_dir).select(
        *prices.DOWNLOAD_SUMMARY
    )


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten technical indicators per bar, skipping duplicate and out-of-order bars for each ticker."""
    return _run_backfill(prices.IndicatorStream, spark, data_dir).select(
        *BAR_KEY, "close", *INDICATOR_FIELDS
    )


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each ticker's next-day forecast as new bars arrive."""
    return _run_backfill(prices.ForecastStream, spark, data_dir)


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily sentiment summary as posts arrive."""
    return _run_backfill(forum.DailySentimentStream, spark, data_dir)


def stream_thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each thread's sentiment label as its comments arrive."""
    return _run_backfill(forum.ThreadSentimentStream, spark, data_dir)


def stream_ticker_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streamed comments that mention each watchlist company per day."""
    return _run_backfill(forum.TickerMentionStream, spark, data_dir)


def stream_sentiment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bars to the latest sentiment, with both bars and posts as streaming inputs."""
    return _run_backfill(forum.SentimentJoinStream, spark, data_dir)
