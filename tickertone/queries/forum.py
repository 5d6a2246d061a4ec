"""Queries for searching, collecting and cleaning forum posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickertone.functions.dates import epoch_to_timestamp, lookback_start
from tickertone.operators.keywords import ticker_mentions
from tickertone.operators.threads import (
    attach_comments,
    distinct_posts,
    latest_posts_per_channel,
    with_thread_size,
)
from tickertone.plans import collect, sentiment
from tickertone.queries.prices import AS_OF
from tickertone.schemas import POSTS
from tickertone.sources.tables import read_input
from tickertone.workspace import create_scratch_dir

RECENT_POSTS_LIMIT = 1000


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated forum posts."""
    return distinct_posts(read_input(spark, data_dir, "forum_posts"))


def collect_forum_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each tracked channel's latest posts about watchlist companies, with comments, and write them to CSV."""
    table_names = ("forum_posts", "forum_comments", "tracked_channels", "watchlist")
    input_dfs = (read_input(spark, data_dir, name) for name in table_names)
    return collect.collect_posts(
        *input_dfs, lookback_start(AS_OF), create_scratch_dir(spark, "posts")
    )


def posts_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all fetched posts to CSV and read them back."""
    posts_df = read_input(spark, data_dir, "forum_posts").withColumn(
        "ts", epoch_to_timestamp(col("created_utc"))
    )
    return collect.export_csv(
        posts_df.select(*POSTS), create_scratch_dir(spark, "post-export")
    )


def keyword_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions of each watchlist ticker in each post."""
    return ticker_mentions(
        posts(spark, data_dir), read_input(spark, data_dir, "watchlist")
    )


def newest_posts_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1000 posts in each channel."""
    latest_df = latest_posts_per_channel(posts(spark, data_dir), RECENT_POSTS_LIMIT)
    return latest_df.selectExpr(
        "post_id", "channel", "rank AS recency_rank", "ts", "title"
    )


def post_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each post's first 100 top-level comments into a single string."""
    comments = read_input(spark, data_dir, "forum_comments")
    threads = with_thread_size(
        attach_comments(posts(spark, data_dir), comments), comments
    )
    return threads.select("post_id", "top_level", "comments_used", "comments")


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove URLs, symbols and stop words from each post's title, body and comments, and save the result."""
    cleaned_df = sentiment.clean_posts(
        spark,
        read_input(spark, data_dir, "forum_posts"),
        create_scratch_dir(spark, "cleaned-posts"),
        sentiment.load_stop_words(spark, data_dir),
        read_input(spark, data_dir, "forum_comments"),
    )
    return cleaned_df.select(
        "post_id", "cleaned_title", "cleaned_body", "cleaned_comments"
    )
