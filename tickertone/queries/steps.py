"""Queries that expose intermediate job results for debugging a post, bar or forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_max, col

from tickertone.functions import dates, text
from tickertone.functions.tone import TONES, binary_sentiment, softmax, top_label
from tickertone.operators import threads
from tickertone.operators.bars import normalize_deliveries
from tickertone.operators.keywords import filter_posts_by_keywords
from tickertone.operators.rows import union_all
from tickertone.operators.sentiment import distinct_comments_with_body
from tickertone.operators.sequences import WINDOW_ROWS
from tickertone.operators.series import filter_min_history
from tickertone.plans.sentiment import load_scorer, load_stop_words, read_posts
from tickertone.queries.forecasting import complete_rows
from tickertone.queries.forum import posts
from tickertone.queries.prices import AS_OF
from tickertone.sources.quotes import get_accepted_lines, parse_lines
from tickertone.sources.tables import read_input


def posts_about_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts that mention a watchlist company, before collection applies its channel, age and count limits."""
    return filter_posts_by_keywords(
        posts(spark, data_dir), read_input(spark, data_dir, "watchlist")
    )


def first_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level comments used to score each post, with their rank in the thread."""
    return threads.first_comments(
        threads.filter_top_level_comments(read_input(spark, data_dir, "forum_comments"))
    )


def posts_with_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts joined with their comments, using the schema of collected posts."""
    return read_posts(
        spark,
        read_input(spark, data_dir, "forum_posts"),
        read_input(spark, data_dir, "forum_comments"),
    )


def text_cleaning_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of each text cleaning step for every post body."""
    stop_words = load_stop_words(spark, data_dir)
    body = col("body")
    return (
        posts(spark, data_dir)
        .select(
            "post_id",
            text.is_blank(body).alias("blank"),
            text.lower_text(body).alias("lowered"),
        )
        .withColumn("without_links", text.strip_links(col("lowered")))
        .withColumn("without_symbols", text.strip_symbols(col("without_links")))
        .withColumn("tokens", text.tokenize(col("without_symbols")))
        .withColumn(
            "cleaned",
            array_join(text.remove_stop_words(col("tokens"), stop_words), " "),
        )
        .withColumn("tokens", array_join("tokens", " "))
    )


def tone_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's three class probabilities, predicted label and binary sentiment."""
    comments = distinct_comments_with_body(
        read_input(spark, data_dir, "forum_comments")
    )
    scored = (
        load_scorer(spark, data_dir)
        .logits(comments, "body")
        .withColumn("shares", softmax(col("logits")))
    )
    probabilities = col("shares")
    label = top_label(col("logits"))
    return scored.select(
        "comment_id",
        *(probabilities[i].alias(f"p_{tone.lower()}") for i, tone in enumerate(TONES)),
        label.alias("top_label"),
        binary_sentiment(label, array_max(probabilities)).alias("sentiment"),
    )


def bar_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw bar's exported timestamp, the UTC date parsed from it, its trade date and a lookback flag."""
    bar_time = col("bar_time")
    offset = col("utc_offset")
    bar_stamp = dates.format_exchange_timestamp(bar_time, offset)
    trade_date = dates.to_exchange_time(bar_time, offset).cast("date")
    return (
        read_input(spark, data_dir, "price_bars")
        .select("bar_id", bar_stamp.alias("bar_stamp"), trade_date.alias("trade_date"))
        .withColumn("date", dates.utc_day(col("bar_stamp"), "string"))
        .withColumn(
            "in_lookback",
            (col("trade_date") >= dates.lookback_start(AS_OF))
            & (col("trade_date") < AS_OF),
        )
    )


def all_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union price rows from the feed (with ``bar_id``) and downloads (with ``file_id``), keeping duplicates."""
    downloads = get_accepted_lines(
        parse_lines(read_input(spark, data_dir, "quote_files"))
    )
    return union_all(
        [normalize_deliveries(read_input(spark, data_dir, "price_bars")), downloads]
    )


def forecastable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows of tickers that have enough of them to fill a forecast input window."""
    return filter_min_history(complete_rows(spark, data_dir), WINDOW_ROWS)
