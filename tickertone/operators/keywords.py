"""Keyword search implemented as a token-to-keyword join, so its cost doesn't scale with the watchlist size.

A text matches a keyword if one of its tokens (runs of ASCII letters and digits) equals it, ignoring case: ``$ABC``
and ``abc's`` match ``Abc``, while ``Abc50`` doesn't.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, expr, lower

from tickertone.functions.dates import day_to_epoch
from tickertone.functions.text import extract_search_words
from tickertone.operators.lookup import (
    broadcast_if_small,
    is_broadcastable,
    join_on_skewed_key,
)
from tickertone.operators.threads import distinct_posts, latest_posts_per_channel


def find_keyword_matches(df: DataFrame, text: Column, keywords: DataFrame) -> DataFrame:
    """Return each row once per occurrence of a ``keyword`` in its text, joined with that keyword's other columns."""
    valid_keywords = keywords.filter(
        col("keyword").rlike(r"\A[A-Za-z0-9]+\z")
    ).withColumn("keyword", lower("keyword"))
    tokens = df.withColumn("keyword", explode(extract_search_words(text))).withColumn(
        "keyword", lower("keyword")
    )
    if df.isStreaming and not is_broadcastable(valid_keywords):
        return join_on_skewed_key(tokens, valid_keywords, "keyword", F.hash(text)).drop(
            "keyword"
        )
    return tokens.join(broadcast_if_small(valid_keywords), "keyword").drop("keyword")


def ticker_mentions(posts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one row per distinct post and mentioned ticker, with the match counts for the title and the body."""
    texts = posts.selectExpr(
        "post_id", "channel", "stack(2, true, title, false, body) AS (in_title, text)"
    )
    return (
        find_keyword_matches(texts, col("text"), watchlist)
        .groupBy("post_id", "ticker", "channel")
        .agg(
            expr("count_if(in_title) AS title_hits"),
            expr("count_if(NOT in_title) AS body_hits"),
        )
    )


def filter_posts_by_keywords(posts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return the id, channel and creation time of the distinct posts whose title or body matches any ``keyword``."""
    matches = find_keyword_matches(
        posts, concat_ws(" ", "title", "body"), keywords.select("keyword").distinct()
    )
    return matches.select("post_id", "channel", "created_utc").distinct()


def search_posts(
    raw_posts: DataFrame,
    channels: DataFrame,
    keywords: DataFrame,
    start: dt.date,
    limit: int,
) -> DataFrame:
    """Return the ids of each listed channel's latest ``limit`` posts that match a keyword, from ``start`` onward."""
    recent_posts = distinct_posts(
        raw_posts.filter(col("created_utc") >= day_to_epoch(start))
    )
    matches = filter_posts_by_keywords(
        recent_posts.join(broadcast_if_small(channels), "channel", "left_semi"),
        keywords,
    )
    return latest_posts_per_channel(matches, limit).select("post_id")
