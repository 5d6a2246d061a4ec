"""Sentiment scoring with a tone model, and daily aggregation of the labels."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, lit

from tickertone.functions.numbers import safe_ratio
from tickertone.functions.text import ENGLISH_STOP_WORDS, clean_text, clean_tokens
from tickertone.functions.tone import (
    NEUTRAL_CONFIDENCE_THRESHOLD,
    NEGATIVE,
    POSITIVE,
    binary_sentiment,
    deciding_rule,
    softmax,
    top_label,
)
from tickertone.models.tone import ToneModel
from tickertone.operators.rows import keep_first, union_all
from tickertone.operators.threads import (
    thread_heads,
    thread_texts,
    filter_top_level_comments,
)
from tickertone.schemas import DAILY_SENTIMENT

ALL_CHANNELS = "(all)"


@dataclass(frozen=True)
class Scorer:
    """Scores text using a tone model, a stop word list, and a threshold for mapping Neutral to Positive.

    Scoring replaces the text with ``tokens``, ``truncated``, ``top_label``, ``top_score`` and ``sentiment``. The other
    columns pass through and must together form a unique key. A text with no words has a null label and is Negative.
    """

    model: ToneModel
    stop_words: Collection[str] = ENGLISH_STOP_WORDS
    threshold: float = NEUTRAL_CONFIDENCE_THRESHOLD

    def logits(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return the model's logits for the raw text in ``text_col``."""
        return self.model.logits(
            df.withColumn("words", clean_tokens(col(text_col), self.stop_words)).drop(
                text_col
            )
        )

    def score_texts(self, df: DataFrame, text_col: str) -> DataFrame:
        """Score the raw text in ``text_col``."""
        return self._label(self.logits(df, text_col))

    def score_words(self, df: DataFrame) -> DataFrame:
        """Score the already cleaned tokens in the array column ``words``."""
        return self._label(self.model.logits(df))

    def score_threads(self, comments: DataFrame) -> DataFrame:
        """Score the first top-level comments of each post, concatenated into one text."""
        threads = thread_texts(thread_heads(filter_top_level_comments(comments)))
        return self.score_texts(threads.select("post_id", "comments"), "comments")

    def score_comments(self, comments: DataFrame) -> DataFrame:
        """Score each comment individually, including replies."""
        return self.score_texts(distinct_comments_with_body(comments), "body")

    def _label(self, scored: DataFrame) -> DataFrame:
        logits = col("logits")
        prediction_cols = {
            "top_label": top_label(logits),
            "top_score": array_max(softmax(logits)),
        }
        sentiment = binary_sentiment(col("top_label"), col("top_score"), self.threshold)
        return (
            scored.withColumns(prediction_cols)
            .withColumn("sentiment", sentiment)
            .drop("logits")
        )


def distinct_comments_with_body(comments: DataFrame) -> DataFrame:
    """Return the comments with a non-null body, deduplicated by ``comment_id``."""
    return (
        comments.filter("body IS NOT NULL")
        .select("comment_id", "post_id", "body")
        .dropDuplicates(["comment_id"])
    )


def with_cleaned_texts(
    posts: DataFrame, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> DataFrame:
    """Add ``cleaned_title``, ``cleaned_body`` and ``cleaned_comments``."""
    text_cols = ("title", "body", "comments")
    return posts.withColumns(
        {f"cleaned_{name}": clean_text(col(name), stop_words) for name in text_cols}
    )


def label_posts(posts: DataFrame, thread_scores: DataFrame) -> DataFrame:
    """Left join distinct posts to their thread scores. A post without a score is treated as empty text."""
    empty_text_scores = {"tokens": 0, "truncated": False, "sentiment": NEGATIVE}
    defaults = {
        name: value
        for name, value in empty_text_scores.items()
        if name in thread_scores.columns
    }
    return posts.join(thread_scores, "post_id", "left").fillna(defaults)


def summarize_sentiment(
    labelled_posts: DataFrame, keys: Sequence[str] = ("date", "channel")
) -> DataFrame:
    """Compute the five sentiment measures for each group of labelled posts."""
    counts = labelled_posts.groupBy(*keys).agg(
        expr(f"count_if(sentiment = '{NEGATIVE}') AS count_negative"),
        expr(f"count_if(sentiment = '{POSITIVE}') AS count_positive"),
    )
    return counts.withColumns(_derived_measures())


def merge_sentiment_summaries(
    summaries: Sequence[DataFrame], keys: Sequence[str] = ("date", "channel")
) -> DataFrame:
    """Merge several summaries by summing their counts and recomputing the derived measures."""
    totals = (F.sum(name).alias(name) for name in ("count_negative", "count_positive"))
    return (
        union_all(summaries)
        .groupBy(*keys)
        .agg(*totals)
        .withColumns(_derived_measures())
    )


def _derived_measures() -> dict[str, Column]:
    total = expr("count_negative + count_positive")
    return {
        "count_total": total,
        "positive_ratio": safe_ratio(col("count_positive"), total),
        "activity_count": total,
    }


def keep_first_channel(daily_sentiment: DataFrame) -> DataFrame:
    """Keep one row per date, from the first channel in byte order (uppercase first), and drop the others."""
    return keep_first(daily_sentiment, ["date"], ["channel"])


def pool_channels(daily_sentiment: DataFrame) -> DataFrame:
    """Aggregate to one row per date, summing the post counts across all of its ``channels``."""
    counts = daily_sentiment.groupBy("date").agg(
        expr("count(*) AS channels"),
        expr("sum(count_negative) AS count_negative"),
        expr("sum(count_positive) AS count_positive"),
    )
    return counts.withColumns(_derived_measures())


def pool_as_single_channel(daily_sentiment: DataFrame) -> DataFrame:
    """Return :func:`pool_channels` in the per-channel schema, as a drop-in for :func:`keep_first_channel`."""
    return (
        pool_channels(daily_sentiment)
        .withColumn("channel", lit(ALL_CHANNELS))
        .select(*DAILY_SENTIMENT)
    )


def compare_with_labels(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Build a confusion matrix: comment counts by ground-truth ``label`` and ``top_label``, with shares per label."""
    counts = (
        scored.join(labels, "comment_id")
        .groupBy("label", "top_label")
        .agg(expr("count(*) AS comments"))
    )
    return counts.withColumn(
        "share", col("comments") / F.sum("comments").over(Window.partitionBy("label"))
    )


def audit_label_rules(labelled_posts: DataFrame) -> DataFrame:
    """Return the post count and share, truncated count and mean confidence per channel and labelling rule."""
    rule = deciding_rule(col("top_label"), col("sentiment")).alias("rule")
    rule_stats = labelled_posts.groupBy("channel", rule).agg(
        expr("count(*) AS posts"),
        expr("count_if(truncated) AS truncated"),
        expr("avg(top_score) AS mean_score"),
    )
    share = col("posts") / F.sum("posts").over(Window.partitionBy("channel"))
    return rule_stats.select(
        "channel", "rule", "posts", share.alias("share"), "truncated", "mean_score"
    )
