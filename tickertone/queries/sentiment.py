"""Queries for post and comment sentiment and its daily aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from tickertone.models.pretrained import PretrainedModel
from tickertone.operators.keywords import find_keyword_matches
from tickertone.operators.sentiment import (
    Scorer,
    audit_label_rules,
    compare_with_labels,
    keep_first_channel,
    pool_channels,
    summarize_sentiment,
)
from tickertone.plans.incremental import SentimentTables
from tickertone.plans.sentiment import (
    load_labelled_posts,
    load_scorer,
    load_stop_words,
    summarize_posts,
    train_tone_model,
)
from tickertone.queries.prices import split_by_arrival_date
from tickertone.schemas import TONE_FIELDS
from tickertone.sources.tables import read_input
from tickertone.workspace import create_scratch_dir


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each post's tone from its first comments and map it to Positive or Negative sentiment."""
    return load_labelled_posts(spark, data_dir).select("post_id", *TONE_FIELDS)


def pretrained_post_sentiment(
    spark: SparkSession, data_dir: str, model_folder: str
) -> DataFrame:
    """Compute :func:`post_sentiment` with a user-supplied ONNX language model, limited to 512 model tokens."""
    scorer = Scorer(
        PretrainedModel.from_folder(spark, model_folder),
        load_stop_words(spark, data_dir),
    )
    return load_labelled_posts(spark, data_dir, scorer).select("post_id", *TONE_FIELDS)


def comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each comment individually, so that long threads are not truncated to their first tokens."""
    scores = load_scorer(spark, data_dir).score_comments(
        read_input(spark, data_dir, "forum_comments")
    )
    return scores.select("comment_id", "post_id", *TONE_FIELDS)


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return positive and negative post counts per date and channel."""
    output_dir = create_scratch_dir(spark, "sentiment")
    raw_posts = read_input(spark, data_dir, "forum_posts")
    comments = read_input(spark, data_dir, "forum_comments")
    scorer = load_scorer(spark, data_dir)
    return summarize_posts(
        spark,
        raw_posts,
        f"{output_dir}/summary",
        f"{output_dir}/cleaned_posts",
        scorer,
        comments,
    )


def first_channel_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sentiment used in the panel, keeping each date's first channel in byte order."""
    return keep_first_channel(summarize_sentiment(load_labelled_posts(spark, data_dir)))


def pooled_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post sentiment across all channels into one row per date."""
    return pool_channels(summarize_sentiment(load_labelled_posts(spark, data_dir)))


def ticker_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sentiment per watchlist ticker from the posts that mention its company."""
    text = concat_ws(" ", "title", "body")
    matches = find_keyword_matches(
        load_labelled_posts(spark, data_dir),
        text,
        read_input(spark, data_dir, "watchlist"),
    )
    return summarize_sentiment(
        matches.select("post_id", "ticker", "date", "sentiment").distinct(),
        ["ticker", "date"],
    )


def label_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each channel's labels assigned by the model and by each post-processing rule."""
    return audit_label_rules(load_labelled_posts(spark, data_dir))


def tone_model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved tone model's confusion matrix against manual labels, to check whether it needs replacing."""
    labels = read_input(spark, data_dir, "tone_labels")
    labelled_comments = read_input(spark, data_dir, "forum_comments").join(
        labels, "comment_id", "left_semi"
    )
    return compare_with_labels(
        load_scorer(spark, data_dir).score_comments(labelled_comments), labels
    )


def incremental_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily summary with rows fetched since the cutoff and return it with its previous counts."""
    tables = SentimentTables(
        spark,
        create_scratch_dir(spark, "sentiment-tables"),
        load_scorer(spark, data_dir),
    )
    old_posts, new_posts = split_by_arrival_date(
        read_input(spark, data_dir, "forum_posts"), "fetched_at"
    )
    old_comments, new_comments = split_by_arrival_date(
        read_input(spark, data_dir, "forum_comments"), "fetched_at"
    )
    tables.update(old_posts, old_comments)
    previous_counts = tables.summary.read().selectExpr(
        "date",
        "channel",
        "count_positive AS previous_positive",
        "count_total AS previous_total",
    )
    tables.update(new_posts, new_comments)
    return tables.summary.read().join(previous_counts, ["date", "channel"], "left")


def train_tone_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tone classifier on the manually labelled comments and return predictions for all comments."""
    comments = read_input(spark, data_dir, "forum_comments")
    labels = read_input(spark, data_dir, "tone_labels")
    model_dir = create_scratch_dir(spark, "tone-model")
    return train_tone_model(
        comments, labels, model_dir, load_stop_words(spark, data_dir)
    ).predictions
