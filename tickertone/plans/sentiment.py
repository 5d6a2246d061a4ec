"""Sentiment jobs: clean and label posts, and train a tone model on labelled comments."""

import logging
from collections.abc import Collection
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from tickertone.functions.text import ENGLISH_STOP_WORDS, clean_tokens, split_cleaned
from tickertone.models.tone import LexiconModel
from tickertone.operators.sentiment import (
    Scorer,
    label_posts,
    summarize_sentiment,
    with_cleaned_texts,
    distinct_comments_with_body,
)
from tickertone.operators.splits import TEST, TRAIN, random_split
from tickertone.operators.threads import attach_comments, distinct_posts
from tickertone.plans.checks import write_with_quarantine
from tickertone.schemas import (
    COLLECTED_POSTS,
    DAILY_SENTIMENT,
    FORUM_COMMENTS,
    FORUM_POSTS,
)
from tickertone.sources.inputs import open_source
from tickertone.sources.tables import (
    COMPRESSION_CODEC,
    Source,
    conform_to_schema,
    read_input,
    table_path,
    with_arrival_order,
    write_table,
)
from tickertone.workspace import collect_bounded, materialize

log = logging.getLogger(__name__)

MAX_STOP_WORDS = 100_000
TRAIN_FRACTION = Fraction(8, 10)


class ToneTrainingResult(NamedTuple):
    predictions: DataFrame
    test_accuracy: float | None


def load_stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    rows = collect_bounded(
        read_input(spark, data_dir, "stop_words"), MAX_STOP_WORDS, "stop words"
    )
    return tuple(sorted(row.word for row in rows))


def load_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    """Build a scorer from a data folder's stop words and tone lexicon."""
    return Scorer(
        LexiconModel.load(spark, table_path(data_dir, "tone_lexicon")),
        load_stop_words(spark, data_dir),
    )


def load_labelled_posts(
    spark: SparkSession, data_dir: str, scorer: Scorer | None = None
) -> DataFrame:
    """Load deduplicated posts labelled with the sentiment of their comments, using the folder's scorer by default."""
    scores = (scorer or load_scorer(spark, data_dir)).score_threads(
        read_input(spark, data_dir, "forum_comments")
    )
    return label_posts(
        distinct_posts(read_input(spark, data_dir, "forum_posts")), scores
    )


def read_posts(
    spark: SparkSession, posts: Source, comments: Source | None = None
) -> DataFrame:
    """Read deduplicated posts, each with its comments concatenated into one string.

    Pass either the two raw feeds, or only ``posts``: a table or CSV export that already has a ``comments`` column.
    """
    if comments is None:
        rows = with_arrival_order(
            open_source(spark, posts, COLLECTED_POSTS, multi_line=True), "post_id"
        )
        return conform_to_schema(rows, COLLECTED_POSTS).dropDuplicates(["post_id"])
    raw_posts = conform_to_schema(
        open_source(spark, posts, FORUM_POSTS, multi_line=True), FORUM_POSTS
    )
    raw_comments = conform_to_schema(
        open_source(spark, comments, FORUM_COMMENTS, multi_line=True), FORUM_COMMENTS
    )
    return attach_comments(distinct_posts(raw_posts), raw_comments).select(
        *COLLECTED_POSTS
    )


def clean_posts(
    spark: SparkSession,
    posts: Source,
    output: str,
    stop_words: Collection[str] = ENGLISH_STOP_WORDS,
    comments: Source | None = None,
) -> DataFrame:
    """Overwrite ``output`` with the posts and their cleaned title, body and comments."""
    return write_table(
        with_cleaned_texts(read_posts(spark, posts, comments), stop_words),
        output,
        COMPRESSION_CODEC,
    )


def summarize_posts(
    spark: SparkSession,
    posts: Source,
    output: str,
    cleaned_output: str,
    scorer: Scorer,
    comments: Source | None = None,
) -> DataFrame:
    """Label each post by its comments and overwrite ``output`` with the counts per day and channel.

    The cleaned posts are written to ``cleaned_output``. Posts without a timestamp or channel are quarantined and
    excluded from the counts.
    """
    cleaned = clean_posts(spark, posts, cleaned_output, scorer.stop_words, comments)
    is_valid = expr("ts IS NOT NULL AND channel IS NOT NULL")
    words = split_cleaned(col("cleaned_comments")).alias("words")
    labelled = scorer.score_words(
        cleaned.filter(is_valid).select(
            "post_id", expr("date(ts) AS date"), "channel", words
        )
    )
    summary = summarize_sentiment(labelled).select(*DAILY_SENTIMENT)
    return write_with_quarantine(summary, output, posts=cleaned.filter(~is_valid))


def train_tone_model(
    comments: DataFrame,
    labels: DataFrame,
    output: str,
    stop_words: Collection[str] = ENGLISH_STOP_WORDS,
    seed: int = 0,
) -> ToneTrainingResult:
    """Train a lexicon model on a random 80% of the labelled comments and evaluate it on the rest.

    The model is saved to ``output/model``, where any job can load it in place of another tone model. Its predictions
    for all comments are written to ``output/predictions``.
    """
    comments_with_body = distinct_comments_with_body(comments).drop("post_id")
    labelled = materialize(
        comments_with_body.join(labels, "comment_id"), "labelled-comments"
    )
    split = when(col("label").isNull(), "unlabelled").otherwise(
        random_split(labelled, ["comment_id"], seed, {TRAIN: TRAIN_FRACTION})
    )
    train_examples = labelled.filter(split == TRAIN).select(
        "label", clean_tokens(col("body"), stop_words).alias("words")
    )
    LexiconModel.fit(train_examples).save(f"{output}/model")

    model = LexiconModel.load(comments.sparkSession, f"{output}/model")
    default_label, default_score = model.verdict_without_words()
    scored = (
        Scorer(model, stop_words)
        .score_texts(comments_with_body, "body")
        .join(labels, "comment_id", "left")
    )
    predictions = write_table(
        scored.select(
            "comment_id",
            "label",
            split.alias("split"),
            coalesce("top_label", default_label).alias("predicted"),
            coalesce("top_score", default_score).alias("score"),
        ),
        f"{output}/predictions",
    )
    (accuracy,) = (
        predictions.filter(col("split") == TEST)
        .selectExpr("avg(int(predicted = label))")
        .first()
    )
    log.info("Accuracy on the test comments: %s", accuracy)
    return ToneTrainingResult(predictions, accuracy)
