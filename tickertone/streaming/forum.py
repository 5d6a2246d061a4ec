"""Streaming jobs for posts and comments, which may arrive out of order, arbitrarily late or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tickertone.functions.dates import epoch_to_day
from tickertone.operators.bars import normalize_deliveries, first_deliveries
from tickertone.operators.keywords import find_keyword_matches
from tickertone.operators.panel import find_affected_dates, join_sentiment
from tickertone.operators.rows import union_all
from tickertone.operators.sentiment import (
    Scorer,
    merge_sentiment_summaries,
    keep_first_channel,
    label_posts,
    summarize_sentiment,
)
from tickertone.operators.threads import (
    THREAD_HEADS_SCHEMA,
    distinct_posts,
    updated_thread_heads,
    thread_texts,
    filter_top_level_comments,
)
from tickertone.plans.sentiment import load_scorer
from tickertone.schemas import (
    BAR_KEY,
    BARS_WITH_SENTIMENT,
    DAILY_SENTIMENT,
    TONE_FIELDS,
)
from tickertone.sources.batches import (
    BY_MONTH,
    BY_POST_RANGE,
    BatchTable,
    build_date_filter,
)
from tickertone.sources.tables import read_input
from tickertone.streaming.job import StreamJob, deduplicate_within_batches
from tickertone.workspace import cached, create_scratch_dir


class _PostStream(StreamJob):
    """Base job that counts each post exactly once in ``summary``, using labels from the static ``comments`` table.

    Threads are scored once at startup. Each micro-batch then reads only the label partitions covering its post IDs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, comments: DataFrame, scorer: Scorer
    ):
        super().__init__(spark, folder)
        self.summary = self._table("summary", DAILY_SENTIMENT, ["date", "channel"])
        label_schema = {"post_id": "bigint", "sentiment": "string"}
        self.labels = BatchTable(
            spark,
            create_scratch_dir(spark, "thread-labels"),
            label_schema,
            ["post_id"],
            BY_POST_RANGE,
        )
        self.labels.commit(scorer.score_threads(comments))

    @classmethod
    def for_data_folder(
        cls, spark: SparkSession, folder: str, data_dir: str
    ) -> StreamJob:
        return cls(
            spark,
            folder,
            read_input(spark, data_dir, "forum_comments"),
            load_scorer(spark, data_dir),
        )

    def _first_copies(self, posts: DataFrame) -> DataFrame:
        deduplicated = distinct_posts(
            deduplicate_within_batches(
                posts.select("post_id", "channel", "created_utc")
            )
        )
        return deduplicated.select("post_id", "date", "channel")

    def _count(self, posts: DataFrame, batch_id: int) -> DataFrame:
        """Merge new posts into the summary and return the upserted rows."""
        batch_summary = summarize_sentiment(
            label_posts(posts, self.labels.matching(posts))
        )
        return self.summary.commit(
            merge_sentiment_summaries(
                [batch_summary, self.summary.matching(posts, before=batch_id)]
            ),
            batch_id,
        )


class DailySentimentStream(_PostStream):
    """Upserts the daily summary rows affected by incoming posts."""

    feeds = ("forum_posts",)

    @property
    def table(self) -> BatchTable:
        return self.summary

    def prepare(self, posts: DataFrame) -> DataFrame:
        return self._first_copies(posts)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._count(batch, batch_id)


class ThreadSentimentStream(StreamJob):
    """Upserts the sentiment label of every thread whose first N comments change.

    ``heads`` stores only those comments, because a comment outside the first N can never move into them.
    """

    feeds = ("forum_comments",)

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer):
        super().__init__(spark, folder)
        schema = {"post_id": "bigint", "comments_used": "int", **TONE_FIELDS}
        self.table = self._table("labels", schema, ["post_id"], BY_POST_RANGE)
        self.heads = self._table(
            "heads", THREAD_HEADS_SCHEMA, ["post_id"], BY_POST_RANGE
        )
        self.scorer = scorer

    @classmethod
    def for_data_folder(
        cls, spark: SparkSession, folder: str, data_dir: str
    ) -> StreamJob:
        return cls(spark, folder, load_scorer(spark, data_dir))

    def prepare(self, comments: DataFrame) -> DataFrame:
        return filter_top_level_comments(comments)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        changed_heads = self.heads.commit(
            updated_thread_heads(self.heads.matching(batch, before=batch_id), batch),
            batch_id,
        )
        self.table.commit(
            self.scorer.score_texts(thread_texts(changed_heads), "comments"), batch_id
        )


class TickerMentionStream(StreamJob):
    """Upserts daily counts of the distinct comments and threads that mention each watchlist ticker."""

    feeds = ("forum_comments",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, watchlist: DataFrame):
        super().__init__(spark, folder)
        schema = {**BAR_KEY, "comments": "bigint", "threads": "bigint"}
        self.table = self._table("mentions", schema, [*BAR_KEY], BY_MONTH)
        self.watchlist = watchlist

    @classmethod
    def for_data_folder(
        cls, spark: SparkSession, folder: str, data_dir: str
    ) -> StreamJob:
        return cls(spark, folder, read_input(spark, data_dir, "watchlist"))

    def prepare(self, comments: DataFrame) -> DataFrame:
        dated_comments = comments.withColumn("date", epoch_to_day(col("created_utc")))
        mentions = find_keyword_matches(dated_comments, col("body"), self.watchlist)
        # Streaming doesn't support distinct counts. Stack comment and thread IDs so one deduplication gives both.
        stacked_ids = mentions.selectExpr(
            *BAR_KEY, "stack(2, false, comment_id, true, post_id) AS (is_thread, id)"
        )
        count_exprs = (
            expr("count_if(NOT is_thread) AS comments"),
            expr("count_if(is_thread) AS threads"),
        )
        return (
            deduplicate_within_batches(stacked_ids)
            .distinct()
            .groupBy(*BAR_KEY)
            .agg(*count_exprs)
        )


class SentimentJoinStream(_PostStream):
    """Maintains an as-of join of deduplicated bars to the sentiment of the latest day's first channel.

    Bars and posts are both streams, but a stream-stream join can't retract results. A late post instead updates the
    stored bars it affects: those from its date up to the next date with sentiment.
    """

    feeds = ("price_bars", "forum_posts")

    def __init__(
        self, spark: SparkSession, folder: str, comments: DataFrame, scorer: Scorer
    ):
        super().__init__(spark, folder, comments, scorer)
        self.table = self._table("joined", BARS_WITH_SENTIMENT, [*BAR_KEY], BY_MONTH)

    def prepare(self, raw_bars: DataFrame, posts: DataFrame) -> DataFrame:
        bars = normalize_deliveries(raw_bars).select(*BAR_KEY, "bar_id", "close")
        return union_all([bars, self._first_copies(posts)])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            posts = batch.filter("post_id IS NOT NULL").select(
                "post_id", "date", "channel"
            )
            changed_days = self._count(posts, batch_id)
            incoming_bars = batch.filter("bar_id IS NOT NULL").select(
                *BAR_KEY, "bar_id", "close"
            )
            existing_bars = self.table.matching(incoming_bars, before=batch_id)
            new_bars = (
                first_deliveries(incoming_bars)
                .join(existing_bars, [*BAR_KEY], "left_anti")
                .select(*BAR_KEY, "close")
            )

            match_expr = (
                "struct(sentiment_date, channel, count_negative, count_positive)"
            )
            daily_summary = self.summary.read()
            affected_bars = self.table.read(
                batch_id,
                build_date_filter(*find_affected_dates(changed_days, daily_summary)),
            )
            bars = union_all(
                [
                    new_bars,
                    affected_bars.selectExpr(
                        *new_bars.columns, f"{match_expr} AS old_match"
                    ),
                ]
            )
            joined = join_sentiment(
                bars,
                keep_first_channel(daily_summary),
                dates_of=union_all([incoming_bars, affected_bars]),
            )
            self.table.commit(
                joined.filter(f"NOT {match_expr} <=> old_match"), batch_id
            )
