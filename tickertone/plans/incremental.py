"""Incremental updates of stored tables, without recomputing the full history.

Each class manages the tables under one folder. An update reads only the affected partitions, writes only the changed
rows, can be retried after an interruption, and is idempotent. ``load`` stores the history as a table's first batch;
once that batch exists, loading again is a no-op.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from tickertone.operators.bars import (
    normalize_deliveries,
    first_deliveries,
    latest_deliveries,
)
from tickertone.operators.indicators import (
    LOOKBACK_ROWS,
    RUNNING_STATE_SCHEMA,
    resume_indicators,
    with_indicators,
)
from tickertone.operators.ranking import top_n_per_group
from tickertone.operators.rows import keep_first, keep_last, union_all
from tickertone.operators.sentiment import (
    Scorer,
    merge_sentiment_summaries,
    label_posts,
    summarize_sentiment,
)
from tickertone.operators.series import BY_TICKER
from tickertone.operators.threads import (
    THREAD_HEADS_SCHEMA,
    distinct_posts,
    updated_thread_heads,
    thread_texts,
    filter_top_level_comments,
)
from tickertone.schemas import (
    BAR_KEY,
    BAR_VALUE_FIELDS,
    DAILY_SENTIMENT,
    RAW_BARS,
    INDICATOR_FIELDS,
)
from tickertone.sources.batches import BY_MONTH, BY_POST_RANGE, BatchTable
from tickertone.sources.quotes import (
    LINE_KEY,
    REJECTED_LINES,
    get_accepted_lines,
    parse_lines,
    get_rejected_lines,
)
from tickertone.workspace import cached, materialized

_KEY_COLUMNS = list(BAR_KEY)
_UPSERT_ACTION_SQL = "IF(action != 'inserted', 'updated', 'inserted')"


class RevisedBars:
    """Table of the latest delivery per ticker and date, regardless of the order in which deliveries are merged.

    ``action`` records each row's status since the initial load: ``kept``, ``updated`` or ``inserted``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BatchTable(
            spark, folder, {**RAW_BARS, "action": "string"}, _KEY_COLUMNS, BY_MONTH
        )

    def load(self, raw_bars: DataFrame) -> None:
        self.table.commit(
            latest_deliveries(normalize_deliveries(raw_bars)).withColumn(
                "action", lit("kept")
            ),
            batch=0,
        )

    def merge(self, raw_bars: DataFrame) -> None:
        with materialized(
            latest_deliveries(normalize_deliveries(raw_bars)), "revisions"
        ) as incoming:
            existing = self.table.matching(incoming).selectExpr(
                *_KEY_COLUMNS, "bar_id AS stored_id", "action"
            )
            upserts = incoming.join(existing, _KEY_COLUMNS, "left").filter(
                "stored_id IS NULL OR bar_id > stored_id"
            )
            self.table.commit(upserts.withColumn("action", expr(_UPSERT_ACTION_SQL)))


class DownloadedBars:
    """Daily bars upserted from downloaded files, keeping the latest file's first line for each ticker and date.

    ``action`` records each row's status since the initial load. Invalid lines are written to ``quarantine``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = {
            **BAR_KEY,
            **BAR_VALUE_FIELDS,
            "file_id": "bigint",
            "action": "string",
        }
        self.table = BatchTable(spark, f"{folder}/bars", schema, _KEY_COLUMNS, BY_MONTH)
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", REJECTED_LINES, LINE_KEY
        )

    def load(self, bars: DataFrame) -> None:
        self.table.commit(
            bars.selectExpr("*", "bigint(NULL) AS file_id", "'kept' AS action"), batch=0
        )

    def merge(self, files: DataFrame) -> None:
        with cached(parse_lines(files)) as lines:
            self.quarantine.commit(get_rejected_lines(lines))
            incoming = keep_last(
                get_accepted_lines(lines), _KEY_COLUMNS, ["file_id", "-line_no"]
            )
            existing = self.table.matching(get_accepted_lines(lines)).selectExpr(
                *_KEY_COLUMNS, "file_id AS stored_id", "action"
            )
            upserts = incoming.join(existing, _KEY_COLUMNS, "left").filter(
                "stored_id IS NULL OR file_id > stored_id"
            )
            self.table.commit(upserts.withColumn("action", expr(_UPSERT_ACTION_SQL)))


class IndicatorTable:
    """Indicators computed from the first delivery per ticker and date. ``affected`` flags rows written by an update.

    Each row stores the running state of its indicators and ``lead_in_from``, the start date of its lookback window.
    ``ends`` holds that date for each ticker's last row. An update therefore recomputes a ticker only from its earliest
    new bar onwards, and can determine which monthly partitions to read without scanning the history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        ends_schema = {**BAR_KEY, "lead_in_from": "date"}
        schema = {
            **RAW_BARS,
            **INDICATOR_FIELDS,
            **RUNNING_STATE_SCHEMA,
            **ends_schema,
            "affected": "boolean",
        }
        self.table = BatchTable(spark, f"{folder}/rows", schema, _KEY_COLUMNS, BY_MONTH)
        self.ends = BatchTable(spark, f"{folder}/ends", ends_schema, ["ticker"])

    def load(self, raw_bars: DataFrame) -> None:
        bars = _with_lookback_start(
            first_deliveries(normalize_deliveries(raw_bars)).select(*RAW_BARS)
        )
        self.table.commit(
            with_indicators(bars).withColumn("affected", lit(False)), batch=0
        )
        self._note_ends()

    def update(self, raw_bars: DataFrame) -> None:
        """Apply deliveries that add tickers, extend histories or backfill gaps."""
        self._note_ends()
        deliveries = normalize_deliveries(raw_bars)
        existing_ids = self.table.matching(deliveries).selectExpr(
            *_KEY_COLUMNS, "bar_id AS stored_id"
        )
        joined = first_deliveries(deliveries).join(existing_ids, _KEY_COLUMNS, "left")
        upserts = joined.filter("stored_id IS NULL OR bar_id < stored_id")
        with (
            materialized(upserts.select(*RAW_BARS), "new-bars") as new_bars,
            materialized(self._rows_around(new_bars), "stored-bars") as existing,
        ):
            bars = keep_first(
                existing.filter("date >= restart").select(*RAW_BARS).union(new_bars),
                _KEY_COLUMNS,
                ["bar_id"],
            )
            lookback = top_n_per_group(
                existing.filter("date < restart"),
                ["ticker"],
                [desc("date")],
                LOOKBACK_ROWS,
            )
            lookback = lookback.selectExpr(
                *_KEY_COLUMNS, "close", *RUNNING_STATE_SCHEMA, "true AS is_lead_in"
            )
            recomputed = resume_indicators(
                _with_lookback_start(union_all([bars, lookback]))
            )
            self.table.commit(recomputed.withColumn("affected", lit(True)))
        self._note_ends()

    def _rows_around(self, new_bars: DataFrame) -> DataFrame:
        """Read each ticker's stored rows from its earliest new date (``restart``) onwards, plus the lookback rows."""
        restart_dates = new_bars.groupBy("ticker").agg(expr("min(date) AS restart"))
        date_ranges = restart_dates.join(
            self.ends.read().withColumnRenamed("date", "last_date"), "ticker"
        )
        stale_rows = read_date_ranges(
            self.table, date_ranges.drop("lead_in_from"), "restart", "last_date"
        )
        grouped = date_ranges.unionByName(
            stale_rows.select(*date_ranges.columns)
        ).groupBy("ticker", "restart", "last_date")
        return read_date_ranges(
            self.table,
            grouped.agg(expr("min(lead_in_from) AS first_date")),
            "first_date",
            "last_date",
        )

    def _note_ends(self) -> None:
        # An update rewrites a ticker through its latest date, so its last row in the batch is also its last overall.
        _apply_pending_batches(
            self.ends,
            self.table,
            lambda batch: keep_last(self.table.written(batch), ["ticker"], ["date"]),
        )


def read_date_ranges(
    table: BatchTable, date_ranges: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Read each ticker's rows from ``start_col`` to ``end_col`` inclusive, scanning only those monthly partitions.

    ``date_ranges`` must have one row per ticker.
    """
    months = date_ranges.filter(f"{start_col} <= {end_col}").selectExpr(
        f"explode(sequence(0, int(months_between(trunc({end_col}, 'MM'), trunc({start_col}, 'MM'))))) AS later",
        start_col,
    )
    stored = table.read(
        where=table.partitions_of(
            months.selectExpr(f"add_months({start_col}, later) AS date")
        )
    )
    return stored.join(date_ranges, "ticker").filter(
        f"date BETWEEN {start_col} AND {end_col}"
    )


def _apply_pending_batches(
    target: BatchTable, source: BatchTable, build_batch: Callable[[int], DataFrame]
) -> None:
    """Catch a derived table up with its source. After an interruption, more than one batch may be pending."""
    for batch in range(target.next_batch(), source.next_batch()):
        target.commit(build_batch(batch), batch)


def _with_lookback_start(bars: DataFrame) -> DataFrame:
    lookback_start_sql = f"coalesce(lag(date, {LOOKBACK_ROWS}) {BY_TICKER.over}, min(date) {BY_TICKER.so_far})"
    return bars.withColumn("lead_in_from", expr(lookback_start_sql))


class SentimentTables:
    """Tables of each thread's first comments, each post's sentiment label, and the daily summary of the labels."""

    def __init__(self, spark: SparkSession, folder: str, scorer: Scorer):
        self.scorer = scorer
        labels_schema = {
            "post_id": "bigint",
            "date": "date",
            "channel": "string",
            "sentiment": "string",
        }
        self.heads = BatchTable(
            spark, f"{folder}/heads", THREAD_HEADS_SCHEMA, ["post_id"], BY_POST_RANGE
        )
        self.labels = BatchTable(
            spark, f"{folder}/labels", labels_schema, ["post_id"], BY_POST_RANGE
        )
        self.summary = BatchTable(
            spark, f"{folder}/summary", DAILY_SENTIMENT, ["date", "channel"]
        )

    def update(self, new_posts: DataFrame, new_comments: DataFrame) -> None:
        """Score new posts and existing posts with new comments, then update the affected daily counts.

        The first update is the initial load. A comment may arrive before its post. The affected rows depend only on
        the input, so a run that was interrupted between two table commits is safe to retry.
        """
        comments = filter_top_level_comments(new_comments)
        self.heads.commit(updated_thread_heads(self.heads.matching(comments), comments))
        commented_posts = self.labels.matching(comments).drop("sentiment")
        posts = distinct_posts(new_posts).select(*commented_posts.columns)
        with materialized(
            posts.union(commented_posts).distinct(), "touched-posts"
        ) as affected_posts:
            threads = thread_texts(self.heads.matching(affected_posts)).select(
                "post_id", "comments"
            )
            self.labels.commit(
                label_posts(
                    affected_posts, self.scorer.score_texts(threads, "comments")
                )
            )
        _apply_pending_batches(self.summary, self.labels, self._recount)

    def _recount(self, batch: int) -> DataFrame:
        """Return the stored counts after adding a batch's labels and subtracting the labels they replaced."""
        labels = self.labels.written(batch)
        replaced_counts = summarize_sentiment(
            self.labels.matching(labels, before=batch)
        )
        retractions = replaced_counts.withColumns(
            {name: -col(name) for name in ("count_negative", "count_positive")}
        )
        return merge_sentiment_summaries(
            [
                self.summary.matching(labels, before=batch),
                summarize_sentiment(labels),
                retractions,
            ]
        )
