"""Daily runs: update the panel incrementally, log each forecast as issued, and later settle it against actuals."""

import datetime as dt
import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, inline, lit

from tickertone.models.forecaster import Forecaster
from tickertone.operators.asof import asof_join
from tickertone.operators.bars import daily_bars, normalize_deliveries
from tickertone.operators.lookup import broadcast_if_small
from tickertone.operators.panel import find_affected_dates, join_sentiment
from tickertone.operators.ranking import top_n_per_group
from tickertone.operators.rows import keep_first, keep_last, union_all
from tickertone.operators.sentiment import Scorer, keep_first_channel
from tickertone.operators.sequences import is_complete
from tickertone.operators.series import (
    BY_TICKER,
    forward_fill,
    tails_schema,
    ticker_tails,
)
from tickertone.plans.incremental import (
    IndicatorTable,
    SentimentTables,
    read_date_ranges,
)
from tickertone.schemas import BAR_KEY, FEATURES, INDICATORS, PANEL
from tickertone.sources.batches import (
    BY_MONTH,
    MONTH_INDEX_TEMPLATE,
    BatchTable,
    build_date_filter,
)
from tickertone.sources.files import Location
from tickertone.workspace import materialized, run_concurrently

log = logging.getLogger(__name__)

ISSUED_SCHEMA = {
    "as_of": "date",
    "ticker": "string",
    "last_date": "date",
    "last_close": "double",
    "next_day_close": "double",
}
SETTLED_SCHEMA = {
    **ISSUED_SCHEMA,
    "target_date": "date",
    "actual_close": "double",
    "error": "double",
}

_KEY_COLUMNS = list(BAR_KEY)
_WINDOW_ROW_SCHEMA = {name: PANEL[name] for name in ("date", *FEATURES)}


class ForecastLedger:
    """Manages the tables of a daily forecasting service under one folder.

    A completed run checkpoints each table's batch count. The next run processes everything written since that
    checkpoint, so it also recovers an interrupted run. ``windows`` holds each ticker's latest panel rows so that
    forecasting doesn't have to read the panel; a forecaster with a longer window therefore needs a new folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, scorer: Scorer, forecaster: Forecaster
    ):
        self.spark = spark
        self.folder = folder
        self.forecaster = forecaster
        self.indicators = IndicatorTable(spark, f"{folder}/indicators")
        self.sentiment = SentimentTables(spark, f"{folder}/sentiment", scorer)
        self.panel = BatchTable(spark, f"{folder}/panel", PANEL, _KEY_COLUMNS, BY_MONTH)
        self.windows = BatchTable(
            spark, f"{folder}/windows", tails_schema(_WINDOW_ROW_SCHEMA), ["ticker"]
        )
        self.issued = BatchTable(
            spark,
            f"{folder}/issued",
            ISSUED_SCHEMA,
            ["as_of", "ticker"],
            append_only=True,
        )
        self.settled = BatchTable(
            spark,
            f"{folder}/settled",
            SETTLED_SCHEMA,
            ["as_of", "ticker"],
            MONTH_INDEX_TEMPLATE.format("as_of"),
        )
        self._runs = Location(spark, f"{folder}/runs")
        self._tracked = {
            "indicators": self.indicators.table,
            "sentiment": self.sentiment.summary,
            "panel": self.panel,
            "issued": self.issued,
        }

    def run(
        self, as_of: dt.date, bars: DataFrame, posts: DataFrame, comments: DataFrame
    ) -> None:
        """Ingest the raw rows that arrived between the last run and the start of ``as_of``, and issue forecasts."""
        if (self._runs / str(as_of)).is_done():
            log.info("The run of %s is already finished.", as_of)
            return
        last_run = next(
            (
                name
                for name in reversed(self._runs.names())
                if (self._runs / name).is_done()
            ),
            None,
        )
        if any(name > str(as_of) for name in self._runs.names()):
            raise ValueError(
                f"The tables already hold rows that arrived after {as_of}."
            )
        (self._runs / str(as_of)).create_folder()
        start_batches = (
            json.loads((self._runs / last_run).done_note())
            if last_run
            else dict.fromkeys(self._tracked, 0)
        )

        def filter_new_rows(feed: DataFrame, timestamp_col: str) -> DataFrame:
            before_cutoff = feed.filter(f"{timestamp_col} < TIMESTAMP_NTZ '{as_of}'")
            return (
                before_cutoff.filter(f"{timestamp_col} >= TIMESTAMP_NTZ '{last_run}'")
                if last_run
                else before_cutoff
            )

        def read_changes(name: str) -> DataFrame:
            return self._tracked[name].written(
                start_batches[name], self._tracked[name].next_batch()
            )

        apply_bars = (
            self.indicators.update
            if self.indicators.table.has_batch(0)
            else self.indicators.load
        )
        run_concurrently(
            self.spark,
            lambda: apply_bars(filter_new_rows(bars, "loaded_at")),
            lambda: self.sentiment.update(
                filter_new_rows(posts, "fetched_at"),
                filter_new_rows(comments, "fetched_at"),
            ),
        )
        self._repair_panel(read_changes("indicators"), read_changes("sentiment"))
        self._move_windows(read_changes("panel"))
        self.issued.commit(
            self._forecasts(as_of).join(
                read_changes("issued"), self.issued.keys, "left_anti"
            )
        )
        end_batches = {
            name: table.next_batch() for name, table in self._tracked.items()
        }
        (self._runs / str(as_of)).mark_done(json.dumps(end_batches).encode())

    def settle(self, bars: DataFrame) -> DataFrame:
        """Match each forecast to the raw feed's first close after ``last_date``, and return all with their errors.

        Only forecasts that are new, or affected by a delivery since the last settled run, are computed, and only
        changed rows are written. A forecast's ``last_date`` was its ticker's latest date when it was issued, so any
        bar that can settle it arrived later, and the earlier part of the feed isn't read.
        """
        existing = self.settled.read()
        (latest_as_of,) = existing.agg(F.max("as_of")).first()
        pending = self.issued.read()
        if latest_as_of:
            earliest_dates = (
                normalize_deliveries(_filter_loaded_since(bars, latest_as_of))
                .groupBy("ticker")
                .agg(F.min("date").alias("earliest"))
            )
            affected = existing.join(earliest_dates, "ticker").filter(
                "target_date IS NULL OR earliest <= target_date"
            )
            pending = pending.filter(col("as_of") > latest_as_of).union(
                affected.select(*ISSUED_SCHEMA)
            )
        with materialized(pending, "due-forecasts") as forecasts:
            if earliest_as_of := forecasts.agg(F.min("as_of")).first()[0]:
                results = _with_actuals(
                    forecasts, _filter_loaded_since(bars, earliest_as_of)
                )
                self.settled.commit(results.subtract(self.settled.matching(forecasts)))
        return self.settled.read()

    def _repair_panel(
        self, changed_bars: DataFrame, changed_sentiment: DataFrame
    ) -> None:
        """Upsert the changed bars, forward-filled from earlier stored rows, and rows affected by sentiment changes."""
        first_changes = keep_first(
            changed_bars.select(*_KEY_COLUMNS, "lead_in_from"), ["ticker"], ["date"]
        )
        date_ranges = first_changes.selectExpr(
            "ticker", "lead_in_from", "date - 1 AS day_before"
        )
        lookback = read_date_ranges(
            self.panel, date_ranges, "lead_in_from", "day_before"
        ).select(*INDICATORS, "day_before")
        daily_sentiment = self.sentiment.summary.read()
        affected = self.panel.read(
            where=build_date_filter(
                *find_affected_dates(changed_sentiment, daily_sentiment)
            )
        )
        dates = changed_bars.select("date").union(affected.select("date"))
        with _forward_fill_sparse_gaps(
            union_all([changed_bars.select(*INDICATORS), lookback])
        ) as filled:
            filled_bars = filled.filter("day_before IS NULL").select(*INDICATORS)
            rows = filled_bars.union(
                affected.join(changed_bars, _KEY_COLUMNS, "left_anti").select(
                    *INDICATORS
                )
            )
            self.panel.commit(
                join_sentiment(
                    rows, keep_first_channel(daily_sentiment), dates_of=dates
                )
            )

    def _move_windows(self, rows: DataFrame) -> None:
        """Advance each ticker's window with its latest rows, selected by key first to avoid shuffling the rest."""
        latest_keys = top_n_per_group(
            rows.select(*_KEY_COLUMNS),
            ["ticker"],
            [desc("date")],
            self.forecaster.window,
        )
        with materialized(
            latest_keys.groupBy("ticker").agg(F.min("date").alias("since")),
            "window-starts",
        ) as window_starts:
            recent = rows.join(broadcast_if_small(window_starts), "ticker").filter(
                "date >= since"
            )
            existing = self.windows.matching(window_starts).select(
                "ticker", inline("tail"), lit(0).alias("turn")
            )
            combined = existing.union(
                recent.select("ticker", *_WINDOW_ROW_SCHEMA, lit(1))
            ).repartition("ticker")
            self.windows.commit(
                ticker_tails(
                    keep_last(combined, _KEY_COLUMNS, ["turn"]),
                    _WINDOW_ROW_SCHEMA,
                    self.forecaster.window,
                )
            )

    def _forecasts(self, as_of: dt.date) -> DataFrame:
        # After forward fill, every row following a complete row is complete too, so a ticker's latest rows are also
        # its latest complete rows.
        windows = self.windows.read()
        forecasts = self.forecaster.next_day(
            self.forecaster.latest_rows(windows.select("ticker", inline("tail")))
        )
        last_closes = windows.selectExpr(
            "ticker", "element_at(tail, -1).close AS last_close"
        )
        return forecasts.join(last_closes, "ticker").withColumn("as_of", lit(as_of))


@contextmanager
def _forward_fill_sparse_gaps(rows: DataFrame) -> Iterator[DataFrame]:
    """Apply :func:`forward_fill`, shuffling only incomplete rows and the complete row preceding each run of them."""
    value_columns = [name for name in INDICATORS if name not in BAR_KEY]
    is_complete_row = is_complete(value_columns)
    precedes_gap = expr(f"whole AND NOT lead(whole) {BY_TICKER.over}")
    flagged = rows.select(*_KEY_COLUMNS, is_complete_row.alias("whole")).withColumn(
        "last_whole", precedes_gap
    )
    with materialized(
        flagged.filter("last_whole").select(*_KEY_COLUMNS), "before-gaps"
    ) as pre_gap_keys:
        fill_input = rows.filter(~is_complete_row).unionByName(
            rows.join(broadcast_if_small(pre_gap_keys), _KEY_COLUMNS, "left_semi")
        )
        filled = (
            forward_fill(
                fill_input.withColumn("had_gap", ~is_complete_row), value_columns
            )
            .filter("had_gap")
            .drop("had_gap")
        )
        yield rows.filter(is_complete_row).unionByName(filled)


def _filter_loaded_since(bars: DataFrame, start_date: dt.date) -> DataFrame:
    return bars.filter(f"loaded_at >= TIMESTAMP_NTZ '{start_date}'")


def _with_actuals(forecasts: DataFrame, raw_bars: DataFrame) -> DataFrame:
    start_dates = forecasts.groupBy("ticker").agg(F.min("as_of").alias("since"))
    closes = daily_bars(
        raw_bars.join(start_dates, "ticker").filter("date(loaded_at) >= since")
    ).filter("close IS NOT NULL")
    actuals = closes.selectExpr(
        "ticker", "date AS target_date", "close AS actual_close"
    )
    matched = asof_join(
        forecasts,
        actuals,
        expr("last_date + 1"),
        "target_date",
        ["ticker"],
        forward=True,
    )
    return matched.withColumn("error", expr("next_day_close - actual_close"))
