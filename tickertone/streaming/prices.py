"""Streaming jobs for price bars, which arrive in ``bar_id`` order per ticker, and for downloaded price files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline

from tickertone.models.forecaster import Forecaster
from tickertone.operators.bars import normalize_deliveries, first_deliveries
from tickertone.operators.indicators import LOOKBACK_ROWS
from tickertone.operators.panel import join_sentiment
from tickertone.operators.rows import union_all
from tickertone.operators.sentiment import keep_first_channel, summarize_sentiment
from tickertone.operators.series import forward_fill, tails_schema, ticker_tails
from tickertone.plans.forecast import stored_model_paths
from tickertone.plans.sentiment import load_labelled_posts
from tickertone.schemas import (
    BAR_KEY,
    RAW_BARS,
    FORECASTS,
    INDICATOR_FIELDS,
    INDICATORS,
    PRICE_FEATURES,
)
from tickertone.sources.batches import BY_MONTH
from tickertone.sources.quotes import (
    ACCEPTED_LINES,
    LINE_KEY,
    REJECTED_LINES,
    get_accepted_lines,
    parse_lines,
    get_rejected_lines,
)
from tickertone.streaming.job import StreamJob
from tickertone.streaming.ticker_state import TICKER_STATE_SCHEMA, get_accepted_bars
from tickertone.workspace import cached, materialize, run_concurrently

DOWNLOAD_SUMMARY = {
    "ticker": "string",
    "files": "bigint",
    "lines": "bigint",
    "null_closes": "bigint",
    "first_date": "date",
    "last_date": "date",
    "last_close": "double",
}


class FirstBarStream(StreamJob):
    """Appends the first bar per ticker and date. Deduplicates against the output table, so no duplicate is missed."""

    feeds = ("price_bars",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self._table("bars", RAW_BARS, BAR_KEY, BY_MONTH, append_only=True)

    def prepare(self, raw_bars: DataFrame) -> DataFrame:
        return normalize_deliveries(raw_bars)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        existing_bars = self.table.matching(batch, before=batch_id)
        self.table.commit(
            first_deliveries(batch).join(existing_bars, [*BAR_KEY], "left_anti"),
            batch_id,
        )


class IndicatorStream(StreamJob):
    """Appends each new day's indicators. Duplicate and late bars go to ``set_aside`` and don't affect the results."""

    feeds = ("price_bars",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = {
            **BAR_KEY,
            "bar_id": "bigint",
            "close": "double",
            **INDICATOR_FIELDS,
            **TICKER_STATE_SCHEMA,
        }
        self.table = self._table("indicators", schema, BAR_KEY, append_only=True)
        self.set_aside = self._table(
            "set_aside", RAW_BARS, ["bar_id"], append_only=True
        )
        self.tails = self._table("tails", tails_schema(TICKER_STATE_SCHEMA), ["ticker"])

    def prepare(self, raw_bars: DataFrame) -> DataFrame:
        return normalize_deliveries(raw_bars)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        tails = self.tails.read(before=batch_id)
        accepted = self.table.commit(get_accepted_bars(batch, tails), batch_id)
        lookback_bars = tails.join(accepted, "ticker", "left_semi").select(
            "ticker", inline("tail")
        )
        new_tails = ticker_tails(
            accepted.selectExpr("ticker", *TICKER_STATE_SCHEMA).union(lookback_bars),
            TICKER_STATE_SCHEMA,
            LOOKBACK_ROWS,
        )
        run_concurrently(
            self.spark,
            lambda: self.tails.commit(new_tails, batch_id),
            lambda: self.set_aside.commit(
                batch.join(accepted, "bar_id", "left_anti"), batch_id
            ),
        )


class ForecastStream(StreamJob):
    """Upserts the next-day forecast of every ticker that gets a new bar. ``sentiment`` has one row per date."""

    feeds = ("price_bars",)
    _filled = {f"filled_{name}": name for name in PRICE_FEATURES}
    _remembered = {
        **TICKER_STATE_SCHEMA,
        **{filled_name: INDICATORS[name] for filled_name, name in _filled.items()},
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sentiment: DataFrame,
        forecaster: Forecaster,
    ):
        super().__init__(spark, folder)
        self.table = self._table("forecasts", FORECASTS, ["ticker"])
        self.tails = self._table("tails", tails_schema(self._remembered), ["ticker"])
        self.sentiment = materialize(sentiment, "sentiment")
        self.forecaster = forecaster

    @classmethod
    def for_data_folder(
        cls, spark: SparkSession, folder: str, data_dir: str
    ) -> StreamJob:
        sentiment = keep_first_channel(
            summarize_sentiment(load_labelled_posts(spark, data_dir))
        )
        return cls(
            spark,
            folder,
            sentiment,
            Forecaster.load(spark, *stored_model_paths(data_dir)),
        )

    def prepare(self, raw_bars: DataFrame) -> DataFrame:
        return normalize_deliveries(raw_bars)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        tails = self.tails.matching(batch, before=batch_id)
        accepted = get_accepted_bars(batch, tails).withColumns(
            {filled_name: col(name) for filled_name, name in self._filled.items()}
        )
        filled_bars = forward_fill(
            union_all([accepted, tails.select("ticker", inline("tail"))]),
            list(self._filled),
        )
        new_tails = ticker_tails(
            filled_bars, self._remembered, max(self.forecaster.window, LOOKBACK_ROWS)
        )
        with_old_dates = new_tails.join(
            tails.selectExpr("ticker", "tail.date AS old_dates"), "ticker", "left"
        )
        changed_tails = self.tails.commit(
            with_old_dates.filter("NOT tail.date <=> old_dates"), batch_id
        )

        # After forward fill, every row following a complete row is complete, so the tail has the latest complete rows.
        feature_exprs = (
            f"{filled_name} AS {name}" for filled_name, name in self._filled.items()
        )
        recent_bars = changed_tails.select("ticker", inline("tail")).selectExpr(
            *BAR_KEY, *feature_exprs
        )
        latest_features = self.forecaster.latest_rows(
            join_sentiment(recent_bars, self.sentiment)
        )
        self.table.commit(self.forecaster.next_day(latest_features), batch_id)


class QuoteFileStream(StreamJob):
    """Loads files, in any order, into ``quotes`` and ``quarantine``, and upserts a per-ticker summary."""

    feeds = ("quote_files",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self._table(
            "summary", {**DOWNLOAD_SUMMARY, "file_id": "bigint"}, ["ticker"]
        )
        self.quotes = self._table("quotes", ACCEPTED_LINES, LINE_KEY, append_only=True)
        self.quarantine = self._table(
            "quarantine", REJECTED_LINES, LINE_KEY, append_only=True
        )

    def prepare(self, files: DataFrame) -> DataFrame:
        return files.select("file_id", "content")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(parse_lines(batch)) as lines:
            self.quarantine.commit(get_rejected_lines(lines), batch_id)
            quotes = self.quotes.commit(get_accepted_lines(lines), batch_id)
        file_stats = quotes.groupBy("ticker", "file_id").agg(
            expr("1L AS files"),
            expr("count(*) AS lines"),
            expr("count_if(close IS NULL) AS null_closes"),
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("max_by(close, (date, -line_no)) AS last_close"),
        )
        # Merge the existing summary as one more per-file row, under the ID of the file that supplied its last close.
        grouped_stats = file_stats.unionByName(
            self.table.matching(quotes, before=batch_id)
        ).groupBy("ticker")
        agg_exprs = (
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("files", "lines", "null_closes")
            ),
            expr("min(first_date) AS first_date"),
            expr("max(last_date) AS last_date"),
            *(
                expr(f"max_by({name}, (last_date, file_id)) AS {name}")
                for name in ("last_close", "file_id")
            ),
        )
        self.table.commit(grouped_stats.agg(*agg_exprs), batch_id)
