"""End-to-end pipeline from the raw feeds to forecasts, persisting the output of each stage."""

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickertone.functions.dates import lookback_start
from tickertone.models.training import USUAL_TRAINING, Training
from tickertone.operators.rows import keep_last
from tickertone.operators.sentiment import Scorer
from tickertone.operators.sequences import complete_rows
from tickertone.plans.collect import collect_posts, collect_prices
from tickertone.plans.forecast import forecast_next_day
from tickertone.plans.panel import build_panel
from tickertone.plans.prices import add_indicators
from tickertone.plans.sentiment import load_scorer, summarize_posts
from tickertone.plans.training import train_and_evaluate
from tickertone.schemas import (
    COLLECTED_BARS,
    COLLECTED_POSTS,
    DAILY_SENTIMENT,
    FORECASTS,
    INDICATORS,
    PANEL,
)
from tickertone.sources.csv import read_csv
from tickertone.sources.files import Location
from tickertone.sources.tables import read_input, read_table
from tickertone.workspace import run_concurrently

log = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date,
    work_dir: str,
    settings: Training = USUAL_TRAINING,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Collect, enrich, train and forecast, and return each forecast joined to its latest input row.

    Stage outputs are stored under ``work_dir/<as_of>-seed-<seed>``. On restart, the job skips completed stages and
    reruns partially written ones, so different data or settings need a different ``work_dir``. The tone model is the
    data folder's lexicon unless ``scorer`` is given.
    """
    stages = _RefreshStages(
        spark,
        data_dir,
        as_of,
        f"{work_dir}/{as_of}-seed-{settings.seed}",
        settings,
        scorer,
    )
    run_concurrently(
        spark,
        lambda: stages.run(stages.prices, stages.indicators),
        lambda: stages.run(stages.posts, stages.sentiment),
    )
    stages.run(stages.panel, stages.model, stages.forecasts)

    latest = keep_last(
        complete_rows(stages.stored_panel()),
        ["ticker"],
        ["date"],
        expr("count(*) AS complete_rows"),
    )
    forecasts = read_csv(spark, stages.path("forecasts"), FORECASTS, filled=["ticker"])
    return latest.join(forecasts, "ticker").selectExpr(
        "ticker",
        "complete_rows",
        "last_date",
        "close AS last_close",
        "obv AS last_obv",
        "positive_ratio AS last_positive_ratio",
        "next_day_close",
    )


class _RefreshStages:
    """Pipeline stages. Each is a method that writes a folder named after it and reads only inputs or earlier stages."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        as_of: dt.date,
        folder: str,
        settings: Training,
        scorer: Scorer | None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of
        self.folder = folder
        self.settings = settings
        self.scorer = scorer

    def run(self, *stages: Callable[[str], None]) -> None:
        for stage in stages:
            output = Location(self.spark, self.path(stage.__name__))
            if output.is_done():
                log.info("Stage %s is already finished.", stage.__name__)
            else:
                stage(output.path)
                output.mark_done()

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def stored_panel(self) -> DataFrame:
        return read_table(self.spark, self.path("panel"), PANEL)

    def _input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def prices(self, output: str) -> None:
        collect_prices(
            self._input("price_bars"), self._input("watchlist"), self.as_of, output
        )

    def indicators(self, output: str) -> None:
        bars = read_csv(
            self.spark, self.path("prices"), COLLECTED_BARS, filled=["ticker"]
        )
        add_indicators(self.spark, bars.withColumnRenamed("bar_stamp", "date"), output)

    def posts(self, output: str) -> None:
        feeds = (
            self._input(name)
            for name in (
                "forum_posts",
                "forum_comments",
                "tracked_channels",
                "watchlist",
            )
        )
        collect_posts(*feeds, lookback_start(self.as_of), output)

    def sentiment(self, output: str) -> None:
        posts = read_csv(
            self.spark, self.path("posts"), COLLECTED_POSTS, filled=["channel"]
        )
        scorer = self.scorer or load_scorer(self.spark, self.data_dir)
        summarize_posts(self.spark, posts, output, self.path("cleaned_posts"), scorer)

    def panel(self, output: str) -> None:
        indicators = read_table(self.spark, self.path("indicators"), INDICATORS)
        build_panel(
            self.spark,
            indicators,
            read_table(self.spark, self.path("sentiment"), DAILY_SENTIMENT),
            output,
        )

    def model(self, output: str) -> None:
        train_and_evaluate(self.spark, self.stored_panel(), output, self.settings)

    def forecasts(self, output: str) -> None:
        scaler_path = self.path("model/scaler")
        weights_path = self.path("model/weights")
        forecast_next_day(
            self.spark, self.stored_panel(), scaler_path, weights_path, output
        )
