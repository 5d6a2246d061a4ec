"""Run tickertone jobs. Inputs may be Parquet tables or CSV with a header; DATA is the directory of input tables."""

import argparse
import datetime as dt
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.dates import lookback_start
from tickertone.functions.text import ENGLISH_STOP_WORDS
from tickertone.models import arima
from tickertone.models.forecaster import Forecaster
from tickertone.models.pretrained import PretrainedModel
from tickertone.models.tone import LexiconModel
from tickertone.models.training import USUAL_TRAINING, Training
from tickertone.operators.intervals import DEFAULT_COVERAGE_PERCENT
from tickertone.operators.sentiment import Scorer
from tickertone.plans import (
    collect,
    experiments,
    export,
    fine_tuning,
    forecast,
    panel,
    prices,
    refresh,
    reports,
    sentiment,
    training,
)
from tickertone.plans.ledger import ForecastLedger
from tickertone.schemas import INPUT_TABLES
from tickertone.session import build_session
from tickertone.sources.csv import scan_csv
from tickertone.sources.files import Location
from tickertone.sources.quotes import read_local_files, read_ticker_files
from tickertone.sources.tables import read_input, write_table
from tickertone.streaming.forum import (
    DailySentimentStream,
    SentimentJoinStream,
    ThreadSentimentStream,
    TickerMentionStream,
)
from tickertone.streaming.job import read_parquet_stream
from tickertone.streaming.prices import (
    FirstBarStream,
    ForecastStream,
    IndicatorStream,
    QuoteFileStream,
)

_STREAMS = {
    "first-bars": FirstBarStream,
    "indicators": IndicatorStream,
    "forecasts": ForecastStream,
    "quote-files": QuoteFileStream,
    "daily-sentiment": DailySentimentStream,
    "thread-sentiment": ThreadSentimentStream,
    "ticker-mentions": TickerMentionStream,
    "sentiment-join": SentimentJoinStream,
}


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        return pkgutil.resolve_name(f"tickertone.queries.{name}")
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"tickertone.queries has no {name}") from error


def _parse_ticker_file(text: str) -> tuple[str, str]:
    ticker, path = text.split(":", 1)
    return path, ticker


def _parse_local_file(text: str) -> tuple[str, str | None]:
    path, _, date_format = text.partition("::")
    return path, date_format or None


def _parse_candidate(text: str) -> Training:
    window, batch_size, learning_rate = text.split(",")
    return Training(
        window=int(window),
        batch_size=int(batch_size),
        learning_rate=float(learning_rate),
    )


def _build_training_config(args: argparse.Namespace) -> Training:
    return Training(
        args.seed, args.epochs, args.batch_size, args.rate, window=args.window
    )


_TRAINING_OPTIONS = "--seed --epochs --window --batch-size --rate"
_OPTIONS = {
    "files": {
        "nargs": "+",
        "type": _parse_ticker_file,
        "metavar": "TICKER:FILE",
        "help": "an earlier file wins a day",
    },
    "dated_files": {
        "nargs": "+",
        "type": _parse_local_file,
        "metavar": "FILE[::FORMAT]",
        "help": "as in a.csv::dd.MM.yyyy",
    },
    "stream": {"choices": list(_STREAMS)},
    "query": {
        "type": _resolve_query,
        "metavar": "QUERY",
        "help": "module and function, such as reports.linear_trend",
    },
    "--every": {
        "help": "keep running and look for new files at this interval, such as '1 minute'"
    },
    "--as-of": {
        "type": dt.date.fromisoformat,
        "help": "the day before which history ends (default: today in UTC)",
    },
    "--start": {"type": dt.date.fromisoformat, "help": "the first day wanted"},
    "--ticker": {"help": "the ticker of all rows, for a file without such a column"},
    "--date-format": {
        "help": "the pattern of dates that aren't ISO, such as dd/MM/yyyy"
    },
    "--stop-words": {
        "metavar": "DATA",
        "help": "use this data folder's stop words instead of the built-in ones",
    },
    "--tickers": {"nargs": "+", "help": "instead of the watchlist's"},
    "--keywords": {"nargs": "+", "help": "instead of the watchlist's"},
    "--channels": {"nargs": "+", "help": "instead of the tracked ones"},
    "--limit": {
        "type": int,
        "default": collect.POSTS_PER_CHANNEL,
        "help": "posts per channel",
    },
    "--comments": {"help": "the comment feed, if POSTS is the raw post feed"},
    "--pooled": {
        "action": "store_true",
        "help": "count all channels of a day instead of its first",
    },
    "--seed": {"type": int, "default": USUAL_TRAINING.seed},
    "--epochs": {"type": int, "default": USUAL_TRAINING.epochs},
    "--more-epochs": {"type": int, "default": fine_tuning.DEFAULT_FINE_TUNING.epochs},
    "--tuning-rate": {
        "type": float,
        "default": fine_tuning.DEFAULT_FINE_TUNING.learning_rate,
    },
    "--window": {
        "type": int,
        "default": USUAL_TRAINING.window,
        "help": "rows that a forecast rests on",
    },
    "--order": {
        "type": int,
        "default": arima.ORDER,
        "help": "earlier changes that predict the next",
    },
    "--percent": {
        "type": int,
        "default": DEFAULT_COVERAGE_PERCENT,
        "help": "how many closes in 100 an interval should hold",
    },
    "--batch-size": {"type": int, "default": USUAL_TRAINING.batch_size},
    "--rate": {
        "type": float,
        "default": USUAL_TRAINING.learning_rate,
        "help": "the learning rate at the start",
    },
    "--candidates": {
        "nargs": "+",
        "type": _parse_candidate,
        "default": experiments.USUAL_CANDIDATES,
        "metavar": "WINDOW,BATCH,RATE",
    },
    "--cut-offs": {
        "nargs": "+",
        "type": dt.date.fromisoformat,
        "help": "any three successive days end a fold's sets",
    },
    "--by-time": {
        "action": "store_true",
        "help": "test on later dates instead of random samples",
    },
}


def _run_collect_prices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write price bars for the watchlist tickers as CSV. The default lookback is sixteen years."""
    tickers = args.tickers or read_input(spark, args.data, "watchlist")
    lookback_days = (args.as_of - (args.start or lookback_start(args.as_of))).days
    collect.collect_prices(
        read_input(spark, args.data, "price_bars"),
        tickers,
        args.as_of,
        args.output,
        lookback_days,
    )


def _run_collect_posts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each channel's latest posts about watchlist companies, with their comments, as CSV."""
    input_dfs = (
        read_input(spark, args.data, name) for name in ("forum_posts", "forum_comments")
    )
    channels = args.channels or read_input(spark, args.data, "tracked_channels")
    keywords = args.keywords or read_input(spark, args.data, "watchlist")
    collect.collect_posts(
        *input_dfs,
        channels,
        keywords,
        args.start or lookback_start(args.as_of),
        args.output,
        args.limit,
    )


def _run_ingest_quotes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the downloaded price files into one typed table and quarantine invalid lines."""
    collect.ingest_quotes(
        read_input(spark, args.data, "quote_files"), args.output, args.quarantine
    )


def _run_indicators(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the ten technical indicators to daily bars."""
    prices.add_indicators(spark, args.bars, args.output, args.ticker, args.date_format)


def _run_adjust(spark: SparkSession, args: argparse.Namespace) -> None:
    """Adjust raw price bars for splits and dividends, and add the indicators."""
    prices.add_adjusted_indicators(spark, args.bars, args.output)


def _run_import_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load price files with non-ISO dates. Without a format, 01/08/2024 is parsed month first."""
    collect.ingest_local_quotes(
        read_local_files(spark, dict(args.dated_files)), args.output
    )


def _run_convert_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert any CSV with a header to a Parquet table, inferring the schema from all rows."""
    write_table(scan_csv(spark, args.source), args.output).printSchema()


def _run_import_tickers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge single-ticker price files into one price history with indicators."""
    prices.import_ticker_files(
        read_ticker_files(spark, dict(args.files)), args.output, args.start
    )


def _run_sentiment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean and label posts with a lexicon table or an ONNX model directory, and count the labels by day."""
    if Location(spark, f"{args.model}/model.onnx").exists():
        model = PretrainedModel.from_folder(spark, args.model)
    else:
        model = LexiconModel.load(spark, args.model)
    stop_words = (
        sentiment.load_stop_words(spark, args.stop_words)
        if args.stop_words
        else ENGLISH_STOP_WORDS
    )
    sentiment.summarize_posts(
        spark,
        args.posts,
        args.output,
        args.cleaned,
        Scorer(model, stop_words),
        args.comments,
    )


def _run_train_tone(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a tone lexicon on the hand-labelled comments and save it to OUTPUT/model."""
    comments_df, labels_df = (
        read_input(spark, args.data, name) for name in ("forum_comments", "tone_labels")
    )
    sentiment.train_tone_model(
        comments_df,
        labels_df,
        args.output,
        sentiment.load_stop_words(spark, args.data),
        args.seed,
    )


def _run_panel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join indicators and daily sentiment into the panel."""
    panel.build_panel(
        spark,
        args.indicators,
        args.sentiment,
        args.output,
        args.pooled,
        args.date_format,
    )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the panel's data profile, correlations and trends."""
    reports.write_report(spark, args.panel, args.output)


def _run_charts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the daily time series for the sentiment and price charts."""
    reports.write_chart_series(spark, args.panel, args.output)


def _run_bands(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add bootstrap confidence bands to an existing report and its chart series."""
    reports.write_bands(spark, args.panel, args.report, args.charts, args.seed)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the four processed tables as CSV and show control totals for the files."""
    totals_df = export.export_processed(
        spark, args.indicators, args.cleaned, args.sentiment, args.panel, args.output
    )
    totals_df.show(100)


def _run_export_original(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the processed tables and forecasts as CSV with the original column names, such as Date and subreddit."""
    table_paths = (
        args.indicators,
        args.cleaned,
        args.sentiment,
        args.panel,
        args.forecasts,
    )
    export.export_original_layout(spark, *table_paths, args.output).show(100)


def _run_arima(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit an ARIMA baseline per ticker and write its errors on the neural network's test dates."""
    experiments.arima_baseline(
        spark, args.panel, args.output, args.order, args.window
    ).show()


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the forecaster and save it with its test metrics."""
    train_fn = training.train_by_time if args.by_time else training.train_and_evaluate
    train_fn(spark, args.panel, args.model, _build_training_config(args)).show()


def _run_fine_tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fine-tune the forecaster in MODEL and save the original or tuned model, whichever validates better, to OUTPUT."""
    config = Training(args.seed, args.more_epochs, args.batch_size, args.tuning_rate)
    fine_tuning.fine_tune(
        spark,
        args.panel,
        training.load_forecaster(spark, args.model),
        args.output,
        config,
    ).show()


def _run_tune(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a hyperparameter search and forecast with the model that has the lowest validation error."""
    candidates = [replace(config, epochs=args.epochs) for config in args.candidates]
    experiments.tune_forecaster(
        spark, args.panel, args.model, args.seed, candidates
    ).show()


def _run_walk_forward(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain at several cut-off dates and test on the period after each."""
    experiments.walk_forward(
        spark, args.panel, args.work, _build_training_config(args), args.cut_offs
    ).show()


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the stored panel with the day's new data, log the forecasts, and reconcile earlier ones with actuals."""
    forecaster = Forecaster.load(spark, *forecast.stored_model_paths(args.data))
    ledger = ForecastLedger(
        spark, args.work, sentiment.load_scorer(spark, args.data), forecaster
    )
    input_dfs = [
        read_input(spark, args.data, name)
        for name in ("price_bars", "forum_posts", "forum_comments")
    ]
    ledger.run(args.as_of, *input_dfs)
    ledger.settle(input_dfs[0])


def _run_forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast each ticker's next close and write the results as CSV."""
    forecast.forecast_next_day(
        spark, args.panel, f"{args.model}/scaler", f"{args.model}/weights", args.output
    )


def _run_intervals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast each ticker's next close with a prediction interval, and report historical coverage."""
    model_paths = f"{args.model}/scaler", f"{args.model}/weights"
    forecast.forecast_intervals(
        spark, args.panel, *model_paths, args.output, args.percent
    ).show()


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full pipeline from raw feeds to new forecasts, resuming an interrupted run."""
    refresh.full_refresh(
        spark, args.data, args.as_of, args.work, _build_training_config(args)
    ).show()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a streaming job's tables from new Parquet files in LANDING/<input table>."""
    job = _STREAMS[args.stream].for_data_folder(spark, args.output, args.data)
    streams = (
        read_parquet_stream(spark, f"{args.landing}/{name}", INPUT_TABLES[name])
        for name in job.feeds
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(*streams, **trigger).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query and write the result as a table."""
    write_table(args.query(spark, args.data), args.output)


_COMMANDS = {
    "collect-prices": (_run_collect_prices, "data output --as-of --start --tickers"),
    "collect-posts": (
        _run_collect_posts,
        "data output --as-of --start --channels --keywords --limit",
    ),
    "ingest-quotes": (_run_ingest_quotes, "data output quarantine"),
    "indicators": (_run_indicators, "bars output --ticker --date-format"),
    "adjust": (_run_adjust, "bars output"),
    "import-files": (_run_import_files, "output dated_files"),
    "convert-csv": (_run_convert_csv, "source output"),
    "import-tickers": (_run_import_tickers, "output files --start"),
    "sentiment": (_run_sentiment, "posts model cleaned output --comments --stop-words"),
    "train-tone": (_run_train_tone, "data output --seed"),
    "panel": (_run_panel, "indicators sentiment output --pooled --date-format"),
    "report": (_run_report, "panel output"),
    "charts": (_run_charts, "panel output"),
    "bands": (_run_bands, "panel report charts --seed"),
    "export": (_run_export, "indicators cleaned sentiment panel output"),
    "export-original": (
        _run_export_original,
        "indicators cleaned sentiment panel forecasts output",
    ),
    "arima": (_run_arima, "panel output --order --window"),
    "train": (_run_train, f"panel model {_TRAINING_OPTIONS} --by-time"),
    "fine-tune": (
        _run_fine_tune,
        "panel model output --seed --more-epochs --batch-size --tuning-rate",
    ),
    "tune": (_run_tune, "panel model --seed --epochs --candidates"),
    "walk-forward": (_run_walk_forward, f"panel work {_TRAINING_OPTIONS} --cut-offs"),
    "forecast": (_run_forecast, "panel model output"),
    "intervals": (_run_intervals, "panel model output --percent"),
    "refresh": (_run_refresh, f"data work --as-of {_TRAINING_OPTIONS}"),
    "daily": (_run_daily, "data work --as-of"),
    "stream": (_run_stream, "stream data landing output --every"),
    "query": (_run_query, "query data output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickertone", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for arg_name in arg_names.split():
            subparser.add_argument(
                arg_name, **_OPTIONS.get(arg_name, {"metavar": arg_name.upper()})
            )
        subparser.set_defaults(job=job, as_of=dt.datetime.now(dt.timezone.utc).date())
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickertone").setLevel(logging.INFO)
    args.job(build_session(), args)
