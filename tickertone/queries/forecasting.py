"""Queries for feature preparation, forecast inference and model training."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickertone.models.forecaster import Forecaster
from tickertone.models.scaler import Scaler
from tickertone.operators import sequences
from tickertone.operators.metrics import metrics_by_ticker, with_last_close
from tickertone.operators.splits import random_split, time_split
from tickertone.operators.trading import backtest_signals
from tickertone.plans import experiments, forecast, refresh, training
from tickertone.plans.fine_tuning import fine_tune
from tickertone.plans.forecast import stored_model_paths
from tickertone.plans.ledger import ForecastLedger
from tickertone.plans.sentiment import load_scorer
from tickertone.queries.panel import panel
from tickertone.queries.prices import AS_OF, CUTOFF_DATE, bars
from tickertone.schemas import BAR_KEY
from tickertone.sources.tables import read_input, table_path
from tickertone.workspace import materialize, create_scratch_dir

FORECAST_HORIZON_DAYS = 5
LEDGER_DAYS = (CUTOFF_DATE, CUTOFF_DATE + dt.timedelta(days=1), AS_OF)


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows where all 20 model features are non-null."""
    return sequences.complete_rows(panel(spark, data_dir))


def _sample_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = sequences.with_sample_flag(complete_rows(spark, data_dir)).filter(
        "is_sample"
    )
    return materialize(samples.select(*BAR_KEY), "samples")


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a min-max scaler on all complete rows, returning the range of each feature."""
    return Scaler.fit(complete_rows(spark, data_dir)).save(
        spark, create_scratch_dir(spark, "scaler")
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete rows with every feature min-max scaled to [0, 1]."""
    complete_df = materialize(complete_rows(spark, data_dir), "complete-rows")
    return Scaler.fit(complete_df).transform(complete_df)


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training samples from sliding windows of 30 scaled rows per ticker, labeled with the next close."""
    return sequences.sliding_sequences(scale_features(spark, data_dir))


def split_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the samples into training, validation and test sets of exact sizes."""
    samples = _sample_keys(spark, data_dir)
    return samples.withColumn("split", random_split(samples, [*BAR_KEY]))


def split_samples_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the samples chronologically, so the validation and test sets fall strictly after the training set."""
    samples = _sample_keys(spark, data_dir)
    return samples.withColumn("split", time_split(samples))


def latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest 30 complete rows as forecast input, skipping tickers that have fewer."""
    latest_df = materialize(
        sequences.latest_rows(panel(spark, data_dir)), "latest-rows"
    )
    forecast.report_skipped(latest_df, create_scratch_dir(spark, "windows"))
    return sequences.filter_full_windows(latest_df)


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's next close with the saved model and return the results as written to CSV."""
    output_dir = create_scratch_dir(spark, "forecasts")
    return forecast.forecast_next_day(
        spark, panel(spark, data_dir), *stored_model_paths(data_dir), output_dir
    ).closes


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's next close with a 90% prediction interval from past residuals, plus its test coverage."""
    output_dir = create_scratch_dir(spark, "intervals")
    return forecast.forecast_intervals(
        spark, panel(spark, data_dir), *stored_model_paths(data_dir), output_dir
    )


def multi_step_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's close for the next five trading days by running the saved model autoregressively."""
    forecaster = Forecaster.load(spark, *stored_model_paths(data_dir))
    return forecaster.days_ahead(
        forecaster.latest_rows(panel(spark, data_dir)), FORECAST_HORIZON_DAYS
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every historical day with the saved model, returning the predicted and actual close."""
    scored_df = Forecaster.load(spark, *stored_model_paths(data_dir)).score(
        complete_rows(spark, data_dir), in_order=True
    )
    return scored_df.select(
        *BAR_KEY, "close", "predicted_close", "actual_scaled", "predicted_scaled"
    )


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's error metrics and loss over all history in scaled units, per ticker and overall."""
    return metrics_by_ticker(
        score_history(spark, data_dir), "actual_scaled", "predicted_scaled"
    )


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each ticker only when the saved model predicts a rise, compared with buy-and-hold."""
    forecaster = Forecaster.load(spark, *stored_model_paths(data_dir))
    return backtest_signals(
        forecaster.score(with_last_close(complete_rows(spark, data_dir)), in_order=True)
    )


def forecast_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three daily forecasts on point-in-time data and reconcile them with the actual next closes."""
    forecaster = Forecaster.load(spark, *stored_model_paths(data_dir))
    ledger = ForecastLedger(
        spark,
        create_scratch_dir(spark, "ledger"),
        load_scorer(spark, data_dir),
        forecaster,
    )
    input_dfs = [
        read_input(spark, data_dir, name)
        for name in ("price_bars", "forum_posts", "forum_comments")
    ]
    for as_of in LEDGER_DAYS:
        ledger.run(as_of, *input_dfs)
    return ledger.settle(input_dfs[0])


def last_value_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the naive baseline (tomorrow's close equals today's), per ticker and overall."""
    closes = with_last_close(bars(spark, data_dir).filter("close IS NOT NULL"))
    return metrics_by_ticker(closes, "close", "last_close").drop("huber")


def scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report by year which features drift outside the saved scaler's range, a sign that the model needs retraining."""
    return Scaler.load(spark, table_path(data_dir, "scaler_ranges")).drift(
        complete_rows(spark, data_dir)
    )


def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for 50 epochs and return each epoch's losses and learning rate, flagging the one whose weights are kept."""
    dataset = training.prepare_dataset(spark, panel(spark, data_dir))
    return training.train_forecaster(dataset, create_scratch_dir(spark, "model"))


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new forecaster and return its test metrics, per ticker and overall."""
    return training.train_and_evaluate(
        spark, panel(spark, data_dir), create_scratch_dir(spark, "model")
    )


def train_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forecaster on a chronological split and compare its error metrics with the last-value baseline."""
    return training.train_by_time(
        spark, panel(spark, data_dir), create_scratch_dir(spark, "model")
    )


def fine_tune_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the saved model for ten epochs and report the metrics before and after, and which version is kept."""
    base_forecaster = Forecaster.load(spark, *stored_model_paths(data_dir))
    return fine_tune(
        spark,
        panel(spark, data_dir),
        base_forecaster,
        create_scratch_dir(spark, "model"),
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a four-fold walk-forward backtest and return the out-of-sample error metrics, per fold and overall."""
    return experiments.walk_forward(
        spark, panel(spark, data_dir), create_scratch_dir(spark, "folds")
    )


def tune_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four configurations of window, batch size and learning rate by validation loss, and test the best."""
    return experiments.tune_forecaster(
        spark, panel(spark, data_dir), create_scratch_dir(spark, "candidates")
    )


def sentiment_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test metrics of forecasters trained with and without sentiment features."""
    return training.compare_without_sentiment(
        spark, panel(spark, data_dir), create_scratch_dir(spark, "models")
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every pipeline stage from ingestion through training and return the new forecasts."""
    return refresh.full_refresh(
        spark, data_dir, AS_OF, create_scratch_dir(spark, "refresh")
    )
