"""Queries that evaluate the predictive value of forum data and the neural network forecaster."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.models import importance
from tickertone.models.forecaster import Forecaster
from tickertone.operators import studies
from tickertone.operators.bars import session_bars
from tickertone.plans import experiments
from tickertone.plans.forecast import stored_model_paths
from tickertone.queries.forecasting import complete_rows
from tickertone.queries.panel import panel
from tickertone.queries.sentiment import ticker_daily_sentiment
from tickertone.schemas import SENTIMENT_MEASURES
from tickertone.sources.tables import read_input
from tickertone.workspace import create_scratch_dir


def sentiment_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-correlate each ticker's returns with its own sentiment at lags of -5 to +5 sessions."""
    sessions = session_bars(read_input(spark, data_dir, "price_bars"))
    return studies.lead_lag_correlations(
        sessions, ticker_daily_sentiment(spark, data_dir)
    )


def sentiment_granger_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each ticker's sentiment Granger-causes its returns, using two session lags."""
    sessions = session_bars(read_input(spark, data_dir, "price_bars"))
    return studies.granger_test(sessions, ticker_daily_sentiment(spark, data_dir))


def mention_spike_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a company's mentions triple, with its excess return over the market before, on and after each."""
    mention_inputs = (
        read_input(spark, data_dir, name)
        for name in ("forum_posts", "forum_comments", "watchlist")
    )
    spikes = studies.mention_spikes(studies.daily_mentions(*mention_inputs))
    return studies.with_excess_returns(
        spikes, session_bars(read_input(spark, data_dir, "price_bars"))
    )


def arima_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA(5, 1, 0) per ticker and compare its errors with a last-value forecast on the network's test dates."""
    return experiments.arima_baseline(
        spark, panel(spark, data_dir), create_scratch_dir(spark, "arima")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the saved forecaster's errors on the full history, masking each feature and then all sentiment."""
    forecaster = Forecaster.load(spark, *stored_model_paths(data_dir))
    feature_groups = {name: [name] for name in forecaster.scaler.features} | {
        "(sentiment)": list(SENTIMENT_MEASURES)
    }
    return importance.feature_importance(
        forecaster, complete_rows(spark, data_dir), feature_groups
    )
