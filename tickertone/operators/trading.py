"""Backtesting of a trading strategy based on the forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickertone.operators.series import BY_TICKER


def backtest_signals(scored_df: DataFrame) -> DataFrame:
    """Backtest holding each ticker only on days with a predicted rise, against a buy-and-hold benchmark.

    ``scored_df`` has each day's ``close``, ``last_close`` and ``predicted_close``. Days are skipped unless both actual
    prices are positive. The strategy is long-only and ignores transaction costs. Growth is a multiplicative factor, and
    ``max_drawdown`` is the largest peak-to-trough decline as a fraction of the peak, counting initial equity as a peak.
    """
    daily_returns = scored_df.filter("close > 0 AND last_close > 0").selectExpr(
        "*",
        "predicted_close > last_close AS is_held",
        "ln(close) - ln(last_close) AS log_return",
    )
    equity_curve = daily_returns.withColumn(
        "log_wealth", expr(f"sum(IF(is_held, log_return, 0D)) {BY_TICKER.so_far}")
    )
    drawdowns = equity_curve.withColumn(
        "log_fall",
        expr(f"log_wealth - greatest(max(log_wealth) {BY_TICKER.so_far}, 0D)"),
    )
    return drawdowns.groupBy("ticker").agg(
        expr("count(*) AS n"),
        expr("count_if(is_held) AS held"),
        expr("count_if(is_held = (close > last_close)) AS hits"),
        expr("exp(max_by(log_wealth, date)) AS strategy_growth"),
        expr("exp(sum(log_return)) AS hold_growth"),
        expr("1 - exp(min(log_fall)) AS max_drawdown"),
    )
