"""Lead-lag analysis of sentiment and prices: lagged correlations, Granger causality tests and mention spikes.

A *session* is a ticker's trading day. Posts on non-trading days are attributed to the next session.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count_distinct,
    expr,
    inline,
    regr_count,
)

from tickertone.functions.dates import epoch_to_day
from tickertone.functions.statistics import correlation
from tickertone.operators.asof import asof_join
from tickertone.operators.bars import with_returns
from tickertone.operators.keywords import find_keyword_matches
from tickertone.operators.regression import f_test, residual_sums_of_squares
from tickertone.operators.series import BY_SESSION
from tickertone.schemas import BAR_KEY

EVENT_WINDOW_SESSIONS = 5
GRANGER_LAGS = 2
BASELINE_DAYS = 30
SPIKE_FACTOR = 3
MIN_MENTIONS = 3


def with_session_sentiment(sessions: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Return each session's ``day_return`` with the ``positive`` and ``total`` post counts for its ticker.

    ``sentiment`` has one row per ticker and date. Each session aggregates the days since the previous session, so the
    first session has null counts.
    """
    # Derive per-session counts by differencing the cumulative counts of consecutive sessions.
    count_cols = ("positive", "total")
    cumulative_exprs = (
        f"sum(count_{name}) OVER (PARTITION BY ticker ORDER BY date) AS {name}"
        for name in count_cols
    )
    closes = sessions.select("ticker", "trade_date", "close")
    joined_df = asof_join(
        closes,
        sentiment.selectExpr(*BAR_KEY, *cumulative_exprs),
        col("trade_date"),
        "date",
        ["ticker"],
    )
    diff_exprs = (
        f"{name} - lag({name}) {BY_SESSION.over} AS {name}" for name in count_cols
    )
    return with_returns(joined_df.fillna(0, list(count_cols))).selectExpr(
        "ticker", "trade_date", "day_return", *diff_exprs
    )


def granger_test(
    sessions: DataFrame, sentiment: DataFrame, lags: int = GRANGER_LAGS
) -> DataFrame:
    """Test per ticker whether sentiment in the last ``lags`` sessions predicts returns better than past returns alone.

    A lagged correlation can't establish this, because sentiment that merely reflects a price trend also precedes later
    returns. The sentiment regressors are the positive and total post counts. ``r2_own`` and ``r2_with_talk`` are the
    R-squared of the restricted and unrestricted regressions over the same ``n`` sessions. ``p_value`` comes from the
    F-test and is not corrected for multiple comparisons, so 5% of tickers fall below 0.05 by chance. Results are null
    where a regression has no unique solution, such as for a ticker without posts.
    """
    if lags < 1:
        raise ValueError("The test needs at least one earlier session.")
    lagged_cols = {
        name: {
            f"{name}_{lag}": expr(f"lag({name}, {lag}) {BY_SESSION.over}")
            for lag in range(1, lags + 1)
        }
        for name in ("day_return", "positive", "total")
    }
    return_lags = lagged_cols["day_return"]
    sentiment_lags = lagged_cols["positive"] | lagged_cols["total"]
    samples = with_session_sentiment(sessions, sentiment).withColumns(
        return_lags | sentiment_lags
    )
    rss_df = residual_sums_of_squares(
        samples,
        ["ticker"],
        "day_return",
        {"mean": ["1"], "own": [*return_lags], "with_talk": [*sentiment_lags]},
    )
    r2_cols = (
        expr(f"1 - try_divide({name}, mean) AS r2_{name}")
        for name in ("own", "with_talk")
    )
    residual_dof = col("n") - 1 - len(return_lags) - len(sentiment_lags)
    return rss_df.select(
        "ticker",
        "n",
        *r2_cols,
        *f_test(col("own"), col("with_talk"), len(sentiment_lags), residual_dof),
    )


def lead_lag_correlations(
    sessions: DataFrame, sentiment: DataFrame, max_lag: int = EVENT_WINDOW_SESSIONS
) -> DataFrame:
    """Correlate each ticker's returns with its sentiment ``lag_sessions`` sessions later, for each lag.

    Sentiment comes from :func:`with_session_sentiment`. A session without posts has an activity of 0 and a null ratio.
    Negative lags mean that sentiment precedes the return.
    """
    sentiment_expr = (
        "struct(try_divide(positive, total) AS ratio, total AS activity) AS talk"
    )
    session_sentiment = with_session_sentiment(sessions, sentiment).selectExpr(
        "*", sentiment_expr
    )
    lag_exprs = (
        f"struct({lag} AS lag_sessions, lead(talk, {lag}) {BY_SESSION.over} AS talk)"
        for lag in range(-max_lag, max_lag + 1)
    )
    lagged_df = session_sentiment.selectExpr(
        "ticker", "day_return", f"array({', '.join(lag_exprs)}) AS lags"
    )
    agg_exprs = (
        agg_expr.alias(f"{prefix}_{name}")
        for name in ("ratio", "activity")
        for prefix, agg_expr in (
            ("n", regr_count("day_return", name)),
            ("corr", correlation("day_return", name)),
        )
    )
    exploded_df = lagged_df.select("ticker", "day_return", inline("lags")).select(
        "*", "talk.*"
    )
    return exploded_df.groupBy("ticker", "lag_sessions").agg(*agg_exprs)


def daily_mentions(
    posts: DataFrame, comments: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Count ``mentions`` per watchlist ticker and UTC day: the distinct posts and comments that name the company."""
    texts = posts.selectExpr(
        "true AS is_post",
        "post_id AS id",
        "created_utc",
        "concat_ws(' ', title, body) AS text",
    )
    texts = texts.union(
        comments.selectExpr("false", "comment_id", "created_utc", "body")
    )
    matches = find_keyword_matches(
        texts.withColumn("date", epoch_to_day(col("created_utc"))),
        col("text"),
        watchlist,
    )
    return matches.groupBy(*BAR_KEY).agg(
        count_distinct("is_post", "id").alias("mentions")
    )


def mention_spikes(
    mentions: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    factor: int = SPIKE_FACTOR,
    min_mentions: int = MIN_MENTIONS,
) -> DataFrame:
    """Return the days with at least ``min_mentions`` mentions and more than ``factor`` times the ``baseline``.

    The baseline is the mean daily mention count over the preceding ``baseline_days`` days.
    """
    window_spec = f"PARTITION BY ticker ORDER BY unix_date(date) RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING"
    windowed_df = mentions.withColumn(
        "earlier", expr(f"coalesce(sum(mentions) OVER ({window_spec}), 0)")
    )
    spikes = windowed_df.filter(
        f"mentions >= {min_mentions} AND mentions * {baseline_days} > earlier * {factor}"
    )
    return spikes.selectExpr(
        *BAR_KEY, "mentions", f"earlier / {baseline_days} AS baseline"
    )


def with_excess_returns(
    events: DataFrame, sessions: DataFrame, window_size: int = EVENT_WINDOW_SESSIONS
) -> DataFrame:
    """Match each event to its ticker's session, ``event_date``, and add the excess returns over the market around it.

    The market return is the mean return of all tickers on that day. ``excess_before`` and ``excess_after`` each sum
    ``window_size`` sessions and are null if any return is missing. Events outside a ticker's history match no session.
    """
    returns = with_returns(sessions.select("ticker", "trade_date", "close"))
    # At most one row per calendar day, so broadcast it and keep the sessions partitioned by ticker.
    market_returns = returns.groupBy("trade_date").agg(
        avg("day_return").alias("market")
    )
    excess_returns = returns.join(
        broadcast(market_returns), "trade_date", "left"
    ).withColumn("excess", expr("day_return - market"))
    before_expr, after_expr = (
        " + ".join(
            f"{shift_fn}(excess, {offset}) {BY_SESSION.over}"
            for offset in range(1, window_size + 1)
        )
        for shift_fn in ("lag", "lead")
    )
    outcome_fields = f"trade_date AS event_date, {before_expr} AS excess_before, excess AS excess_event, {after_expr} AS excess_after"
    outcomes = excess_returns.selectExpr(
        "ticker",
        "trade_date",
        f"IF(row_number() {BY_SESSION.over} > 1, struct({outcome_fields}), NULL) AS outcome",
    )
    matched_df = asof_join(
        events, outcomes, col("date"), "trade_date", ["ticker"], forward=True
    )
    return matched_df.select(*events.columns, "outcome.*")
