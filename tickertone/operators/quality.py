"""Data quality checks for the raw feeds and the join between them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    trunc,
    xxhash64,
)

from tickertone.functions.dates import epoch_to_day, utc_day
from tickertone.functions.numbers import finite_or_null
from tickertone.operators.bars import daily_bars, normalize_deliveries, first_deliveries
from tickertone.operators.panel import join_sentiment
from tickertone.operators.rows import union_all
from tickertone.operators.series import BY_TICKER
from tickertone.operators.threads import distinct_posts

LATE_AFTER_HOURS = 48

# 2 ** 14 registers give a standard error of 0.8%, so a 5% tolerance is more than six standard errors.
_HLL_LG_CONFIG_K = 14


def bar_quality(
    raw_bars: DataFrame, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Count, per ticker, duplicate and conflicting days and rows with nulls, bad ranges, zero volume or late arrival."""
    checks = {
        "missing_rows": "open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL",
        "range_errors": "high < low OR open > high OR open < low OR close > high OR close < low",
        "zero_volume": "volume = 0",
        "late_rows": f"loaded_at > bar_time + INTERVAL {late_after_hours:d} HOURS",
    }
    daily_counts = (
        raw_bars.withColumns(
            {
                name: finite_or_null(col(name))
                for name in ("open", "high", "low", "close")
            }
        )
        .groupBy("ticker", utc_day(col("bar_time")))
        .agg(
            expr("count(*) AS deliveries"),
            expr("min(close) < max(close) AS conflicting"),
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in checks.items()
            ),
        )
    )
    return daily_counts.groupBy("ticker").agg(
        expr("sum(deliveries) AS deliveries"),
        expr("count(*) AS days"),
        expr("count_if(deliveries > 1) AS repeated_days"),
        expr("count_if(conflicting) AS conflicting_days"),
        *(expr(f"sum({name}) AS {name}") for name in checks),
    )


def ticker_coverage(raw_bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the date range and longest gap in days for every ticker that has bars or is on the watchlist."""
    date_ranges = (
        daily_bars(raw_bars)
        .withColumn("gap", expr(f"datediff(date, lag(date) {BY_TICKER.over})"))
        .groupBy("ticker")
        .agg(
            expr("count(*) AS days"),
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("max(gap) AS longest_gap"),
        )
    )
    watched_tickers = watchlist.selectExpr("ticker", "true AS watched")
    return watched_tickers.join(date_ranges, "ticker", "full").fillna(
        {"watched": False, "days": 0}
    )


def reconcile_join(raw_bars: DataFrame, posts: DataFrame) -> DataFrame:
    """Return one row of counts before and after the sentiment join, including posts kept by the first-channel rule."""
    daily_counts = (
        distinct_posts(posts)
        .groupBy("date", "channel")
        .agg(expr("count(*) AS posts"))
        .groupBy("date")
        .agg(
            expr("sum(posts) AS posts"),
            expr("count(*) AS channels"),
            expr("min_by(posts, channel) AS kept"),
        )
    )
    bars = first_deliveries(normalize_deliveries(raw_bars))
    ticker_counts = bars.groupBy("ticker").agg(
        expr("sum(deliveries) AS deliveries"), expr("count(*) AS days")
    )
    counts = union_all(
        [
            ticker_counts.selectExpr(
                "sum(deliveries) AS raw_bars",
                "sum(days) AS prepared_bars",
                "count(*) AS tickers",
            ),
            daily_counts.selectExpr(
                "sum(posts) AS posts",
                "sum(channels) AS sentiment_rows",
                "count(*) AS sentiment_dates",
                "sum(kept) AS posts_kept",
            ),
            join_sentiment(bars, daily_counts.select("date")).selectExpr(
                "count(*) AS joined_rows",
                "count_if(age_days = 0) AS same_day",
                "count_if(age_days > 0) AS older_day",
                "count_if(age_days IS NULL) AS unmatched",
            ),
        ]
    )
    summary = counts.selectExpr(
        *(f"coalesce(max({name}), 0) AS {name}" for name in counts.columns)
    )
    return summary.withColumn("rows_match", expr("joined_rows = prepared_bars"))


def monthly_coverage(
    raw_bars: DataFrame, posts: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return the exact raw row count and approximate distinct tickers, posts, comments and threads per UTC month.

    Only fixed-size HyperLogLog sketches are shuffled, one per month and task.
    """
    created_date = epoch_to_day(col("created_utc"))
    feeds = [
        (raw_bars, utc_day(col("bar_time")), {"tickers": "ticker"}),
        (posts, created_date, {"posts": "post_id"}),
        (comments, created_date, {"comments": "comment_id", "threads": "post_id"}),
    ]
    monthly_counts = union_all(
        [
            df.groupBy(trunc(date_col, "month").alias("month")).agg(
                expr("count(*) AS raw_rows"),
                *(
                    _estimate_distinct_count(column).alias(name)
                    for name, column in distinct_cols.items()
                ),
            )
            for df, date_col, distinct_cols in feeds
        ]
    )
    totals = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in monthly_counts.columns
        if name != "month"
    )
    return monthly_counts.groupBy("month").agg(*totals)


def _estimate_distinct_count(column: str) -> Column:
    sketch = hll_sketch_agg(xxhash64(column), _HLL_LG_CONFIG_K)
    # Self-union for determinism: an unmerged sketch's estimate depends on input order, a merged one's only on its registers.
    return hll_sketch_estimate(hll_union(sketch, sketch))
