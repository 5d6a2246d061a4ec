"""Back-adjustment of bars for splits and dividends, so that corporate actions don't look like price drops."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    last,
    lit,
    product,
    try_divide,
)

from tickertone.operators.series import BY_SESSION

PRICE_COLUMNS = ("open", "high", "low", "close")
ADJUSTED_BAR_COLUMNS = (
    "ticker",
    "trade_date",
    "price_factor",
    "volume_factor",
    *PRICE_COLUMNS,
    "volume",
)

# Adjusted closes within this relative tolerance are treated as equal; the difference is rounding error.
ADJUSTMENT_TOLERANCE = 1e-9


def adjust_bars(sessions_df: DataFrame) -> DataFrame:
    """Multiply each session's prices and volume by the cumulative factors of its ticker's later splits and dividends.

    A split applies if its ratio is positive. A dividend applies as a fraction of the last non-null prior close, if
    that fraction is strictly between 0 and 1. The last session is unchanged, and nulls are preserved.
    """
    earlier_window, later_window = (
        Window.partitionBy(*BY_SESSION.keys)
        .orderBy(sort_fn(BY_SESSION.order))
        .rowsBetween(Window.unboundedPreceding, -1)
        for sort_fn in (asc, desc)
    )
    split_ratio = expr("IF(stock_splits > 0, stock_splits, 1)")
    dividend_yield = try_divide(
        col("dividends") * split_ratio,
        last("close", ignorenulls=True).over(earlier_window),
    )
    valid_yield = expr("IF(dividends > 0 AND share > 0 AND share < 1, share, 0)")
    factors = {
        name: coalesce(product(session_factor).over(later_window), lit(1.0))
        for name, session_factor in (
            ("price_factor", (1 - valid_yield) / split_ratio),
            ("volume_factor", split_ratio),
        )
    }
    adjusted_cols = {name: col(name) * col("price_factor") for name in PRICE_COLUMNS}
    adjusted_cols["volume"] = col("volume") * col("volume_factor")
    return (
        sessions_df.withColumn("share", dividend_yield)
        .withColumns(factors)
        .withColumns(adjusted_cols)
        .select(*ADJUSTED_BAR_COLUMNS)
    )
