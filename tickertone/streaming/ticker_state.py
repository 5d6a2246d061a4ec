"""Per-ticker state for bar streams, stored as one row per ticker whose ``tail`` holds its most recent bars.

A bar is accepted if its date is later than that of every bar previously received for its ticker. Indicators use the
same logic as the batch job, resumed from the stored ``tail``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from tickertone.operators.bars import first_deliveries
from tickertone.operators.indicators import RUNNING_STATE_SCHEMA, resume_indicators
from tickertone.operators.rows import union_all
from tickertone.operators.series import BY_TICKER
from tickertone.schemas import RAW_BARS

# Fields required for each bar in a ticker's tail.
TICKER_STATE_SCHEMA = {"date": "date", "close": "double", **RUNNING_STATE_SCHEMA}


def get_accepted_bars(incoming_bars: DataFrame, tails: DataFrame) -> DataFrame:
    """Return the incoming bars that extend their ticker's history, with their indicators and running state.

    Only the first bar for a date can qualify, and duplicates are combined map-side before any shuffle. Even a heavily
    skewed ticker therefore reaches its task with at most one row per calendar day.
    """
    lookback_bars = tails.select("ticker", inline("tail")).selectExpr(
        "ticker", *TICKER_STATE_SCHEMA, "true AS is_lead_in"
    )
    bars = union_all([first_deliveries(incoming_bars).select(*RAW_BARS), lookback_bars])
    preceding_window = "OVER (PARTITION BY ticker ORDER BY bar_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_late_flag = bars.withColumn(
        "outrun", expr(f"date <= max(date) {preceding_window}")
    )
    return resume_indicators(
        with_late_flag.filter("is_lead_in OR outrun IS NOT TRUE").drop("outrun"),
        BY_TICKER,
    )
