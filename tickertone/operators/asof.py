"""As-of joins on dates, implemented with equi-joins and window functions to avoid a quadratic inequality join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, broadcast, desc_nulls_first, last, lit

from tickertone.schemas import quoted


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_date: Column,
    right_date: str,
    by: Sequence[str] = (),
    dates_df: DataFrame | None = None,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row dated on or before ``left_date``, or to nulls if there is none.

    Each left row appears exactly once in the result. ``right`` must be unique by date, or by ``by`` key and date, and
    share no other column name with ``left``. For a strictly earlier match, pass the previous day as ``left_date``.
    With ``forward``, the match is the earliest right row on or after that date.

    Without ``by``, ``left`` is scanned a second time for its dates. Pass ``dates_df`` to read them from a cheaper
    DataFrame that contains them all.
    """
    dated_df = left.withColumn("asof_date", left_date)
    if (
        dict(dated_df.dtypes)["asof_date"] != "date"
        or dict(right.dtypes)[right_date] != "date"
    ):
        raise TypeError("An as-of join needs a date on both sides.")
    # Pack the right columns into one struct so that nulls in the matched row aren't filled from an older row.
    payload = ", ".join(quoted(name) for name in right.columns if name not in by)
    candidates_df = right.dropna(subset=[right_date, *by]).selectExpr(
        *map(quoted, by),
        f"{quoted(right_date)} AS asof_date",
        f"struct({payload}) AS asof_match",
    )
    if by:
        matched_df = _union_and_forward_fill(dated_df, candidates_df, by, forward)
    else:
        # Match each distinct date once and broadcast the result. With one row per calendar day, the lookup is small
        # however large the left side is, so that side avoids a shuffle, keeps its order, and is immune to date skew.
        distinct_dates_df = (
            (left if dates_df is None else dates_df)
            .select(left_date.alias("asof_date"))
            .distinct()
        )
        matched_df = dated_df.join(
            broadcast(
                _union_and_forward_fill(distinct_dates_df, candidates_df, by, forward)
            ),
            "asof_date",
            "left",
        )
    return matched_df.selectExpr(*map(quoted, left.columns), "asof_match.*")


def _union_and_forward_fill(
    df: DataFrame, candidates_df: DataFrame, by: Sequence[str], descending: bool
) -> DataFrame:
    """Union both sides, order by date with candidates first on ties, and forward-fill candidates onto ``df`` rows."""
    union_df = df.withColumn("asof_wanted", lit(True)).unionByName(
        candidates_df, allowMissingColumns=True
    )
    date_order = desc_nulls_first("asof_date") if descending else asc("asof_date")
    window = (
        Window.partitionBy(*by)
        .orderBy(date_order, "asof_wanted")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_match = last("asof_match", ignorenulls=True).over(window)
    return (
        union_df.withColumn("asof_match", last_match)
        .filter("asof_wanted")
        .drop("asof_wanted")
    )
