"""Correlation matrix of a DataFrame's columns, using pairwise-complete observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tickertone.functions.statistics import correlation_from_moments
from tickertone.operators.moments import pair_moments
from tickertone.operators.profile import numeric_columns
from tickertone.schemas import quoted


def correlation_matrix(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute Pearson's r for every ordered pair of columns (default: all numeric); null if either is constant."""
    column_names = numeric_columns(df) if columns is None else list(columns)
    return correlation_matrix_from_moments(
        pair_moments(df.selectExpr(*map(quoted, column_names))), column_names
    )


def correlation_matrix_from_moments(
    moments_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute :func:`correlation_matrix` for the given columns from precomputed ``pair_moments``."""
    off_diagonal = correlation_from_moments(
        col("joint"), col("spread_x"), col("spread_y")
    )
    coefficient = when(expr("column_x = column_y"), 1.0).otherwise(off_diagonal)
    correlation = when(expr("low_x < high_x AND low_y < high_y"), coefficient).alias(
        "correlation"
    )
    selected_df = moments_df.filter(
        col("column_x").isin(*columns) & col("column_y").isin(*columns)
    )
    return selected_df.select("column_x", "column_y", "n", correlation)
