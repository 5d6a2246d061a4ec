"""Per-column data profiling. Numeric values must be finite or null, as they are after ``conform_to_schema``."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, lit
from pyspark.sql.types import DateType, NumericType

from tickertone.operators.moments import cast_to_doubles, pair_moments
from tickertone.operators.quantiles import Bracket, exact_quantiles
from tickertone.schemas import quoted

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_STATISTICS = ("mean_value", "std_dev", "min_value", *QUARTILES, "max_value")
_DESCRIBE_SCHEMA = pa.schema(
    [
        ("column_name", pa.string()),
        ("n", pa.int64()),
        *((s, pa.float64()) for s in _STATISTICS),
    ]
)


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def _aggregate_per_column(df: DataFrame, **statistics: str) -> DataFrame:
    """Return one row per column in a single pass. Each statistic is a SQL aggregate with ``{0}`` for the column."""
    structs = (
        "struct("
        + ", ".join(
            f"{sql.format(quoted(column))} AS {name}"
            for name, sql in statistics.items()
        )
        + ")"
        for column in df.columns
    )
    exploded = df.selectExpr(f"array({', '.join(structs)}) AS all").selectExpr(
        "posexplode(all) AS (column_pos, one)"
    )
    return exploded.select(
        lit(df.columns)[col("column_pos")].alias("column_name"), "one.*"
    )


def missing_value_report(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, and non-null and missing counts."""
    return _format_missing_value_report(
        df, _aggregate_per_column(df, n="count({0})", n_rows="count(*)")
    )


def missing_value_report_from_moments(moments: DataFrame, df: DataFrame) -> DataFrame:
    """Build the :func:`missing_value_report` of ``df`` from its ``pair_moments``, without scanning it."""
    return _format_missing_value_report(
        df,
        moments.filter("column_x = column_y").withColumnRenamed(
            "column_x", "column_name"
        ),
    )


def _format_missing_value_report(df: DataFrame, counts: DataFrame) -> DataFrame:
    position = array_position(lit(df.columns), col("column_name")).cast("int") - 1
    return counts.select(
        "column_name",
        position.alias("column_pos"),
        lit([dtype for _, dtype in df.dtypes])[position].alias("data_type"),
        expr("n AS non_null"),
        expr("n_rows - n AS missing_count"),
        expr("try_divide(100D * (n_rows - n), n_rows) AS missing_percent"),
    )


def describe(df: DataFrame, moments: DataFrame | None = None) -> DataFrame:
    """Compute the exact count, mean, sample standard deviation, min, max and quartiles of numeric and date columns.

    Dates are treated as days since 1970 and have no standard deviation. ``df`` is scanned once for its
    ``pair_moments``, unless they are provided, and several times for the quartiles, so it should be materialized.
    """
    date_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DateType)
    ]
    numeric_df = cast_to_doubles(
        df.selectExpr(*map(quoted, [*date_cols, *numeric_columns(df)]))
    )
    univariate = (pair_moments(numeric_df) if moments is None else moments).filter(
        "column_x = column_y"
    )
    std_dev_expr = "IF(n > 1, sqrt(spread_x / (n - 1)), NULL) AS std_dev"
    stat_exprs = (
        "column_x",
        "n",
        "mean_x AS mean_value",
        std_dev_expr,
        "low_x AS min_value",
        "high_x AS max_value",
    )
    summaries = {
        row.column_x: row.asDict()
        for row in univariate.selectExpr(*stat_exprs).collect()
    }
    rows = [{"column_name": name, **summaries[name]} for name in numeric_df.columns]
    brackets = [
        Bracket(row["column_name"], row["min_value"], row["max_value"], row["n"])
        for row in rows
        if row["n"]
    ]
    quartiles = exact_quantiles(numeric_df, brackets, list(QUARTILES.values()))
    for row in rows:
        row.update(zip(QUARTILES, quartiles.get(row["column_name"], ())))
        if row["column_name"] in date_cols:
            row["std_dev"] = None
    return df.sparkSession.createDataFrame(pa.Table.from_pylist(rows, _DESCRIBE_SCHEMA))


def approximate_quartiles(df: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute the exact count, min and max and the approximate quartiles of the numeric columns in a single pass."""
    probabilities = ", ".join(map(str, QUARTILES.values()))
    stats = _aggregate_per_column(
        cast_to_doubles(df.selectExpr(*map(quoted, numeric_columns(df)))),
        n="count({0})",
        min_value="min({0})",
        quartiles=f"percentile_approx({{0}}, array({probabilities}), {int(1 / rank_error)})",
        max_value="max({0})",
    )
    quartile_exprs = (f"quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES))
    return stats.selectExpr(
        "column_name", "n", "min_value", *quartile_exprs, "max_value"
    )
