"""Export the processed tables as CSV for downstream tools."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from tickertone.operators.rows import union_all
from tickertone.plans.collect import export_csv
from tickertone.schemas import (
    CLEANED_POSTS,
    DAILY_SENTIMENT,
    CSV_HEADERS,
    INDICATORS,
    PANEL,
    Schema,
    quoted,
)
from tickertone.sources.csv import read_headers
from tickertone.sources.inputs import open_source
from tickertone.sources.ordered import read_in_order
from tickertone.sources.tables import Source, conform_to_schema
from tickertone.workspace import run_concurrently

_PROCESSED_SCHEMAS = {
    "indicators": INDICATORS,
    "posts": CLEANED_POSTS,
    "sentiment": DAILY_SENTIMENT,
    "panel": PANEL,
}
_ORIGINAL_LAYOUT_SCHEMAS = {
    **_PROCESSED_SCHEMAS,
    "posts": {
        name: dtype for name, dtype in CLEANED_POSTS.items() if name != "post_id"
    },
    "forecasts": {"ticker": "string", "next_day_close": "double"},
}
_SORT_KEYS = {"sentiment": ("date", "channel"), "panel": ("ticker", "date")}

# The SQL expression summed for a column's control total, by data type. Integers are summed exactly.
_CONTROL_TOTAL_EXPRS = {
    "double": "abs({})",
    "bigint": "abs(CAST({} AS decimal(20)))",
    "string": "octet_length({})",
    "date": "unix_date({})",
    "timestamp_ntz": "CAST(timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {}) AS decimal(20))",
}


def export_processed(
    spark: SparkSession,
    indicators: Source,
    posts: Source,
    sentiment: Source,
    panel: Source,
    folder: str,
) -> DataFrame:
    """Overwrite one CSV folder per table, and return the :func:`control_totals` of the written files.

    ``posts`` are the cleaned posts. The panel is sorted by ticker and date, and the sentiment by date and channel.
    """
    sources = {
        "indicators": indicators,
        "posts": posts,
        "sentiment": sentiment,
        "panel": panel,
    }
    return _export_tables(spark, sources, _PROCESSED_SCHEMAS, {}, folder).drop(
        "position"
    )


def export_original_layout(
    spark: SparkSession,
    indicators: Source,
    posts: Source,
    sentiment: Source,
    panel: Source,
    forecasts: Source,
    folder: str,
) -> DataFrame:
    """Like :func:`export_processed`, plus forecasts, for consumers that expect headers like ``Date`` and ``subreddit``.

    The control totals identify each column by its ``position`` and ``heading`` in the written files.
    """
    sources = {
        "indicators": indicators,
        "posts": posts,
        "sentiment": sentiment,
        "panel": panel,
        "forecasts": forecasts,
    }
    return _export_tables(
        spark, sources, _ORIGINAL_LAYOUT_SCHEMAS, CSV_HEADERS, folder
    ).withColumnRenamed("column_name", "heading")


def _export_tables(
    spark: SparkSession,
    sources: dict[str, Source],
    schemas: dict[str, Schema],
    headings: dict[str, str],
    folder: str,
) -> DataFrame:
    def export_table(name: str) -> DataFrame:
        if name in _SORT_KEYS:
            df = read_in_order(spark, sources[name], schemas[name], _SORT_KEYS[name])
        else:
            df = conform_to_schema(
                open_source(
                    spark, sources[name], schemas[name], multi_line=name == "posts"
                ),
                schemas[name],
            )
        stored_df = export_csv(
            df.toDF(*map(headings.get, df.columns, df.columns)), f"{folder}/{name}"
        )
        totals = control_totals(
            stored_df.toDF(*read_headers(spark, f"{folder}/{name}"))
        )
        return totals.select(lit(name).alias("table_name"), "*")

    return union_all(
        run_concurrently(spark, *(partial(export_table, name) for name in sources))
    )


def control_totals(rows: DataFrame) -> DataFrame:
    """Return each column's ``position``, ``n_rows``, ``missing`` count and ``total``, for downstream reconciliation.

    The total sums absolute values for numbers, UTF-8 byte lengths for strings, and days or seconds since the Unix epoch
    for dates or timestamps.
    """
    stats_exprs = (
        f"""struct({position} AS position, '{name}' AS column_name,
                   count(*) AS n_rows, count(*) - count({quoted(name)}) AS missing,
                   coalesce(double(sum({_CONTROL_TOTAL_EXPRS[dtype].format(quoted(name))})), 0D) AS total)"""
        for position, (name, dtype) in enumerate(rows.dtypes, 1)
    )
    return rows.selectExpr(f"array({', '.join(stats_exprs)}) AS columns").select(
        inline("columns")
    )
