"""Report jobs: write the tables used by the exploratory report and the sentiment charts."""

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tickertone.operators.bootstrap import mean_bands, trend_band
from tickertone.operators.correlation import correlation_matrix_from_moments
from tickertone.operators.moments import pair_moments
from tickertone.operators.profile import (
    QUARTILES,
    describe,
    missing_value_report_from_moments,
    numeric_columns,
)
from tickertone.operators.rows import union_all
from tickertone.operators.trends import (
    MEAN_COLUMN_ALIASES,
    CORRELATION_COLUMN_ALIASES,
    TREND_MEASURES,
    daily_means,
    mean_rolling_correlations,
    overlay_series,
    rolling_correlations,
    trend_lines_from_moments,
)
from tickertone.plans.panel import read_panel
from tickertone.schemas import BAR_KEY, SENTIMENT_MEASURES
from tickertone.sources.csv import read_csv, write_csv
from tickertone.sources.tables import Source, write_table
from tickertone.workspace import materialize, run_concurrently


def write_report(
    spark: SparkSession, source: Source, folder: str
) -> dict[str, DataFrame]:
    """Profile a stored panel, write one table per report section under ``folder``, and return the tables by name.

    Missing counts, moments, correlations and trends share one scan. Only the exact quartiles and the two daily series
    rescan the panel, each reading just the columns it needs. A series or trend is skipped if its column is missing.
    """
    panel = read_panel(spark, source)
    columns = set(panel.columns)

    def write_section(name: str, df: DataFrame) -> dict[str, DataFrame]:
        return {name: write_table(df, f"{folder}/{name}")}

    def write_series(name: str, daily_series: DataFrame) -> dict[str, DataFrame]:
        # One row per calendar day, so the series is small enough to sort in a single partition.
        return write_section(
            name, daily_series.repartition(1).sortWithinPartitions("date")
        )

    def write_column_report(report: DataFrame) -> dict[str, DataFrame]:
        write_csv(report.sortWithinPartitions("column_pos"), f"{folder}/columns")
        return {"columns": read_csv(spark, f"{folder}/columns", dict(report.dtypes))}

    def write_profile() -> dict[str, DataFrame]:
        # One row per pair of columns.
        moments = spark.createDataFrame(pair_moments(panel).toArrow())
        profile_writers = [
            lambda: write_column_report(
                missing_value_report_from_moments(moments, panel).coalesce(1)
            ),
            lambda: write_section("statistics", describe(panel, moments).coalesce(1)),
            lambda: write_section(
                "correlations",
                correlation_matrix_from_moments(
                    moments, numeric_columns(panel)
                ).coalesce(1),
            ),
        ]
        if "close" in columns and columns & set(TREND_MEASURES):
            profile_writers.append(
                lambda: write_section(
                    "trends", trend_lines_from_moments(moments).coalesce(1)
                )
            )
        return reduce(or_, run_concurrently(spark, *profile_writers))

    writers = [write_profile]
    if "date" in columns:
        writers.append(lambda: write_series("daily_means", daily_means(panel)))
    if {"ticker", "date", "close"} <= columns and columns & set(
        CORRELATION_COLUMN_ALIASES
    ):
        writers.append(
            lambda: write_series(
                "rolling_correlations", mean_rolling_correlations(panel)
            )
        )
    return reduce(or_, run_concurrently(spark, *writers))


def collect_report_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the report's metrics, excluding series, as one table of ``section``, ``item``, ``stat`` and ``value``."""

    def unpivot_section(
        name: str, df: DataFrame, item_sql: str, stats: Mapping[str, str]
    ) -> DataFrame:
        map_entries = ", ".join(
            f"'{stat}', double({column})" for stat, column in stats.items()
        )
        return df.selectExpr(
            f"'{name}' AS section",
            f"{item_sql} AS item",
            f"explode(map({map_entries})) AS (stat, value)",
        )

    def identity_map(*columns: str) -> dict[str, str]:
        return {name: name for name in columns}

    shape = tables["columns"].agg(
        expr("max(non_null + missing_count) AS rows"), expr("count(*) AS columns")
    )
    stat_columns = {
        "mean": "mean_value",
        "std": "std_dev",
        "min": "min_value",
        "max": "max_value",
    }
    numeric_stats = tables["statistics"].filter("column_name != 'date'")
    sections = [
        unpivot_section("shape", shape, "'panel'", identity_map("rows", "columns")),
        unpivot_section(
            "missing",
            tables["columns"],
            "column_name",
            identity_map("non_null", "missing_count", "missing_percent"),
        ),
        unpivot_section(
            "describe",
            numeric_stats,
            "column_name",
            {**identity_map("n", *QUARTILES), **stat_columns},
        ),
        tables["correlations"].selectExpr(
            "'correlation' AS section",
            "column_x AS item",
            "column_y AS stat",
            "correlation AS value",
        ),
    ]
    if "trends" in tables:
        sections.append(
            unpivot_section(
                "trend", tables["trends"], "measure", identity_map("slope", "intercept")
            )
        )
    return union_all(sections)


def write_chart_series(spark: SparkSession, source: Source, folder: str) -> DataFrame:
    """Write the daily sentiment series and its two close price overlays under ``folder``, and return the series."""
    means = write_table(
        daily_means(read_panel(spark, source)).orderBy("date"),
        f"{folder}/sentiment_summary",
    )
    overlays = {
        f"{folder}/overlay_{name}": overlay_series(means, name).orderBy("date")
        for name in CORRELATION_COLUMN_ALIASES
    }
    run_concurrently(
        spark,
        *(partial(write_table, series, path) for path, series in overlays.items()),
    )
    return means


def write_bands(
    spark: SparkSession, source: Source, report_dir: str, charts_dir: str, seed: int = 0
) -> DataFrame:
    """Write 95% bootstrap confidence bands for the report and the charts, and return the bands of all daily series.

    ``report_dir`` gets ``series_bands`` and ``trend_bands``, and ``charts_dir`` one ``<chart>_bands`` table per chart.
    A series or trend is skipped if its column is missing from the stored panel.
    """
    panel = series_df = read_panel(spark, source)
    series_columns = [name for name in MEAN_COLUMN_ALIASES if name in panel.columns]
    paired_columns = series_columns if "close" in series_columns else []
    overlay_measures, trend_measures = (
        [name for name in measures if name in paired_columns]
        for measures in (CORRELATION_COLUMN_ALIASES, TREND_MEASURES)
    )
    if overlay_measures:
        series_df = rolling_correlations(panel, keep=[*BAR_KEY, *series_columns])
        series_columns = [name for name in series_df.columns if name not in BAR_KEY]
    map_entries = ", ".join(f"'{name}', double({name})" for name in series_columns)
    unpivoted = series_df.selectExpr(
        *BAR_KEY,
        f"explode(CAST(map({map_entries}) AS map<string, double>)) AS (series, value)",
    )
    bands = materialize(mean_bands(unpivoted, ["series", "date"], seed), "bands")

    def write_series_bands(path: str, *series_names: str) -> DataFrame:
        return write_table(
            bands.filter(col("series").isin(*series_names)).orderBy("date", "series"),
            path,
        )

    writers = [
        partial(write_series_bands, f"{report_dir}/series_bands", *series_columns),
        partial(
            write_series_bands,
            f"{charts_dir}/sentiment_summary_bands",
            *SENTIMENT_MEASURES,
        ),
        *(
            partial(
                write_series_bands, f"{charts_dir}/overlay_{name}_bands", name, "close"
            )
            for name in overlay_measures
        ),
    ]
    if trend_measures:
        writers.append(
            lambda: write_table(
                trend_band(panel, trend_measures, seed), f"{report_dir}/trend_bands"
            )
        )
    return run_concurrently(spark, *writers)[0]
