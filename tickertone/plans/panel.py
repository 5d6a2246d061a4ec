"""Panel job: combine each bar and its indicators with the latest available sentiment."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr

from tickertone.operators.panel import merge_panel
from tickertone.operators.rows import keep_first
from tickertone.operators.sentiment import pool_as_single_channel
from tickertone.plans.checks import require_same_row_count, write_with_quarantine
from tickertone.schemas import BAR_KEY, DAILY_SENTIMENT, INDICATORS, PANEL, Schema
from tickertone.sources.inputs import open_source
from tickertone.sources.ordered import read_in_filename_order, is_ordered
from tickertone.sources.tables import (
    ValidationResult,
    Source,
    conform_to_schema,
    screen,
    with_arrival_order,
)
from tickertone.workspace import report_names


def build_panel(
    spark: SparkSession,
    indicators: Source,
    sentiment: Source,
    output: str,
    pooled: bool = False,
    date_format: str | None = None,
) -> DataFrame:
    """Join each bar to the latest daily sentiment, forward-fill nulls and overwrite ``output`` in sorted order.

    Each day uses the sentiment of its first channel or, if ``pooled``, of all its channels. Duplicate keys are
    resolved by keeping the first row in file order. The job fails unless the panel has one row per bar. All tickers
    found are listed in ``output/_tickers``, and rows without a valid key are quarantined. ``date_format`` is the
    pattern for CSV inputs with non-ISO dates.
    """
    bars, sorted_bars = _read_validated_bars(spark, indicators, date_format)
    validated_sentiment = _read_validated_rows(
        spark, sentiment, DAILY_SENTIMENT, ["date", "channel"], date_format
    )
    if pooled:
        daily_sentiment = pool_as_single_channel(
            _deduplicate_by_file_order(validated_sentiment.kept, ["date", "channel"])
        )
    else:
        daily_sentiment = _deduplicate_by_file_order(
            validated_sentiment.kept, ["date"], "channel"
        )
    before_join = Observation()
    after_join = Observation()
    unique_bars = (
        _sort_and_deduplicate(bars.kept) if sorted_bars is None else sorted_bars
    )
    unique_bars = unique_bars.observe(before_join, count("*").alias("bars"))
    merged = merge_panel(
        unique_bars,
        daily_sentiment,
        dates_of=bars.kept,
        in_order=sorted_bars is not None,
    ).selectExpr(*PANEL)
    observed = merged.observe(after_join, count("*").alias("rows"))
    panel = write_with_quarantine(
        observed, output, bars=bars.rejected, sentiment=validated_sentiment.rejected
    )
    written_count = after_join.get["rows"]
    # Spark drops an observation below a join that turns out to be empty.
    require_same_row_count(
        before_join.get["bars"] if written_count else bars.kept.count(),
        written_count,
        "the sentiment join",
    )
    report_names(
        panel.select("ticker").distinct(), "Tickers found", f"{output}/_tickers"
    )
    return panel


def _read_validated_rows(
    spark: SparkSession,
    source: Source,
    schema: Schema,
    keys: list[str],
    dates: str | None,
) -> ValidationResult:
    return screen(
        open_source(spark, source, {**schema, "date": "string"}),
        schema,
        keys,
        date_format=dates,
    )


def _read_validated_bars(
    spark: SparkSession, source: Source, dates: str | None
) -> tuple[ValidationResult, DataFrame | None]:
    """Return the validation result, plus the valid bars in order if already sorted and unique by ticker and date."""
    rows = open_source(spark, source, {**INDICATORS, "date": "string"})
    validate = partial(
        screen, schema=INDICATORS, required=[*BAR_KEY], date_format=dates
    )
    if (
        file_ordered := read_in_filename_order(source, rows)
    ) is not None and is_ordered(validate(file_ordered).kept, [*BAR_KEY]):
        return validate(rows), validate(file_ordered).kept
    return validate(rows), None


def _sort_and_deduplicate(bars: DataFrame) -> DataFrame:
    """Sort bars by ticker and date and deduplicate them. Duplicates end up adjacent, so no extra shuffle is needed."""
    previous_date = expr("lag(date) OVER (PARTITION BY ticker ORDER BY date, arrival)")
    partitioned = with_arrival_order(bars, "arrival").repartitionByRange("ticker")
    return (
        partitioned.withColumn("previous", previous_date)
        .filter("NOT date <=> previous")
        .drop("arrival", "previous")
    )


def _deduplicate_by_file_order(
    rows: DataFrame, keys: list[str], *order_by: str
) -> DataFrame:
    return keep_first(
        with_arrival_order(rows, "arrival"), keys, [*order_by, "arrival"]
    ).drop("arrival")


def read_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Read the panel columns present in a table or CSV export. Invalid or non-finite numbers become null."""
    rows = open_source(spark, source, PANEL)
    return conform_to_schema(
        rows, {name: dtype for name, dtype in PANEL.items() if name in rows.columns}
    )
