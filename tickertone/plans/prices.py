"""Price jobs: prepare the daily series, add the indicators, and import one file per ticker."""

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickertone.operators.adjustments import (
    ADJUSTED_BAR_COLUMNS,
    ADJUSTMENT_TOLERANCE,
    adjust_bars,
)
from tickertone.operators.bars import first_deliveries, session_bars
from tickertone.operators.indicators import with_indicators
from tickertone.operators.rows import keep_first
from tickertone.operators.series import (
    BY_SESSION,
    partition_and_sort_series,
    with_row_number,
)
from tickertone.plans.checks import write_with_quarantine
from tickertone.schemas import (
    BAR_KEY,
    BAR_VALUE_FIELDS,
    BARS,
    RAW_BARS,
    INDICATOR_FIELDS,
    INDICATORS,
    PRICE_BARS,
)
from tickertone.sources.inputs import open_source
from tickertone.sources.quotes import (
    LINE_KEY,
    get_accepted_lines,
    parse_lines,
    get_rejected_lines,
)
from tickertone.sources.tables import (
    ValidationResult,
    Source,
    screen,
    with_arrival_order,
    write_table,
)
from tickertone.workspace import cached

log = logging.getLogger(__name__)


class ImportedHistory(NamedTuple):
    """The stored history, with counts of imported (``kept``), duplicate (``repeated``) and ``rejected`` lines."""

    history: DataFrame
    kept: int
    repeated: int
    rejected: int


def read_deduplicated_bars(
    spark: SparkSession,
    source: Source,
    ticker: str | None = None,
    date_format: str | None = None,
) -> ValidationResult:
    """Read the first bar per ticker and UTC date from the raw feed, a table of dated bars or their CSV export.

    Without a ``bar_id`` column, file order decides which bar is first. ``ticker`` sets the ticker of all rows, for
    files without that column, and ``date_format`` is the pattern for non-ISO dates. Rows without a ticker or a valid
    date are rejected, with their original date value preserved.
    """
    rows = with_arrival_order(
        open_source(spark, source, {**RAW_BARS, "date": "string"}), "bar_id"
    )
    if "date" not in rows.columns:
        rows = rows.withColumnRenamed("bar_time", "date")
    if ticker is not None:
        rows = rows.withColumn("ticker", lit(ticker))
    valid, rejected = screen(
        rows, RAW_BARS, [*BAR_KEY], ("dividends", "stock_splits"), date_format
    )
    return ValidationResult(first_deliveries(valid), rejected)


def prepare_bars(
    spark: SparkSession, source: Source, output: str, ticker: str | None = None
) -> DataFrame:
    """Overwrite ``output`` with one bar per ticker and day, numbered and sorted by ticker and date."""
    bars, rejected = read_deduplicated_bars(spark, source, ticker)
    numbered = with_row_number(partition_and_sort_series(bars)).select(
        *BAR_KEY, "row_no", "bar_id", *BAR_VALUE_FIELDS, "deliveries"
    )
    return write_with_quarantine(numbered, output, bars=rejected)


def add_indicators(
    spark: SparkSession,
    source: Source,
    output: str,
    ticker: str | None = None,
    date_format: str | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Overwrite ``output`` with every ticker's daily bars and their ten indicators.

    ``ordered`` sorts the output by ticker and date, which costs an extra pass but avoids a shuffle in the panel job.
    """
    bars, rejected = read_deduplicated_bars(spark, source, ticker, date_format)
    series = (
        partition_and_sort_series(bars.select(*BARS)) if ordered else bars.select(*BARS)
    )
    return write_with_quarantine(
        with_indicators(series, in_order=ordered).select(*INDICATORS),
        output,
        bars=rejected,
    )


def add_adjusted_indicators(
    spark: SparkSession, source: Source, output: str
) -> DataFrame:
    """Adjust raw bars for splits and dividends, add their indicators and overwrite ``output``."""
    feed = open_source(spark, source, {**PRICE_BARS, "utc_offset": "bigint"})
    valid, rejected = screen(
        feed,
        PRICE_BARS,
        ["bar_id", "ticker", "bar_time", "utc_offset"],
        optional=["loaded_at"],
    )
    indicators = with_indicators(
        adjust_bars(session_bars(valid)), BY_SESSION, ADJUSTMENT_TOLERANCE
    )
    return write_with_quarantine(
        indicators.select(*ADJUSTED_BAR_COLUMNS, *INDICATOR_FIELDS),
        output,
        bars=rejected,
    )


def import_ticker_files(
    files: DataFrame, output: str, start: dt.date | None = None
) -> ImportedHistory:
    """Overwrite ``output`` with the history and indicators of price files, given as (file_id, ticker, content).

    Keeps the first line per ticker and date, ordered by file and then line number. Dates before ``start`` are filtered
    out before anything is computed. Invalid lines are written to ``output/_rejected_lines``.
    """
    with cached(parse_lines(files, named=True)) as lines:
        accepted = (
            get_accepted_lines(lines).filter(col("date") >= start)
            if start
            else get_accepted_lines(lines)
        )
        deduplicated = keep_first(accepted, [*BAR_KEY], [*LINE_KEY])
        # Cache the rows, because range partitioning for the sorted write makes an extra pass to sample its input.
        with cached(
            with_indicators(deduplicated).select(
                *BAR_KEY, *LINE_KEY, *BAR_VALUE_FIELDS, *INDICATOR_FIELDS
            )
        ) as rows:
            history = write_table(partition_and_sort_series(rows), output)
        get_rejected_lines(lines).write.parquet(f"{output}/_rejected_lines")
        imported_count = history.count()
        result = ImportedHistory(
            history,
            imported_count,
            accepted.count() - imported_count,
            get_rejected_lines(lines).count(),
        )
    log.info("Lines: %d kept, %d repeated, %d rejected", *result[1:])
    return result
