"""Queries for price bar collection, ingestion, data quality and incremental updates."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickertone.operators import quality
from tickertone.operators.bars import daily_bars, fill_bars
from tickertone.plans import collect, prices
from tickertone.plans.incremental import DownloadedBars, RevisedBars
from tickertone.sources.quotes import audit_files
from tickertone.sources.tables import read_input
from tickertone.workspace import create_scratch_dir

AS_OF = dt.date(2026, 1, 1)

# Incremental queries use rows that arrived before this date as the initial load and apply the rest as updates.
CUTOFF_DATE = dt.date(2025, 12, 1)


def split_by_arrival_date(
    df: DataFrame, arrival_col: str, cutoff: dt.date = CUTOFF_DATE
) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``arrival_col`` into those before the UTC date ``cutoff`` and those on or after it."""
    is_before_cutoff = expr(f"{arrival_col} < TIMESTAMP_NTZ '{cutoff}'")
    return df.filter(is_before_cutoff), df.filter(~is_before_cutoff)


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate price bars by ticker and UTC date, keeping the first delivery."""
    return daily_bars(read_input(spark, data_dir, "price_bars"))


def collect_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 16 years of raw bars for the watchlist tickers to CSV and return the stored rows."""
    raw_bars = read_input(spark, data_dir, "price_bars")
    watchlist = read_input(spark, data_dir, "watchlist")
    return collect.collect_prices(
        raw_bars, watchlist, AS_OF, create_scratch_dir(spark, "prices")
    ).bars


def prepare_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ordered series of first deliveries, with the delivery count per ticker and date."""
    return prices.prepare_bars(
        spark,
        read_input(spark, data_dir, "price_bars"),
        create_scratch_dir(spark, "bars"),
    )


def forward_fill_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill nulls in each bar column with the ticker's last non-null value."""
    return fill_bars(bars(spark, data_dir))


def ingest_quote_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all downloaded quote files into one typed table, quarantining invalid lines."""
    quote_files = read_input(spark, data_dir, "quote_files")
    output_dir = create_scratch_dir(spark, "quotes")
    return collect.ingest_quotes(
        quote_files, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    ).accepted


def quote_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted lines, rejected lines by reason and missing columns for each downloaded file."""
    return audit_files(read_input(spark, data_dir, "quote_files"))


def upsert_bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bars delivered before the cutoff, upsert the rest in two batches and return the latest revisions."""
    target = RevisedBars(spark, create_scratch_dir(spark, "revised-bars"))
    history, updates = split_by_arrival_date(
        read_input(spark, data_dir, "price_bars"), "loaded_at"
    )
    target.load(history)
    for batch in split_by_arrival_date(updates, "loaded_at", AS_OF):
        target.merge(batch)
    return target.table.read()


def merge_downloads_into_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all downloaded quote files into a table of daily bars and return the result."""
    target = DownloadedBars(spark, create_scratch_dir(spark, "downloaded-bars"))
    target.load(bars(spark, data_dir))
    target.merge(read_input(spark, data_dir, "quote_files"))
    return target.table.read()


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, conflicts, missing values, invalid price ranges and late-arriving rows per ticker."""
    return quality.bar_quality(read_input(spark, data_dir, "price_bars"))


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range of each ticker's history, including watchlist tickers with no data."""
    return quality.ticker_coverage(
        read_input(spark, data_dir, "price_bars"),
        read_input(spark, data_dir, "watchlist"),
    )


def monthly_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate monthly distinct counts of tickers, posts, comments and threads in the raw feeds."""
    feeds = (
        read_input(spark, data_dir, name)
        for name in ("price_bars", "forum_posts", "forum_comments")
    )
    return quality.monthly_coverage(*feeds)
