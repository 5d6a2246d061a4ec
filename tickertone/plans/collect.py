"""Collection jobs: extract the relevant prices and posts from the raw feeds, and ingest downloaded price files."""

import datetime as dt
import logging
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.dates import LOOKBACK_DAYS, lookback_start
from tickertone.operators.bars import price_history
from tickertone.operators.keywords import search_posts
from tickertone.operators.threads import attach_comments, distinct_posts
from tickertone.plans.checks import require_same_row_count
from tickertone.schemas import COLLECTED_BARS, COLLECTED_POSTS
from tickertone.sources.csv import read_csv, write_csv
from tickertone.sources.quotes import (
    get_accepted_lines,
    parse_lines,
    parse_local_lines,
    get_rejected_lines,
)
from tickertone.sources.tables import write_table
from tickertone.workspace import cached, materialize, report_names, run_concurrently

log = logging.getLogger(__name__)

POSTS_PER_CHANNEL = 3000

Names = DataFrame | Sequence[str]


class CollectedPrices(NamedTuple):
    bars: DataFrame
    tickers_without_data: DataFrame


class LoadedQuotes(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def _names_to_df(spark: SparkSession, names: Names, column: str) -> DataFrame:
    if isinstance(names, DataFrame):
        return names.select(column)
    return spark.createDataFrame(pa.table({column: pa.array(names, pa.string())}))


def collect_prices(
    raw_df: DataFrame,
    tickers: Names,
    as_of: dt.date,
    output: str,
    lookback_days: int = LOOKBACK_DAYS,
) -> CollectedPrices:
    """Write the tickers' bars for the lookback period as CSV, overwriting ``output``.

    Tickers with no bars are listed in ``output/_tickers_without_data``.
    """
    spark = raw_df.sparkSession
    tickers_df = _names_to_df(spark, tickers, "ticker")
    write_csv(
        price_history(raw_df, tickers_df, lookback_start(as_of, lookback_days), as_of),
        output,
    )
    bars = read_csv(spark, output, COLLECTED_BARS, filled=["ticker"])
    missing_tickers = tickers_df.join(
        bars.select("ticker").distinct(), "ticker", "left_anti"
    )
    reported_tickers = report_names(
        missing_tickers,
        "Listed tickers without data",
        f"{output}/_tickers_without_data",
    )
    return CollectedPrices(bars, reported_tickers)


def collect_posts(
    posts: DataFrame,
    comments: DataFrame,
    channels: Names,
    keywords: Names,
    start_date: dt.date,
    output: str,
    limit: int = POSTS_PER_CHANNEL,
) -> DataFrame:
    """Write each channel's latest posts that match a keyword, with their comments, as CSV, overwriting ``output``."""
    spark = posts.sparkSession
    channels_df = _names_to_df(spark, channels, "channel")
    keywords_df = _names_to_df(spark, keywords, "keyword")
    post_ids = materialize(
        search_posts(posts, channels_df, keywords_df, start_date, limit), "chosen-posts"
    )
    matched_posts, matched_comments = (
        df.join(post_ids, "post_id", "left_semi") for df in (posts, comments)
    )
    threads = attach_comments(distinct_posts(matched_posts), matched_comments)
    # Also materialize as a table, because CSV can't distinguish an empty string from null.
    collected_df = materialize(threads.select(*COLLECTED_POSTS), "collected-posts")
    _, count = run_concurrently(
        spark, lambda: write_csv(collected_df, output), collected_df.count
    )
    log.info("Saved %d posts to %s.", count, output)
    return collected_df


def export_csv(rows: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output`` with ``rows`` as CSV, and return the data read back after verifying its row count."""
    write_csv(rows, output)
    stored_df = read_csv(rows.sparkSession, output, dict(rows.dtypes))
    require_same_row_count(
        *run_concurrently(rows.sparkSession, rows.count, stored_df.count),
        "the CSV export",
    )
    return stored_df


def ingest_quotes(files: DataFrame, output: str, quarantine_path: str) -> LoadedQuotes:
    """Write the valid lines of downloaded price files to a typed table, and quarantine the rest with a reason."""
    return _write_parsed_lines(parse_lines(files), output, quarantine_path)


def ingest_local_quotes(files: DataFrame, output: str) -> LoadedQuotes:
    """Like :func:`ingest_quotes`, for ``(file_id, date_format, content)`` rows with dates such as ``01/08/2024``.

    Without a format, these dates are parsed month first. Rejected lines are written to ``output/_rejected_lines``.
    """
    return _write_parsed_lines(
        parse_local_lines(files), output, f"{output}/_rejected_lines"
    )


def _write_parsed_lines(
    lines: DataFrame, output: str, quarantine_path: str
) -> LoadedQuotes:
    with cached(lines):
        return LoadedQuotes(
            write_table(get_accepted_lines(lines), output),
            write_table(get_rejected_lines(lines), quarantine_path),
        )
