"""End-to-end job tests, run through the CLI and through a full refresh."""

import csv
import datetime as dt
import logging
import math
import os
import subprocess
import sys

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import write_edge_case_tables
from tests.support import (
    DuckDBReference,
    day,
    make_price_row,
    make_df,
    collect_sorted_rows,
)
from tickertone import cli
from tickertone.operators import profile
from tickertone.plans import refresh
from tickertone.plans.collect import collect_prices
from tickertone.plans.panel import build_panel
from tickertone.plans.reports import collect_report_metrics, write_bands, write_report
from tickertone.queries.forecasting_sql import COMPLETE_ROWS_SQL
from tickertone.queries.forum_sql import COLLECTED_POSTS_SQL
from tickertone.queries.panel_sql import PANEL_SQL
from tickertone.queries.prices_sql import PRICE_HISTORY_SQL
from tickertone.schemas import DAILY_SENTIMENT, INDICATORS, PRICE_BARS
from tickertone.sources.csv import write_csv
from tickertone.streaming.job import backfill, assign_batches
from tickertone.streaming.prices import FirstBarStream

AS_OF = dt.date(2026, 1, 1)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("data"))


@pytest.fixture(scope="module")
def collected(data_dir):
    """Return a DuckDB reference database restricted to the collected bars and posts."""
    database = DuckDBReference(data_dir)
    sources = (
        ("price_bars", "bar_id", PRICE_HISTORY_SQL),
        ("forum_posts", "post_id", COLLECTED_POSTS_SQL),
    )
    for table, key, filter_sql in sources:
        database.connection.sql(
            f"CREATE TABLE kept_{table} AS FROM {table} SEMI JOIN ({filter_sql}) USING ({key})"
        )
        database.connection.sql(f"CREATE OR REPLACE VIEW {table} AS FROM kept_{table}")
    return database


def test_stream_command_resumes_after_backfill(spark, data_dir, tmp_path):
    history_df = make_df(
        spark, PRICE_BARS, [make_price_row(i, "A", i // 2, 1.0) for i in range(6)]
    )
    job = FirstBarStream(spark, str(tmp_path))
    assert collect_sorted_rows(
        backfill(job, assign_batches(history_df, "bar_id", 2)), "bar_id"
    ) == [(0,), (2,), (4,)]
    live_df = make_df(
        spark,
        PRICE_BARS,
        [make_price_row(6, "A", 0, 2.0), make_price_row(7, "A", 3, 2.0)],
    )
    live_df.write.parquet(f"{tmp_path}/landing/price_bars/live")
    cli.main(["stream", "first-bars", data_dir, f"{tmp_path}/landing", str(tmp_path)])
    assert collect_sorted_rows(job.table.read(), "bar_id") == [(0,), (2,), (4,), (7,)]


def test_query_command_writes_result_and_rejects_unknown_query(
    spark, data_dir, tmp_path
):
    cli.main(["query", "prices.ticker_coverage", data_dir, str(tmp_path)])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path)).filter("days = 0"), "ticker"
    ) == [("GONE",)]
    with pytest.raises(SystemExit):
        cli.main(["query", "prices.unknown", data_dir, str(tmp_path)])


def test_collect_prices_uses_exchange_local_dates_and_reports_missing_tickers(
    spark, tmp_path, caplog
):
    rows = [
        make_price_row(1, "A", 0, 1.0, utc_offset=-60),
        make_price_row(2, "A", 9, 1.0, utc_offset=-60),
        make_price_row(3, "B", 9, 1.0),
    ]
    with caplog.at_level(logging.INFO, "tickertone"):
        result = collect_prices(
            make_df(spark, PRICE_BARS, rows),
            ["A", "B", "C"],
            day(9),
            str(tmp_path),
            lookback_days=9,
        )
    assert collect_sorted_rows(result.bars, "bar_id", "bar_stamp") == [
        (2, "2024-01-09 23:00:00-01:00")
    ]
    assert collect_sorted_rows(result.tickers_without_data) == [("B",), ("C",)]
    assert "['B', 'C']" in caplog.text


def test_build_panel_deduplicates_keys_and_writes_sorted_output(spark, tmp_path):
    bars = [
        {"ticker": ticker, "date": day(i), "close": 1.0}
        for i in (2, 0, 1)
        for ticker in "BA"
    ]
    write_csv(
        make_df(spark, INDICATORS, [*bars, {**bars[0], "close": 9.0}]).coalesce(1),
        f"{tmp_path}/indicators",
    )
    sentiment_df = make_df(
        spark,
        DAILY_SENTIMENT,
        [(day(1), "b", 1, 0, 1, 0.0, 1), (day(1), "a", 0, 2, 2, 1.0, 2)],
    )
    build_panel(spark, f"{tmp_path}/indicators", sentiment_df, f"{tmp_path}/panel")
    panel_table = pq.read_table(
        tmp_path / "panel", columns=["ticker", "date", "close", "channel"]
    )
    expected = [
        (ticker, day(i), 1.0, "a" if i else None) for ticker in "AB" for i in range(3)
    ]
    assert [tuple(row.values()) for row in panel_table.to_pylist()] == expected


@pytest.mark.parametrize(
    ("measure", "subjects"),
    [("activity_count", {"rolling_correlations", "trends"}), ("count_negative", set())],
)
def test_report_skips_sections_with_missing_columns(spark, tmp_path, measure, subjects):
    rows = [("A", day(i), 3.0 + 2 * i, i) for i in range(5)]
    panel_df = make_df(
        spark, f"ticker string, date date, close double, {measure} int", rows
    )
    tables = write_report(spark, panel_df, str(tmp_path))
    assert set(tables) == {
        "columns",
        "statistics",
        "correlations",
        "daily_means",
        *subjects,
    }
    trends = collect_sorted_rows(
        collect_report_metrics(tables).filter("section = 'trend'"),
        "item",
        "stat",
        "value",
    )
    expected_trend = [
        (measure, "intercept", pytest.approx(3)),
        (measure, "slope", pytest.approx(2)),
    ]
    assert trends == (expected_trend if subjects else [])
    bands_df = write_bands(spark, panel_df, str(tmp_path), f"{tmp_path}/charts")
    assert set(collect_sorted_rows(bands_df, "series")) == {("close",), (measure,)}
    assert (tmp_path / "trend_bands").exists() == bool(subjects)


def test_missing_counts_moments_correlations_and_trends_share_one_scan(
    spark, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    close_expr = "IF(id % 9 = 0, NULL, 2D * id + 1) AS close"
    panel_df = spark.range(1000).selectExpr(
        close_expr, "id AS count_total", "'a' AS channel"
    )
    monkeypatch.setattr(profile, "exact_quantiles", lambda *args: {})
    tables = write_report(
        spark, panel_df.mapInArrow(count_rows, panel_df.schema), str(tmp_path)
    )
    assert rows_read.value == 1000 and set(tables) == {
        "columns",
        "statistics",
        "correlations",
        "trends",
    }
    assert collect_sorted_rows(tables["trends"]) == [
        ("count_total", 888, pytest.approx(2), pytest.approx(1))
    ]
    missing_counts = collect_sorted_rows(
        tables["columns"], "column_name", "missing_count"
    )
    assert missing_counts == [("channel", 0), ("close", 112), ("count_total", 0)]
