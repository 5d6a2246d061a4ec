"""Tests for the physical plan properties that determine performance on a large cluster."""

import re

import pytest

from tests.support import (
    assert_same_rows,
    day,
    make_df,
    get_physical_plan,
    count_shuffles_with_column,
)
from tickertone.operators import lookup
from tickertone.operators.bars import normalize_deliveries, price_history
from tickertone.operators.series import tails_schema
from tickertone.plans import panel as panel_job
from tickertone.plans.checks import RowCountMismatch
from tickertone.queries import (
    forecasting,
    forum,
    indicators,
    panel,
    prices,
    reports,
    sentiment,
    steps,
)
from tickertone.schemas import DAILY_SENTIMENT, INDICATORS
from tickertone.session import configured
from tickertone.sources.tables import read_input
from tickertone.streaming.ticker_state import TICKER_STATE_SCHEMA, get_accepted_bars


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    """Disable size-based broadcasts so that queries are planned as if every input table were large."""
    monkeypatch.setattr(lookup, "LARGEST_BROADCAST_BYTES", 0)
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield


@pytest.mark.parametrize("query", [sentiment.comment_sentiment, forum.keyword_mentions])
def test_word_lookup_is_broadcast_only_when_small_with_same_result(
    spark, sample_dir, monkeypatch, query
):
    shuffled_df = query(spark, sample_dir)
    monkeypatch.undo()
    broadcast_df = query(spark, sample_dir)
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert_same_rows(broadcast_df, shuffled_df)


@pytest.mark.parametrize(
    "query",
    [
        panel.panel,
        panel.asof_join_before_session,
        panel.asof_join_by_ticker,
        panel.merge_row_check,
        forum.keyword_mentions,
        reports.correlation_matrix,
        reports.linear_trend,
        forecasting.backtest_metrics,
    ],
    ids=lambda query: query.__name__,
)
def test_joins_are_equi_joins_and_only_calendar_is_broadcast(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert all(
        "asof_date" in join_keys
        for join_keys in re.findall(r"BroadcastHashJoin (\[.*?\])", plan)
    )


def test_panel_has_one_ticker_shuffle_and_one_python_operator(spark, sample_dir):
    plan = get_physical_plan(panel.panel(spark, sample_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(ticker#\d+, 8\)", plan)) == 1
    assert len(re.findall("MapInArrow|EvalPython", plan)) == 1


def test_bar_deduplication_uses_partial_aggregation_and_column_pruning(
    spark, sample_dir
):
    plan = get_physical_plan(indicators.simple_average(spark, sample_dir))
    assert re.search(r"HashAggregate.*partial_min_by", plan)
    assert (
        "ReadSchema: struct<bar_id:bigint,ticker:string,bar_time:timestamp_ntz,close:double>"
        in plan
    )


def test_post_sentiment_pushes_down_filter_and_limit_and_cleans_text_once(
    spark, sample_dir
):
    plan = get_physical_plan(sentiment.post_sentiment(spark, sample_dir))
    assert re.search(r"PushedFilters: \[.*IsNull\(parent_id\)", plan)
    assert re.search(r"WindowGroupLimit.*100, Partial", plan)
    assert "Python" not in plan and "Arrow" not in plan
    optimized_plan = (
        sentiment.post_sentiment(spark, sample_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert optimized_plan.count("regexp_extract_all") == 1


def test_lookback_filter_is_pushed_down_to_scan(spark, sample_dir):
    raw_bars_df, watchlist_df = (
        read_input(spark, sample_dir, name) for name in ("price_bars", "watchlist")
    )
    plan = get_physical_plan(price_history(raw_bars_df, watchlist_df, day(0), day(9)))
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(bar_time,2023-12-31.*LessThan\(bar_time,2024-01-11",
        plan,
    )


@pytest.mark.parametrize(
    "query", [steps.first_comments, forum.post_threads, sentiment.post_sentiment]
)
def test_comment_bodies_are_shuffled_once_after_partial_group_limit(
    spark, sample_dir, query
):
    result_df = query(spark, sample_dir)
    assert count_shuffles_with_column(result_df, "body") == 1
    assert re.search(
        r"Exchange hashpartitioning\(post_id.*\n.*WindowGroupLimit.*100, Partial",
        get_physical_plan(result_df),
    )


def test_score_history_reuses_panel_partitioning(spark, sample_dir):
    plan = get_physical_plan(forecasting.score_history(spark, sample_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(ticker#\d+, 8\)", plan)) == 1


def test_build_panel_shuffles_bars_once(spark, sample_dir, tmp_path, monkeypatch):
    original_write = panel_job.write_with_quarantine
    plans = []

    def write_spy(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(panel_job, "write_with_quarantine", write_spy)
    bars_df = indicators.technical_indicators(spark, sample_dir)
    sentiment_df = make_df(spark, DAILY_SENTIMENT, [(day(0), "a")])
    panel_job.build_panel(spark, bars_df, sentiment_df, str(tmp_path))
    assert re.findall(r"Exchange (\w+)\(ticker", plans[0]) == ["rangepartitioning"]


@pytest.mark.parametrize("tickers", [0, 30])
def test_build_panel_counts_rows_and_tickers_during_write(
    spark, tmp_path, monkeypatch, caplog, tickers
):
    bars_df = make_df(
        spark, INDICATORS, [{"ticker": f"T{i}", "date": day(0)} for i in range(tickers)]
    )
    original_count = type(bars_df).count
    scanned_files = []

    def count_spy(df):
        scanned_files.extend(df.inputFiles())
        return original_count(df)

    monkeypatch.setattr(type(bars_df), "count", count_spy)
    with caplog.at_level("INFO", "tickertone"):
        panel_job.build_panel(
            spark,
            bars_df,
            make_df(spark, DAILY_SENTIMENT, [(day(0), "a")]),
            str(tmp_path),
        )
    assert (
        f"{tickers} rows went into" in caplog.text
        and f"Tickers found: {tickers}," in caplog.text
    )
    assert not scanned_files


def test_build_panel_raises_when_join_drops_rows(spark, tmp_path, monkeypatch):
    original_merge = panel_job.merge_panel
    monkeypatch.setattr(
        panel_job,
        "merge_panel",
        lambda *args, **kwargs: original_merge(*args, **kwargs).where("close > 1"),
    )
    bars_df = make_df(
        spark,
        INDICATORS,
        [{"ticker": "A", "date": day(i), "close": i} for i in range(4)],
    )
    with pytest.raises(
        RowCountMismatch, match="4 rows went into the sentiment join, but 2"
    ):
        panel_job.build_panel(
            spark, bars_df, make_df(spark, DAILY_SENTIMENT, []), str(tmp_path)
        )


def test_streamed_bars_use_partial_aggregation_and_one_python_operator(
    spark, sample_dir
):
    deliveries_df = normalize_deliveries(read_input(spark, sample_dir, "price_bars"))
    plan = get_physical_plan(
        get_accepted_bars(
            deliveries_df,
            make_df(
                spark, tails_schema(TICKER_STATE_SCHEMA), [("A", [{"date": day(0)}])]
            ),
        )
    )
    assert "partial_min_by" in plan and plan.count("Exchange") == 2
    assert len(re.findall("Arrow|Python|Pandas", plan)) == 1


def test_quote_file_audit_scans_files_once(spark, sample_dir):
    assert (
        get_physical_plan(prices.quote_file_audit(spark, sample_dir)).count("FileScan")
        == 1
    )
