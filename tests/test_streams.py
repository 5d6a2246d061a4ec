"""Tests for streaming jobs with edge-case batch boundaries and mid-batch failures. All text is synthetic."""

import pytest

from tests.support import (
    assert_same_rows,
    make_comment_row,
    day,
    make_price_row,
    epoch,
    make_df,
    month_partition,
    partitions_read,
    make_post_row,
    collect_sorted_rows,
    make_small_scorer,
    stopping_once,
)
from tickertone.models.forecaster import Forecaster
from tickertone.models.network import init_network
from tickertone.models.scaler import Scaler
from tickertone.operators import lookup
from tickertone.operators.bars import daily_bars, normalize_deliveries
from tickertone.operators.indicators import with_indicators
from tickertone.operators.panel import build_panel_from_bars
from tickertone.schemas import (
    DAILY_SENTIMENT,
    FEATURES,
    FORUM_COMMENTS,
    INPUT_TABLES,
    PRICE_BARS,
)
from tickertone.session import configured
from tickertone.streaming import forum, prices
from tickertone.streaming.job import read_parquet_stream


def run(job, *batches, stop_after_commit=False):
    """Write and process each batch (one list of rows per stream). The second batch fails once and is resumed."""
    schema_by_path = {
        f"{job.folder}/landing/{name}": INPUT_TABLES[name] for name in job.feeds
    }
    for batch_idx, batch in enumerate(batches):
        for (path, schema), rows in zip(schema_by_path.items(), batch):
            make_df(job.spark, schema, rows).coalesce(2).write.parquet(
                path, mode="append"
            )
        streams = [
            read_parquet_stream(job.spark, path, schema)
            for path, schema in schema_by_path.items()
        ]
        if batch_idx == 1:
            with stopping_once(job.table, stop_after_commit):
                job.start(*streams, partitions=2, availableNow=True).awaitTermination()
        job.start(*streams, partitions=2, availableNow=True).awaitTermination()
    assert job.spark.conf.get("spark.sql.shuffle.partitions") == "8"
    return job.table.read()


def make_oscillating_bar(bar_id, ticker, day_offset, volume=2**55 + 1):
    return make_price_row(
        bar_id,
        ticker,
        day_offset,
        None if day_offset in (24, 25) else 40.0 + day_offset * 5 % 13,
        volume,
    )


def test_first_bar_stream_deduplicates_across_batches(spark, tmp_path):
    batches = (
        [make_price_row(2, "A", 5, 2.0), make_price_row(1, "A", 5, None)],
        [make_price_row(3, "A", 5, 3.0), make_price_row(4, "A", 900, 4.0)],
        [
            make_price_row(5, "A", 0, 5.0),
            make_price_row(6, "A", 5, 6.0),
            make_price_row(7, "A", 900, 7.0),
        ],
    )
    result_df = run(prices.FirstBarStream(spark, str(tmp_path)), *zip(batches))
    assert collect_sorted_rows(result_df, "bar_id", "close") == [
        (1, None),
        (4, 4.0),
        (5, 5.0),
    ]


@pytest.mark.parametrize("stop_after_commit", [False, True])
def test_indicator_stream_matches_batch_and_quarantines_late_bars(
    spark, tmp_path, stop_after_commit
):
    on_time_bars = [
        make_oscillating_bar(10_000 * n, "A", n) for n in range(60) if n != 30
    ]
    on_time_bars += [
        make_oscillating_bar(10_000 * n + 1, "B", n, None if n == 20 else 5)
        for n in range(60)
    ]
    late_bars = [
        make_oscillating_bar(310_002 + i, "A", 30 + i % 2) for i in range(900)
    ] + [make_oscillating_bar(100_002, "A", 9, None)]
    all_bars = sorted(on_time_bars + late_bars, key=lambda row: row["bar_id"])
    batches = [rows[::-1] for rows in (all_bars[:22], all_bars[22:51], all_bars[51:])]
    job = prices.IndicatorStream(spark, str(tmp_path))
    result_df = run(job, *zip(batches), stop_after_commit=stop_after_commit)
    expected_df = with_indicators(
        normalize_deliveries(make_df(spark, PRICE_BARS, on_time_bars))
    )
    assert_same_rows(result_df, expected_df.select(*result_df.columns))
    quarantined_rows = collect_sorted_rows(
        job.set_aside.read(), "bar_id", "ticker", "volume"
    )
    assert quarantined_rows == sorted(
        (row["bar_id"], "A", row["volume"]) for row in late_bars
    )


def test_forecast_stream_matches_batch(spark, tmp_path):
    sentiment_df = make_df(
        spark,
        DAILY_SENTIMENT,
        [(day(22), "a", 1, 0, 1, 0.0, 1), (day(50), "a", 1, 3, 4, 0.75, 4)],
    )
    forecaster = Forecaster(
        Scaler(dict.fromkeys(FEATURES, (0.0, 100.0))), init_network((600, 8, 1), 0)
    )
    days_by_ticker = {"A": 70, "ENDS": 53, "SHORT": 51}
    bars = [
        make_oscillating_bar(9 * n + len(ticker), ticker, n, 3)
        for n in range(70)
        for ticker, days in days_by_ticker.items()
        if n < days
    ]
    batches = (
        bars[:74],
        bars[74:165],
        [*bars[165:], make_price_row(9999, "A", 69, 1e6)],
    )
    result_df = run(
        prices.ForecastStream(spark, str(tmp_path), sentiment_df, forecaster),
        *zip(batches),
    )
    panel_df = build_panel_from_bars(
        daily_bars(make_df(spark, PRICE_BARS, bars)), sentiment_df
    )
    assert collect_sorted_rows(result_df, "ticker", "last_date") == [
        ("A", day(69)),
        ("ENDS", day(52)),
    ]
    assert_same_rows(result_df, forecaster.next_day(forecaster.latest_rows(panel_df)))


def test_quote_file_stream_summarizes_files_and_quarantines_invalid_lines(
    spark, tmp_path
):
    def make_file_batch(file_id, *lines):
        return [(file_id, "a.csv", "\n".join(["Ticker,Date,Close", *lines]))]

    batches = (
        make_file_batch(2, f"A,{day(5)},2"),
        make_file_batch(3, f"A,{day(5)},", f"A,{day(5)},3", "bad"),
        make_file_batch(1, f"A,{day(5)},1"),
    )
    job = prices.QuoteFileStream(spark, str(tmp_path))
    result_df = run(job, *zip([*batches, make_file_batch(4, f"A,{day(0)},4")]))
    assert collect_sorted_rows(result_df, *prices.DOWNLOAD_SUMMARY) == [
        ("A", 4, 5, 1, day(0), day(5), None)
    ]
    assert (job.quotes.read().count(), job.quarantine.read().count()) == (5, 1)


@pytest.mark.parametrize("stop_after_commit", [False, True])
def test_daily_sentiment_stream_counts_each_post_once(
    spark, tmp_path, stop_after_commit
):
    comments_df = make_df(spark, FORUM_COMMENTS, [make_comment_row(1, 1, "gain")])
    job = forum.DailySentimentStream(
        spark, str(tmp_path), comments_df, make_small_scorer(spark)
    )
    batches = (
        [make_post_row(1, 0), make_post_row(2, 900)],
        [make_post_row(1, 0), make_post_row(3, 0)],
        [make_post_row(3, 0), make_post_row(4, 0)],
    )
    result_df = run(job, *zip(batches), stop_after_commit=stop_after_commit)
    assert collect_sorted_rows(
        result_df, "date", "count_negative", "count_positive"
    ) == [(day(0), 2, 1), (day(900), 1, 0)]
    assert list(
        (tmp_path / "checkpoint/state").rglob("*.changelog")
    ), "the state must be RocksDB's"


def test_late_comment_evicts_earlier_comment_from_full_thread(spark, tmp_path):
    full_thread = [
        *(make_comment_row(comment_id, 1, "word") for comment_id in range(1, 100)),
        make_comment_row(100, 1, "loss loss"),
    ]
    batches = (
        [
            *full_thread,
            make_comment_row(200, 2, "it is"),
            make_comment_row(300, 3, "gain", parent_id=1),
        ],
        [make_comment_row(101, 1, "gain", list_pos=-1), full_thread[0]],
        [
            full_thread[-1],
            make_comment_row(102, 1, "loss loss"),
            make_comment_row(200, 2, "it is"),
        ],
    )
    result_df = run(
        forum.ThreadSentimentStream(spark, str(tmp_path), make_small_scorer(spark)),
        *zip(batches),
    )
    assert collect_sorted_rows(result_df.drop("top_score")) == [
        (1, 100, 100, "Positive", "Positive"),
        (2, 1, 0, None, "Negative"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [lookup.LARGEST_BROADCAST_BYTES, -1])
def test_ticker_mention_stream_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "LARGEST_BROADCAST_BYTES", broadcast_bytes)
    watchlist_df = make_df(
        spark,
        "ticker string, keyword string",
        [("A", "Acme"), ("B", "ACME"), ("C", None)],
    )
    batches = (
        [
            make_comment_row(1, 1, "acme $ACME"),
            make_comment_row(9, 1, "acme", created_utc=epoch(900)),
        ],
        [
            make_comment_row(1, 1, "acme $ACME"),
            make_comment_row(2, 1, "Acme's", parent_id=1),
            make_comment_row(3, 2, "acmeish"),
        ],
        [make_comment_row(4, 4, "acme"), make_comment_row(5, 4, None)],
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = run(
            forum.TickerMentionStream(spark, str(tmp_path), watchlist_df), *zip(batches)
        )
    assert collect_sorted_rows(result_df) == [
        row
        for ticker in "AB"
        for row in [(ticker, day(0), 3, 2), (ticker, day(900), 1, 1)]
    ]


def test_late_posts_update_joined_bars(spark, tmp_path):
    comments_df = make_df(spark, FORUM_COMMENTS, [make_comment_row(1, 3, "gain")])
    job = forum.SentimentJoinStream(
        spark, str(tmp_path), comments_df, make_small_scorer(spark)
    )
    result_df = run(
        job,
        ([make_price_row(n, "A", n, 1.0) for n in (0, 4, 8)], []),
        (
            [make_price_row(9, "A", 4, 2.0)],
            [make_post_row(1, 7, "alpha"), make_post_row(2, 2, "alpha")],
        ),
        ([], [make_post_row(3, 2, "Zeta"), make_post_row(1, 7, "alpha")]),
        ([make_price_row(10, "A", 2, 1.0)], []),
    )
    assert collect_sorted_rows(
        result_df,
        "date",
        "close",
        "age_days",
        "channel",
        "count_positive",
        "count_total",
    ) == [
        (day(0), 1.0, None, None, None, None),
        (day(2), 1.0, 0, "Zeta", 1, 1),
        (day(4), 1.0, 2, "Zeta", 1, 1),
        (day(8), 1.0, 1, "alpha", 0, 1),
    ]
    assert collect_sorted_rows(job.table.written(2), "date") == [(day(4),)]


def test_late_post_rejoins_only_bars_before_next_sentiment_date(
    spark, tmp_path, monkeypatch
):
    job = forum.SentimentJoinStream(
        spark,
        str(tmp_path),
        make_df(spark, FORUM_COMMENTS, []),
        make_small_scorer(spark),
    )
    run(
        job,
        (
            [make_price_row(n, "A", n, 1.0) for n in range(800)],
            [make_post_row(1, 0), make_post_row(2, 45)],
        ),
    )
    original_join = forum.join_sentiment
    joined_dates = []

    def spy_join(bars_df, *args, **kwargs):
        joined_dates.extend(collect_sorted_rows(bars_df, "date"))
        return original_join(bars_df, *args, **kwargs)

    monkeypatch.setattr(forum, "join_sentiment", spy_join)
    with partitions_read(job.table) as scanned_partitions:
        make_df(
            spark, INPUT_TABLES["forum_posts"], [make_post_row(3, 40)]
        ).write.parquet(f"{tmp_path}/landing/forum_posts/late")
        streams = (
            read_parquet_stream(spark, f"{tmp_path}/landing/{name}", INPUT_TABLES[name])
            for name in job.feeds
        )
        job.start(*streams, availableNow=True).awaitTermination()
    assert joined_dates == [
        (day(n),) for n in range(40, 45)
    ] and scanned_partitions == {month_partition(40)}
    expected = [
        (day(n), day(0 if n < 40 else 40 if n < 45 else 45)) for n in range(800)
    ]
    assert collect_sorted_rows(job.table.read(), "date", "sentiment_date") == expected


def test_skewed_key_is_spread_across_shuffle_partitions(spark):
    words_df = spark.range(4000).selectExpr(
        "id", "IF(id % 2 = 0, 'the', string(id)) AS word"
    )
    lookup_df = make_df(spark, "word string", [("the",), ("7",), ("absent",)])
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = lookup.join_on_skewed_key(words_df, lookup_df, "word", words_df.id)
        partition_ids = [
            partition_id
            for (partition_id,) in joined_df.selectExpr(
                "spark_partition_id()"
            ).collect()
        ]
    assert (
        len(partition_ids) == 2001
        and max(map(partition_ids.count, set(partition_ids))) < 1000
    )
