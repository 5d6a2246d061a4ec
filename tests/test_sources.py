"""Tests for CSV I/O, quote files, upsert tables and scratch directories. All malformed input is synthetic."""

import csv
import datetime as dt
import itertools
from types import SimpleNamespace

import pytest

from tests.support import (
    day,
    get_scanned_partitions,
    make_df,
    month_partition,
    partitions_read,
    collect_sorted_rows,
    stopping_once,
)
from tickertone.operators.rows import keep_last
from tickertone.plans.checks import RowCountMismatch, require_same_row_count
from tickertone.plans.collect import export_csv, ingest_quotes
from tickertone.plans.prices import (
    add_indicators,
    import_ticker_files,
    read_deduplicated_bars,
)
from tickertone.plans.sentiment import read_posts
from tickertone.schemas import QUOTE_FILES
from tickertone.session import configured
from tickertone.sources.batches import BY_MONTH, BatchTable
from tickertone.sources.csv import import_csv, read_csv
from tickertone.sources.quotes import read_ticker_files
from tickertone.sources.tables import conform_to_schema
from tickertone.workspace import collect_bounded, report_names, create_scratch_dir

TEXT_FRAGMENTS = [
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    " ",
    "\t",
    "#",
    "a",
    "\x00",
    "\ufeff",
    "\u2028",
    "\U0001f680",
    "NULL",
]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(fragments)
        for size in (1, 2, 3)
        for fragments in itertools.product(TEXT_FRAGMENTS, repeat=size)
    ]
    rows = [
        (text, idx, text) for idx, text in enumerate([*texts, "x" * 100_000, None, ""])
    ]
    exported_df = export_csv(
        make_df(spark, "first string, place int, last string", rows), str(tmp_path)
    )
    assert collect_sorted_rows(exported_df, "place", "first", "last") == [
        (idx, text or None, text or None) for text, idx, _ in rows
    ]

    stdlib_values = {}
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_values.update(
                {int(row["place"]): row["last"] for row in csv.DictReader(file)}
            )
    assert stdlib_values == {idx: text or "" for text, idx, _ in rows}


def test_export_csv_overwrites_previous_export(spark, tmp_path):
    export_csv(make_df(spark, "name string, size int", [("a,b", 1)]), str(tmp_path))
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("name", "string"),
        ("size", "int"),
    ]
    empty_df = export_csv(make_df(spark, "name string, size int", []), str(tmp_path))
    assert (empty_df.columns, empty_df.count()) == (["name", "size"], 0)


def test_reads_and_deduplicates_bars_from_external_csv(spark, tmp_path):
    path = tmp_path / "bars.csv"
    path.write_bytes(
        b"Ticker,Date,Open,High,Low,Close,Volume,Stock Splits\r\n"
        b"A,2024-01-08 00:00:00+05:30,1,1,1,1d,310.0,0\r\n"
        b"A,2024-01-07,2,2,2,2,2,0\r\n"
        b"A,soon,3,3,3,3,3,0\r\n"
    )
    bars_df = read_deduplicated_bars(spark, str(path)).kept
    actual = collect_sorted_rows(
        bars_df, "date", "close", "volume", "dividends", "stock_splits", "deliveries"
    )
    assert actual == [(dt.date(2024, 1, 7), None, 310, None, 0.0, 2)]


def test_handles_missing_ticker_column_utc_offsets_and_invalid_dates(
    spark, tmp_path, caplog
):
    day_by_timestamp = {
        "2024-01-10 00:00:00+0530": 8,
        "2024-01-11 22:00:00-04": 11,
        "2024-01-14T00:10:00.5 +00:30": 12,
        "2024-01-15T23:59:59Z": 14,
        "2024-01-16 23:45-0030": 16,
        " 2024-01-20 ": 19,
    }
    invalid_dates = [
        "01/08/2024",
        "2024-01-08 00:00:00 Asia/Kolkata",
        "2024-01-08-04",
        "2024-02-30",
    ]
    path = tmp_path / "bars.csv"
    lines = [
        "Date,Open,High,Low,Close,Volume",
        *(f"{ts},1,1,1,1,1" for ts in [*day_by_timestamp, *invalid_dates]),
    ]
    path.write_text("\n".join(lines))
    result_df = add_indicators(spark, str(path), f"{tmp_path}/out", ticker="A")
    assert collect_sorted_rows(result_df, "ticker", "date") == [
        ("A", day(n)) for n in day_by_timestamp.values()
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/_rejected_bars"), "date"
    ) == list(zip(invalid_dates))
    assert "4 rows of bars" in caplog.text


def test_imports_single_ticker_files(spark, tmp_path):
    first_path = tmp_path / "a b.csv"
    second_path = tmp_path / "b.csv"
    first_path.write_text(
        f"\ufeffDate,Close\r\n{day(0)},9\r\n{day(2)} 00:00:00+0530,\r\nnever,1\r\n"
    )
    second_path.write_text(f"Ticker,Date,Close\nOTHER,{day(1)},2\n,{day(2)},3\n")
    files_df = read_ticker_files(spark, {str(first_path): "A", str(second_path): "A"})
    history_df, *counts = import_ticker_files(files_df, f"{tmp_path}/out", start=day(1))
    assert collect_sorted_rows(history_df, "ticker", "date", "file_id", "close") == [
        ("A", day(1), 0, None),
        ("A", day(2), 1, 3.0),
    ]
    assert counts == [2, 1, 1]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/_rejected_lines")
    ) == [(0, 4, "never,1", "bad_date")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_import_csv_preserves_embedded_line_breaks(spark, tmp_path, line_end, quoting):
    rows = [
        (text, idx, text)
        for idx, text in enumerate(
            ["a\r\nb", "a\nb\r\n", "a\rb", '"c",', " plain ", None]
        )
    ]
    with (tmp_path / "texts.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(
            [("First", "Place", "Last"), *rows]
        )
    schema = {"first": "string", "place": "bigint", "last": "string"}
    assert (
        import_csv(spark, f"{tmp_path}/texts.csv", schema, multi_line=True).collect()
        == rows
    )


def test_reads_posts_from_external_csv(spark, tmp_path):
    path = tmp_path / "posts.csv"
    line = 'stocks,"a ""big""\nday",,3,1,2024-01-08 10:00:00,u,up ||| down\n'
    path.write_text(
        f"subreddit,title,body,score,num_comments,timestamp,url,comments\n{line}{line}"
    )
    actual = collect_sorted_rows(
        read_posts(spark, str(path)), "channel", "title", "ts", "comments"
    )
    assert (
        actual
        == [("stocks", 'a "big"\nday', dt.datetime(2024, 1, 8, 10), "up ||| down")] * 2
    )


def test_conform_to_schema_reports_missing_column(spark):
    with pytest.raises(ValueError, match="close"):
        conform_to_schema(
            make_df(spark, "open double", []), {"open": "double", "close": "double"}
        )


def test_rejected_lines_include_line_number_text_and_reason(spark, tmp_path):
    content = "Date,Ticker,Close\r\n2024-01-08,A\r\n\r\nnever, ,1\r\nDate,Ticker,Close\r\n 2024-01-08 , A , 1.5 "
    files_df = make_df(spark, QUOTE_FILES, [(7, "a.csv", content)])
    result = ingest_quotes(
        files_df, str(tmp_path / "quotes"), str(tmp_path / "quarantine")
    )
    assert collect_sorted_rows(
        result.accepted, "line_no", "ticker", "close", "open"
    ) == [(6, "A", 1.5, None)]
    assert collect_sorted_rows(result.rejected) == [
        (7, 2, "2024-01-08,A", "bad_width"),
        (7, 4, "never, ,1", "no_ticker"),
        (7, 5, "Date,Ticker,Close", "bad_date"),
    ]


class TestBatchTable:
    schema = {"key": "int", "value": "string"}

    @pytest.fixture
    def table(self, spark, tmp_path):
        return BatchTable(spark, str(tmp_path), self.schema, ["key"], rewrite_every=3)

    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: make_df(spark, self.schema, pairs)

    def test_commit_upserts_by_key(self, table, rows):
        assert collect_sorted_rows(table.read()) == []
        table.commit(rows((1, "a"), (2, "a"), (3, "a")))
        table.commit(rows((2, "b"), (3, "b")))
        table.commit(rows((3, None), (4, "c")))
        assert collect_sorted_rows(table.read()) == [
            (1, "a"),
            (2, "b"),
            (3, None),
            (4, "c"),
        ]
        assert collect_sorted_rows(table.read(before=2)) == [
            (1, "a"),
            (2, "b"),
            (3, "b"),
        ]
        assert collect_sorted_rows(table.written(1, 3)) == [
            (2, "b"),
            (3, None),
            (4, "c"),
        ]

    def test_uncommitted_batch_is_ignored_and_overwritten(self, table, rows):
        table.commit(rows((1, "a")))
        with stopping_once(table):
            table.commit(rows((1, "torn"), (5, "torn")))
        assert collect_sorted_rows(table.read()) == [(1, "a")]
        table.commit(rows((2, "b")))
        assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]

    def test_batch_replay_is_idempotent(self, spark, rows, tmp_path):
        append_only_table = BatchTable(
            spark, str(tmp_path), self.schema, ["key"], append_only=True
        )
        for batch_id in (0, 1, 1):
            append_only_table.commit(rows((batch_id, "a")), batch_id)
        assert collect_sorted_rows(append_only_table.read()) == [(0, "a"), (1, "a")]

    def test_compacts_deltas_into_one_partition(self, spark, table, rows):
        for batch_id in range(4):
            table.commit(rows((0, str(batch_id)), (batch_id + 1, "new")), batch_id)
        assert get_scanned_partitions(table.read()) == {(3, "whole", 0)}
        assert collect_sorted_rows(table.read()) == [
            (0, "3"),
            *((key, "new") for key in range(1, 5)),
        ]
        assert collect_sorted_rows(table.read(before=3).filter("key = 0")) == [(0, "2")]
        assert collect_sorted_rows(table.written(3)) == [(0, "3"), (4, "new")]
        direct_read_df = keep_last(
            spark.read.parquet(table.folder.path), ["key"], ["batch"]
        )
        assert collect_sorted_rows(direct_read_df, *self.schema) == collect_sorted_rows(
            table.read()
        )

    @pytest.mark.parametrize("append_only", [False, True])
    def test_reads_and_compacts_only_affected_month_partitions(
        self, spark, tmp_path, append_only
    ):
        table = BatchTable(
            spark,
            str(tmp_path),
            {"date": "date"},
            ["date"],
            BY_MONTH,
            append_only,
            rewrite_every=2,
        )
        table.commit(make_df(spark, "date date", [(day(n),) for n in (0, 400, 800)]))
        with partitions_read(table) as scanned_partitions:
            for n in range(1, 7):
                table.commit(make_df(spark, "date date", [(day(n),)]))
            assert collect_sorted_rows(
                table.matching(make_df(spark, "date date", [(day(3),), (day(9),)]))
            ) == [(day(3),)]
        assert scanned_partitions == {month_partition(0)} and table.next_batch() == 7
        assert len(get_scanned_partitions(table.read())) == 3
        assert collect_sorted_rows(table.read()) == [
            (day(n),) for n in (*range(7), 400, 800)
        ]

    def test_commit_avoids_small_files_without_aqe(self, spark, tmp_path):
        dates_df = spark.range(0, 900, 1, 30).selectExpr(
            "id", f"DATE '{day(0)}' + int(id % 90) AS date"
        )
        with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
            BatchTable(
                spark, str(tmp_path), dict(dates_df.dtypes), ["id", "date"], BY_MONTH
            ).commit(dates_df)
        assert len(list(tmp_path.rglob("*.parquet"))) == 3


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_dir(spark, "test")
    second_dir = create_scratch_dir(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_dir != second_dir and first_dir.startswith(checkpoint_dir)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "test")


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(5), 5, "settings")) == 5
    with pytest.raises(ValueError, match="at most 5"):
        collect_bounded(spark.range(6), 5, "settings")


def test_report_names_returns_all_rows_and_logs_count(spark, tmp_path, caplog):
    with caplog.at_level("INFO", "tickertone"):
        assert collect_sorted_rows(
            report_names(spark.range(500), "Numbers", str(tmp_path))
        ) == list(zip(range(500)))
    assert "Numbers: 500" in caplog.text


def test_row_count_mismatch_raises():
    with pytest.raises(RowCountMismatch):
        require_same_row_count(3, 2, "the join")
