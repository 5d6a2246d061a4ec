"""Tests for large multi-line CSV files, local date formats and the original headers. All test data is synthetic."""

import csv
import datetime as dt
import gzip
import io
import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, day, make_df, midnight, collect_sorted_rows
from tests.test_sources import TEXT_FRAGMENTS
from tickertone import cli
from tickertone.plans.panel import build_panel, read_panel
from tickertone.plans.prices import add_indicators
from tickertone.schemas import (
    CLEANED_POSTS,
    DAILY_SENTIMENT,
    FORECASTS,
    INDICATORS,
    PANEL,
)
from tickertone.session import configured
from tickertone.sources import csv_records
from tickertone.sources.csv import import_csv, scan_csv, write_csv

TEXT_SCHEMA = {"first": "string", "place": "bigint", "last": "string"}


@given(st.text('a",\n', max_size=30))
@settings(max_examples=2000, deadline=None, database=None)
def test_record_boundaries_match_python_csv_reader(text):
    lines = text.split("\n")
    reader = csv.reader(f"{line}\n" for line in [*lines, "sentinel"])
    record_end_lines = {reader.line_num for _ in reader}
    in_quotes = csv_records.compute_quote_states(
        pa.array(lines, pa.binary()), inside=False
    )
    assert in_quotes.tolist() == [
        line_num not in record_end_lines for line_num in range(1, len(lines) + 1)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_file_is_read_in_parallel_and_preserves_text(
    spark, tmp_path, monkeypatch, line_end
):
    texts = [
        "".join(fragments)
        for size in (1, 2, 3)
        for fragments in itertools.product(TEXT_FRAGMENTS, repeat=size)
    ]
    texts += ["looks,like,records\n" * 2000, '"' * 9000, "x" * 20_000]
    random.Random(0).shuffle(texts)
    rows = [(text, i, text) for i, text in enumerate(texts)]
    with (tmp_path / "texts.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("First", "Place", "Last"), *rows]
        )
    original_materialize = csv_records.materialize
    partition_counts = []

    def materialize_spy(df, purpose):
        partition_counts.append(
            df.selectExpr("spark_partition_id()").distinct().count()
        )
        return original_materialize(df, purpose)

    monkeypatch.setattr(csv_records, "materialize", materialize_spy)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "7001"}):
        imported_df = import_csv(
            spark, f"{tmp_path}/texts.csv", TEXT_SCHEMA, multi_line=True
        )
    assert imported_df.orderBy("place").collect() == rows and partition_counts[0] > 15


def test_handles_trailing_carriage_return_mixed_line_endings_and_unescaped_quotes(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_bytes(
        b'First,Place,Last\r\na,1,"c\r"\r\n\r\n5" disk,2,"two\nlines"\n,3'
    )
    (tmp_path / "b.csv").write_bytes(
        b'First,Place,Last\n"d\r",4,"e\r"\n#,5,f,surplus\n'
    )
    (tmp_path / "c.csv.gz").write_bytes(
        gzip.compress(b'First,Place,Last\r\ng,6,"h\r\n"\r\n')
    )
    assert import_csv(spark, str(tmp_path), TEXT_SCHEMA, multi_line=True).orderBy(
        "place"
    ).collect() == [
        ("a", 1, "c\r"),
        ('5" disk', 2, "two\nlines"),
        (None, 3, None),
        ("d\r", 4, "e\r"),
        ("#", 5, "f"),
        ("g", 6, "h\r\n"),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ('First\na\n"never closed\nb\n', "b.csv ends inside a quoted field.* record 3"),
        ("Last\n", "headers"),
    ],
)
def test_malformed_input_raises_descriptive_error(spark, tmp_path, content, complaint):
    (tmp_path / "a.csv").write_text("First\nfine\n")
    (tmp_path / "b.csv").write_text(content)
    with pytest.raises(ValueError, match=complaint):
        import_csv(spark, str(tmp_path), TEXT_SCHEMA, multi_line=True)


def test_schema_inference_is_lossless(spark, tmp_path):
    # Column name -> (raw fields, expected type, expected values or None if the fields are unchanged).
    columns = {
        "Whole": (
            ["-3", " 9223372036854775807 ", "N/A"],
            "bigint",
            [-3, 2**63 - 1, None],
        ),
        "Adj. Close": (["1", "1.25e2", "-inf"], "double", [1.0, 125.0, None]),
        "Flag": (["True", " false", "null"], "boolean", [True, False, None]),
        "Ticker": (["0700", "9988", "5"], "string", None),
        "Huge": (["1", "2", str(2**63)], "string", None),
        "Suffixed": (["1", "2.5", "1d"], "string", None),
        "Mixed": (["1", "true", "0"], "string", None),
        "Date": (["2024-01-08", "2024-01-09", "2024-01-10"], "string", None),
        "Unknown": (["NA", "NaN", " "], "string", None),
        "Text": (['two\r\n"lines"\r', "NA", " 7 "], "string", None),
    }
    with (tmp_path / "any.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [list(columns), *zip(*(fields for fields, _, _ in columns.values()))]
        )
    cli.main(["convert-csv", f"{tmp_path}/any.csv", f"{tmp_path}/table"])
    df = spark.read.parquet(f"{tmp_path}/table")
    assert df.dtypes == [(name, dtype) for name, (_, dtype, _) in columns.items()]
    assert set(df.collect()) == set(
        zip(*(values or fields for fields, _, values in columns.values()))
    )


def test_schema_inference_includes_last_row_of_last_split(spark, tmp_path):
    lines = ["a,b,c", *(f"{n},{n},{n}" for n in range(3000)), '3000,0.5,"x\ny"']
    (tmp_path / "late.csv").write_text("\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "7001"}):
        df = scan_csv(spark, f"{tmp_path}/late.csv")
    assert df.dtypes == [("a", "bigint"), ("b", "double"), ("c", "string")]
    assert sorted(df.collect()) == [
        *((n, n, str(n)) for n in range(3000)),
        (3000, 0.5, "x\ny"),
    ]


@pytest.mark.parametrize(("content", "columns"), [("a,b\n", ["a", "b"]), ("", [])])
def test_file_without_rows_infers_string_columns(spark, tmp_path, content, columns):
    (tmp_path / "empty.csv").write_text(content)
    df = scan_csv(spark, f"{tmp_path}/empty.csv")
    assert df.dtypes == [(name, "string") for name in columns] and df.isEmpty()


def test_each_file_is_parsed_with_its_own_date_format(spark, tmp_path):
    dates = [
        "01/08/2024",
        "31/01/2024 00:00:00+05:30",
        "1/8/2024",
        "2024-01-08",
        "30/02/2024",
        "8-Jan-2024",
    ]
    format_suffixes = ["::MM/dd/yyyy", "::dd/MM/yyyy", "", "::d-MMM-yyyy"]
    for file_id in range(len(format_suffixes)):
        (tmp_path / f"{file_id}.csv").write_text(
            "\n".join(["Ticker,Date", *(f"A, {text} " for text in dates)])
        )
    cli.main(
        [
            "import-files",
            f"{tmp_path}/out",
            *(
                f"{tmp_path}/{n}.csv{suffix}"
                for n, suffix in enumerate(format_suffixes)
            ),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "file_id", "date_text", "date"
    ) == [
        (0, dates[0], day(7)),
        (1, dates[0], dt.date(2024, 8, 1)),
        (1, dates[1], day(29)),
        *((2, dates[i], day(7)) for i in (0, 2, 3)),
        (3, dates[5], day(7)),
    ]
    rejected_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/_rejected_lines")
    )
    assert len(rejected_rows) == 4 * 6 - 7 and rejected_rows[0] == (
        0,
        3,
        f"A, {dates[1]} ",
        "bad_date",
    )


def test_indicators_and_panel_accept_custom_date_format(spark, tmp_path):
    dates = ["04.11.2018", "08.01.2024 22:00-04", "2024-01-10"]
    (tmp_path / "bars.csv").write_text(
        "Date,Open,High,Low,Close,Volume\n" + "".join(f"{d},1,1,1,1,1\n" for d in dates)
    )
    (tmp_path / "days.csv").write_text(
        f"{','.join(DAILY_SENTIMENT)}\n02.01.2024,stocks,1,3,4,0.75,4\n"
    )
    bars = add_indicators(
        spark, f"{tmp_path}/bars.csv", f"{tmp_path}/bars", "A", "dd.MM.yyyy"
    )
    panel = build_panel(
        spark,
        bars,
        f"{tmp_path}/days.csv",
        f"{tmp_path}/panel",
        date_format="dd.MM.yyyy",
    )
    assert collect_sorted_rows(panel, "date", "count_total") == [
        (dt.date(2018, 11, 4), None),
        (day(8), 4),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/bars/_rejected_bars"), "date"
    ) == [("2024-01-10",)]


def test_original_layout_export_is_backward_compatible_and_round_trips(spark, tmp_path):
    bars = [
        {"ticker": ticker, "date": day(offset), "close": 1.5, "obv": 2**40}
        for ticker in "BA"
        for offset in (1, 0)
    ]
    tables = {
        "indicators": make_df(spark, INDICATORS, []),
        "posts": make_df(
            spark,
            CLEANED_POSTS,
            [{"post_id": 1, "channel": "a", "body": 'x,"y"\nz', "ts": midnight(2)}],
        ),
        "sentiment": make_df(spark, DAILY_SENTIMENT, [(day(1), "a", 1, 0, 1, 0.0, 1)]),
        "panel": make_df(spark, PANEL, bars),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}")
    write_csv(make_df(spark, FORECASTS, [("A", day(1), 2.25)]), f"{tmp_path}/forecasts")
    cli.main(
        [
            "export-original",
            *(f"{tmp_path}/{name}" for name in (*tables, "forecasts", "out")),
        ]
    )

    def read_export(name):
        (path,) = (tmp_path / "out" / name).glob("*.csv")
        return path.read_text()

    assert read_export("forecasts") == "Ticker,Next_Day_Close\nA,2.25\n"
    assert read_export("posts").startswith(
        "subreddit,title,body,score,num_comments,timestamp,url,comments,cleaned_title,"
    )
    assert read_export("posts").endswith(
        '\na,,"x,""y""\nz",,,2024-01-03 00:00:00,,,,,\n'
    )
    assert read_export("indicators").startswith("Date,Open,") and read_export(
        "indicators"
    ).endswith(",Momentum_10,OBV\n")
    keys = [
        (row["Ticker"], row["Date"])
        for row in csv.DictReader(io.StringIO(read_export("panel")))
    ]
    assert keys == [(ticker, str(day(offset))) for ticker in "AB" for offset in (0, 1)]
    assert_same_rows(read_panel(spark, f"{tmp_path}/out/panel"), tables["panel"])
