"""Tests that pre-sorted tables are used without a shuffle and that all other tables are still sorted."""

import csv

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    day,
    make_df,
    count_shuffles_with_column,
)
from tickertone.plans import export
from tickertone.plans import panel as panel_job
from tickertone.schemas import CLEANED_POSTS, DAILY_SENTIMENT, INDICATORS, PANEL


def stored(table_dir, schema, files):
    table_dir.mkdir()
    for i, rows in enumerate(files):
        pq.write_table(make_arrow_table(schema, rows), table_dir / f"part-{i}.parquet")
    return str(table_dir)


def bars(ticker, day_offsets, **values):
    return [{"ticker": ticker, "date": day(offset), **values} for offset in day_offsets]


@pytest.mark.parametrize(
    ("files", "shuffles"),
    [
        (
            [
                bars("A", [0]),
                [],
                bars("A", range(1, 600)),
                bars("B", range(9)) + bars("Ä", [0]),
            ],
            0,
        ),
        ([bars("B", range(3)), bars("A", range(3))], 1),
        ([bars("A", [0, 2, 1, 3]), bars("B", [0])], 1),
        ([bars("A", [0]), bars(None, [0])], 1),
    ],
)
def test_export_sorts_panel_only_when_unsorted(
    spark, tmp_path, monkeypatch, files, shuffles
):
    original_export = export.export_csv
    shuffle_counts = {}

    def export_spy(df, output):
        shuffle_counts[output] = count_shuffles_with_column(df, "close")
        return original_export(df, output)

    monkeypatch.setattr(export, "export_csv", export_spy)
    empty_dfs = (
        make_df(spark, schema, [])
        for schema in (INDICATORS, CLEANED_POSTS, DAILY_SENTIMENT)
    )
    export.export_processed(
        spark, *empty_dfs, stored(tmp_path / "panel", PANEL, files), f"{tmp_path}/out"
    )
    csv_paths = sorted((tmp_path / "out/panel").glob("*.csv"))
    keys = [
        (row["ticker"], row["date"])
        for path in csv_paths
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert keys == sorted(
        (row["ticker"] or "", str(row["date"])) for rows in files for row in rows
    )
    assert shuffle_counts[f"{tmp_path}/out/panel"] == shuffles


@pytest.mark.parametrize(
    ("last_file", "shuffles"), [(bars("C", [0]), 0), (bars("B", [2], close=3.0), 1)]
)
def test_sorted_indicators_are_forward_filled_across_files_without_shuffle(
    spark, tmp_path, monkeypatch, last_file, shuffles
):
    files = [
        bars("A", [0], close=1.0, obv=2**60 + 1),
        bars("A", [1], open=2.0) + bars(None, [2]) + bars("A", range(2, 600)),
        bars("A", [600]) + bars("B", [0, 1]) + bars("B", [2], close=3.0),
        last_file,
    ]
    bars_dir = stored(tmp_path / "bars", INDICATORS, files)
    sentiment_df = make_df(
        spark, DAILY_SENTIMENT, [(day(1), "a", 1, 2, 3, 0.5, 3), (day(5), "a")]
    )
    original_write = panel_job.write_with_quarantine
    shuffle_counts = []

    def write_spy(df, *args, **kwargs):
        shuffle_counts.append(count_shuffles_with_column(df, "close"))
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(panel_job, "write_with_quarantine", write_spy)
    panel_df = panel_job.build_panel(
        spark, bars_dir, sentiment_df, f"{tmp_path}/as-stored"
    )
    assert_same_rows(
        panel_df,
        panel_job.build_panel(
            spark, spark.read.parquet(bars_dir), sentiment_df, f"{tmp_path}/shuffled"
        ),
    )
    last_row = panel_df.filter(panel_df.date == day(600)).first()
    assert (last_row.open, last_row.close, last_row.obv, last_row.count_total) == (
        2.0,
        1.0,
        2**60 + 1,
        3,
    )
    assert shuffle_counts == [shuffles, 1]


def test_empty_indicator_table_produces_empty_panel(spark, tmp_path):
    bars_dir = stored(tmp_path / "bars", INDICATORS, [[]])
    sentiment_df = make_df(spark, DAILY_SENTIMENT, [])
    assert panel_job.build_panel(
        spark, bars_dir, sentiment_df, f"{tmp_path}/panel"
    ).isEmpty()
