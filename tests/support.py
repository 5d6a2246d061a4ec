"""Helpers for building small test inputs and comparing results."""

import datetime as dt
import re
from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickertone.models.tone import LexiconModel
from tickertone.operators.sentiment import Scorer
from tickertone.queries import indicators_sql, panel_sql, streams_sql
from tickertone.schemas import INPUT_TABLES, TONE_LEXICON, Schema, to_ddl
from tickertone.sources.batches import BatchTable
from tickertone.sources.files import Location
from tickertone.sources.tables import table_path

FIRST_DAY = dt.date(2024, 1, 1)


def day(day_offset: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(days=day_offset)


def midnight(day_offset: int) -> dt.datetime:
    return dt.datetime.combine(day(day_offset), dt.time())


def epoch(day_offset: int) -> int:
    return (day(day_offset) - dt.date(1970, 1, 1)).days * 86_400


def make_arrow_table(schema: Schema | str, rows: Iterable[dict | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema if isinstance(schema, str) else to_ddl(schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: Schema | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_price_row(
    bar_id: int,
    ticker: str,
    day_offset: int,
    close: float | None,
    volume: int | None = 100,
    **overrides,
) -> dict:
    """Build a price feed row dated ``day_offset`` days after ``FIRST_DAY``."""
    prices = {
        "open": close,
        "high": close,
        "low": close,
        "close": close,
        "dividends": 0.0,
        "stock_splits": 0.0,
    }
    time_fields = {
        "bar_time": midnight(day_offset),
        "utc_offset": 0,
        "loaded_at": midnight(day_offset + 1),
    }
    return {
        "bar_id": bar_id,
        "ticker": ticker,
        "volume": volume,
        **prices,
        **time_fields,
        **overrides,
    }


def make_post_row(
    post_id: int, day_offset: int, channel: str = "stocks", **overrides
) -> dict:
    time_fields = {
        "created_utc": epoch(day_offset),
        "fetched_at": midnight(day_offset + 1),
    }
    return {"post_id": post_id, "channel": channel, **time_fields, **overrides}


def make_comment_row(
    comment_id: int, post_id: int, body: str | None, **overrides
) -> dict:
    time_fields = {"created_utc": epoch(0), "fetched_at": midnight(1)}
    return {
        "comment_id": comment_id,
        "post_id": post_id,
        "list_pos": comment_id,
        "body": body,
        **time_fields,
        **overrides,
    }


def make_small_scorer(spark: SparkSession) -> Scorer:
    return Scorer(
        LexiconModel(
            make_df(spark, TONE_LEXICON, [("gain", 0, 1, 0), ("loss", 0, 0, 1)])
        )
    )


@contextmanager
def stopping_once(table: BatchTable, after_commit: bool = False):
    """Inject a failure just before or just after a write to ``table`` commits, and expect the block to raise."""
    original_mark_done = Location.mark_done

    def failing_mark_done(folder: Location, payload: bytes = b"") -> None:
        is_target_table = folder.path.startswith(f"{table.folder.path}/")
        if after_commit or not is_target_table:
            original_mark_done(folder, payload)
        if is_target_table:
            raise InterruptedError("stopped for the test")

    with mock.patch.object(Location, "mark_done", failing_mark_done), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@contextmanager
def partitions_read(table: BatchTable):
    """Record the partitions of ``table`` that lookups inside the block scan after partition pruning."""
    original_history = table._history
    scanned_partitions = set()

    def history_spy(*args) -> DataFrame:
        history_df = original_history(*args)
        scanned_partitions.update(
            part for *_, part in get_scanned_partitions(history_df)
        )
        return history_df

    with mock.patch.object(table, "_history", history_spy):
        yield scanned_partitions


def get_scanned_partitions(df: DataFrame) -> set[tuple[int, str, int]]:
    """Return the (batch, kind, partition) of each ``BatchTable`` directory that remains after partition pruning."""
    scans = (
        node
        for node in get_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    file_partitions = (
        partition for scan in scans for partition in scan.inputRDD().partitions()
    )
    paths = " ".join(
        file.urlEncodedPath()
        for partition in file_partitions
        for file in partition.files()
    )
    partition_values = re.findall(r"batch=(\d+)/kind=(\w+)/part=(\d+)", paths)
    return {(int(batch), kind, int(part)) for batch, kind, part in partition_values}


def get_plan_nodes(table: DataFrame) -> list:
    """Return every operator in the physical plan, including shuffles."""
    plan = table._jdf.queryExecution().executedPlan()
    nodes = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return nodes


def count_shuffles_with_column(table: DataFrame, column: str) -> int:
    return sum(
        node.nodeName() == "Exchange" and f"{column}#" in node.output().toString()
        for node in get_plan_nodes(table)
    )


def month_partition(day_offset: int) -> int:
    """Return the monthly partition key for the given day."""
    return day(day_offset).year * 12 + day(day_offset).month - 1


def collect_sorted_rows(table: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by all selected columns with nulls first."""
    selected_df = table.select(*columns) if columns else table
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with an absolute tolerance of ``tolerance`` and a relative tolerance of 1e-11.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for name, actual_col, expected_col in zip(
        actual.column_names,
        actual.sort_by(sort_keys).columns,
        expected.sort_by(sort_keys).columns,
    ):
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
        assert (
            actual_col.type == expected_col.type
        ), f"{name}: {actual_col.type} != {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert not pc.any(pc.is_nan(actual_col)).as_py(), f"{name} holds NaN"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=tolerance,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches, f"{name}: {mismatches[:3]}"


class DuckDBReference:
    """Run reference SQL in DuckDB over a data directory, materializing expensive shared subqueries only once."""

    shared: Sequence[str] = (
        panel_sql.PANEL_SQL,
        indicators_sql.BAR_INDICATORS_SQL,
        streams_sql.ACCEPTED_BAR_INDICATORS_SQL,
    )

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.connection = duckdb.connect()
        self.stored: dict[str, str] = {}
        for name in INPUT_TABLES:
            self.connection.read_parquet(table_path(data_dir, name)).create_view(name)

    def run(self, sql: str) -> pa.Table:
        return self.connection.sql(self._reuse(sql, self.shared)).to_arrow_table()

    def _reuse(self, sql: str, subqueries: Sequence[str]) -> str:
        for i, subquery in enumerate(subqueries):
            if subquery in sql:
                if subquery not in self.stored:
                    relation = self.connection.sql(
                        self._reuse(subquery, subqueries[i + 1 :])
                    )
                    self.stored[subquery] = f"shared_{len(self.stored)}"
                    relation.create(self.stored[subquery])
                sql = sql.replace(subquery, f"SELECT * FROM {self.stored[subquery]}")
        return sql


def get_physical_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()
