"""Keyed time series operators: window specs, forward fill, and a stateful scan for logic that windows can't express.

A series must have one row per value of its order column. For daily data, series length is therefore bounded by the
calendar, however often a ticker is delivered, so a table grows by its number of series and each fits in one task. For
unbounded series, see :mod:`tickertone.operators.long_series`.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, spark_partition_id
from pyspark.sql.types import DoubleType, StructField, StructType

from tickertone.schemas import Schema, to_ddl, quoted

# Takes the next chunk of a series and the state from the previous chunk (None at the start of the series).
# Returns one output row per input row, and the updated state.
ScanStep = Callable[[np.ndarray, object], tuple[np.ndarray, object]]


@dataclass(frozen=True)
class SeriesSpec:
    """The partition keys that identify a series and the column that orders its rows."""

    keys: tuple[str, ...]
    order: str

    @property
    def over(self) -> str:
        """The SQL window clause without a frame, for ranking and lag functions."""
        return self._window("")

    @property
    def so_far(self) -> str:
        """The cumulative SQL window clause, from the start of the series to the current row."""
        return self._window("ROWS UNBOUNDED PRECEDING")

    def before(self, num_rows: int) -> str:
        """Return the SQL window clause for the ``num_rows`` rows preceding the current row."""
        return self._window(f"ROWS BETWEEN {num_rows} PRECEDING AND 1 PRECEDING")

    def _window(self, frame: str) -> str:
        return f"OVER (PARTITION BY {', '.join(map(quoted, self.keys))} ORDER BY {quoted(self.order)} {frame})"


BY_TICKER = SeriesSpec(("ticker",), "date")
BY_SESSION = SeriesSpec(("ticker",), "trade_date")


def with_row_number(df: DataFrame, series: SeriesSpec = BY_TICKER) -> DataFrame:
    """Add ``row_no``, the 1-based position of each row in its series."""
    return df.selectExpr("*", f"bigint(row_number() {series.over}) AS row_no")


def partition_and_sort_series(
    df: DataFrame, series: SeriesSpec = BY_TICKER
) -> DataFrame:
    """Range-partition by key and sort by key and time. Later series windows preserve this layout without a shuffle."""
    return df.repartitionByRange(*series.keys).sortWithinPartitions(
        *series.keys, series.order
    )


def forward_fill(
    df: DataFrame, columns: Sequence[str] | None = None, series: SeriesSpec = BY_TICKER
) -> DataFrame:
    """Replace nulls in ``columns`` (default: all) with the last non-null value in the series. Leading nulls remain."""
    if columns is None:
        columns = [
            name for name in df.columns if name not in (*series.keys, series.order)
        ]
    fill_exprs = {
        name: f"last({quoted(name)}) IGNORE NULLS {series.so_far} AS {quoted(name)}"
        for name in columns
    }
    return df.selectExpr(*(fill_exprs.get(name, quoted(name)) for name in df.columns))


def forward_fill_presorted(df: DataFrame, series: SeriesSpec = BY_TICKER) -> DataFrame:
    """Apply :func:`forward_fill` without a shuffle to stored data that is sorted by key and time across partitions.

    The input is read twice. The first pass collects each partition's final values, since a series may span partitions.
    """
    keys, columns = list(series.keys), df.columns
    tagged_df = df.withColumn("partition_no", spark_partition_id())

    def get_last_filled_row(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_row = []
        for batch in batches:
            last_row = [_filled([*last_row, batch], keys)[-1:]]
        yield from last_row

    # Collects only one row per partition to the driver.
    partition_ends = (
        tagged_df.mapInArrow(get_last_filled_row, tagged_df.schema)
        .toArrow()
        .sort_by("partition_no")
    )

    def fill_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = None
        for batch in batches:
            if carryover is None:
                num_preceding = np.searchsorted(
                    partition_ends["partition_no"], batch["partition_no"][0].as_py()
                )
                carryover = (
                    partition_ends[:num_preceding].cast(batch.schema).to_batches()
                )
            filled_batch = _filled([*carryover, batch], keys)
            carryover = [filled_batch[-1:]]
            yield filled_batch[-len(batch) :].select(columns)

    return tagged_df.mapInArrow(fill_partition, df.schema)


def _filled(batches: Sequence[pa.RecordBatch], keys: list[str]) -> pa.RecordBatch:
    combined = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    indices = np.arange(len(combined))
    is_series_start = np.isin(indices, _key_run_boundaries(combined.select(keys)))

    def fill_column(column: pa.Array) -> pa.Array:
        is_fill_source = is_series_start | column.is_valid().to_numpy(
            zero_copy_only=False
        )
        return (
            column.take(np.maximum.accumulate(indices * is_fill_source))
            if column.null_count
            else column
        )

    return pa.RecordBatch.from_arrays(
        [fill_column(column) for column in combined.columns], schema=combined.schema
    )


def filter_min_history(
    df: DataFrame, min_rows: int, series: SeriesSpec = BY_TICKER
) -> DataFrame:
    """Keep only series with at least ``min_rows`` rows."""
    length = count("*").over(Window.partitionBy(*series.keys))
    return (
        df.withColumn("series_length", length)
        .where(col("series_length") >= min_rows)
        .drop("series_length")
    )


def tails_schema(fields: Schema) -> Schema:
    """Return the output schema of :func:`ticker_tails`."""
    return {"ticker": "string", "tail": f"array<struct<{to_ddl(fields)}>>"}


def ticker_tails(df: DataFrame, fields: Schema, length: int) -> DataFrame:
    """Collect each ticker's last ``length`` rows into a sorted ``tail`` array. ``fields`` must start with the date."""
    latest_expr = f"slice(sort_array(collect_list(struct({', '.join(fields)})), false), 1, {length})"
    ranked_df = df.withColumn(
        "age", expr("row_number() OVER (PARTITION BY ticker ORDER BY date DESC)")
    )
    return (
        ranked_df.where(col("age") <= length)
        .groupBy("ticker")
        .agg(expr(f"reverse({latest_expr}) AS tail"))
    )


def scan_series(
    df: DataFrame,
    input_cols: Sequence[str],
    step: ScanStep,
    output_cols: Sequence[str],
    series: SeriesSpec = BY_TICKER,
    keep: Sequence[str] | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Apply the stateful ``step`` function to each series and append its outputs to the ``keep`` columns (default: all).

    Rows are streamed in Arrow batches with state carried between them, so a series never has to fit in memory.
    ``step`` receives ``input_cols`` as doubles, with NaN for null, and any NaN it returns becomes null.
    Set ``in_order`` to skip the shuffle and sort if each series is already contiguous and sorted within a partition;
    Spark loses track of partitioning and ordering after an Arrow pass.
    """
    keys = list(series.keys)
    passthrough_cols = list(df.columns if keep is None else keep)
    schema = StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *(StructField(name, DoubleType()) for name in output_cols),
        ]
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, state = None, None
        for batch in batches:
            values = as_matrix(batch, input_cols)
            key_batch = batch.select(keys)
            results = np.empty((len(batch), len(output_cols)), order="F")
            is_continuation = key_batch.slice(0, 1).to_pylist() == last_key
            for start, stop in pairwise(_key_run_boundaries(key_batch)):
                results[start:stop], state = step(
                    values[start:stop],
                    state if is_continuation and start == 0 else None,
                )
            last_key = key_batch.slice(len(batch) - 1).to_pylist()
            output_arrays = [pa.array(column, from_pandas=True) for column in results.T]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(passthrough_cols).columns, *output_arrays],
                [*passthrough_cols, *output_cols],
            )

    projected_df = df.selectExpr(
        *map(
            quoted, dict.fromkeys([*passthrough_cols, *keys, series.order, *input_cols])
        )
    )
    if not in_order:
        projected_df = projected_df.repartition(*keys).sortWithinPartitions(
            *keys, series.order
        )
    return projected_df.mapInArrow(scan_partition, schema)


def as_matrix(data: pa.RecordBatch | pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Convert numeric Arrow columns to a rows-by-columns matrix, with NaN for null."""
    matrix = np.empty((len(data), len(columns)))
    for index, name in enumerate(columns):
        matrix[:, index] = data.column(name).to_numpy(zero_copy_only=False)
    return matrix


def _key_run_boundaries(keys: pa.RecordBatch) -> list[int]:
    """Return the start offset of each run of equal keys, followed by the batch length."""
    codes = np.array(
        [
            column.dictionary_encode(null_encoding="encode").indices.to_numpy()
            for column in keys.columns
        ]
    )
    return [0, *(np.flatnonzero(np.diff(codes).any(axis=0)) + 1), len(keys)]
