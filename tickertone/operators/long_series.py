"""Exact, parallel computation of indicators and correlations over a single series that spans the whole table.

The series is split into blocks. Rolling windows only need the tail of the previous block. The exponential moving
averages (EMAs) and on-balance volume (OBV) depend on the full history, but a block's effect on them has a compact
summary: an OBV increment and an affine map of the EMAs. A prefix scan over the summaries gives each block's initial state.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickertone.operators.indicators import (
    LOOKBACK_ROWS,
    RUNNING_STATE_SCHEMA,
    continue_indicators,
)
from tickertone.operators.ranking import with_global_row_number
from tickertone.operators.rows import union_all
from tickertone.operators.series import SeriesSpec
from tickertone.operators.smoothing import EmaState, compute_ema_states
from tickertone.operators.trends import CORRELATION_WINDOW_ROWS, rolling_correlations
from tickertone.schemas import to_ddl

MIN_BLOCK_ROWS = 1 << 12
MAX_BLOCK_ROWS = 1 << 20

_BY_BLOCK = SeriesSpec(("block",), "row_no")
_NUM_EMA_LEVELS = len(EmaState._fields) - 1
_BLOCK_SUMMARY_SCHEMA = "block bigint, nulls bigint, first_close double, transition array<double>, gap double, obv bigint"


def _split_into_blocks(
    df: DataFrame, order_by: Sequence[str], overlap: int, block_rows: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with ``row_no`` and ``block`` added, and the ``overlap`` lookback rows preceding each block."""
    numbered, row_count = with_global_row_number(df, order_by)
    if block_rows is None:
        target_block_rows = row_count // (
            16 * df.sparkSession.sparkContext.defaultParallelism
        )
        block_rows = min(max(target_block_rows, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS)
    if block_rows < overlap:
        raise ValueError(f"A block needs at least {overlap} rows.")
    blocks = numbered.withColumn("block", expr(f"(row_no - 1) DIV {block_rows}"))
    lookback = (
        blocks.withColumn("block", expr("block + 1"))
        .withColumn("rows_between", expr(f"block * {block_rows} - row_no"))
        .filter(f"rows_between < {overlap} AND block * {block_rows} < {row_count}")
    )
    return blocks, lookback


def single_series_correlations(
    panel: DataFrame, order_by: Sequence[str], block_rows: int | None = None
) -> DataFrame:
    """Compute rolling correlations, treating all panel rows as one series sorted by ``order_by``."""
    blocks, lookback = _split_into_blocks(
        panel, order_by, CORRELATION_WINDOW_ROWS - 1, block_rows
    )
    passthrough_cols = ["row_no", *order_by, "rows_between"]
    correlations = rolling_correlations(
        union_all([blocks, lookback]), series=_BY_BLOCK, keep=passthrough_cols
    )
    return correlations.filter("rows_between IS NULL").drop("rows_between")


def single_series_indicators(
    bars: DataFrame, order_by: Sequence[str], block_rows: int | None = None
) -> DataFrame:
    """Add ``row_no`` and the ten indicators, treating all bars as one series sorted by ``order_by``."""
    blocks, lookback = _split_into_blocks(bars, order_by, LOOKBACK_ROWS, block_rows)
    initial_states = (
        union_all([blocks, lookback.filter("rows_between = 0")])
        .select("block", "row_no", "close", "volume")
        .groupBy("block")
        .applyInArrow(_summarize_block, _BLOCK_SUMMARY_SCHEMA)
        # The only serial step streams over the summaries: one small row per block of up to a million bars.
        .repartition(1)
        .sortWithinPartitions("block")
        .mapInArrow(
            _propagate_block_states, to_ddl({"block": "bigint", **RUNNING_STATE_SCHEMA})
        )
    )
    return continue_indicators(blocks, lookback, initial_states, _BY_BLOCK).drop(
        "block"
    )


def _summarize_block(block: pa.Table) -> pa.Table:
    """Summarize a block's effect on the running state. Every block but the first includes its preceding row.

    The weight of the first close depends on the nulls before the block, so that close is returned unchanged. The
    rest is affine in the EMA levels: the last row of ``transition`` is the offset (the result for all-zero levels),
    and each other row is the response to a unit value in one level.
    """
    block = block.sort_by("row_no")
    closes = block["close"].to_numpy()
    directions = np.sign(np.nan_to_num(np.diff(closes))).astype(np.int64)
    signed_volumes = pc.multiply_checked(block["volume"][1:], directions).filter(
        directions != 0
    )
    if block["block"][0].as_py():
        closes = closes[1:]
    non_null_indices = np.flatnonzero(~np.isnan(closes))
    leading_nulls = non_null_indices[0] if len(non_null_indices) else len(closes) - 1
    remaining_closes = closes[leading_nulls + 1 :]
    offset_state = _advance_state(
        remaining_closes, EmaState(*np.zeros(_NUM_EMA_LEVELS))
    )
    unit_responses = [
        _advance_state(remaining_closes * 0, EmaState(*unit))
        for unit in np.eye(_NUM_EMA_LEVELS)
    ]
    return pa.table(
        {
            "block": block["block"][:1],
            "nulls": pa.array([leading_nulls], pa.int64()),
            "first_close": [closes[leading_nulls]],
            "transition": [
                np.array([*unit_responses, offset_state])[:, :_NUM_EMA_LEVELS].ravel()
            ],
            "gap": [offset_state.gap],
            "obv": pa.array(
                [pc.sum(signed_volumes, skip_nulls=False, min_count=0)], pa.int64()
            ),
        }
    )


def _propagate_block_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the initial running state of each block, given the summaries sorted by block."""
    fields = [
        ("block", pa.int64()),
        *((name, pa.float64()) for name in EmaState._fields),
        ("obv", pa.int64()),
    ]
    state, obv = EmaState(), 0
    for batch in batches:
        initial_states = []
        for summary in batch.to_pylist():
            initial_states.append(
                {"block": summary["block"], **state._asdict(), "obv": obv}
            )
            obv = (
                None if obv is None or summary["obv"] is None else obv + summary["obv"]
            )
            state = _advance_state(
                np.append(np.full(summary["nulls"], np.nan), summary["first_close"]),
                state,
            )
            if not np.isnan(summary["first_close"]):
                levels = np.append(state[:_NUM_EMA_LEVELS], 1.0) @ np.reshape(
                    summary["transition"], (-1, _NUM_EMA_LEVELS)
                )
                state = EmaState(*levels, summary["gap"])
        yield pa.RecordBatch.from_pylist(initial_states, pa.schema(fields))


def _advance_state(closes: np.ndarray, state: EmaState) -> EmaState:
    return EmaState(*compute_ema_states(closes, state)[-1]) if len(closes) else state
