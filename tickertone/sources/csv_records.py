"""Split CSV files with multi-line quoted fields into records, using multiple tasks per file.

Spark's multi-line reader assigns each file to one task, because a task that starts mid-file can't know whether it is
inside quotes. That depends on the parity of the preceding quotes. A first scan therefore summarises each file split
for both possible initial states. Chaining those summaries gives every split its actual initial state, and a second
scan joins lines into records. Only the few records that cross a split or Arrow batch boundary are shuffled.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from tickertone.session import configured
from tickertone.workspace import materialize

_QUOTE, _COMMA, _LINE_FEED = b'",\n'
_SPLIT_SUMMARY_SCHEMA = (
    "file string, start bigint, records array<bigint>, inside array<boolean>"
)
_FRAGMENT_SCHEMA = "file string, record_no bigint, start bigint, batch bigint, record binary, fragment binary"
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

# A file split, identified by its file path and starting byte offset.
Split = tuple[str, int]


class _Place(NamedTuple):
    """Parser state at the start of a line: the number of completed records and whether a quoted field is open."""

    records: int = 0
    inside: bool = False

    def after(self, quote_states: np.ndarray) -> "_Place":
        return _Place(self.records + int((~quote_states).sum()), bool(quote_states[-1]))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file, record_no, record)`` rows, numbered from 0 per file, with the trailing LF or CRLF removed.

    A quote opens a quoted field only at the start of the field; elsewhere, as in ``5" disk``, it is a literal
    character. Raises ``ValueError`` if a file ends inside quotes.
    """
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "binary(value) AS line",
    )
    # Split boundaries depend on cluster size, so pin the minimum partition count to keep them the same in both scans.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with configured(spark, {_MIN_PARTITIONS_KEY: min_partitions}):
        # This collects one row per split, which is no more than the driver already holds to plan the scan.
        start_states = spark.sparkContext.broadcast(
            _resolve_split_starts(
                lines_df.mapInArrow(_summarise_splits, _SPLIT_SUMMARY_SCHEMA).collect()
            )
        )
        assembled_df = materialize(
            lines_df.mapInArrow(
                lambda batches: _assemble_records(batches, start_states.value),
                _FRAGMENT_SCHEMA,
            ),
            "records",
        )
    concat_expr = "array_join(sort_array(collect_list(struct(start, batch, string(fragment) AS text))).text, '\\n')"
    merged_df = (
        assembled_df.filter("fragment IS NOT NULL")
        .groupBy("file", "record_no")
        .agg(expr(concat_expr))
    )
    complete_df = assembled_df.filter("record IS NOT NULL").selectExpr(
        "file", "record_no", "string(record) AS record"
    )
    strip_cr_expr = (
        "IF(endswith(record, '\\r'), left(record, length(record) - 1), record)"
    )
    return complete_df.union(merged_df).withColumn("record", expr(strip_cr_expr))


def compute_quote_states(lines: pa.Array, inside: bool) -> np.ndarray:
    """Return whether each line ends inside quotes, given whether the first line starts ``inside`` them.

    An even-length run of quotes leaves the state unchanged. An odd-length run toggles it where a field could start.
    Anywhere else, it either closes a field or is literal text, and both leave the state outside quotes.
    """
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(lines)], lines), pa.scalar(b"\n", lines.type)
    )
    data = np.frombuffer(joined[0].as_py() + b"\n", np.uint8)
    run_starts, run_ends = (
        np.flatnonzero(np.diff(data == _QUOTE, prepend=False)).reshape(-1, 2).T
    )
    odd_run_starts = run_starts[(run_ends - run_starts) % 2 == 1]
    run_numbers = np.arange(1, len(odd_run_starts) + 1)
    is_toggle = np.isin(data[odd_run_starts - 1], (_COMMA, _LINE_FEED))
    last_reset = np.maximum.accumulate(np.where(is_toggle, -int(inside), run_numbers))
    states = np.append(inside, (run_numbers - last_reset) % 2 == 1)
    return states[np.searchsorted(odd_run_starts, np.flatnonzero(data == _LINE_FEED))]


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator[pa.Array]]]:
    """Yield each split that a task reads, with an iterator over its lines in order, one chunk per Arrow batch."""

    def slice_by_split(batch: pa.RecordBatch) -> Iterator[tuple[Split, pa.Array]]:
        run_ends = {
            end
            for name in ("file", "start")
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, stop in pairwise([0, *sorted(run_ends)]):
            yield (batch["file"][start].as_py(), batch["start"][start].as_py()), batch[
                "line"
            ][start:stop]

    for split, chunks in groupby(
        (chunk for batch in batches for chunk in slice_by_split(batch)), itemgetter(0)
    ):
        yield split, map(itemgetter(1), chunks)


def _summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's final parser state for both initial states: outside quotes and inside quotes."""
    for (file, start), chunks in _group_by_split(batches):
        states = [_Place(0, False), _Place(0, True)]
        for lines in chunks:
            states = [
                state.after(compute_quote_states(lines, state.inside))
                for state in states
            ]
        record_counts, inside = zip(*states)
        yield pa.record_batch(
            {
                "file": [file],
                "start": [start],
                "records": [record_counts],
                "inside": [inside],
            }
        )


def _resolve_split_starts(summaries: list[Row]) -> dict[Split, tuple[int, bool]]:
    start_states = {}
    for file, splits in groupby(sorted(summaries), itemgetter("file")):
        record_count, inside = 0, False
        for split in splits:
            start_states[file, split.start] = record_count, inside
            record_count = record_count + split.records[inside]
            inside = split.inside[inside]
        if inside:
            raise ValueError(
                f"{file} ends inside a quoted field, which opens in record {record_count + 1}."
            )
    return start_states


def _assemble_records(
    batches: Iterator[pa.RecordBatch], start_states: dict[Split, tuple[int, bool]]
) -> Iterator[pa.RecordBatch]:
    """Join each batch's lines into records. A record that crosses a batch boundary is emitted as a ``fragment``."""
    for (file, start), chunks in _group_by_split(batches):
        state = _Place(*start_states[file, start])
        for batch_index, lines in enumerate(chunks):
            quote_states = compute_quote_states(lines, state.inside)
            offsets = np.r_[0, np.flatnonzero(~quote_states[:-1]) + 1, len(lines)]
            records = pc.binary_join(
                pa.ListArray.from_arrays(offsets, lines), pa.scalar(b"\n", lines.type)
            )
            is_fragment = np.zeros(len(records), bool)
            is_fragment[0] |= state.inside
            is_fragment[-1] |= quote_states[-1]
            yield pa.record_batch(
                {
                    "file": pa.repeat(file, len(records)),
                    "record_no": state.records + np.arange(len(records)),
                    "start": pa.repeat(start, len(records)),
                    "batch": pa.repeat(batch_index, len(records)),
                    "record": pc.if_else(is_fragment, None, records),
                    "fragment": pc.if_else(is_fragment, records, None),
                }
            )
            state = state.after(quote_states)
