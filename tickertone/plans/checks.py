"""Data quality checks that fail a job before bad output is used, and quarantining of rejected rows."""

import logging

from pyspark.sql import DataFrame

from tickertone.sources.tables import COMPRESSION_CODEC, write_table
from tickertone.workspace import run_concurrently

log = logging.getLogger(__name__)


class RowCountMismatch(RuntimeError):
    """Raised when a step that must preserve the row count drops or duplicates rows."""


def require_same_row_count(input_count: int, output_count: int, step: str) -> None:
    if output_count != input_count:
        raise RowCountMismatch(
            f"{input_count} rows went into {step}, but {output_count} came out."
        )
    log.info("%d rows went into %s and came out of it.", output_count, step)


def write_with_quarantine(
    rows: DataFrame, output: str, **rejected: DataFrame
) -> DataFrame:
    """Overwrite a table, then write each input's ``rejected`` rows, if any, to ``output/_rejected_NAME``."""
    count_tasks = (rejected_df.count for rejected_df in rejected.values())
    stored_df, *counts = run_concurrently(
        rows.sparkSession,
        lambda: write_table(rows, output, COMPRESSION_CODEC),
        *count_tasks,
    )
    for (name, rejected_df), count in zip(rejected.items(), counts):
        if count:
            rejected_df.write.parquet(f"{output}/_rejected_{name}")
            log.warning(
                "%d rows of %s lack a usable key and are kept in %s/_rejected_%s.",
                count,
                name,
                output,
                name,
            )
    return stored_df
