"""Read a table in key order, skipping the sort if it is already stored in that order."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from tickertone.schemas import Schema
from tickertone.sources.inputs import open_source
from tickertone.sources.tables import Source, conform_to_schema

# Each file adds a separate scan to the query plan, so tables with more files than this are sorted instead.
MAX_SCANS = 1024


def read_in_order(
    spark: SparkSession, source: Source, schema: Schema, keys: Sequence[str]
) -> DataFrame:
    """Read a job input, conformed to ``schema`` and sorted by ``keys`` within and across partitions.

    The shuffle is skipped if a scan of the keys shows that a Parquet directory is already sorted in filename order.
    """
    df = open_source(spark, source, schema)
    if (
        file_ordered_df := read_in_filename_order(source, df)
    ) is not None and is_ordered(conform_to_schema(file_ordered_df, schema), keys):
        return conform_to_schema(file_ordered_df, schema)
    return conform_to_schema(df, schema).orderBy(*keys)


def read_in_filename_order(source: Source, df: DataFrame) -> DataFrame | None:
    """Re-read the files behind ``df`` in filename order, or return ``None`` if they aren't a plain Parquet directory."""
    files = sorted(df.inputFiles()) if isinstance(source, str) else []
    # File URIs are percent-encoded and would be read as glob patterns. A directory named a=b is a partition column.
    is_plain_parquet = all(
        file.endswith(".parquet") and not set(file) & set("%*[{=") for file in files
    )
    if not is_plain_parquet or not 0 < len(files) <= MAX_SCANS:
        return None
    return _union_in_order(
        [df.sparkSession.read.schema(df.schema).parquet(file) for file in files]
    )


def _union_in_order(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames, preserving partition order. A single scan would assign files to partitions by size."""
    middle = len(dfs) // 2
    return (
        _union_in_order(dfs[:middle]).union(_union_in_order(dfs[middle:]))
        if middle
        else dfs[0]
    )


def is_ordered(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the keys are strictly increasing (no duplicates), within and across partitions."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        boundary_batches, is_increasing = [], True
        for batch in batches:
            table = pa.Table.from_batches([*boundary_batches, batch])
            boundary_batches, is_increasing = table.take(
                sorted({0, len(table) - 1})
            ).to_batches(), is_increasing and _is_strictly_increasing(table, keys)
        yield from (
            batch.append_column("rising", pa.repeat(is_increasing, len(batch)))
            for batch in boundary_batches
        )

    keys_df = df.select(*keys, spark_partition_id().alias("partition_no"))
    # Collect at most two rows per partition: its first and its last.
    boundaries = (
        keys_df.mapInArrow(
            summarise_partition, keys_df.withColumn("rising", lit(True)).schema
        )
        .toArrow()
        .sort_by("partition_no")
    )
    return all(boundaries["rising"].to_pylist()) and _is_strictly_increasing(
        boundaries, keys
    )


def _is_strictly_increasing(table: pa.Table, keys: Sequence[str]) -> bool:
    sort_indices = pc.sort_indices(
        table, [(key, "descending") for key in keys], null_placement="at_end"
    )
    # The sort is stable, so it exactly reverses the rows only if there are no duplicate keys.
    return np.array_equal(sort_indices, np.arange(len(table))[::-1])
