"""Top-N per group and global row numbering, without sending a large group or the whole table to a single task."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tickertone.workspace import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    with_copies: bool = False,
) -> DataFrame:
    """Return the first ``limit`` rows of each group with a 1-based ``rank``.

    ``order_by`` must have no ties, except duplicate rows, which ``with_copies`` deduplicates without an extra shuffle.
    """
    conf = df.sparkSession.conf

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        if not with_copies:
            return candidates.withColumn("rank", row_number().over(window)).filter(
                col("rank") <= limit
            )
        rank_cols = {
            "rank": dense_rank().over(window),
            "is_copy": row_number().over(window) > rank().over(window),
        }
        return (
            candidates.withColumns(rank_cols)
            .filter(f"rank <= {limit} AND NOT is_copy")
            .drop("is_copy")
        )

    # Up to this threshold Spark limits each group before the shuffle. Above it, take the top N per salt bucket first.
    if limit > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(
            xxhash64(*df.columns), lit(int(conf.get("spark.sql.shuffle.partitions")))
        )
        df = take_top_n(df, *keys, salt)
    return take_top_n(df, *keys)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add a 1-based ``row_no`` following ``order_by``, which must have no ties. Also return the row count.

    Range partitions are sorted and numbered in parallel, then materialized so their boundaries can't change.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"range_no": spark_partition_id(), "row_no": monotonically_increasing_id()}
        ),
        "ranges",
    )
    # Safe to collect: one row per shuffle partition, regardless of table size.
    partition_stats = sorted(
        partitioned.groupBy("range_no").agg(F.min("row_no"), count("*")).collect()
    )
    start_rows = list(accumulate((size for _, _, size in partition_stats), initial=1))
    offsets = pa.table(
        {
            "range_no": pa.array(
                [partition_id for partition_id, _, _ in partition_stats], pa.int32()
            ),
            "shift": pa.array(
                [
                    start - min_id
                    for start, (_, min_id, _) in zip(start_rows, partition_stats)
                ],
                pa.int64(),
            ),
        }
    )
    with_offsets = partitioned.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "range_no"
    )
    return (
        with_offsets.select(*df.columns, expr("row_no + shift AS row_no")),
        start_rows[-1] - 1,
    )
