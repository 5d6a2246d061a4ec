"""Unions of DataFrames, and deduplication by key with an explicit ordering.

Deduplication uses an aggregation rather than a window, so each task pre-aggregates its rows before the shuffle and a
hot key with a billion duplicates costs no more than any other.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from tickertone.operators.lookup import is_broadcastable
from tickertone.schemas import quoted

# Approximate number of duplicates at which a single row overloads a task.
HEAVY_DUPLICATE_THRESHOLD = 50_000
_MIN_SAMPLE_HITS = 50
_MAX_HOT_KEYS = 10_000


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def drop_heavy_duplicates(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate the rows of hot keys, to prevent skew in a later step that only deduplicates after its shuffle.

    All other rows pass through unshuffled, duplicates included. Hot keys are found by sampling the non-null ``id_col``,
    which affects only performance. Beyond the top ten thousand they pass through too, as each is then a tiny fraction.
    """
    if is_broadcastable(df):
        return df
    sample_counts = (
        df.select(id_col)
        .sample(_MIN_SAMPLE_HITS / HEAVY_DUPLICATE_THRESHOLD, seed=0)
        .groupBy(id_col)
        .count()
    )
    hot_keys = (
        sample_counts.filter(col("count") >= _MIN_SAMPLE_HITS)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    if not hot_keys:
        return df
    is_hot_key = col(id_col).isin([row[id_col] for row in hot_keys])
    return df.filter(~is_hot_key).union(df.filter(is_hot_key).distinct())


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key according to ``order_by``, plus any ``aggregates`` over all of the key's rows.

    ``order_by`` lists SQL expressions, which must be non-null and together unique within a key.
    """
    return _keep_one_per_key("min_by", df, keys, order_by, aggregates)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Like :func:`keep_first`, but return the last row per key according to ``order_by``."""
    return _keep_one_per_key("max_by", df, keys, order_by, aggregates)


def _keep_one_per_key(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    # Aggregating per column keeps the buffer fixed-width for numeric rows, allowing hash aggregation instead of a sort.
    value_exprs = [
        expr(f"{agg_func}({quoted(name)}, {sort_key}) AS {quoted(name)}")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*value_exprs, *aggregates)
