"""Joins against a lookup table that is usually, but not always, small enough to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod

LARGEST_BROADCAST_BYTES = 32 << 20
BLOOM_BITS = 1 << 26
NUM_SALT_BUCKETS = 32


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= LARGEST_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small. Otherwise it is shuffled, and adaptive execution handles skewed keys."""
    return broadcast(df) if is_broadcastable(df) else df


def join_on_skewed_key(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_source: Column
) -> DataFrame:
    """Inner join to a large table without relying on adaptive execution, which stateful streams don't support.

    A fixed-size Bloom filter drops most unmatched rows before the shuffle. The rest are salted by ``salt_source``
    into ``NUM_SALT_BUCKETS`` buckets per key.
    """
    bit_index = f"pmod(xxhash64({key}), {BLOOM_BITS})"
    word_index = expr(f"{bit_index} div 64").alias("bloom_cell")
    bit_mask = expr(f"shiftleft(1L, int({bit_index} % 64))")
    bloom_filter = lookup_df.groupBy(word_index).agg(
        bit_or(bit_mask).alias("bloom_bits")
    )
    with_bloom_bits = rows.select("*", word_index).join(
        broadcast(bloom_filter), "bloom_cell"
    )
    candidates = with_bloom_bits.filter(col("bloom_bits").bitwiseAND(bit_mask) != 0)
    salted = candidates.drop(*bloom_filter.columns).withColumn(
        "salt", pmod(salt_source, lit(NUM_SALT_BUCKETS)).cast("int")
    )
    replicated_lookup = lookup_df.withColumn(
        "salt", expr(f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))")
    )
    return salted.join(replicated_lookup, [key, "salt"]).drop("salt")
