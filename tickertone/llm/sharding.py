"""Stratified sharding of a corpus, so that every shard preserves the overall source distribution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from tickertone.llm.rows import RowKeys, uniform, with_running_total
from tickertone.workspace import materialize


def interleave_into_shards(
    docs: DataFrame,
    shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, both consecutive from 0. Shard sizes differ by at most one row.

    Rows are randomly ordered by ``seed`` and ranked within their source. Row i of a source with n rows gets the
    fractional position (i + offset) / n, where a seeded offset per source keeps small sources from clustering in the
    middle. Sorting by this fraction spreads each source evenly, so any contiguous range, such as a shard, preserves
    the source distribution.

    Every input row is assigned, regardless of its text. Null sources and ids are treated as regular values, and each
    duplicate row is assigned its own slot independently. Existing ``shard`` or ``slot`` columns are overwritten, and
    empty input gives empty output. The order is computed on row keys, so the texts are shuffled only once, in the
    final join with their slots.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    keys = RowKeys(
        docs, id_col, source=struct(col(source_col).cast("string").alias("name"))
    )
    randomized = keys.unfolded(keys.table).withColumn(
        "draw", uniform(lit(seed), "key", "copy")
    )

    ranked = with_running_total(randomized, ["source"], "draw", ["key", "copy"], lit(1))
    fraction = (col("before") + uniform(lit(seed), "source")) / col("total")
    positions = materialize(
        ranked.select("key", "copy", "source", fraction.alias("fraction")), "fractions"
    )

    ordered = with_running_total(positions, [], "fraction", ["source"], lit(1))
    sharded = ordered.withColumn("shard", expr(f"int(before * {shards} div total)"))
    slots = sharded.selectExpr(
        "key",
        "copy",
        "shard",
        f"before - (shard * total + {shards - 1}) div {shards} AS slot",
    )
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return keys.with_rows(slots).select(output_row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading files in name order gives rows in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
