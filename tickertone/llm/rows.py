"""Row keys, and skew-resistant joins and running totals."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tickertone.schemas import quoted
from tickertone.workspace import materialize

# Maximum number of copies of one row expanded in a single chunk.
COPIES_AT_ONCE = 50_000
# For steps that materialize their output, after which shuffle files only waste executor disk space.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(1 << 53)


def seeded_sample(
    rows: DataFrame, max_rows: int, seed: int, key_cols: Sequence[str]
) -> DataFrame:
    """Sample up to ``max_rows`` rows of a materialized table, ordered by a seeded hash of the unique ``key_cols``.

    Nearly all other rows are filtered out at the scan, so the input to the final top-k merge doesn't grow with the
    number of tasks.
    """
    random_value = uniform(lit(seed), *key_cols)
    return (
        rows.filter(random_value * rows.count() < max_rows + 10 * max_rows**0.5 + 50)
        .orderBy(random_value, *key_cols)
        .limit(max_rows)
    )


def row_key(rows: DataFrame, id_col: str) -> Column:
    """Build a compact struct key identifying a row, even with null or duplicate ids. It sorts by id, nulls last."""
    string_cols = [col(quoted(name)).cast("string") for name in rows.columns]
    content_hash = xxhash64(*string_cols, *(column.isNull() for column in string_cols))
    # Use nullable fields to match a materialized key. Otherwise joining the two needs a cast and an extra shuffle.
    key_type = f"struct<no_id: boolean, id: {rows.select(id_col).dtypes[0][1]}, content: bigint>"
    return struct(col(id_col).isNull(), id_col, content_hash).cast(key_type)


def distinct_keyed_rows(rows: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate rows, returning each ``key`` with the input columns nested in ``row`` to avoid name collisions."""
    row_struct = struct(*map(quoted, rows.columns))
    return rows.select(
        row_key(rows, id_col).alias("key"), row_struct.alias("row")
    ).dropDuplicates(["key"])


class RowKeys:
    """Materialized key index of ``rows``. ``table`` holds each distinct row's ``key``, ``extra_cols`` and ``copies``.

    Duplicates are pre-aggregated before the shuffle, so one row may make up any fraction of the input. If a row has
    more than ``COPIES_AT_ONCE`` copies, expanding and joining add a shuffle to handle the skew, with identical results.
    """

    def __init__(self, rows: DataFrame, id_col: str, **extra_cols: Column):
        keyed = rows.select(
            row_key(rows, id_col).alias("key"),
            *(value.alias(name) for name, value in extra_cols.items()),
        )
        self.rows, self.id_col = rows, id_col
        self.table = materialize(
            keyed.groupBy("key", *extra_cols).agg(count("*").alias("copies")),
            "row-keys",
        )
        self.crowded = (
            self.table.agg(F.max("copies")).first()[0] or 0
        ) > COPIES_AT_ONCE

    def unfolded(self, key_counts: DataFrame) -> DataFrame:
        """Explode each row of ``table``, or of a DataFrame derived from it, into ``copies`` rows numbered by ``copy``."""
        chunks = key_counts.withColumn(
            "copy", explode(expr(f"sequence(1L, copies, {COPIES_AT_ONCE})"))
        )
        if self.crowded:
            chunks = chunks.repartition(_get_shuffle_partitions(chunks), "key", "copy")
        copy_numbers = expr(
            f"sequence(copy, least(copy + {COPIES_AT_ONCE - 1}, copies))"
        )
        return chunks.withColumn("copy", explode(copy_numbers)).drop("copies")

    def with_rows(self, keys: DataFrame) -> DataFrame:
        """Join the full input row, as the struct ``row``, onto a DataFrame with ``key`` and ``copy`` columns."""
        full_rows = distinct_keyed_rows(self.rows, self.id_col)
        return (
            salted_left_join(keys, full_rows, "key", ["copy"])
            if self.crowded
            else full_rows.join(keys, "key")
        )


def with_struct_fields(
    rows: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add struct fields as columns, evaluating the struct once. Existing columns with the same names are replaced."""
    temp_col = "_" * max(map(len, [*rows.columns, *field_names])) + "result"
    return (
        rows.withColumn(temp_col, struct_col)
        .withColumns({name: col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with one row per ``key``, salting by ``salt_cols`` to spread hot keys across tasks."""
    salted = _with_salt(rows, salt_cols)
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], "left").drop("salt")


def with_group_aggregate(
    rows: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    name: str,
    agg_func: Callable[[Column], Column],
    value: Column,
) -> DataFrame:
    """Add column ``name`` with ``agg_func`` (min, max or sum) of ``value`` over the rows of each non-null ``key``."""
    salted = _with_salt(rows, salt_cols)
    partial_aggs = salted.groupBy(key, "salt").agg(agg_func(value).alias(name))
    final_aggs = partial_aggs.withColumn(
        name, agg_func(col(name)).over(Window.partitionBy(key))
    )
    return salted.join(final_aggs, [key, "salt"]).drop("salt")


def with_running_total(
    rows: DataFrame,
    group_cols: Sequence[str],
    place: str,
    tiebreak_cols: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add each group's exclusive running sum of ``weight`` as ``before``, and its overall sum as ``total``.

    Rows are ordered by ``place``, then ``tiebreak_cols``. ``place`` must be uniformly distributed over [0, 1). That
    range is split into a few buckets per task, so a group of any size is summed in parallel and only one subtotal per
    bucket is combined across the group. ``group_cols`` must not contain nulls.
    """

    def sum_preceding(
        amount: Column | str, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(amount).over(window), lit(0))

    bucket_keys = [*group_cols, "slice"]
    bucketed = rows.withColumn(
        "slice", floor(col(place) * 4 * _get_shuffle_partitions(rows))
    )
    subtotals = bucketed.groupBy(*bucket_keys).agg(F.sum(weight).alias("subtotal"))
    bucket_offsets = subtotals.select(
        *bucket_keys,
        sum_preceding("subtotal", group_cols, ["slice"]).alias("before"),
        F.sum("subtotal").over(Window.partitionBy(*group_cols)).alias("total"),
    )
    running_total = col("before") + sum_preceding(
        weight, bucket_keys, [place, *tiebreak_cols]
    )
    return (
        bucketed.join(bucket_offsets, bucket_keys)
        .withColumn("before", running_total)
        .drop("slice")
    )


def _with_salt(rows: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        "salt", pmod(xxhash64(*salt_cols), lit(_get_shuffle_partitions(rows)))
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
