"""Upserts into a partitioned Parquet table, with one directory per batch.

The layout is ``batch=N/kind=changes/part=P``. Any Spark job can read it: filters on those columns prune partitions,
and ``keep_last`` by batch gives the current rows. A batch is committed once its directory has a completion marker, so
an interrupted batch is simply rewritten. A single writer is assumed, and nothing is deleted.
"""

import datetime as dt
import threading
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from tickertone.operators.rows import keep_last
from tickertone.schemas import Schema, to_ddl
from tickertone.session import configured
from tickertone.sources.files import Location
from tickertone.sources.tables import COMPRESSION_CODEC, empty_table

# Partition expressions, as SQL over the key columns. ID ranges wrap around to keep the partition count bounded, as it
# is for months.
SINGLE_PARTITION = "0"
MONTH_INDEX_TEMPLATE = "year({0}) * 12 + month({0}) - 1"
BY_MONTH = MONTH_INDEX_TEMPLATE.format("date")
BY_POST_RANGE = "pmod(shiftright(post_id, 16), 1024)"

# Cluster cores per output file, which determines how many files a batch writes to each partition.
CORES_PER_FILE = 8

_PARTITION_COLUMNS = {"batch": "int", "kind": "string", "part": "int"}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = threading.Lock()


class BatchTable:
    """An upsert table in which the latest batch's row is the current one for each key. Batch IDs start at 0.

    Every ``rewrite_every`` batches, the partitions modified in that interval are compacted into ``kind=whole``
    snapshots, so a lookup never reads more directories than that. An ``append_only`` table assumes that no key is
    written twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Iterable[str],
        partition: str = SINGLE_PARTITION,
        append_only: bool = False,
        rewrite_every: int = 32,
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.partition = partition
        self.append_only = append_only
        self.rewrite_every = rewrite_every
        self._listed = 0, empty_table(spark, {**schema, **_PARTITION_COLUMNS})

    def has_batch(self, batch: int) -> bool:
        return (self.folder / f"batch={batch}").is_done()

    def next_batch(self) -> int:
        batch_ids = [
            int(name.removeprefix("batch="))
            for name in self.folder.names()
            if name.startswith("batch=")
        ]
        return max(batch_ids) + self.has_batch(max(batch_ids)) if batch_ids else 0

    def read(self, before: int | None = None, where: str = "true") -> DataFrame:
        """Return the latest row per key from batches below ``before``. ``where`` may filter ``part`` and the keys."""
        before = self.next_batch() if before is None else before
        return self._latest(self._history(before, where), before)

    def matching(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`read`, but only for the keys in ``df``. With few keys, the join avoids shuffling the table."""
        before = self.next_batch() if before is None else before
        history_df = self._history(
            before, self.partitions_of(df) if before else "false"
        )
        return self._latest(
            history_df.join(df.select(*self.keys).distinct(), self.keys, "left_semi"),
            before,
        )

    def partitions_of(self, df: DataFrame) -> str:
        """Build a predicate selecting the partitions that the keys in ``df`` belong to."""
        if self.partition == SINGLE_PARTITION:
            return "true"
        return _build_in_predicate(
            "part",
            [part for (part,) in df.selectExpr(self.partition).distinct().collect()],
        )

    def written(self, start_batch: int, before: int | None = None) -> DataFrame:
        """Return the latest change per key in batches ``[start_batch, before)``, by default just ``start_batch``."""
        before = start_batch + 1 if before is None else before
        return self._latest(
            self._stored(before).filter(f"batch >= {start_batch} AND kind = 'changes'"),
            before - start_batch,
        )

    def commit(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the rows as stored.

        An already committed batch is not rewritten, so replaying a micro-batch is idempotent.
        """
        batch = self.next_batch() if batch is None else batch
        if self.has_batch(batch):
            return self.written(batch)
        changes_df = self._write(df, batch, "changes")
        # Unpartitioned append-only tables are never used for lookups, so they don't need compaction.
        if (
            batch
            and batch % self.rewrite_every == 0
            and not (self.append_only and self.partition == SINGLE_PARTITION)
        ):
            partition_filter = self.partitions_of(
                self.written(batch - self.rewrite_every + 1, batch).union(changes_df)
            )
            batch_df = changes_df.withColumn("batch", lit(batch))
            self._write(
                self._latest(
                    self._history(batch, partition_filter)
                    .select(batch_df.columns)
                    .union(batch_df),
                    2,
                ),
                batch,
                "whole",
            )
        (self.folder / f"batch={batch}").mark_done()
        return changes_df

    def _write(self, df: DataFrame, batch: int, kind: str) -> DataFrame:
        path = f"{self.folder.path}/batch={batch}/kind={kind}"
        df = df.select(*self.schema)
        if self.partition == SINGLE_PARTITION:
            df.write.parquet(
                f"{path}/part=0", mode="overwrite", compression=COMPRESSION_CODEC
            )
        else:
            # Repartition explicitly, because stateful streams have no adaptive query execution to honour a hint.
            num_files = max(
                1, self.spark.sparkContext.defaultParallelism // CORES_PER_FILE
            )
            salt = pmod(xxhash64(*self.keys), lit(num_files))
            partitioned_df = df.withColumn("part", expr(self.partition)).repartition(
                "part", salt
            )
            sorted_df = partitioned_df.sortWithinPartitions(
                "part", "date" if "date" in self.keys else self.keys[0]
            )
            sorted_df.write.option("partitionOverwriteMode", "static").parquet(
                path, "overwrite", "part", COMPRESSION_CODEC
            )
        return self._open(path, self.schema).select(*self.schema)

    def _stored(self, before: int) -> DataFrame:
        """Return all rows in batches below ``before``. Committed batches are immutable, so the listing is cached."""
        if self._listed[0] < before:
            self._listed = before, self._open(
                self.folder.path, {**self.schema, **_PARTITION_COLUMNS}
            )
        return self._listed[1].filter(f"batch < {before}")

    def _history(self, before: int, where: str) -> DataFrame:
        """Return the stored rows, excluding those superseded by their partition's latest snapshot."""
        snapshot_batches = {
            name.removeprefix("part="): batch
            for batch in range(self.rewrite_every, before, self.rewrite_every)
            for name in (self.folder / f"batch={batch}/kind=whole").names()
            if name.startswith("part=")
        }
        df = self._stored(before).filter(where)
        snapshot_expr = f"coalesce(map({', '.join(f'{part}, {batch}' for part, batch in snapshot_batches.items())})[part], -1)"
        return (
            df.filter(
                f"IF(kind = 'whole', batch = {snapshot_expr}, batch > {snapshot_expr})"
            )
            if snapshot_batches
            else df
        )

    def _latest(self, df: DataFrame, num_batches: int) -> DataFrame:
        if num_batches > 1 and not self.append_only:
            df = keep_last(df.select(*self.schema, "batch"), self.keys, ["batch"])
        return df.select(*self.schema)

    def _open(self, path: str, schema: Schema) -> DataFrame:
        # Cap listing parallelism; by default, Spark would start one task per directory just to list it.
        with _LISTING_LOCK, configured(
            self.spark,
            {_LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)},
        ):
            return self.spark.read.schema(to_ddl(schema)).parquet(path)


def build_date_filter(dates: Sequence[dt.date], start_date: dt.date | None) -> str:
    """Build a predicate for a ``BY_MONTH`` table that matches ``dates`` and any date on or after ``start_date``."""
    partition_filter = _build_in_predicate(
        "part", {day.year * 12 + day.month - 1 for day in dates}
    )
    date_filter = _build_in_predicate("date", [f"DATE '{day}'" for day in dates])
    if start_date:
        start_literal = f"DATE '{start_date}'"
        partition_filter = f"{partition_filter} OR part >= {MONTH_INDEX_TEMPLATE.format(start_literal)}"
        date_filter = f"{date_filter} OR date >= {start_literal}"
    return f"({partition_filter}) AND ({date_filter})"


def _build_in_predicate(column: str, values: Iterable[object]) -> str:
    values_sql = ", ".join(map(str, values))
    return f"{column} IN ({values_sql})" if values_sql else "false"
