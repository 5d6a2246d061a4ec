"""Base class and helpers for streaming jobs, including backfill from historical data.

No job uses a watermark: forum rows and price revisions arrive weeks late and must still be processed.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, size
from pyspark.sql.streaming import StreamingQuery

from tickertone.schemas import Schema, to_ddl
from tickertone.session import configured
from tickertone.sources.batches import SINGLE_PARTITION, BatchTable
from tickertone.sources.files import Location

BACKFILL_BATCHES = 3

# Without a watermark, deduplication state is never evicted. RocksDB keeps it on disk instead of on the heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its output ``table``, auxiliary tables and checkpoint under one directory.

    Each micro-batch commits under its own batch ID and reads the tables as they were before that ID. Replaying a
    batch after a restart is therefore idempotent: no rows are lost or duplicated.
    """

    # Names of the streamed input tables, in the order :meth:`start` expects them.
    feeds: tuple[str, ...]
    output_mode = "append"
    table: BatchTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def for_data_folder(
        cls, spark: SparkSession, folder: str, data_dir: str
    ) -> "StreamJob":
        """Create the job, loading any static inputs from ``data_dir``."""
        return cls(spark, folder)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of :meth:`prepare` output."""
        self.table.commit(batch, batch_id)

    def start(
        self, *streams: DataFrame, partitions: int | None = None, **trigger: object
    ) -> StreamingQuery:
        """Start or resume the job. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``.

        ``partitions`` overrides the session's number of shuffle partitions. It can't be changed after the first start,
        and each partition writes a few state files per micro-batch.
        """
        shuffle_config = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        with configured(self.spark, ROCKSDB_STATE_CONFIG | shuffle_config):
            writer = (
                self.prepare(*streams)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(self._handle)
            )
            return (writer.trigger(**trigger) if trigger else writer).start()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # The tables are ahead of the checkpoint. The batch must still run for Spark's state store to catch up.
            batch.write.format("noop").mode("overwrite").save()
        self.store(batch, batch_id)

    def _table(
        self,
        name: str,
        schema: Schema,
        keys: Iterable[str],
        partition: str = SINGLE_PARTITION,
        append_only: bool = False,
    ) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.folder}/{name}", schema, keys, partition, append_only
        )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: Schema, **options: str
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    return (
        spark.readStream.schema(to_ddl(schema))
        .options(recursiveFileLookup=True, **options)
        .parquet(folder)
    )


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch.

    Unlike batch deduplication, streaming deduplication does no partial aggregation before the shuffle. Without this
    step, a heavily duplicated row would skew a single task.
    """

    def drop_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(drop_duplicates, df.schema)


def assign_batches(
    df: DataFrame, order_col: str, num_batches: int = BACKFILL_BATCHES
) -> DataFrame:
    """Add a ``batch`` number, non-decreasing in ``order_col``, that splits the rows into roughly equal batches."""
    boundaries = df.select(
        percentile_approx(
            order_col, [i / num_batches for i in range(1, num_batches + 1)], 100
        )
    ).scalar()
    batch_number = size(F.filter("cuts", lambda boundary: boundary < col(order_col)))
    return (
        df.withColumn("cuts", boundaries).withColumn("batch", batch_number).drop("cuts")
    )


def backfill(
    job: StreamJob, *history_dfs: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Replay historical rows through a new job in ``batch`` order and return the job's output table.

    Pass one DataFrame for each of the job's feeds. Its rows are written unchanged to ``<job folder>/landing/<feed>``,
    so a live feed that writes to the same directory resumes from the backfilled state.
    """
    spark = job.spark
    staging_root = Location(spark, f"{job.folder}/backfill")
    streams, moves_by_batch = [], {}
    for feed_name, history_df in zip(job.feeds, history_dfs, strict=True):
        staging_dir = staging_root / feed_name
        landing_dir = Location(spark, f"{job.folder}/landing/{feed_name}")
        history_df.write.partitionBy("batch").parquet(staging_dir.path)
        landing_dir.create_folder()
        streams.append(
            read_parquet_stream(
                spark, landing_dir.path, dict(history_df.drop("batch").dtypes)
            )
        )
        for name in staging_dir.names():
            if name.startswith("batch="):
                batch_number = int(name.removeprefix("batch="))
                moves_by_batch.setdefault(batch_number, []).append(
                    (staging_dir / name, landing_dir / f"backfill-{batch_number}")
                )
    query = job.start(*streams, partitions=partitions)
    try:
        for batch_number in sorted(moves_by_batch):
            for staging_dir, target_dir in moves_by_batch[batch_number]:
                staging_dir.move_to(target_dir)
            # A file listing that started before the move can end the first wait early, so wait twice.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    return job.table.read()
