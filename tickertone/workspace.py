"""Scratch directories on shared storage, and helpers for jobs that run multiple Spark actions."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count

from tickertone.sources.files import Location
from tickertone.sources.tables import write_table

log = logging.getLogger(__name__)

MAX_PREVIEW_NAMES = 20


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``, which lasts until the application ends."""
    scratch_dir = _new_location(spark, purpose)
    scratch_dir.create_temporary_folder()
    return scratch_dir.path


def _new_location(spark: SparkSession, purpose: str) -> Location:
    return Location(
        spark, f"{_get_checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickertone-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once into scratch Parquet, so later reads get column pruning and survive executor loss."""
    return write_table(rows, f"{create_scratch_dir(rows.sparkSession, purpose)}/rows")


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on exit so repeated runs don't accumulate scratch data."""
    scratch_dir = _new_location(rows.sparkSession, purpose)
    with scratch_dir.short_lived_folder():
        yield write_table(rows, f"{scratch_dir.path}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small config or model state table to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"Expected at most {max_rows} rows of {description}.")
    return collected


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, so one action's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def report_names(names: DataFrame, description: str, output_path: str) -> DataFrame:
    """Overwrite ``output_path`` with a single-column DataFrame, and log its row count, path and a preview."""
    observation = Observation()
    written_df = write_table(
        names.observe(observation, count("*").alias("names")), output_path
    )
    if log.isEnabledFor(logging.INFO):
        preview = [
            row[0]
            for row in written_df.orderBy(*names.columns)
            .limit(MAX_PREVIEW_NAMES)
            .collect()
        ]
        log.info(
            "%s: %d, all listed in %s, starting with %s",
            description,
            observation.get["names"],
            output_path,
            preview,
        )
    return written_df
