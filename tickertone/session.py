"""SparkSession setup for the CLI and tests. The library itself works with any session."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Recording the Python call site of every column expression makes plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # The panel alone generates more classes than the default cache size of 100, so jobs would evict their own code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Each stream runs in a cloned session. With isolation, it would recompile its code and start new Python workers.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    if master and master.startswith("local") and os.name == "posix":
        # Faster than TCP between a task and its Python worker. On clusters, the socket path can be too long.
        defaults["spark.python.unix.domain.socket.enabled"] = "true"
        # On a single machine, running partition discovery as a Spark job has no benefit.
        defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "4096"
    builder = SparkSession.builder.appName("tickertone").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def task_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a local property for tasks started by this thread. A session-level value takes precedence."""
    sc = spark.sparkContext
    previous_value = sc.getLocalProperty(name)
    try:
        sc.setLocalProperty(name, value)
        yield
    finally:
        sc.setLocalProperty(name, previous_value)
