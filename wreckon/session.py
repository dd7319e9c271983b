"""Spark session configuration and concurrent submission of independent jobs."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    # HotSpot does not JIT-compile methods over 8,000 bytes. Whole-stage codegen for a 40-column
    # projection exceeds that limit and runs far slower than the split code Spark falls back to.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The accident data compresses 20x, so even 1 MB of Parquet justifies its own task.
    "spark.sql.files.openCostInBytes": str(1024 * 1024),
}

# Applied only to sessions this package creates. A job compiles more classes than the default
# codegen cache holds. Detailed plan descriptions are slow to generate and unused with the UI off.
LAUNCH_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

_SETTINGS_LOCK = threading.RLock()


def apply_recommended_settings(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings without overriding any already set on the session."""
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_session() -> SparkSession:
    """Get or create a tuned session for CLI runs; master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName("wreckon").config(map=LAUNCH_SETTINGS)
    return apply_recommended_settings(
        SparkSession.getActiveSession() or builder.getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, holding a lock to serialize concurrent callers."""
    with _SETTINGS_LOCK:
        previous = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle.

    Returns results in input order. If an action fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
