"""Spark session configuration and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# These settings only affect performance. Results are the same in any session and any time zone.
TUNING_CONF = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every partition is small, to avoid sorting on long string keys.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep output files at a manageable size for readers, even when a join fans out a task's rows.
    "spark.sql.files.maxRecordsPerFile": "10000000",
    # Keep streaming state off-heap and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Static settings, fixed at session startup. A run is many short, unattended jobs, so planning overhead matters.
STARTUP_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with `conf` overriding `STARTUP_CONF`, then apply `TUNING_CONF` for keys not already set."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_CONF, **(conf or {})})
        .getOrCreate()
    )
    existing_conf = spark.conf.getAll
    for key, value in TUNING_CONF.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so that small tables use the task slots large ones leave idle.

    The jobs inherit the caller's job group and scheduler pool. All jobs finish before the first error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
