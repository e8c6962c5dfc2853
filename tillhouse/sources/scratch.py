"""Scratch directories on shared cluster storage, where intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tillhouse.sources.files import NO_SUCCESS_FILE

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, which must be configured except in local mode."""
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        base_dir = _get_local_temp_dir()
    return f"{base_dir.rstrip('/')}/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, computing it once and truncating its lineage."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.options(**NO_SUCCESS_FILE).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count its rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, count("*").alias("rows")), label
    )
    return materialized_df, observation.get["rows"]


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so Spark cleans up the shuffle files of completed jobs without waiting."""
    spark._jvm.System.gc()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tillhouse-")
