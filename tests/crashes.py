"""Fault injection helpers for recovery tests."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from tests.builders import settings
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versions import VersionedTable


class Crash(Exception):
    pass


def crash_on_publish(table: VersionedTable, once_visible: bool = False):
    """Return a context manager that simulates a crash just before or after the table's written rows become visible."""
    original_move = files.move

    def move_or_crash(spark, source: str, target: str) -> None:
        should_crash = target.startswith(f"{table.path}/")
        if once_visible or not should_crash:
            original_move(spark, source, target)
        if should_crash:
            raise Crash(f"crashed while publishing {target}")

    return patch.object(files, "move", move_or_crash)


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor loss by dropping all shuffle output while jobs are running.

    Each job is affected at most once, as Spark aborts a stage after four attempts. Yields the ids of observed
    retried stages.
    """
    status_tracker = spark.sparkContext.statusTracker()
    output_tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = Event()
    affected_jobs = set()
    retried_stages = set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.005):
            active_jobs = set(status_tracker.getActiveJobsIds())
            active_stages = list(
                filter(
                    None,
                    map(
                        status_tracker.getStageInfo, status_tracker.getActiveStageIds()
                    ),
                )
            )
            retried_stages.update(
                stage.stageId for stage in active_stages if stage.currentAttemptId
            )
            if active_jobs and active_stages and active_jobs.isdisjoint(affected_jobs):
                output_tracker.removeOutputsOnExecutor(
                    spark._jsc.sc().env().executorId()
                )
                affected_jobs.update(active_jobs)

    # With more tasks than cores, some have read their input before the loss and others have not.
    multi_wave_conf = {
        "spark.sql.shuffle.partitions": str(3 * spark.sparkContext.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, multi_wave_conf), ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield retried_stages
        finally:
            stop_event.set()
            future.result()


def assert_consistent_on_stage_retry(
    spark: SparkSession, query: Callable[[], DataFrame]
) -> None:
    """Assert that a query writes the same rows after stage retries as it returns in a failure-free run."""
    expected = sorted(map(str, query().collect()))
    with losing_shuffle_output(spark) as retried_stages:
        recovered_df = materialize(query(), "recovered")
    assert retried_stages, "no stage was run again"
    assert sorted(map(str, recovered_df.collect())) == expected
