"""Helpers for measuring a job's shuffle writes."""

from uuid import uuid4


def measure_shuffle_rows(spark, job) -> int:
    """Run `job` and return the total shuffle records written by its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, job)
    )


def measure_shuffle_bytes(spark, job) -> int:
    """Run `job` and return the total shuffle bytes written by its stages."""
    return sum(stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, job))


def collect_stage_metrics(spark, job) -> list:
    """Run `job` and return the metrics of its stages, ordered by stage ID."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages from the status store first, so their info may be missing.
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
        if tracker.getStageInfo(stage_id)
    ]
