"""Capture input and shuffle metrics for a block of code from Spark's stage metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from orderlake.storage.files import new_unique_token


@dataclass
class ShuffleMetrics:
    rows: int = 0
    size: int = 0
    rows_read: int = 0


@contextmanager
def capture_shuffle_metrics(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Capture shuffle write rows and bytes, and rows read from files. Metrics are populated when the block exits."""
    sc = spark.sparkContext
    job_tag = new_unique_token()
    metrics = ShuffleMetrics()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Skipped stages are evicted from the status store first, so they may be missing.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.rows += stage.shuffleWriteRecords()
            metrics.size += stage.shuffleWriteBytes()
            metrics.rows_read += stage.inputRecords()
