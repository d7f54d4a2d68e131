"""Measure input rows and shuffle write bytes for the Spark jobs run in a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    rows_read: int = 0
    shuffled_bytes: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics that are populated with stage totals from Spark's status store when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    first_job_id = int(str(jvm_context.dagScheduler().nextJobId()))
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, int(str(jvm_context.dagScheduler().nextJobId())))
    tracker = spark.sparkContext.statusTracker()
    # Skipped stages may already have been evicted from the status store.
    for stage_id in filter(
        tracker.getStageInfo,
        {sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds},
    ):
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.rows_read += stage.inputRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
