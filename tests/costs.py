"""Collect Spark execution metrics for a block of code, as counts independent of wall-clock time."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class QueryMetrics:
    stages: int = 0
    tasks: int = 0
    rows_read: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[QueryMetrics]:
    """Yield metrics, populated on exit, for all jobs started in the block, including by threads and streams."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    metrics = QueryMetrics()
    context.addJobTag(tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds()}:
        stage = context.statusStore().lastStageAttempt(stage_id)
        metrics.stages += stage.numCompleteTasks() > 0
        metrics.tasks += stage.numCompleteTasks()
        metrics.rows_read += stage.inputRecords()
