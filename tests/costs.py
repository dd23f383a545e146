"""Collect Spark task metrics for a block of code from the driver's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class Cost:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_bytes: int = 0
    # Peak execution memory (sorts and aggregations) of the tasks that write files.
    writers_memory: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[Cost]:
    """Measure the Spark jobs run inside the block. The yielded `Cost` is populated on exit."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    cost = Cost()
    sc.addJobTag(job_tag)
    try:
        yield cost
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Skipped stages are the first to be evicted from the status store.
        if tracker.getStageInfo(stage_id) is None:
            continue
        stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
        cost.shuffled_rows += stage.shuffleWriteRecords()
        cost.shuffled_bytes += stage.shuffleWriteBytes()
        cost.written_bytes += stage.outputBytes()
        cost.writers_memory += (
            stage.peakExecutionMemory() if stage.outputRecords() else 0
        )
