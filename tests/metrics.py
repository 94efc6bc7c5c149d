"""Collect I/O, shuffle and memory task metrics for the Spark jobs run by a block of code."""

import uuid
from contextlib import contextmanager
from typing import NamedTuple


class StageMetrics(NamedTuple):
    rows_read: int
    rows_written: int
    rows_shuffled: int
    bytes_shuffled: int
    bytes_held: int


@contextmanager
def recording_stages(spark):
    """Yield a list that is populated on exit with the metrics of every stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    stages.extend(get_stage_metrics(spark, job_group))


def get_stage_metrics(spark, job_group):
    """Yield metrics for each stage in a job group. A streaming query uses its run ID as the group ID."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    for attempt in map(store.lastStageAttempt, stage_ids):
        shuffled = attempt.shuffleWriteRecords(), attempt.shuffleWriteBytes()
        yield StageMetrics(
            attempt.inputRecords(),
            attempt.outputRecords(),
            *shuffled,
            attempt.peakExecutionMemory()
        )


def run(df):
    df.write.format("noop").mode("append").save()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
