"""Helpers for inspecting Spark query plans and execution metrics."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, with filters and schemas untruncated."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of rows output by its Parquet scans."""
    df.collect()
    scans = [node for node in _leaves(df) if node.nodeName().startswith("Scan parquet")]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with the block's job metrics on exit.

    ``jobs`` is the job count; ``shuffled`` and ``wrote`` count shuffle write and output records.
    ``received`` is the highest per-task average of shuffle read records in any stage.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    metrics["jobs"] = len(job_ids)
    for stage_id in {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = store.lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteRecords(), wrote=stage.outputRecords()
            )
            records_per_task = stage.shuffleReadRecords() / max(
                stage.numCompleteTasks(), 1
            )
            metrics["received"] = max(metrics["received"], records_per_task)


def _leaves(df: DataFrame) -> Iterator:
    pending = [df._jdf.queryExecution().executedPlan()]
    while pending:
        leaves = pending.pop().collectLeaves()
        for node in map(leaves.apply, range(leaves.size())):
            if node.nodeName() == "AdaptiveSparkPlan":
                pending.append(node.executedPlan())
            elif node.nodeName().endswith("QueryStage"):
                pending.append(node.plan())
            else:
                yield node
