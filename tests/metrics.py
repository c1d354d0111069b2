"""Collect task metrics and query plans from the Spark session's status stores."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class ExecutionMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int
    heaviest_task: int


def measure(spark: SparkSession, action: Callable[[], object]) -> ExecutionMetrics:
    """Run ``action`` and return its input, shuffle write and max per-task shuffle read row counts."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()

    store = context.statusStore()
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 1)
    quantiles[0] = 1.0
    rows_read = rows_shuffled = max_task_rows = 0
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        task_summary = store.taskSummary(stage_id, 0, quantiles)
        if task_summary.nonEmpty():
            stage_data = store.lastStageAttempt(stage_id)
            rows_read += stage_data.inputRecords()
            rows_shuffled += stage_data.shuffleWriteRecords()
            max_task_rows = max(
                max_task_rows,
                task_summary.get().shuffleReadMetrics().readRecords().head(),
            )
    return ExecutionMetrics(rows_read, rows_shuffled, max_task_rows)


def capture_query_plans(spark: SparkSession, action: Callable[[], object]) -> str:
    """Run ``action`` and return all its physical plans, including writes and micro-batches."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        count = store.executionsCount()
        return store.executionsList(count - 1, 1).head().executionId() if count else -1

    first_id = get_latest_execution_id() + 1
    action()
    queries = (
        store.execution(execution_id)
        for execution_id in range(first_id, get_latest_execution_id() + 1)
    )
    return "\n".join(
        query.get().physicalPlanDescription() for query in queries if query.nonEmpty()
    )
