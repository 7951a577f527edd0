"""Capture the physical plans a job executes, including those of intermediate writes."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from barhouse.session import default_settings

WAIT_MILLISECONDS = 120_000


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list, populated on exit with every physical plan the session ran in the block."""
    spark_context = spark.sparkContext._jsc.sc()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark_context.listenerBus().waitUntilEmpty(WAIT_MILLISECONDS)
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    plans: list[str] = []
    # Spark records the session config with each execution, including in streams the session
    # starts, so a unique config key identifies this session's executions.
    previous_id = get_latest_execution_id()
    marker_key = f"tests.marker.{uuid.uuid4().hex}"
    with default_settings(spark, {marker_key: "true"}):
        yield plans
    for execution in map(
        status_store.execution, range(previous_id + 1, get_latest_execution_id() + 1)
    ):
        if execution.isDefined() and execution.get().modifiedConfigs().contains(
            marker_key
        ):
            plans.append(execution.get().physicalPlanDescription())
