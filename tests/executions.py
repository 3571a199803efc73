"""Helpers for capturing the plan nodes and metrics of Spark queries executed during a test."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_TRACKED_OPERATORS = ("Exchange", "Generate", "Join", "Scan", "Sort")


class PlanNode(NamedTuple):
    name: str
    counters: dict[str, int]


@contextmanager
def executed(spark: SparkSession) -> Iterator[list[PlanNode]]:
    """Yield a list populated with the executed plan nodes on exit. Other threads must not run queries concurrently."""
    store = spark._jsparkSession.sharedState().statusStore()
    bus = spark._jsc.sc().listenerBus()

    def get_latest_execution_id() -> int:
        bus.waitUntilEmpty()
        count = store.executionsCount()
        return store.executionsList(count - 1, 1).head().executionId() if count else -1

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    nodes, baseline_id = [], get_latest_execution_id()
    yield nodes
    for execution_id in range(baseline_id + 1, get_latest_execution_id() + 1):
        values = {
            pair._1(): pair._2()
            for pair in to_list(store.executionMetrics(execution_id).toIndexedSeq())
        }
        for node in to_list(store.planGraph(execution_id).allNodes()):
            if any(operator in node.name() for operator in _TRACKED_OPERATORS):
                sum_metrics = [
                    metric
                    for metric in to_list(node.metrics())
                    if metric.metricType() == "sum"
                ]
                counters = {
                    m.name(): int(values.get(m.accumulatorId(), "0").replace(",", ""))
                    for m in sum_metrics
                }
                nodes.append(PlanNode(node.name(), counters))


def metric_totals(
    nodes: list[PlanNode], operator: str, metric_name: str = "number of output rows"
) -> list[int]:
    """Return the metric value for each node whose name contains `operator`."""
    return [
        node.counters.get(metric_name, 0) for node in nodes if operator in node.name
    ]
