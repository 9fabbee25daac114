"""Test helper for reading shuffle metrics from a DataFrame's executed plan."""

from pyspark.sql import DataFrame


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[str, int]]:
    """Execute ``df`` and return the output partitioning and records written for each shuffle."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    metrics_by_id = {}
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            metrics_by_id[node.id()] = (
                node.outputPartitioning().toString(),
                records_written,
            )
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "ReusedExchange":
            stack.append(node.child())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return list(metrics_by_id.values())
