"""Read Spark SQL metrics from executed plans to test how much work a query does."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def _walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))


def _total(df: DataFrame, operator: str, metric: str) -> int:
    query = df.select("*")
    query.collect()
    nodes = _walk_plan(query._jdf.queryExecution().executedPlan())
    return sum(
        n.metrics().apply(metric).value()
        for n in nodes
        if n.nodeName().strip() == operator
    )


def count_rows_read(df: DataFrame) -> int:
    """Execute ``df`` and return the number of rows read by Parquet scans."""
    return _total(df, "Scan parquet", "numOutputRows")


def count_rows_shuffled(df: DataFrame) -> int:
    """Execute ``df`` and return the number of shuffle records written."""
    return _total(df, "Exchange", "shuffleRecordsWritten")
