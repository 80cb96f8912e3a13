"""Read shuffle metrics from a query's executed plan."""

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


def get_max_shuffle_rows(df: DataFrame) -> int:
    """Return the maximum number of rows written by any shuffle exchange. Collect the DataFrame first."""
    exchanges = (
        n
        for n in _walk_plan(df._jdf.queryExecution().executedPlan())
        if n.nodeName() == "Exchange"
    )
    return max(
        exchange.metrics().apply("shuffleRecordsWritten").value()
        for exchange in exchanges
    )
