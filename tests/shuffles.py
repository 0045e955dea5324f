"""What a finished query sent through its shuffles."""

from pyspark.sql import DataFrame


def shuffles(df: DataFrame) -> list[tuple[int, str]]:
    """Run a query; number of rows and column names of each of its shuffles."""
    df.collect()
    out, open_ = [], [df._jdf.queryExecution().executedPlan()]
    while open_:
        node = open_.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            open_.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            open_.append(node.plan())
        else:
            if kind == "ShuffleExchangeExec":
                out.append((node.metrics().apply("shuffleRecordsWritten").value(), node.output().mkString(",")))
            children = node.children()
            open_ += [children.apply(i) for i in range(children.size())]
    return out
