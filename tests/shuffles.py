"""How many rows a query moves between tasks."""


def moved_rows(df):
    """Runs ``df`` and returns how many rows its shuffles wrote."""

    def below(node):
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return below(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return below(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(below(node.children().apply(k)) for k in range(node.children().size()))

    df.collect()
    return below(df._jdf.queryExecution().executedPlan())
