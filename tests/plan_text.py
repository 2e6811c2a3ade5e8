"""What a physical plan does, read from its text."""

from pyspark.sql import DataFrame


def sorts_before_a_shuffle(frame: DataFrame) -> bool:
    """Whether rows are sorted below the plan's first exchange (plans print from the last step to the first)."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan
    return "Sort [" in plan.split("Exchange", 1)[1]
