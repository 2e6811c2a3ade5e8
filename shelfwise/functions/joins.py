"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows for a side that is shipped to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads at most one row more."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for a broadcast join only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a big
    table; beyond the bound the planner keeps a shuffle join (and adaptive
    execution may still switch to a broadcast once it sees runtime sizes).
    Use it on base tables, not on derived frames, because it runs a job.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df
