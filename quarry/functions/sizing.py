"""Size checks before broadcasting a join side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables at or under this many rows are broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting the side; otherwise leave it to a shuffle join.

    The count runs once on a small dimension table; a large one falls back to a
    sort-merge join that AQE may still convert at run time.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df

