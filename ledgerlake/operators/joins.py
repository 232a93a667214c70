"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions such as tenants (about a thousand rows) or webhook subscriptions stay far below this.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint only after a bounded count proves ``df`` has at most ``max_rows`` rows;
    a larger side is left to the planner (sort-merge join, or AQE's runtime broadcast)."""
    if df.isStreaming:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
