"""Join helpers for small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup that is sent whole to every task.
LOOKUP_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only after checking its size.

    Counts at most ``max_rows + 1`` rows of the (small, lookup) input. Larger
    inputs are returned unmarked, so the planner picks a shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
