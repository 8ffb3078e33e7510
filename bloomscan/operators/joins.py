"""Join helpers: broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every executor.  Beyond it the
# join is left to a shuffle join, where adaptive execution still splits skewed
# partitions.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so use it on a written
    table (Parquet answers counts from metadata) or on a small derived frame.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
