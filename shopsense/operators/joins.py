"""Join helpers: broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (rows) that may be copied to every executor. Lookups here are
# narrow (an address, a shop id and a few settings), so this is well under
# 100 MB per copy.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is within ``limit``.

    The count is an exact check (for a plain table scan Parquet answers it
    from footers). Beyond the limit the join is left to the planner: a
    shuffled sort-merge join, with AQE splitting skewed partitions.
    """
    return F.broadcast(df) if df.count() <= limit else df
