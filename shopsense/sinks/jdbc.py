"""Bulk loads into relational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table`` in batched inserts, one connection per task."""
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=dict(properties or {})))
