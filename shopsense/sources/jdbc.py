"""Relational tables read in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, key: str, partitions: int,
              bounds: tuple[int, int] | None = None, properties: dict | None = None) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of the numeric ``key``.

    Without ``bounds`` the key's minimum and maximum are asked of the
    database first (one small query), so the ranges cover every row.
    """
    props = dict(properties or {})
    if bounds is None:
        row = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props)
               .select(F.col("lo").cast("long"), F.col("hi").cast("long")).first())
        bounds = (row[0] or 0, row[1] or 0)
    return spark.read.jdbc(url, table, column=key, lowerBound=bounds[0], upperBound=bounds[1] + 1,
                           numPartitions=partitions, properties=props)
