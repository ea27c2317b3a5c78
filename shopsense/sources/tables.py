"""Parquet tables of the service, read by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsense.session import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))
