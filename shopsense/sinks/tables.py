"""Parquet fact tables and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], replace_partitions: bool = True,
                      cluster_by: list[str] | None = None) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_by``.

    With ``replace_partitions`` only the partitions present in ``df`` are
    replaced (dynamic overwrite), so rerunning one day rewrites that day and
    leaves the others alone; the write is idempotent and safe to retry.

    With ``cluster_by`` the rows of a partition are first brought together and
    sorted by these keys, so each folder gets few, sorted files. A large day
    is still split across tasks. Nothing is computed twice to find out how.
    """
    if cluster_by:
        df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *cluster_by)
    (df.write.mode("overwrite" if replace_partitions else "append")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def append_facts(df: DataFrame, path: str, partition_by: list[str], cluster_by: list[str] | None = None) -> None:
    """Append rows, partitioned; rerunning a partition's input replaces it."""
    write_partitioned(df, path, partition_by, replace_partitions=True, cluster_by=cluster_by)


def write_table(df: DataFrame, path: str) -> None:
    """Write (replace) a whole Parquet table."""
    df.write.mode("overwrite").parquet(path)


def read_back(spark: SparkSession, path: str, columns: list[str], schema: StructType | None = None) -> DataFrame:
    """Read a written table with its columns in the given order.

    ``schema`` is that of the rows written; with it, a table without any rows can be read too.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path).select(*columns)
