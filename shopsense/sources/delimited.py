"""Delimited text with a header row; 'NA' reads as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NULL_TEXT = "NA"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",", line_breaks: bool = True) -> DataFrame:
    """Typed read with an explicit schema (no inference pass over the data).

    Quoted cells may hold line breaks. A file is then read by one task, which suits files that Spark wrote. For
    large single files whose cells have none, ``line_breaks=False`` lets Spark split them.
    """
    return (spark.read.schema(schema)
            .option("header", True).option("sep", sep)
            .option("nullValue", NULL_TEXT).option("emptyValue", "")
            .option("timestampFormat", TIMESTAMP_TEXT)
            .option("mode", "FAILFAST").option("multiLine", line_breaks)
            .csv(path))


def read_delimited_raw(spark: SparkSession, path: str, columns: list[str], sep: str = ",") -> DataFrame:
    """Every column as text, so dirty values survive untouched (only 'NA' becomes null)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_delimited(spark, path, schema, sep)
