"""Delimited text output with a header row; null written as 'NA'."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopsense.sources.delimited import NULL_TEXT, TIMESTAMP_TEXT


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as text with a header. Cells holding the separator or quotes are quoted;
    leading and trailing spaces are kept; timestamps are written with microseconds."""
    (df.write.mode("overwrite")
     .option("header", True).option("sep", sep)
     .option("nullValue", NULL_TEXT).option("emptyValue", '""')
     .option("timestampFormat", TIMESTAMP_TEXT)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("quoteAll", False)
     .csv(path))
