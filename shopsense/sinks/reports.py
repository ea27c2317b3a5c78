"""Delimited text reports for people: display headers, every cell written as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_report(df: DataFrame, headers: dict[str, str], path: str, partition_by: list[str] | None = None,
                  sep: str = ",") -> None:
    """Write ``df`` as CSV with display headers; one folder per ``partition_by`` value.

    ``headers`` maps column names to display names; partition columns keep
    their names (they become folder names) and are not repeated in the files.
    All report folders come out of one job.
    """
    parts = partition_by or []
    cols = [F.col(c).cast("string").alias(headers.get(c, c)) for c in df.columns if c not in parts]
    out = df.select(*cols, *[F.col(p) for p in parts])
    writer = out.write.mode("overwrite").option("header", True).option("sep", sep)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.csv(path)
