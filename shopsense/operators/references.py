"""Rows that point to something that doesn't exist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsense.operators.joins import broadcast_if_small


def compared(column: str) -> Column:
    """A reference as it is compared: probe addresses trimmed and in lower case, others as they are."""
    return F.lower(F.trim(column)) if column == "mmac" else F.col(column)


def checked_values(source: DataFrame, target: DataFrame, column: str) -> DataFrame:
    """Each value of the source's column with its number of rows and whether the target has it.

    Rows are counted by value before the join, so a value that many rows share costs one.
    """
    values = source.groupBy(compared(column).alias("value")).agg(F.count("*").alias("n"))
    known = target.select(compared(column).alias("value")).distinct().withColumn("known", F.lit(True))
    return values.join(known, "value", "left").select("value", "n", (F.col("value").isNotNull() & F.col("known").isNull()).alias("orphan"))


def reference_counts(checked: DataFrame) -> DataFrame:
    """Rows, nulls, rows without a target, and their distinct values, in one row."""
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0)).cast("long")
    return checked.agg(total("n").alias("rows"), total(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
                       total(F.when(F.col("orphan"), F.col("n"))).alias("orphans"), F.count_if("orphan").alias("orphan_values"))


def orphan_rows(source: DataFrame, checked: DataFrame, column: str) -> DataFrame:
    """The source's rows whose value no target row has."""
    values = broadcast_if_small(checked.where("orphan").select(F.col("value").alias("_value")))
    return source.join(values, compared(column) == F.col("_value"), "left_semi")
