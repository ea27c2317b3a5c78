"""Table profiles: value counts, per-column summaries, frequent values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Rows per distinct value of ``col``; null is a group of its own."""
    return df.groupBy(col).agg(F.count("*").alias(name))


def _as_long(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(F.col(c))
    return F.col(c).cast("long")


def table_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: rows, non-null, distinct non-null, min and max as text.

    Integer and timestamp columns only. One scan: the table is unpivoted to
    (column, value) and aggregated per column, so every column's distinct
    count shares one shuffle instead of one job per column.
    """
    cols = columns or df.columns
    kinds = {c: isinstance(df.schema[c].dataType, T.TimestampType) for c in cols}
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_long(df, c).alias("v")) for c in cols])).alias("cell"))
    agg = cells.groupBy("cell.column_name").agg(
        F.count("*").alias("rows"), F.count("cell.v").alias("non_null"),
        F.count_distinct("cell.v").alias("distinct"),
        F.min("cell.v").alias("lo"), F.max("cell.v").alias("hi"))
    ts_cols = [c for c, is_ts in kinds.items() if is_ts]

    def text(v):
        as_ts = F.date_format(F.timestamp_micros(v), "yyyy-MM-dd HH:mm:ss")
        return F.when(F.col("column_name").isin(ts_cols), as_ts).otherwise(v.cast("string"))

    return agg.select("column_name", "rows", "non_null", "distinct",
                      text(F.col("lo")).alias("min_value"), text(F.col("hi")).alias("max_value"))


def frequent_values(df: DataFrame, columns: list[str], support: float) -> DataFrame:
    """Values (as text) of ``columns`` that occur in at least ``support`` of all rows.

    Exact: counted per (column, value) with a map-side combined aggregate, so
    no value is listed that does not meet the support.
    """
    cells = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("cell")).select("cell.*")
    counts = cells.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    out = counts.withColumn("total", df.select(F.count("*")).scalar())
    return (out.where(F.col("rows") >= F.col("total") * support)
            .select("column_name", "value", "rows", (F.col("rows") / F.col("total")).alias("share")))
