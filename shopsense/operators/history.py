"""Stored daily totals: key-value records of a shop's 24 hours, decoded back to rows.

A record's key is the shop id, the literal '||', then the date; its value is
JSON ``{"day": ..., "hours": [{"hour", "number", "checkInnum"}, ...]}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_SEPARATOR = "||"

DAY_VALUE = T.StructType([
    T.StructField("day", T.StringType()),
    T.StructField("hours", T.ArrayType(T.StructType([
        T.StructField("hour", T.IntegerType()),
        T.StructField("number", T.LongType()),
        T.StructField("checkInnum", T.LongType()),
    ]))),
])


def decode_daily_store(records: DataFrame) -> DataFrame:
    """Typed hourly rows from ``(key, value)`` records.

    The shop id is the whole text before the first literal '||' (no pattern
    matching, so every digit counts); date and hours come from the value.
    """
    parsed = records.select(
        F.split_part(F.col("key"), F.lit(KEY_SEPARATOR), F.lit(1)).try_cast("long").alias("shop_id"),
        F.from_json("value", DAY_VALUE).alias("v"))
    return parsed.select(
        "shop_id", F.to_date("v.day").alias("date"), F.inline("v.hours")
    ).select("shop_id", "date", "hour", F.col("number").alias("traffic"), F.col("checkInnum").alias("entries"))
